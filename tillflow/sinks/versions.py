"""Atomically replace one or more tables using versioned directories."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillflow import files


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if `path` exists."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class VersionedFolder:
    """Versioned output with one `version=<n>` directory per run. The latest marked `_PUBLISHED` is current.

    Nothing is overwritten, so a failed run leaves the previous version current and readers are unaffected.
    Old versions remain until the storage retention policy removes them.
    """

    spark: SparkSession
    path: str

    @contextmanager
    def new_version(self) -> Iterator[str]:
        """Yield a new version directory to write to, and publish it if the block exits without an error."""
        version_dir = self._folder(max(self._versions(), default=0) + 1)
        yield version_dir
        files.touch(self.spark, f"{version_dir}/_PUBLISHED")

    def publish(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Publish a single Parquet table as a new version and return that table."""
        with self.new_version() as version_dir:
            return write_table(df, version_dir, partition_by)

    def current(self) -> str:
        for version in reversed(self._versions()):
            if files.exists(self.spark, f"{self._folder(version)}/_PUBLISHED"):
                return self._folder(version)
        raise FileNotFoundError(f"nothing has been published under {self.path}")

    def _versions(self) -> list[int]:
        return files.list_child_numbers(self.spark, self.path, "version=")

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"
