"""An append-only Parquet table with idempotent batch writes."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow import files
from tillflow.functions.validation import all_not_null
from tillflow.scratch import scratch_table


@dataclass(frozen=True)
class BatchTable:
    """A table with one `batch_id=<n>` partition per batch. A single writer must append batches in ascending order.

    Each batch is staged in a hidden folder and then moved into place, after which its files are immutable. Other jobs
    can thus read or stream the table as plain Parquet. With a `schema` it can be read even before it has any rows.
    """

    spark: SparkSession
    path: str
    schema: StructType | None = None

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write and commit the batch, skipping the write if an earlier attempt may already be visible to readers."""
        if not files.exists(self.spark, self._folder(batch_id)):
            writer = df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
            )
            writer.mode("overwrite").parquet(self._hidden_folder(batch_id))
        self._publish(batch_id)

    def append_next(self, df: DataFrame) -> None:
        """Append `df` as the next batch. An empty batch is written only if the table does not exist yet.

        Call `recover` before reading the table to determine which rows are missing.
        """
        batch_id = self.recover().next_batch_id()
        if batch_id == 0 or not df.isEmpty():
            self.append(df, batch_id)

    def append_missing(self, df: DataFrame, key: str) -> None:
        """Append the rows whose unique `key` is not already in the table."""
        if self.recover().next_batch_id():
            df = scratch_table(
                df.join(self.read().filter(all_not_null(key)), key, "anti").select(
                    *df.columns
                )
            )
        self.append_next(df)

    def recover(self) -> "BatchTable":
        """Finish committing the last batch if the writer failed mid-commit."""
        for batch_id in files.list_child_numbers(self.spark, self.path, "batch_id=")[
            -1:
        ]:
            self._publish(batch_id)
        return self

    def has_batch(self, batch_id: int) -> bool:
        return files.exists(self.spark, self._marker(batch_id))

    def next_batch_id(self) -> int:
        """Return the ID following the last committed batch, or 0 for a new table."""
        batch_ids_desc = reversed(
            files.list_child_numbers(self.spark, self.path, "batch_id=")
        )
        return next(
            (batch_id + 1 for batch_id in batch_ids_desc if self.has_batch(batch_id)), 0
        )

    def read(self) -> DataFrame:
        """Read all committed batches."""
        next_batch_id = self.next_batch_id()
        batches = (
            self._reader().parquet(self.path)
            if next_batch_id
            else self.read_batches([])
        )
        return batches.filter(F.col("batch_id") < next_batch_id).drop("batch_id")

    def read_batch(self, batch_id: int) -> DataFrame:
        return self.read_batches([batch_id]).drop("batch_id")

    def read_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given batches, including the `batch_id` column, without listing any other partitions."""
        folders = list(map(self._folder, batch_ids))
        return (
            self._reader().option("basePath", self.path).parquet(*folders)
            if folders
            else self._reader().parquet()
        )

    def _reader(self) -> DataFrameReader:
        if self.schema is None:
            return self.spark.read
        return self.spark.read.schema(
            StructType(list(self.schema)).add("batch_id", "long")
        )

    def _publish(self, batch_id: int) -> None:
        if not self.has_batch(batch_id):
            files.move(
                self.spark, self._hidden_folder(batch_id), self._folder(batch_id)
            )
            files.touch(self.spark, self._marker(batch_id))

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"

    def _hidden_folder(self, batch_id: int) -> str:
        return f"{self.path}/_unpublished-{batch_id}"

    def _marker(self, batch_id: int) -> str:
        return f"{self._folder(batch_id)}/_SUCCESS"
