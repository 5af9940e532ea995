"""Upsert into a plain partitioned Parquet table by overwriting only the affected partitions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tillflow import files
from tillflow.scratch import checkpoint

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class UpsertTable:
    """A copy-on-write table that any Parquet reader can query directly.

    `partition` names a non-null column of `schema` that holds a calendar period, such as a month.
    Assumes a single writer that applies batches in ascending order.
    """

    spark: SparkSession
    path: str
    schema: str
    partition: str

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally pruned to the partitions present in `near`."""
        df = self._rows_in(self.path) if self.next_batch_id() else self._no_rows()
        return (
            df
            if near is None
            else df.filter(self._partition_name().isin(*self._partitions_of(near)))
        )

    def has_batch(self, batch_id: int) -> bool:
        return files.exists(self.spark, self._marker(batch_id))

    def next_batch_id(self) -> int:
        return (
            max(
                files.list_child_numbers(
                    self.spark, f"{self.path}/_applied", "batch_id="
                ),
                default=-1,
            )
            + 1
        )

    def merge(
        self, changes_df: DataFrame, batch_id: int, combine: MergeFunction
    ) -> None:
        """Overwrite the affected partitions with `combine(current_df, changes_df)`, idempotently per batch id."""
        if self.has_batch(batch_id):
            return
        # Check the previous batch first so that a long-running stream avoids listing all its commit markers.
        if self.has_batch(batch_id - 1) or self.next_batch_id():
            changes_df = checkpoint(changes_df)
            if affected_partitions := self._partitions_of(changes_df):
                current_df = self._rows_in(self.path).filter(
                    self._partition_name().isin(*affected_partitions)
                )
                self._swap_in(
                    self._stage(combine(current_df, changes_df), batch_id),
                    affected_partitions,
                )
        else:
            # Skip staging for the first batch, usually the largest: it depends on no existing rows, so retries are safe.
            self._overwrite_partitions(combine(self._no_rows(), changes_df))
        files.touch(self.spark, self._marker(batch_id))

    def _stage(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write the new rows to a staging directory, because the partition overwrite is not atomic.

        A retry after a failed overwrite copies the staged rows again; it never recomputes them from the
        partially updated table.
        """
        staging_path = f"{self.path}/_staging/rows"
        if not files.exists(self.spark, f"{staging_path}/_BATCH_{batch_id}"):
            df.write.mode("overwrite").parquet(staging_path)
            files.touch(self.spark, f"{staging_path}/_BATCH_{batch_id}")
        return self._rows_in(staging_path)

    def _swap_in(self, staged_df: DataFrame, partitions: set[str]) -> None:
        self._overwrite_partitions(staged_df)
        # Dynamic partition overwrite skips partitions with no remaining rows, so clear them explicitly.
        for empty_partition in partitions - self._partitions_of(staged_df):
            empty_df = self._no_rows().drop(self.partition)
            empty_df.write.mode("overwrite").parquet(
                f"{self.path}/{self.partition}={empty_partition}"
            )

    def _overwrite_partitions(self, df: DataFrame) -> None:
        writer = df.hint("rebalance", self.partition).write.partitionBy(self.partition)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )

    def _partitions_of(self, df: DataFrame) -> set[str]:
        # Safe to collect: there is only one row per calendar period.
        return {
            row[0] for row in df.select(self._partition_name()).distinct().collect()
        }

    def _partition_name(self) -> Column:
        """Cast the partition column to string, because dates such as year 1 do not round-trip through Python."""
        return F.col(self.partition).cast("string")

    def _rows_in(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(path)

    def _no_rows(self) -> DataFrame:
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins and scans.
        return self.spark.createDataFrame([], self.schema).limit(0)

    def _marker(self, batch_id: int) -> str:
        return f"{self.path}/_applied/batch_id={batch_id}"


def upsert_by(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that upserts on `keys` using null-safe equality."""

    def combine(current_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        join_conditions = [current_df[key].eqNullSafe(changes_df[key]) for key in keys]
        return current_df.join(changes_df, join_conditions, "anti").unionByName(
            changes_df
        )

    return combine


def increment_by(keys: Sequence[str], greatest: Sequence[str] = ()) -> MergeFunction:
    """Return a merge function that groups by `keys`, takes the max of the `greatest` columns and sums the rest."""

    def aggregate_field(field: StructField) -> Column:
        agg_func = F.max if field.name in greatest else F.sum
        return agg_func(field.name).cast(field.dataType).alias(field.name)

    def combine(current_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        measures = [
            aggregate_field(field)
            for field in current_df.schema
            if field.name not in keys
        ]
        return current_df.unionByName(changes_df).groupBy(*keys).agg(*measures)

    return combine
