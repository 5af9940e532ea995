"""Permanent streaming state, partitioned so that each batch reads only the data it needs."""

from collections.abc import Set
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow import files
from tillflow.functions.measures import floor_divide


@dataclass(frozen=True)
class History:
    """A Parquet table queried by `slot`, an integer lookup key such as a day number. A null slot is treated as 0.

    The partition layout is `period=<p>/batch_id=<n>`, with `slots_per_period` slots per period and files sorted by slot.
    Compaction is tiered: every `fan_in`-th batch merges the rows added to its periods since the previous compaction,
    every `fan_in`-th compaction does the same at the next tier, and so on. This keeps reads to a few folders per period.
    A single writer must append batches in ascending order, and a retried batch must contain the same rows.
    """

    spark: SparkSession
    path: str
    schema: StructType
    slot: Column
    slots_per_period: int = 7
    fan_in: int = 16

    def slots_of(self, df: DataFrame) -> set[int]:
        """Collect the distinct slots in `df`. Slots are calendar days or a fixed set of buckets, so there are few."""
        return {row[0] for row in df.select(self._slot()).distinct().collect()}

    def read(self, slots: Set[int] | range, before: int) -> DataFrame:
        """Read the rows in `slots` written by batches with an ID less than `before`."""
        if isinstance(slots, range):
            first = slots.start // self.slots_per_period
            last = (slots.stop - 1) // self.slots_per_period
            periods = {
                p
                for p in files.list_child_numbers(self.spark, self.path, "period=")
                if first <= p <= last
            }
            slot_filter = F.col("slot").between(slots.start, slots.stop - 1)
        else:
            periods = self._periods(slots)
            slot_filter = F.col("slot").isin(sorted(slots))
        return self._stored(periods, range(before)).filter(slot_filter).drop("slot")

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append the batch unless it is already committed."""
        if self.has_batch(batch_id):
            return
        with_slot = df.select(*self.schema.names, self._slot().alias("slot"))
        if batches_to_compact := range(self._first_covered(batch_id), batch_id):
            with_slot = with_slot.union(
                self._stored(self._periods(self.slots_of(df)), batches_to_compact)
            )
        partitioned = with_slot.withColumn(
            "period", floor_divide(F.col("slot"), F.lit(self.slots_per_period))
        )
        partitioned = partitioned.withColumn("batch_id", F.lit(batch_id)).hint(
            "rebalance", "period"
        )
        writer = partitioned.sortWithinPartitions(
            "period", "batch_id", "slot"
        ).write.partitionBy("period", "batch_id")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )
        files.touch(self.spark, self._marker(batch_id))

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

    def _stored(self, periods: Set[int], batch_ids: range) -> DataFrame:
        folders = []
        for period in periods:
            period_folder = f"{self.path}/period={period}"
            remaining_ids = batch_ids
            for batch_id in reversed(
                files.list_child_numbers(self.spark, period_folder, "batch_id=")
            ):
                if batch_id in remaining_ids:
                    folders.append(f"{period_folder}/batch_id={batch_id}")
                    remaining_ids = range(
                        remaining_ids.start, self._first_covered(batch_id)
                    )
        reader = self.spark.read.schema(
            StructType(list(self.schema)).add("slot", "long")
        )
        return reader.option("recursiveFileLookup", True).parquet(*folders)

    def _first_covered(self, batch_id: int) -> int:
        """Return the earliest batch ID compacted into this batch, or `batch_id` itself if it compacts none."""
        span = 1
        while (batch_id + 1) % (span * self.fan_in) == 0:
            span *= self.fan_in
        return batch_id + 1 - span

    def _periods(self, slots: Set[int]) -> set[int]:
        return {slot // self.slots_per_period for slot in slots}

    def _slot(self) -> Column:
        return F.zeroifnull(self.slot).cast("long")

    def _marker(self, batch_id: int) -> str:
        return f"{self.path}/_applied/batch_id={batch_id}"
