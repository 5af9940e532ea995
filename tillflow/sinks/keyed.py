"""Merge-on-read upserts for tables that are too large to rewrite on every batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow.sinks.batches import BatchTable


class KeyedTable:
    """A table stored as a snapshot plus a change log. Reads return the latest row per `key`.

    A batch of customers touches every partition of a customer table, so a partition overwrite would rewrite the
    whole table. Instead, each batch writes only its own rows, and the changes are compacted into a new snapshot
    every `snapshot_every` batches. Data older than the latest snapshot is not read again.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        snapshot_every: int = 100,
    ):
        self._key = key
        self._snapshot_every = snapshot_every
        self._snapshots = BatchTable(spark, f"{path}/snapshots", schema)
        self._changes = BatchTable(spark, f"{path}/changes", schema)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert rows, idempotently per batch id. Keys must be unique and non-null; batch ids count up from 0."""
        self._home_of(batch_id).append(df, batch_id)
        if batch_id and batch_id % self._snapshot_every == 0:
            self._snapshots.append(self.read(), batch_id)

    def recover(self) -> "KeyedTable":
        """Finish publishing the last batch if the writer failed partway through."""
        self._snapshots.recover()
        self._changes.recover()
        return self

    def read(self) -> DataFrame:
        next_batch_id = self.next_batch_id()
        if next_batch_id <= 1:
            return self._snapshots.read()
        snapshot_id = self._snapshots.next_batch_id() - 1
        snapshot_df = self._snapshots.read_batch(snapshot_id)
        change_batch_ids = range(snapshot_id + 1, next_batch_id)
        if not change_batch_ids:
            return snapshot_df
        latest_row = F.max_by(F.struct(*snapshot_df.columns), "batch_id").alias(
            "newest"
        )
        changes_df = (
            self._changes.read_batches(change_batch_ids)
            .groupBy(self._key)
            .agg(latest_row)
            .select("newest.*")
        )
        return changes_df.unionByName(snapshot_df.join(changes_df, self._key, "anti"))

    def read_batch(self, batch_id: int) -> DataFrame:
        """Return the rows upserted by the given batch."""
        return self._home_of(batch_id).read_batch(batch_id)

    def has_batch(self, batch_id: int) -> bool:
        return self._home_of(batch_id).has_batch(batch_id)

    def next_batch_id(self) -> int:
        return max(self._snapshots.next_batch_id(), self._changes.next_batch_id())

    def _home_of(self, batch_id: int) -> BatchTable:
        """Return the table that stores the batch. Batch 0 is a full load, so it is stored as a snapshot."""
        return self._changes if batch_id else self._snapshots
