"""Assign sequential IDs to requests and persist the assignments."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions import ColumnOrName
from tillflow.functions.times import DAY, time_bucket
from tillflow.functions.validation import is_accepted
from tillflow.operators.ordered import with_row_number
from tillflow.operators.unions import union_by_name
from tillflow.sinks.batches import BatchTable
from tillflow.sinks.history import History


def get_max_ids(df: DataFrame, *id_cols: str) -> dict[str, int]:
    """Return the maximum of each ID column, or 0 if it has no non-null values."""
    return (
        df.agg(*(F.zeroifnull(F.max(name)).alias(name) for name in id_cols))
        .first()
        .asDict()
    )


class IdLedger:
    """Persistent log of an ID assignment job. Every processed request is in either `issued` or `quarantine`.

    IDs are committed here before any downstream write, so consumers of the ledger's batches get the same IDs
    when retried after a failure, even if the inputs have changed.

    Requests with the same `key` are duplicates and therefore have the same `time`. Keys are indexed by the day of
    `time`, so new requests are only deduplicated against keys from the same days.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str, time: ColumnOrName):
        self.key = key
        self.issued = BatchTable(spark, f"{folder}/issued").recover()
        self.quarantine = BatchTable(spark, f"{folder}/quarantine").recover()
        self._day = time_bucket(time, DAY)

    def unseen(self, requests: DataFrame) -> DataFrame:
        """Return the distinct requests that no previous run has processed."""
        indexes = [
            self._index(table, requests)
            for table in (self.issued, self.quarantine)
            if table.next_batch_id()
        ]
        if not indexes:
            return requests.distinct()
        days = indexes[0].slots_of(requests)
        processed_keys = union_by_name(
            *(index.read(days, before=index.next_batch_id()) for index in indexes)
        )
        return requests.distinct().join(processed_keys, self.key, "anti")

    def record(self, validated: DataFrame, max_ids: Mapping[str, int]) -> None:
        """Quarantine requests with a rejection `reason` and assign sequential IDs to the rest in key order.

        `max_ids` maps each ID column to populate to the highest value in use outside this ledger.
        """
        # Sort rejected requests last so that they leave no ID gaps and one pass serves both tables.
        numbered = with_row_number(validated, [~is_accepted(), self.key], "_number")
        self.quarantine.append_next(numbered.filter(~is_accepted()).drop("_number"))
        ids = {
            name: F.col("_number") + max_id
            for name, max_id in self._raised(max_ids).items()
        }
        self.issued.append_next(
            numbered.filter(is_accepted()).withColumns(ids).drop("_number", "reason")
        )

    def _raised(self, max_ids: Mapping[str, int]) -> Mapping[str, int]:
        """Return each ID column's high-water mark across `max_ids` and this ledger.

        Only the latest batch is read, since it contains the highest issued IDs.
        """
        batch_count = self.issued.next_batch_id()
        if batch_count == 0:
            return max_ids
        latest_batch = self.issued.read_batch(batch_count - 1)
        max_id_exprs = [
            F.greatest(F.max(name), F.lit(max_id)).alias(name)
            for name, max_id in max_ids.items()
        ]
        return latest_batch.agg(*max_id_exprs).first().asDict()

    def _index(self, table: BatchTable, requests: DataFrame) -> History:
        """Return the key index for `table` after appending any batches not yet indexed."""
        index = History(
            table.spark,
            f"{table.path}_keys",
            requests.select(self.key).schema,
            self._day,
        )
        for batch_id in range(index.next_batch_id(), table.next_batch_id()):
            index.append(table.read_batch(batch_id), batch_id)
        return index
