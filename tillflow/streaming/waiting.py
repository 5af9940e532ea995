"""Buffer results until all input that could change them has been read.

A watermark depends on the order in which rows are read, but file order may differ from arrival order. When a backlog
spans several batches, the watermark is therefore capped at the earliest `processing_time` in the unread files.
"""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow import files
from tillflow.sources.tables import Table, file_key, read_files
from tillflow.streaming.runner import StreamJob

MAX_TIME_MICROS = 2**63 - 1


class ProcessingTimeWatermark:
    """Tracks the `processing_time` watermark of the query `name`, which reads `table`."""

    def __init__(self, job: StreamJob, name: str, table: Table, data_dir: str):
        self._job = job
        self._table = table
        self._data_dir = data_dir
        self._progress_dir = job.progress_dir(name)
        self._first_arrivals: dict[str, int] = {}
        self._previous: int | None = None

    def after(self, batch_df: DataFrame, batch_id: int) -> int | None:
        """Return the watermark after this batch in epoch microseconds, or None if the batch did not advance it.

        No more arrivals are expected before the watermark, and an `availableNow` run expects none after its last file.
        The result is persisted, so a replayed batch gets the same value.
        """
        watermark = (
            self._first_unread() if self._job.pace.max_files else MAX_TIME_MICROS
        )
        is_stalled = watermark == self._previous and watermark < MAX_TIME_MICROS
        self._previous = watermark
        if self._job.pace.every and not is_stalled:
            max_processing_time = batch_df.agg(
                F.max(F.unix_micros("processing_time"))
            ).first()[0]
            watermark = (
                None
                if max_processing_time is None
                else min(watermark, max_processing_time)
            )
        path = f"{self._progress_dir}/horizons/{batch_id}"
        return json.loads(
            files.write_if_absent(
                self._job.spark, path, json.dumps(None if is_stalled else watermark)
            )
        )

    def _first_unread(self) -> int:
        """Return the earliest `processing_time` in the unread files, or `MAX_TIME_MICROS` if there is none.

        Each file is scanned once. Like Spark's own file source, this keeps one entry per file in memory.
        """
        spark = self._job.spark
        source_log_df = spark.read.schema("path string").json(
            f"{self._progress_dir}/sources/0"
        )
        seen_keys = {
            file_key(row.path) for row in source_log_df.dropna().distinct().collect()
        }
        unread_files = [
            file
            for file in self._table.read(spark, self._data_dir).inputFiles()
            if file_key(file) not in seen_keys
        ]
        if new_files := [
            file for file in unread_files if file_key(file) not in self._first_arrivals
        ]:
            arrivals_df = read_files(
                spark, new_files, "processing_time timestamp"
            ).filter(F.isnotnull("processing_time"))
            min_times_df = arrivals_df.groupBy("_metadata.file_path").agg(
                F.min(F.unix_micros("processing_time"))
            )
            self._first_arrivals |= {
                file_key(file): min_time for file, min_time in min_times_df.collect()
            }
        self._first_arrivals = {
            key: self._first_arrivals.get(key, MAX_TIME_MICROS)
            for key in map(file_key, unread_files)
        }
        return min(self._first_arrivals.values(), default=MAX_TIME_MICROS)


class PendingRowBuffer:
    """Buffers rows that are not final yet. Batches that advance the watermark rewrite the buffer; others append."""

    def __init__(self, job: StreamJob, name: str, schema: StructType):
        self._left = job.batch_table(f"{name}/left", schema)
        self._added = job.batch_table(f"{name}/added", schema)

    def before(self, batch_id: int) -> DataFrame:
        """Return the rows that were pending at the start of the given batch."""
        first_delta_id = batch_id
        while first_delta_id and self._added.has_batch(first_delta_id - 1):
            first_delta_id -= 1
        snapshot_df = self._left.read_batches(
            [first_delta_id - 1] if first_delta_id else []
        )
        return snapshot_df.union(
            self._added.read_batches(range(first_delta_id, batch_id))
        ).drop("batch_id")

    def advance(
        self,
        df: DataFrame,
        batch_id: int,
        watermark: int | None,
        finalize_fn: Callable[[DataFrame, int], DataFrame],
    ) -> None:
        """Add `df` to the buffer and, if `watermark` is set, finalize the rows that are ready.

        `finalize_fn` takes all pending rows and the watermark, and returns the rows that remain pending.
        """
        if watermark is None:
            self._added.append(df, batch_id)
        else:
            self._left.append(
                finalize_fn(self.before(batch_id).unionByName(df), watermark), batch_id
            )

    def has_batch(self, batch_id: int) -> bool:
        return self._left.has_batch(batch_id) or self._added.has_batch(batch_id)

    def next_batch_id(self) -> int:
        return max(self._left.next_batch_id(), self._added.next_batch_id())
