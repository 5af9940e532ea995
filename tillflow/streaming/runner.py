"""Start streaming queries, manage their checkpoints, and propagate query failures to the job."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillflow import files
from tillflow.functions import ColumnOrName
from tillflow.functions.times import DAY, time_bucket
from tillflow.scratch import cached, resolve_output_folder, scratch_scope, scratch_table
from tillflow.session import is_local_mode
from tillflow.sinks.batches import BatchTable
from tillflow.sinks.history import History
from tillflow.sinks.stores import Store
from tillflow.sinks.upserts import MergeFunction, UpsertTable
from tillflow.sources.tables import Table

# Default query settings. Values already set on the session take precedence.
STREAM_SETTINGS = {
    # RocksDB keeps state on disk, so it can exceed the heap, and each batch uploads only its changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would require a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_POLL_SECONDS = 1

# A foreachBatch callback that takes a micro-batch and its batch ID.
BatchWriter = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Pace:
    """Trigger a micro-batch at the interval `every` (such as "30 seconds"), or use `availableNow` if it is unset.

    `max_files` limits the files per batch for file sources. `watch` is the number of rows to print from each batch.
    """

    every: str | None = None
    max_files: int | None = None
    watch: int = 0

    def trigger(self) -> dict:
        return {"processingTime": self.every} if self.every else {"availableNow": True}


AVAILABLE_NOW = Pace()


class Sink(Protocol):
    """A streaming output that tracks which batches have been written to it."""

    def has_batch(self, batch_id: int) -> bool: ...

    def next_batch_id(self) -> int: ...


class StreamJob:
    """Context manager that awaits a job's queries on exit. If one fails, it stops them all and raises the error.

    With neither `output_dir` nor `progress_dir`, the job is a trial run: it cannot use a processing-time trigger or
    write to the topics or stores in `destinations`.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None,
        pace: Pace,
        progress_dir: str | None = None,
        destinations: Sequence[str | None] = (),
    ):
        self.spark = spark
        self.pace = pace
        persistent_dir = output_dir or (progress_dir and f"{progress_dir}/output")
        self.folder = resolve_output_folder(
            spark, persistent_dir, pace.every, *destinations
        )
        self._progress_dir = progress_dir or f"{self.folder}/progress"
        self._queries: list[StreamingQuery] = []

    def __enter__(self) -> "StreamJob":
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        try:
            if error is None:
                self.wait()
        finally:
            self.stop()

    def wait(self, on_poll: Callable[[], None] = lambda: None) -> None:
        """Block until all queries terminate or one fails, calling `on_poll` about once a second."""
        while True:
            terminated = [
                query.awaitTermination(_POLL_SECONDS) for query in self._queries
            ]
            if all(terminated):
                return
            on_poll()

    def let_producers_finish(self) -> None:
        """Await `availableNow` producers. Call before starting consumers, which only read data present at startup."""
        if not self.pace.every:
            self.wait()

    def stop(self) -> None:
        for query in self._queries:
            query.stop()

    def progress_dir(self, name: str) -> str:
        return f"{self._progress_dir}/{name}"

    def read(self, table: Table, data_dir: str) -> DataFrame:
        return table.stream(self.spark, data_dir, self.pace.max_files)

    def batch_table(self, name: str, schema: StructType | None = None) -> BatchTable:
        return BatchTable(self.spark, f"{self.folder}/{name}", schema)

    def history(self, name: str, schema: StructType, time_col: ColumnOrName) -> History:
        """Return a history table partitioned by the UTC day of `time_col`."""
        return History(
            self.spark, f"{self.folder}/{name}", schema, time_bucket(time_col, DAY)
        )

    def upsert_table(self, name: str, schema: str, partition_col: str) -> UpsertTable:
        return UpsertTable(self.spark, f"{self.folder}/{name}", schema, partition_col)

    def append(self, name: str, stream_df: DataFrame) -> BatchTable:
        """Start a query that appends the stream's rows to the table `name`."""
        table = self.batch_table(name, stream_df.schema)
        self.start(name, stream_df, table.append, [table])
        return table

    def split(
        self,
        name: str,
        stream_df: DataFrame,
        transforms: Mapping[Store, Callable[[DataFrame], DataFrame]],
    ) -> StreamingQuery:
        """Start a query that caches each batch and fans it out to the stores, applying each store's transform."""

        def write_to_stores(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                for store, transform in transforms.items():
                    store.append(transform(batch_df), batch_id)

        return self.start(name, stream_df, write_to_stores, list(transforms))

    def upsert(
        self,
        name: str,
        updates_df: DataFrame,
        table: UpsertTable,
        combine: MergeFunction,
    ) -> None:
        """Start a query that upserts the updated rows of a streaming aggregation into `table`."""
        self.start(
            name,
            updates_df,
            partial(table.merge, combine=combine),
            [table],
            output_mode="update",
        )

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        write_fn: BatchWriter,
        sinks: Sequence[Sink] = (),
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that passes each batch and its ID to `write_fn`, which must write to `sinks` under that ID."""
        checkpoint_dir = self.progress_dir(name)
        if not files.exists(self.spark, f"{checkpoint_dir}/offsets") and any(
            sink.next_batch_id() for sink in sinks
        ):
            raise RuntimeError(
                f"{name} has written batches before, but {checkpoint_dir} holds no progress; "
                "batch ids would start again at 0 and new rows would be taken for repeats"
            )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if sinks and all(sink.has_batch(batch_id) for sink in sinks):
                # A batch replayed after a crash must still be consumed, or Spark would not commit its state.
                batch_df.write.format("noop").mode("append").save()
            else:
                with scratch_scope(self.spark):
                    write_fn(batch_df, batch_id)

        def show_and_write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                batch_df = scratch_table(batch_df)
                print(f"{name}, batch {batch_id}")
                batch_df.show(self.pace.watch, truncate=40)
                write_batch(batch_df, batch_id)

        writer = stream_df.writeStream.foreachBatch(
            show_and_write_batch if self.pace.watch else write_batch
        )
        writer = writer.outputMode(output_mode).trigger(**self.pace.trigger())
        with _temporary_conf_defaults(self.spark, _get_query_settings(self.spark)):
            query = writer.option("checkpointLocation", checkpoint_dir).start()
        self._queries.append(query)
        return query


def _get_query_settings(spark: SparkSession) -> dict[str, str]:
    settings = dict(STREAM_SETTINGS)
    if is_local_mode(spark):
        # Spark's default of 200 shuffle partitions would open 200 state stores in a single process.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings that are unset on the session. Queries keep a copy of the conf they start with."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
