"""Streaming deduplication with no limit on the delay between duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillflow.domain import VIEW_KEY_COLUMNS
from tillflow.functions.validation import all_not_null
from tillflow.scratch import scratch_table
from tillflow.sinks.history import History
from tillflow.sources.tables import VIEWS
from tillflow.streaming.runner import AVAILABLE_NOW, Sink, Pace, StreamJob, BatchWriter


def deduplicate_batch(
    batch: DataFrame, key_history: History, batch_id: int
) -> DataFrame:
    """Return one row per key not seen in an earlier batch, and record the new keys in `key_history`.

    The key consists of the columns of `key_history`, compared null-safely. Each task deduplicates locally before
    the shuffle, so heavily duplicated keys do not cause skew.
    """
    keys = key_history.schema.names
    deduped = scratch_table(batch.dropDuplicates(keys))
    if batch_id:
        seen = key_history.read(key_history.slots_of(deduped), before=batch_id)
        deduped = scratch_table(
            deduped.join(
                seen, [deduped[key].eqNullSafe(seen[key]) for key in keys], "anti"
            )
        )
    key_history.append(deduped, batch_id)
    return deduped


def start_deduplicated_query(
    job: StreamJob,
    name: str,
    stream: DataFrame,
    keys: Sequence[str],
    time: str,
    write_batch: BatchWriter,
    sinks: Sequence[Sink],
) -> None:
    """Start a query that deduplicates on `keys` and passes the new rows to `write_batch`.

    `keys` must include the `time` column. No watermark can bound the delay between duplicates, so all keys are
    retained. They are partitioned by the day of `time`, and each batch reads only the days it contains.
    """
    key_history = job.history(f"{name}_keys", stream.select(*keys).schema, time)

    def write_deduplicated(batch: DataFrame, batch_id: int) -> None:
        write_batch(deduplicate_batch(batch, key_history, batch_id), batch_id)

    job.start(name, stream, write_deduplicated, [key_history, *sinks])


def stream_dedup_views(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append deduplicated views, keeping distinct views that share an id.

    Views with a null id or event time are written to a separate table.
    """
    has_id_and_time = all_not_null("view_id", "event_time")
    with StreamJob(spark, output_dir, pace) as job:
        views = job.read(VIEWS, data_dir)
        events = views.filter(has_id_and_time).select(*VIEW_KEY_COLUMNS)
        table = job.batch_table("views", events.schema)
        start_deduplicated_query(
            job, "views", events, VIEW_KEY_COLUMNS, "event_time", table.append, [table]
        )
        job.append("unidentifiable_views", views.filter(~has_id_and_time))
    return table.read()
