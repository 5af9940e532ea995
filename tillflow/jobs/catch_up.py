"""Batch jobs that quarantine invalid topic messages and backfill missing transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.domain import PURCHASE_KEY_COLUMNS
from tillflow.functions.validation import is_accepted, all_not_null
from tillflow.operators.unions import union_tables
from tillflow.scratch import checkpoint, resolve_output_folder
from tillflow.sinks.batches import BatchTable
from tillflow.sinks.versions import VersionedFolder
from tillflow.sources.feeds import FEEDS
from tillflow.sources.messages import (
    TRANSACTION_FORMAT,
    rejects,
    drop_accepted_payloads,
)
from tillflow.sources.tables import TRANSACTION_MESSAGES, TRANSACTIONS


def rejected_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid messages from both topics with their raw payloads, and return the rejection reasons."""
    decoded = {
        feed.messages.name: feed.message_format.decode(
            feed.messages.read(spark, data_dir)
        )
        for feed in FEEDS
    }
    rejected = union_tables(
        {name: rejects(messages) for name, messages in decoded.items()}
    )
    quarantine = VersionedFolder(
        spark, resolve_output_folder(spark, output_dir)
    ).publish(rejected)
    payload_size = F.zeroifnull(F.length("msg_value")).alias("payload_bytes")
    return quarantine.select(
        "source_table",
        "msg_partition",
        "msg_offset",
        "reason",
        "bad_fields",
        payload_size,
    )


def find_missing_purchases(decoded: DataFrame, stored: DataFrame) -> DataFrame:
    """Return accepted purchases missing from `stored`, deduplicated to the earliest message per purchase key."""
    message_order = F.struct("msg_time", "msg_partition", "msg_offset")
    existing_keys = (
        stored.filter(all_not_null(*PURCHASE_KEY_COLUMNS))
        .select(*PURCHASE_KEY_COLUMNS)
        .distinct()
    )
    return (
        decoded.filter(is_accepted())
        .groupBy(*PURCHASE_KEY_COLUMNS)
        .agg(
            F.min_by(F.struct(*TRANSACTION_FORMAT.columns), message_order).alias(
                "earliest"
            )
        )
        .join(existing_keys, list(PURCHASE_KEY_COLUMNS), "anti")
        .select("earliest.*")
    )


def merge_new_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill missing purchases from the topic into a copy of the transactions table.

    Each run first syncs new source rows to the copy. `origin` distinguishes stored rows from inserted ones.
    """
    folder = resolve_output_folder(spark, output_dir)
    target = BatchTable(spark, f"{folder}/transactions")
    target.append_missing(
        TRANSACTIONS.read(spark, data_dir).withColumn("origin", F.lit("stored")),
        "doc_id",
    )

    decoded = checkpoint(
        drop_accepted_payloads(
            TRANSACTION_FORMAT.decode(TRANSACTION_MESSAGES.read(spark, data_dir))
        )
    )
    VersionedFolder(spark, f"{folder}/quarantine").publish(rejects(decoded))
    target.append_next(
        find_missing_purchases(decoded, target.read()).select(
            F.lit(None).cast("bigint").alias("doc_id"),
            "*",
            F.current_timestamp().alias("processing_time"),
            F.lit("inserted").alias("origin"),
        )
    )
    return target.read().drop("processing_time")
