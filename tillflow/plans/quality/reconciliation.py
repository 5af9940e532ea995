"""Reconciliation of topic messages against stored documents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.validation import all_not_null
from tillflow.operators.joins import lookup_join
from tillflow.scratch import scratch_table


def reconcile(
    messages: DataFrame,
    documents: DataFrame,
    id_col: str,
    time_col: str,
    fields: Sequence[str],
) -> DataFrame:
    """Compare accepted, decoded `messages` with stored `documents` and return one row per event with its `finding`.

    ID sequences can restart, so events are keyed on both `id_col` and `time_col`. The finding is 'missing', 'altered'
    (a document differs from the event's first message in `changed_fields`), 'doubled' (duplicated) or 'intact'.
    """
    event_key = [id_col, time_col]
    value_cols = [name for name in fields if name not in event_key]
    first_payload = F.min_by(
        F.struct(*value_cols), F.struct("msg_time", "msg_partition", "msg_offset")
    )
    events = scratch_table(
        messages.groupBy(*event_key).agg(
            F.count("*").alias("message_count"), first_payload.alias("sent")
        )
    )

    mismatches = [
        F.when(F.bool_or(~F.col(name).eqNullSafe(F.col("sent")[name])), name)
        for name in value_cols
    ]
    changed_fields = F.nullif(F.concat_ws(",", *mismatches), F.lit("")).alias(
        "changed_fields"
    )
    matched = lookup_join(
        documents.select("doc_id", *fields),
        events.drop("message_count"),
        event_key,
        "inner",
    )
    matched = matched.groupBy(*event_key).agg(
        F.count("*").alias("document_count"), changed_fields
    )

    finding = (
        F.when(F.isnull("document_count"), "missing")
        .when(all_not_null("changed_fields"), "altered")
        .when(F.col("document_count") > 1, "doubled")
        .otherwise("intact")
    )
    return events.join(matched, event_key, "left").select(
        F.col(id_col).alias("event_id"),
        F.col(time_col).alias("event_time"),
        "message_count",
        F.zeroifnull("document_count").alias("document_count"),
        "changed_fields",
        finding.alias("finding"),
    )
