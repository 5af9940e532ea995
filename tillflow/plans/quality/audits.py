"""Data quality checks on the stored tables."""

from collections.abc import Mapping
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.domain import CATEGORIES, COUNTRIES, PAYMENT_METHODS, STATUSES
from tillflow.functions.attributes import region_of
from tillflow.functions.measures import total
from tillflow.functions.times import HOUR, seconds_between, utc_day, utc_month
from tillflow.functions.validation import all_not_null
from tillflow.operators.ordered import compute_exact_quantiles
from tillflow.operators.unions import union_by_name, union_tables


def last_stored_ids(ids_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's maximum ID and its counts of rows, null IDs and distinct IDs.

    `ids_by_table` maps each table name to a DataFrame containing only its sequential ID column.
    """
    return union_tables(
        {name: _summarise_counter(ids.toDF("id")) for name, ids in ids_by_table.items()}
    )


def _summarise_counter(ids: DataFrame) -> DataFrame:
    """Compute ID statistics. IDs are dense, so 64-bit bitmaps give an exact distinct count with 1/64 of the shuffle."""
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod("id", F.lit(64)).cast("int")
    )
    buckets = ids.groupBy(F.shiftright("id", 6)).agg(
        F.max("id").alias("last"),
        F.count("*").alias("documents"),
        F.bit_or(bit_mask).alias("bitmap"),
    )
    return buckets.agg(
        F.zeroifnull(F.max("last")).alias("last_id"),
        total("documents").alias("document_count"),
        total(F.when(F.isnull("last"), F.col("documents"))).alias("null_ids"),
        total(F.bit_count("bitmap")).alias("distinct_ids"),
    )


def audit_transactions(transactions: DataFrame) -> DataFrame:
    """Count null and invalid values in transactions, per processing month and field."""
    return _audit(
        transactions,
        {
            "transaction_id": F.col("transaction_id") >= 1,
            **_common_validation_rules(),
            "quantity": F.col("quantity").between(1, 5),
            "date_time": F.col("date_time") <= F.col("processing_time"),
            "status": F.col("status").isin(*STATUSES),
            "payment_method": F.col("payment_method").isin(*PAYMENT_METHODS),
            "country": F.col("country").isin(*COUNTRIES),
            "region": F.col("region") == region_of("country"),
        },
    )


def audit_product_views(views: DataFrame) -> DataFrame:
    """Count null and invalid values in product views, per processing month and field."""
    return _audit(
        views,
        {
            "view_id": F.col("view_id") >= 1,
            **_common_validation_rules(),
            "cname": F.col("cname") != "",
            "event_time": F.col("event_time") <= F.col("processing_time"),
            "view_duration": F.col("view_duration").between(1, 4),
        },
    )


def orphan_references(
    events: Mapping[str, DataFrame], customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Find customer and product IDs that are referenced by events but missing from the master data.

    `events` maps each table name to a DataFrame with the event timestamp in `event_time`.
    """
    dimensions = {"customer_id": customers, "product_id": products}
    referenced_ids = (
        union_tables(events)
        .unpivot(
            ["source_table", "event_time"], list(dimensions), "id_column", "missing_id"
        )
        .filter(all_not_null("missing_id"))
        .groupBy("source_table", "id_column", "missing_id")
        .agg(
            F.count("*").alias("row_count"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )
    known_ids = union_by_name(
        *(
            df.unpivot([], [key], "id_column", "missing_id")
            for key, df in dimensions.items()
        )
    )
    return referenced_ids.join(
        known_ids.distinct(), ["id_column", "missing_id"], "anti"
    ).select(*referenced_ids.columns)


def arrival_delay_by_day(
    events: Mapping[str, DataFrame], late_threshold: timedelta = HOUR
) -> DataFrame:
    """Compute arrival delay in seconds and count events exceeding `late_threshold`, per table and processing day.

    `events` maps each table name to a DataFrame with the event timestamp in `event_time`. Quantiles are exact.
    """
    delay = F.col("value")
    frequency = F.col("frequency")
    histogram = (
        union_tables(events)
        .filter(all_not_null("event_time"))
        .groupBy(
            "source_table",
            utc_day("processing_time").alias("stored_day"),
            seconds_between("event_time", "processing_time").alias("value"),
        )
        .agg(F.count("*").alias("frequency"))
    )
    quantiles = {
        "median_delay": Fraction(1, 2),
        "p99_delay": Fraction(99, 100),
        "max_delay": Fraction(1),
    }
    return compute_exact_quantiles(
        histogram,
        ["source_table", "stored_day"],
        quantiles,
        F.sum(frequency).alias("row_count"),
        total(F.when(delay < 0, frequency)).alias("early_count"),
        total(F.when(delay > late_threshold.total_seconds(), frequency)).alias(
            "late_count"
        ),
    )


def _common_validation_rules() -> dict[str, Column]:
    return {
        "customer_id": F.col("customer_id") >= 1,
        "product_id": F.col("product_id") >= 1,
        "pname": F.col("pname") != "",
        "category": F.col("category").isin(*CATEGORIES),
        "price": F.col("price").between(10, 500),
        "supplier": F.col("supplier") != "",
    }


def _audit(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    field_metrics = [
        F.struct(
            F.lit(field).alias("field_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(field)).alias("null_count"),
            F.count_if(all_not_null(field) & ~is_valid).alias("invalid_count"),
        )
        for field, is_valid in rules.items()
    ]
    by_month = df.groupBy(utc_month("processing_time").alias("stored_month"))
    return by_month.agg(F.array(*field_metrics).alias("findings")).select(
        "stored_month", F.inline("findings")
    )
