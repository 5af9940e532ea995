"""Wishlist conversion and purchase funnel analysis."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.domain import REVIEW, WISHLIST_ADDITION
from tillflow.functions.measures import is_sale, safe_divide
from tillflow.functions.times import HOUR, to_micros, micros_between, utc_month
from tillflow.functions.validation import all_not_null
from tillflow.operators.joins import lookup_join
from tillflow.operators.ordered import as_of_join
from tillflow.operators.ranking import get_oldest_per_key
from tillflow.operators.unions import union_by_name
from tillflow.scratch import checkpoint

_CUSTOMER_PRODUCT_KEYS = ("customer_id", "product_id")


def get_valid_wishlist_additions(interactions: DataFrame) -> DataFrame:
    """Return wishlist additions with a non-null customer, product and event time. Does not deduplicate redeliveries."""
    is_wishlist_addition = F.col("interaction_type") == WISHLIST_ADDITION
    return interactions.filter(
        is_wishlist_addition & all_not_null(*_CUSTOMER_PRODUCT_KEYS, "event_time")
    ).select("interaction_id", *_CUSTOMER_PRODUCT_KEYS, "event_time")


def wishlist_conversion(
    interactions: DataFrame,
    transactions: DataFrame,
    products: DataFrame,
    max_delay: timedelta = timedelta(days=30),
) -> DataFrame:
    """Compute wishlist conversions within `max_delay` and the mean time to purchase, per category and month."""
    sales = transactions.filter(is_sale()).select(
        *_CUSTOMER_PRODUCT_KEYS,
        "doc_id",
        F.col("date_time").alias("event_time"),
        F.col("date_time").alias("next_sale")
    )
    wishlist_additions = as_of_join(
        get_valid_wishlist_additions(interactions).distinct(),
        sales,
        _CUSTOMER_PRODUCT_KEYS,
        "event_time",
        "next_sale",
        forward=True,
    )
    delay_micros = micros_between("event_time", "next_sale")
    product_conversions = (
        wishlist_additions.withColumn(
            "hours",
            F.when(
                delay_micros <= to_micros(max_delay), delay_micros / to_micros(HOUR)
            ),
        )
        .groupBy("product_id", utc_month("event_time").alias("wish_month"))
        .agg(
            F.count("*").alias("wishes"),
            F.count("hours").alias("converted"),
            F.sum("hours").alias("hours"),
        )
    )
    return (
        product_conversions.join(
            get_oldest_per_key(products, "product_id", "category"), "product_id", "left"
        )
        .groupBy("category", "wish_month")
        .agg(
            F.sum("wishes").alias("wish_count"),
            F.sum("converted").alias("converted_count"),
            safe_divide(F.sum("converted"), F.sum("wishes")).alias("conversion_rate"),
            safe_divide(F.sum("hours"), F.sum("converted")).alias("mean_hours"),
        )
    )


def purchase_funnel(
    views: DataFrame, interactions: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Count customers per product at each stage of the ordered funnel: view, wishlist, purchase, review."""
    stages = {
        "viewed": views,
        "wished": get_valid_wishlist_additions(interactions),
        "bought": transactions.filter(is_sale()).withColumnRenamed(
            "date_time", "event_time"
        ),
        "reviewed": interactions.filter(F.col("interaction_type") == REVIEW),
    }
    stage_dfs, entry_times = [], None
    for stage, events in stages.items():
        stage_events = events.filter(
            all_not_null(*_CUSTOMER_PRODUCT_KEYS, "event_time")
        ).select(*_CUSTOMER_PRODUCT_KEYS, "event_time")
        if entry_times is not None:
            stage_events = lookup_join(
                stage_events.distinct(), entry_times, _CUSTOMER_PRODUCT_KEYS, "inner"
            ).filter(F.col("event_time") >= F.col("since"))
        entry_times = checkpoint(
            stage_events.groupBy(*_CUSTOMER_PRODUCT_KEYS).agg(
                F.min("event_time").alias("since")
            )
        )
        stage_dfs.append(entry_times.select("product_id", F.lit(stage).alias("stage")))
    return (
        union_by_name(*stage_dfs)
        .groupBy("product_id")
        .agg(*(F.count_if(F.col("stage") == stage).alias(stage) for stage in stages))
    )
