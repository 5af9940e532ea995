"""Sketch-based estimates whose memory usage does not grow with the number of events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.measures import MONEY_TYPE, purchase_amount, is_sale
from tillflow.functions.times import utc_day
from tillflow.functions.validation import all_not_null
from tillflow.operators.unions import union_by_name

# HyperLogLog sketches of 2**14 buckets: at most 16 KB each, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_product_viewers(views: DataFrame) -> DataFrame:
    """Return each product's exact view count and estimated distinct viewers, excluding anonymous views."""
    return (
        views.filter(all_not_null("product_id", "customer_id"))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("view_count"),
            F.hll_sketch_estimate(_viewer_sketch()).alias("viewer_estimate"),
        )
    )


def build_daily_viewer_sketches(views: DataFrame) -> DataFrame:
    """Return the view count and a mergeable HyperLogLog sketch of viewers (`audience`) per day and category."""
    return (
        views.filter(all_not_null("customer_id", "event_time"))
        .groupBy(utc_day("event_time").alias("event_day"), "category")
        .agg(F.count("*").alias("view_count"), _viewer_sketch().alias("audience"))
    )


def reach_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Roll up each category's views and estimated distinct viewers by day, week, month and overall.

    Requires only the output of `build_daily_viewer_sketches`, not the raw views.
    """
    period_starts = {
        "day": F.col("event_day"),
        "week": F.trunc("event_day", "week"),
        "month": F.trunc("event_day", "month"),
        "all": F.lit(None).cast("date"),
    }
    return (
        daily_sketches.withColumns(period_starts)
        .unpivot(
            ["category", "view_count", "audience"],
            list(period_starts),
            "grain",
            "period_start",
        )
        .groupBy("grain", "period_start", "category")
        .agg(
            F.sum("view_count").alias("view_count"),
            F.hll_sketch_estimate(F.hll_union_agg("audience")).alias("reach_estimate"),
        )
    )


def approx_sale_value_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of sale value per region and category."""
    estimates = F.percentile_approx(
        purchase_amount(), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        transactions.filter(is_sale() & all_not_null("price", "quantity"))
        .groupBy("region", "category")
        .agg(
            F.count("*").alias("sale_count"),
            *(
                estimates[index].cast(MONEY_TYPE).alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )


def approx_heavy_hitters(views: DataFrame, inverse_support: int = 200) -> DataFrame:
    """Find the products and customers that each account for at least `1 / inverse_support` of views."""
    return union_by_name(
        *(
            _find_heavy_hitters(views, id_col, inverse_support)
            for id_col in ("product_id", "customer_id")
        )
    )


def _find_heavy_hitters(
    views: DataFrame, id_col: str, inverse_support: int
) -> DataFrame:
    """Find candidate ids with a frequent-items sketch, then count them exactly in a second pass.

    The sketch has no false negatives but may return false positives.
    """
    ids = views.filter(all_not_null(id_col)).select(F.col(id_col).alias("id"))
    # Safe to collect: one row with at most 2 * inverse_support ids.
    candidates = ids.freqItems(["id"], support=0.5 / inverse_support).first()[0]
    counts = ids.groupBy(
        F.when(F.col("id").isin(candidates), F.col("id")).alias("heavy_id")
    ).count()
    return counts.select(
        F.lit(id_col).alias("id_column"),
        "heavy_id",
        F.col("count").alias("view_estimate"),
        F.sum("count").over(Window.partitionBy()).alias("total_views"),
    ).filter(
        all_not_null("heavy_id")
        & (F.col("view_estimate") * inverse_support >= F.col("total_views"))
    )


def _viewer_sketch() -> Column:
    return F.hll_sketch_agg("customer_id", HLL_LG_CONFIG_K)
