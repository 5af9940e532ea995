"""Customer profiles and segmentation."""

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.measures import (
    MONEY_TYPE,
    purchase_amount,
    is_sale,
    sum_money,
    safe_divide,
    sales_measures,
    total,
)
from tillflow.functions.times import utc_day
from tillflow.functions.validation import all_not_null
from tillflow.operators.ordered import compute_exact_quantiles
from tillflow.operators.ranking import get_oldest_per_key
from tillflow.operators.unions import union_by_name
from tillflow.scratch import checkpoint

# Both bounds are inclusive.
AGE_BANDS = ((18, 29), (30, 44), (45, 59), (60, 70))

RFM_SCORES = 5


def customer_rfm(transactions: DataFrame) -> DataFrame:
    """Score every buyer from 1 to 5 by recency, frequency and monetary (RFM) quintile.

    Tied values all get the lower score. Recency is measured relative to the latest sale across all buyers.
    """
    buyers = checkpoint(
        transactions.filter(is_sale() & all_not_null("customer_id", "date_time"))
        .groupBy("customer_id")
        .agg(
            F.unix_date(utc_day(F.max("date_time"))).alias("last_day"),
            F.count("*").alias("frequency"),
            sum_money(purchase_amount()).alias("spend"),
        )
    )
    measures = {"r_score": "last_day", "f_score": "frequency", "m_score": "spend"}
    histogram = (
        buyers.select(*(F.col(name).cast(MONEY_TYPE) for name in measures.values()))
        .unpivot([], list(measures.values()), "measure", "value")
        .groupBy("measure", "value")
        .agg(F.count("*").alias("frequency"))
    )
    quintiles = {
        f"cut_{index}": Fraction(index, RFM_SCORES) for index in range(1, RFM_SCORES)
    }
    # Safe to collect: one row of cut points per measure.
    cut_points = {
        row["measure"]: row[1:]
        for row in compute_exact_quantiles(histogram, ["measure"], quintiles).collect()
    }

    def score_measure(measure: str) -> Column:
        return sum(
            (
                (F.col(measure) > cut_point).cast("int")
                for cut_point in cut_points.get(measure, ())
            ),
            F.lit(1),
        )

    return buyers.select(
        "customer_id",
        (buyers.agg(F.max("last_day")).scalar() - F.col("last_day")).alias(
            "recency_days"
        ),
        "frequency",
        "spend",
        *(score_measure(measure).alias(name) for name, measure in measures.items()),
    )


def browsing_profile(views: DataFrame) -> DataFrame:
    """Return each customer's browsing activity metrics and most viewed category."""
    customer_views = views.filter(all_not_null("customer_id"))
    activity = customer_views.groupBy("customer_id").agg(
        F.count("*").alias("view_count"),
        total("view_duration").alias("view_seconds"),
        F.count_distinct("product_id").alias("product_count"),
        F.count_distinct(utc_day("event_time")).alias("active_days"),
        F.min("event_time").alias("first_view"),
        F.max("event_time").alias("last_view"),
    )
    favourite_categories = (
        customer_views.filter(all_not_null("category"))
        .groupBy("customer_id", "category")
        .count()
        .groupBy("customer_id")
        .agg(
            F.min_by("category", F.struct(-F.col("count"), "category")).alias(
                "favourite_category"
            )
        )
    )
    return activity.join(favourite_categories, "customer_id", "left")


def customer_segment_sales(
    customers: DataFrame, transactions: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate customers, buyers and revenue by age band, gender and tenure.

    An account is "established" if it is at least 365 days old on `as_of`.
    """
    age_band_exprs = [
        F.when(F.col("age").between(low, high), f"{low}-{high}")
        for low, high in AGE_BANDS
    ]
    tenure_days = F.datediff(F.lit(as_of), "account_created")
    tenure = (
        F.when(tenure_days >= 365, "established")
        .when(tenure_days >= 0, "new")
        .otherwise("unknown")
    )
    customer_sales = (
        transactions.filter(is_sale()).groupBy("customer_id").agg(*sales_measures())
    )
    return (
        get_oldest_per_key(customers, "customer_id", "age", "gender", "account_created")
        .join(customer_sales, "customer_id", "left")
        .groupBy(
            F.coalesce(*age_band_exprs, F.lit("unknown")).alias("age_band"),
            "gender",
            tenure.alias("tenure"),
        )
        .agg(
            F.count("*").alias("customer_count"),
            F.count("sale_count").alias("buyer_count"),
            total("sale_count").alias("sale_count"),
            sum_money("revenue").alias("revenue"),
        )
        .withColumn("revenue_per_customer", safe_divide("revenue", "customer_count"))
    )


def customer_overview(
    customers: DataFrame,
    transactions: DataFrame,
    views: DataFrame,
    interactions: DataFrame,
) -> DataFrame:
    """Return one row per customer id in any input table, even if inactive or missing from the master data."""
    accounts = get_oldest_per_key(
        customers, "customer_id", "customer_name", "account_created"
    )
    country_sort_key = F.when(
        all_not_null("country", "date_time"), F.struct("date_time", "doc_id")
    )
    transaction_stats = transactions.groupBy("customer_id").agg(
        F.count("*").alias("transaction_count"),
        F.sum(F.when(is_sale(), purchase_amount())).alias("spend"),
        F.max("date_time").alias("last_active"),
        F.max_by("country", country_sort_key).alias("last_country"),
    )
    last_active = F.max("event_time").alias("last_active")
    view_stats = views.groupBy("customer_id").agg(
        F.count("*").alias("view_count"), last_active
    )
    interaction_stats = interactions.groupBy("customer_id").agg(
        F.count_distinct("interaction_id").alias("interaction_count"), last_active
    )
    # Union the summaries and aggregate once; three outer joins would each shuffle them again.
    return (
        union_by_name(
            accounts.withColumn("registered", F.lit(True)),
            transaction_stats,
            view_stats,
            interaction_stats,
        )
        .filter(all_not_null("customer_id"))
        .groupBy("customer_id")
        .agg(
            (F.count("registered") > 0).alias("registered"),
            *(F.max(name).alias(name) for name in ("customer_name", "account_created")),
            *(
                total(name).alias(name)
                for name in ("view_count", "transaction_count", "interaction_count")
            ),
            sum_money("spend").alias("spend"),
            *(F.max(name).alias(name) for name in ("last_active", "last_country")),
        )
    )
