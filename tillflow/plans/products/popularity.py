"""Product popularity, by sales and by views."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.measures import (
    is_sale,
    sum_money,
    safe_divide,
    sales_measures,
    total,
)
from tillflow.functions.times import utc_week
from tillflow.functions.validation import all_not_null
from tillflow.operators.ordered import with_running_aggregates, sum_before
from tillflow.operators.ranking import get_oldest_per_key, top_n_per_group
from tillflow.scratch import checkpoint


def top_products_per_category(transactions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each category's best sellers, ranked separately by units and by revenue; ties go to the lower id."""
    product_sales = _aggregate_product_sales(transactions, "category").withColumn(
        "ranked_by", F.explode(F.lit(["units", "revenue"]))
    )
    measure = F.when(F.col("ranked_by") == "units", F.col("units")).otherwise(
        F.col("revenue")
    )
    top_products = top_n_per_group(
        product_sales, ["category", "ranked_by"], [measure.desc(), "product_id"], top_n
    )
    return top_products.select(
        "category", "ranked_by", "place", "product_id", "units", "revenue"
    )


def most_viewed_products(
    views: DataFrame, products: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the most viewed products with their distinct viewers and view duration; ties go to the lower id.

    The distinct count is expensive, so it is computed only for the `top_n` products.
    """
    sort_keys = [F.desc("view_count"), F.col("product_id")]
    top_products = checkpoint(
        views.filter(all_not_null("product_id"))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("view_count"),
            total("view_duration").alias("view_seconds"),
            F.avg("view_duration").alias("mean_seconds"),
        )
        .orderBy(*sort_keys)
        .limit(top_n)
        .withColumn("place", F.row_number().over(Window.orderBy(*sort_keys)))
    )
    # Safe to broadcast: at most `top_n` ids.
    top_ids = F.broadcast(top_products.select("product_id"))
    viewer_counts = (
        views.join(top_ids, "product_id", "semi")
        .groupBy("product_id")
        .agg(F.count_distinct("customer_id").alias("viewer_count"))
    )
    product_names = get_oldest_per_key(
        products.join(top_ids, "product_id", "semi"), "product_id", "product_name"
    )
    return (
        top_products.join(viewer_counts, "product_id")
        .join(product_names, "product_id", "left")
        .select(
            "place",
            "product_id",
            "product_name",
            "view_count",
            "viewer_count",
            "view_seconds",
            "mean_seconds",
        )
    )


def view_to_purchase_ratio(views: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute sales per view and the overlap of viewers and buyers for every product with a view or a sale."""
    group_keys = ["product_id", "customer_id"]
    events = views.select(*group_keys, F.lit(True).alias("is_view")).unionByName(
        transactions.filter(is_sale()).select(
            *group_keys, F.lit(False).alias("is_view")
        )
    )
    event_counts = (
        events.filter(all_not_null("product_id"))
        .groupBy(*group_keys)
        .agg(
            F.count_if("is_view").alias("views"),
            F.count_if(~F.col("is_view")).alias("sales"),
        )
    )
    is_viewer = all_not_null("customer_id") & (F.col("views") > 0)
    is_buyer = all_not_null("customer_id") & (F.col("sales") > 0)
    return event_counts.groupBy("product_id").agg(
        F.sum("views").alias("view_count"),
        F.sum("sales").alias("sale_count"),
        F.count_if(is_viewer).alias("viewer_count"),
        F.count_if(is_buyer).alias("buyer_count"),
        F.count_if(is_viewer & is_buyer).alias("viewing_buyers"),
        safe_divide(F.sum("sales"), F.sum("views")).alias("sales_per_view"),
    )


def rating_vs_sales(products: DataFrame, transactions: DataFrame) -> DataFrame:
    """Aggregate sales by catalogue category and whole-star rating, including products with no sales."""
    return (
        get_oldest_per_key(products, "product_id", "category", "rating")
        .join(_aggregate_product_sales(transactions), "product_id", "left")
        .groupBy("category", F.floor("rating").cast("int").alias("rating_band"))
        .agg(
            F.count("*").alias("product_count"),
            F.count("sale_count").alias("sold_products"),
            total("units").alias("units"),
            sum_money("revenue").alias("revenue"),
        )
        .withColumn("units_per_product", safe_divide("units", "product_count"))
    )


def product_abc_classes(
    transactions: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by the revenue share of all higher-ranked products."""
    product_revenue = (
        _aggregate_product_sales(transactions)
        .filter(F.col("revenue") > 0)
        .select("product_id", "revenue")
    )
    ranked = with_running_aggregates(
        product_revenue,
        [],
        [F.desc("revenue"), "product_id"],
        products_ahead=sum_before(F.lit(1)),
        revenue_ahead=sum_before("revenue"),
    )
    preceding_revenue = F.col("revenue_ahead")
    total_revenue = F.col("all_revenue")
    abc_class = F.when(preceding_revenue * 100 < total_revenue * a_percent, "A").when(
        preceding_revenue * 100 < total_revenue * b_percent, "B"
    )
    return ranked.withColumn(
        "all_revenue", ranked.agg(F.sum("revenue")).scalar()
    ).select(
        "product_id",
        "revenue",
        (F.col("products_ahead") + 1).alias("place"),
        safe_divide(preceding_revenue + F.col("revenue"), total_revenue).alias(
            "cumulative_share"
        ),
        abc_class.otherwise("C").alias("abc_class"),
    )


def trending_products(views: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each week's products with the largest week-over-week increase in distinct viewers."""
    weekly_viewers = (
        views.filter(all_not_null("product_id", "customer_id", "event_time"))
        .groupBy("product_id", utc_week("event_time").alias("week_start"))
        .agg(F.count_distinct("customer_id").alias("viewer_count"))
    )
    product_window = Window.partitionBy("product_id").orderBy("week_start")
    has_previous_week = F.lag("week_start").over(product_window) == F.date_sub(
        "week_start", 7
    )
    viewer_gains = (
        weekly_viewers.withColumn(
            "previous_viewers",
            F.when(
                has_previous_week, F.lag("viewer_count").over(product_window)
            ).otherwise(0),
        )
        .withColumn("gain", F.col("viewer_count") - F.col("previous_viewers"))
        .filter(F.col("gain") > 0)
    )
    top_products = top_n_per_group(
        viewer_gains, ["week_start"], [F.desc("gain"), "product_id"], top_n
    )
    return top_products.select(
        "week_start", "place", "product_id", "viewer_count", "previous_viewers", "gain"
    )


def _aggregate_product_sales(transactions: DataFrame, *group_keys: str) -> DataFrame:
    sales = transactions.filter(is_sale() & all_not_null("product_id"))
    return sales.groupBy(*group_keys, "product_id").agg(*sales_measures())
