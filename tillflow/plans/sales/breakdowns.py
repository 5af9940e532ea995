"""Revenue by region, payment, category, supplier and discount."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.domain import STATUSES
from tillflow.functions.measures import (
    purchase_amount,
    count_labels,
    floor_divide,
    is_canceled,
    is_sale,
    sum_money,
    safe_divide,
    sales_measures,
    total,
)
from tillflow.functions.validation import all_not_null
from tillflow.operators.joins import lookup_join
from tillflow.operators.ordered import with_running_aggregates, sum_before
from tillflow.operators.ranking import get_oldest_per_key
from tillflow.scratch import checkpoint, scratch_table


def revenue_by_region_rollup(transactions: DataFrame) -> DataFrame:
    """Roll up sales by country, region and grand total. `grain` distinguishes subtotals from null grouping keys."""
    return (
        transactions.filter(is_sale())
        .rollup("region", "country")
        .agg(
            _grain_label({0b00: "country", 0b01: "region", 0b11: "total"}),
            *sales_measures(),
        )
        .select("grain", "region", "country", "sale_count", "units", "revenue")
    )


def status_payment_cube(transactions: DataFrame) -> DataFrame:
    """Aggregate transaction count and amount by status and payment method, with all subtotals."""
    return (
        transactions.cube("status", "payment_method")
        .agg(
            _grain_label(
                {0b00: "both", 0b01: "status", 0b10: "payment", 0b11: "total"}
            ),
            F.count("*").alias("transaction_count"),
            sum_money(purchase_amount()).alias("amount"),
        )
        .select("grain", "status", "payment_method", "transaction_count", "amount")
    )


def category_completion_rates(transactions: DataFrame) -> DataFrame:
    """Compute status counts, completion and cancellation rates, and the canceled amount per category."""
    return transactions.groupBy("category").agg(
        F.count("*").alias("transaction_count"),
        *count_labels("status", {f"{status}_count": status for status in STATUSES}),
        safe_divide(F.count_if(is_sale()), F.count("*")).alias("completion_rate"),
        safe_divide(F.count_if(is_canceled()), F.count("*")).alias("cancellation_rate"),
        sum_money(F.when(is_canceled(), purchase_amount())).alias("canceled_amount"),
    )


def supplier_revenue(transactions: DataFrame) -> DataFrame:
    """Compute each supplier's sales, share of total revenue and revenue rank (`place`). Ties share a rank."""
    sale_count, units, revenue = sales_measures()
    suppliers = checkpoint(
        transactions.filter(is_sale())
        .groupBy("supplier")
        .agg(
            sale_count,
            F.count_distinct("product_id").alias("product_count"),
            F.count_distinct("customer_id").alias("buyer_count"),
            units,
            revenue,
        )
    )
    revenue_counts = with_running_aggregates(
        suppliers.groupBy("revenue").count(),
        [],
        [F.desc("revenue")],
        ahead=sum_before("count"),
    )
    ranks = scratch_table(
        revenue_counts.select("revenue", (F.col("ahead") + 1).alias("place"))
    )
    share = safe_divide("revenue", suppliers.agg(F.sum("revenue")).scalar())
    return lookup_join(suppliers, ranks, ["revenue"]).select(
        *suppliers.columns, share.alias("revenue_share"), "place"
    )


def discount_response(
    transactions: DataFrame, views: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate views, sales and revenue by category and `discount_band` (percent off list price, in bands of 10)."""
    has_product_and_price = all_not_null("product_id", "price")
    view_counts = (
        views.filter(has_product_and_price)
        .groupBy("product_id", "price")
        .agg(F.count("*").alias("view_count"))
    )
    sales = (
        transactions.filter(is_sale() & has_product_and_price)
        .groupBy("product_id", "price")
        .agg(*sales_measures())
    )
    list_prices = get_oldest_per_key(
        products, "product_id", "category", "price"
    ).withColumnRenamed("price", "list_price")
    price_points = lookup_join(
        view_counts.unionByName(sales, allowMissingColumns=True),
        list_prices.filter(F.col("list_price") > 0),
        ["product_id"],
        "inner",
    )
    price_cents, list_price_cents = (
        (F.col(name) * 100).cast("bigint") for name in ("price", "list_price")
    )
    discount_band = (
        floor_divide((list_price_cents - price_cents) * 10, list_price_cents) * 10
    )
    return (
        price_points.groupBy("category", discount_band.alias("discount_band"))
        .agg(
            total("view_count").alias("view_count"),
            total("sale_count").alias("sale_count"),
            sum_money("revenue").alias("revenue"),
        )
        .withColumn("sales_per_view", safe_divide("sale_count", "view_count"))
    )


def _grain_label(labels: dict[int, str]) -> Column:
    """Label each row's aggregation level from its grouping ID, where a set bit marks a rolled-up column."""
    return F.coalesce(
        *(F.when(F.grouping_id() == mask, label) for mask, label in labels.items())
    ).alias("grain")
