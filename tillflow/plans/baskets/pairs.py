"""Product co-occurrence by basket or buyer. Quantities and duplicate rows do not affect the results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.measures import is_sale, safe_divide
from tillflow.functions.times import utc_day
from tillflow.functions.validation import all_not_null
from tillflow.operators.cooccurrence import count_pairs
from tillflow.operators.joins import lookup_join
from tillflow.operators.neighbours import find_nearest_neighbours
from tillflow.scratch import checkpoint, scratch_table

# Minimum co-occurrence count: a single shared basket or buyer may be a coincidence.
MIN_SHARED = 2


def get_basket_items(transactions: DataFrame) -> DataFrame:
    """Return baskets as distinct (`group`, `item`) rows. A basket is one customer's purchases on one UTC day."""
    basket_key = F.struct("customer_id", utc_day("date_time").alias("day"))
    return _get_products_by_group(
        transactions.filter(all_not_null("date_time")), basket_key
    )


def with_item_counts(pairs: DataFrame, group_items: DataFrame) -> DataFrame:
    """Add `count_a` and `count_b`: the number of groups that contain each item of the pair."""
    item_counts = scratch_table(group_items.groupBy("item").count())
    pairs_with_count_a = lookup_join(
        pairs, item_counts.toDF("item_a", "count_a"), ["item_a"]
    )
    return lookup_join(
        pairs_with_count_a, item_counts.toDF("item_b", "count_b"), ["item_b"]
    )


def bought_together(transactions: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in baskets, with their lift and the confidence in each direction."""
    baskets = get_basket_items(transactions)
    total_baskets = baskets.agg(F.count_distinct("group").cast("double")).scalar()
    return with_item_counts(
        checkpoint(count_pairs(baskets, MIN_SHARED)), baskets
    ).select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        F.col("shared").alias("basket_count"),
        safe_divide("shared", "count_a").alias("confidence_a"),
        safe_divide("shared", "count_b").alias("confidence_b"),
        (
            F.col("shared")
            * total_baskets
            / (F.col("count_a").cast("double") * F.col("count_b"))
        ).alias("lift"),
    )


def similar_products(transactions: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each product's nearest neighbours by cosine similarity of their buyers; ties go to the lower id."""
    neighbours = find_nearest_neighbours(
        _get_products_by_group(transactions, F.col("customer_id")), MIN_SHARED, top_n
    )
    return neighbours.toDF(
        "product_id", "place", "similar_id", "shared_buyers", "similarity"
    )


def _get_products_by_group(transactions: DataFrame, group_key: Column) -> DataFrame:
    sales = transactions.filter(is_sale() & all_not_null("customer_id", "product_id"))
    return checkpoint(
        sales.select(
            group_key.alias("group"), F.col("product_id").alias("item")
        ).distinct()
    )
