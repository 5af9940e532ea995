"""Frequent itemset mining for product sets of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.cooccurrence import find_pair_occurrences
from tillflow.operators.joins import lookup_join
from tillflow.operators.unions import union_by_name
from tillflow.plans.baskets.pairs import get_basket_items, with_item_counts
from tillflow.scratch import checkpoint, scratch_table


def frequent_product_sets(transactions: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Find all itemsets of two or more products that occur in at least `min_baskets` baskets.

    An itemset is `maximal` if it has no frequent superset. Itemsets are extended one product at a time, using only
    frequent pairs. Baskets are stored as one row per item, rather than as arrays as in FP-growth, so a very large
    basket is distributed across tasks like any other rows.
    """
    baskets = get_basket_items(transactions)
    directed_pairs = _orient_pairs_by_frequency(
        checkpoint(find_pair_occurrences(baskets, min_baskets)), baskets
    )
    occurrences = directed_pairs.select(
        "group", F.array("item", "next_item").alias("items")
    )
    levels = []
    while True:
        counts = occurrences.groupBy("items").agg(F.count("*").alias("basket_count"))
        frequent_itemsets = scratch_table(
            counts.filter(F.col("basket_count") >= min_baskets)
        )
        levels.append(frequent_itemsets)
        if frequent_itemsets.isEmpty():
            return _summarise_itemsets(union_by_name(*levels))
        prefixes = lookup_join(
            occurrences, frequent_itemsets, ["items"], "semi"
        ).withColumn("item", F.element_at("items", -1))
        extensions = lookup_join(prefixes, directed_pairs, ["group", "item"], "inner")
        occurrences = scratch_table(
            extensions.select(
                "group", F.array_append("items", F.col("next_item")).alias("items")
            )
        )


def _orient_pairs_by_frequency(pairs: DataFrame, baskets: DataFrame) -> DataFrame:
    """Orient each pair from its less frequent `item` to its more frequent `next_item`.

    Each itemset is then generated exactly once, and a best seller, which co-occurs with everything, is appended
    last instead of causing fan-out.
    """
    sort_keys = [
        F.struct(
            F.col(f"count_{side}").alias("count"), F.col(f"item_{side}").alias("item")
        )
        for side in "ab"
    ]
    return scratch_table(
        with_item_counts(pairs, baskets).select(
            "group",
            F.least(*sort_keys)["item"].alias("item"),
            F.greatest(*sort_keys)["item"].alias("next_item"),
        )
    )


def _summarise_itemsets(frequent_itemsets: DataFrame) -> DataFrame:
    itemsets = frequent_itemsets.withColumn("items", F.sort_array("items"))
    subsets = (
        itemsets.filter(F.size("items") > 2)
        .select("items", F.explode("items").alias("left_out"))
        .select(
            F.array_remove("items", F.col("left_out")).alias("items"),
            F.lit(True).alias("contained"),
        )
        .distinct()
    )
    return itemsets.join(subsets, "items", "left").select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("product_ids"),
        F.size("items").alias("set_size"),
        "basket_count",
        F.isnull("contained").alias("maximal"),
    )
