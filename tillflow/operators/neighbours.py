"""Exact nearest-neighbour search by cosine similarity of the items' group memberships.

Two overlapping large groups generate all pairs of their common items, but only a few per item can be nearest
neighbours. Items in exactly the same large groups form an equivalence class (`kind`), and the number of large groups
two items share depends only on their classes. So, unless they also share a small group, an item's neighbours can
only be the top few items of a class: those in the fewest groups. Only these and the small-group pairs are scored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators.cooccurrence import PAIR_COLUMNS, TILE_SIZE, count_pairs
from tillflow.operators.joins import lookup_join
from tillflow.operators.ranking import top_n_per_group
from tillflow.operators.unions import union_by_name
from tillflow.scratch import scratch_table


def find_nearest_neighbours(
    members: DataFrame, min_shared: int, k: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Find the `k` nearest neighbours (`other`) of each `item` that share at least `min_shared` groups with it.

    `members` contains distinct (`group`, `item`) rows. The result includes the `shared` group count, the
    `similarity` and the rank (`place`), with ties broken by lowest id.
    """
    large_groups = scratch_table(
        members.groupBy("group")
        .count()
        .filter(F.col("count") > tile_size)
        .drop("count")
    )
    item_sizes = scratch_table(members.groupBy("item").agg(F.count("*").alias("size")))
    if large_groups.isEmpty():
        candidates = _symmetrise_pairs(count_pairs(members, min_shared, tile_size))
    else:
        large_members, small_members = (
            lookup_join(members, large_groups, ["group"], how)
            for how in ("semi", "anti")
        )
        candidates = _generate_candidates(
            scratch_table(large_members),
            small_members,
            item_sizes,
            min_shared,
            k,
            tile_size,
        )

    sized_candidates = lookup_join(
        scratch_table(candidates), item_sizes.toDF("other", "other_size"), ["other"]
    )
    neighbours = top_n_per_group(
        sized_candidates, ["item"], _similarity_order(), k
    ).join(item_sizes, "item")
    similarity = F.col("shared") / F.sqrt(
        F.col("size").cast("double") * F.col("other_size")
    )
    return neighbours.select(
        "item", "place", "other", "shared", similarity.alias("similarity")
    )


def _generate_candidates(
    large_members: DataFrame,
    small_members: DataFrame,
    item_sizes: DataFrame,
    min_shared: int,
    k: int,
    tile_size: int,
) -> DataFrame:
    """Generate candidate (`item`, `other`, `shared`) rows that include all nearest neighbours."""
    classes = _group_equivalent_items(large_members)
    small_pairs = _symmetrise_pairs(
        scratch_table(count_pairs(small_members, 1, tile_size))
    )
    small_pairs = scratch_table(
        lookup_join(
            lookup_join(small_pairs, classes, ["item"]),
            classes.toDF("other", "other_kind"),
            ["other"],
        )
    )

    # A class is identified by a representative item, whose large groups are those of the whole class.
    representatives = scratch_table(
        lookup_join(
            large_members,
            classes.filter(F.col("item") == F.col("kind")),
            ["item"],
            "semi",
        )
    )
    required_pairs = (
        small_pairs.filter(F.col("kind") < F.col("other_kind"))
        .select("kind", "other_kind")
        .distinct()
        .toDF(*PAIR_COLUMNS)
    )
    self_overlaps = representatives.groupBy("item", F.col("item").alias("other")).agg(
        F.count("*").alias("shared")
    )
    overlaps = _symmetrise_pairs(
        count_pairs(representatives, min_shared, tile_size, also=required_pairs)
    ).union(self_overlaps)
    overlaps = scratch_table(overlaps.toDF("kind", "other_kind", "shared_large"))

    # Keep `k` + 1 candidates at each step, because one of them may be the item itself.
    top_items = top_n_per_group(
        classes.join(item_sizes, "item"), ["kind"], ["size", "item"], k + 1
    ).drop("place")
    class_candidates = lookup_join(
        overlaps,
        top_items.toDF("other", "other_kind", "other_size"),
        ["other_kind"],
        "inner",
    )
    class_candidates = class_candidates.withColumnRenamed(
        "shared_large", "shared"
    ).filter(F.col("shared") >= min_shared)
    large_group_candidates = lookup_join(
        classes,
        scratch_table(
            top_n_per_group(class_candidates, ["kind"], _similarity_order(), k + 1)
        ),
        ["kind"],
    )
    small_group_candidates = lookup_join(
        small_pairs, overlaps, ["kind", "other_kind"]
    ).withColumn("shared", F.col("shared") + F.zeroifnull("shared_large"))
    return (
        union_by_name(large_group_candidates, small_group_candidates)
        .filter((F.col("item") != F.col("other")) & (F.col("shared") >= min_shared))
        .groupBy("item", "other")
        .agg(F.max("shared").alias("shared"))
    )


def _group_equivalent_items(large_members: DataFrame) -> DataFrame:
    """Map each `item` to the lowest item with the same groups (`kind`), comparing groups by a 128-bit fingerprint."""
    fingerprint = F.struct(
        *(
            F.bit_xor(F.xxhash64(F.lit(seed), "group")).alias(f"sum_{seed}")
            for seed in range(2)
        )
    )
    item_fingerprints = scratch_table(
        large_members.groupBy("item").agg(fingerprint.alias("groups"))
    )
    representatives = item_fingerprints.groupBy("groups").agg(
        F.min("item").alias("kind")
    )
    return scratch_table(
        lookup_join(item_fingerprints, representatives, ["groups"]).select(
            "item", "kind"
        )
    )


def _symmetrise_pairs(pairs: DataFrame) -> DataFrame:
    directions = [
        F.struct(F.col(item).alias("item"), F.col(other).alias("other"))
        for item, other in (PAIR_COLUMNS, PAIR_COLUMNS[::-1])
    ]
    return pairs.select(F.inline(F.array(*directions)), "shared")


def _similarity_order() -> list[Column]:
    """Return sort keys that rank an item's neighbours by similarity, without a square root that could round ties apart."""
    return [(F.pow("shared", 2) / F.col("other_size")).desc(), F.asc("other")]
