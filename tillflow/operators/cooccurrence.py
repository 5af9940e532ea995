"""Exact search for item pairs that co-occur in at least `min_shared` groups.

`members` contains distinct (`group`, `item`) rows. Self-joining every group would be quadratic in the largest one,
so large groups go through a prefix filter (Chaudhuri, Ganti and Kaushik, 2006): each item defers its
`min_shared - 1` largest groups. A qualifying pair is still generated from the smallest group it shares, which
neither item can have deferred, and deferred groups are then only looked up for those candidate pairs.
The largest group overall therefore generates no pairs, regardless of its size.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.joins import lookup_join
from tillflow.operators.ranking import top_n_per_group
from tillflow.operators.unions import union_by_name
from tillflow.scratch import checkpoint, scratch_table

# Groups with more items than this are large. After prefix filtering, they are self-joined in tiles of about this size.
TILE_SIZE = 100

PAIR_COLUMNS = ("item_a", "item_b")


def count_pairs(
    members: DataFrame,
    min_shared: int,
    tile_size: int = TILE_SIZE,
    also: DataFrame | None = None,
) -> DataFrame:
    """Return each qualifying pair (`item_a` < `item_b`) with its co-occurrence count as `shared`.

    Pairs in `also` are included regardless of `min_shared`.
    """
    split = _Split.of(members, min_shared, tile_size)
    occurrences = (
        split.meetings() if also is None else union_by_name(split.meetings(), also)
    )
    threshold = F.min(F.when(F.isnull("group"), 0).otherwise(min_shared)).alias(
        "needed"
    )
    counts = occurrences.groupBy(*PAIR_COLUMNS).agg(
        threshold, F.count("group").alias("shared")
    )
    meets_threshold = F.col("shared") >= F.col("needed")
    keys = [*PAIR_COLUMNS, "needed"]
    if split.has_large_groups:
        counts = checkpoint(counts)
        updated_counts = (
            split.set_aside_meetings(counts)
            .groupBy(*keys)
            .agg((F.max("shared") + F.count("*")).alias("shared"))
        )
        # Most pairs co-occur once and have no updated count; filter them out here to avoid shuffling them again.
        counts = (
            counts.filter(meets_threshold)
            .unionByName(updated_counts)
            .groupBy(*keys)
            .agg(F.max("shared").alias("shared"))
        )
    return counts.filter(meets_threshold).drop("needed")


def find_pair_occurrences(
    members: DataFrame, min_shared: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return one row per qualifying pair and `group` that contains it."""
    split = _Split.of(members, min_shared, tile_size)
    occurrences = checkpoint(split.meetings())
    if split.has_large_groups:
        occurrences = occurrences.unionByName(
            checkpoint(
                split.set_aside_meetings(occurrences.select(*PAIR_COLUMNS).distinct())
            )
        )
    frequent_pairs = (
        occurrences.groupBy(*PAIR_COLUMNS).count().filter(F.col("count") >= min_shared)
    )
    return lookup_join(occurrences, frequent_pairs, PAIR_COLUMNS, "semi")


@dataclass(frozen=True)
class _Split:
    """Members of groups of two or more, with the group `size` and a `set_aside` flag for groups the item defers."""

    members: DataFrame
    tile_size: int
    has_large_groups: bool

    @classmethod
    def of(cls, members: DataFrame, min_shared: int, tile_size: int) -> "_Split":
        group_sizes = (
            members.groupBy("group")
            .agg(F.count("*").alias("size"))
            .filter(F.col("size") > 1)
        )
        sized_members = checkpoint(
            lookup_join(members, group_sizes, ["group"], "inner")
        )
        is_large = F.col("size") > tile_size
        if sized_members.filter(is_large).isEmpty():
            return cls(
                sized_members.withColumn("set_aside", F.lit(False)),
                tile_size,
                has_large_groups=False,
            )

        deferred = top_n_per_group(
            sized_members.filter(is_large),
            ["item"],
            [F.desc("size"), "group"],
            min_shared - 1,
        )
        large_members = scratch_table(
            sized_members.filter(is_large).join(
                deferred.drop("size"), ["group", "item"], "left"
            )
        )
        all_members = sized_members.filter(~is_large).unionByName(
            large_members, allowMissingColumns=True
        )
        return cls(
            all_members.withColumn("set_aside", F.isnotnull("place")),
            tile_size,
            has_large_groups=True,
        )

    def meetings(self) -> DataFrame:
        """Return co-occurrences in groups that neither item deferred. Each pair of tiles is a separate join key."""
        tile_count = F.ceil(F.col("size") / self.tile_size)
        tile = F.pmod(F.xxhash64("item"), tile_count)
        prefix_members = self.members.filter(~F.col("set_aside"))
        row_tiles = prefix_members.select(
            "group",
            F.col("item").alias("x"),
            tile.alias("row"),
            F.explode(F.sequence(tile, tile_count - 1)).alias("column"),
        )
        column_tiles = prefix_members.select(
            "group",
            F.col("item").alias("y"),
            F.explode(F.sequence(F.lit(0), tile)).alias("row"),
            tile.alias("column"),
        )
        # Force a shuffle: a broadcast join would leave all the pairs in the tasks that already hold the group.
        return (
            row_tiles.hint("merge")
            .join(column_tiles, ["group", "row", "column"])
            .filter((F.col("row") < F.col("column")) | (F.col("x") < F.col("y")))
            .select(
                "group",
                F.least("x", "y").alias("item_a"),
                F.greatest("x", "y").alias("item_b"),
            )
        )

    def set_aside_meetings(self, pairs: DataFrame) -> DataFrame:
        """Return co-occurrences of the given distinct pairs in deferred groups, which `meetings` omits."""
        large_members = self.members.filter(F.col("size") > self.tile_size)
        pair_items = pairs.select("*", F.explode(F.array(*PAIR_COLUMNS)).alias("item"))
        lookups = lookup_join(
            pair_items,
            large_members.filter("set_aside").select("item", "group"),
            ["item"],
            "inner",
        )
        is_item_a = F.col("item") == F.col("item_a")
        lookups = lookups.withColumn(
            "partner", F.when(is_item_a, F.col("item_b")).otherwise(F.col("item_a"))
        )
        partners = large_members.select(
            "group", F.col("item").alias("partner"), "set_aside"
        )
        # A group deferred by both items matches twice; deduplicate by keeping the `item_a` match.
        matches = lookup_join(lookups, partners, ["group", "partner"], "inner")
        return matches.filter(is_item_a | ~F.col("set_aside")).select(
            "group", *pairs.columns
        )
