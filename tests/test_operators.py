"""Test skew-resistant operators against brute-force results, with one hot key in at least a third of the rows."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations
from math import ceil

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, frame, settings
from tillflow.operators.cooccurrence import count_pairs, find_pair_occurrences
from tillflow.operators.joins import fits_broadcast, lookup_join
from tillflow.operators.neighbours import find_nearest_neighbours
from tillflow.operators.ordered import (
    with_running_aggregates,
    as_of_join,
    compute_exact_quantiles,
    last_before,
    max_before,
    with_row_number,
    sum_before,
)

SKEWED_KEYS = [7] * 6 + [None, None, 1, 2, 3, 9]


def largest_partition_fraction(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def many_partitions(spark, as_if_large):
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        yield


def test_running_aggregates_span_partitions(spark, many_partitions):
    rng = random.Random(1)
    rows = [
        (rng.choice(SKEWED_KEYS), step, rng.choice([None] * 30 + [-4, 5, 9]))
        for step in range(300)
    ]
    expected = []
    for key, step, value in rows:
        preceding = [
            v for k, s, v in reversed(rows) if k == key and s > step and v is not None
        ]
        expected.append(
            (
                key,
                step,
                value,
                sum(preceding),
                max(preceding, default=None),
                (preceding or [None])[-1],
            )
        )

    result = with_running_aggregates(
        frame(spark, rows, "key bigint, step bigint, value bigint"),
        ["key"],
        [F.desc("step")],
        total=sum_before("value"),
        greatest=max_before("value"),
        previous=last_before("value"),
    )
    assert_rows(result, expected)
    assert largest_partition_fraction(result) < 0.15


def test_row_numbers_are_consecutive_and_follow_sort_order(spark, many_partitions):
    numbered = with_row_number(spark.range(0, 3000, 3).repartition(5), ["id"], "number")
    assert_rows(numbered, [(3 * index, index + 1) for index in range(1000)])
    assert largest_partition_fraction(numbered) < 0.15


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_nearest_time_and_breaks_ties_by_latest_record(
    spark, many_partitions, forward
):
    rng = random.Random(2)
    times = [None, *range(12)]
    history = [
        (rng.choice(SKEWED_KEYS), rng.choice(times), doc_id, -doc_id)
        for doc_id in range(60)
    ]
    left_rows = [(rng.choice(SKEWED_KEYS), rng.choice(times)) for _ in range(100)]

    def find_nearest_value(key, time):
        sign = 1 if forward else -1
        candidates = [
            (sign * (t - time), value)
            for k, t, _, value in history
            if k == key and None not in (k, t, time)
        ]
        return min(
            (candidate for candidate in candidates if candidate[0] >= 0),
            default=(0, None),
        )[1]

    result = as_of_join(
        frame(spark, left_rows, "key bigint, time bigint"),
        frame(spark, history, "key bigint, time bigint, doc_id bigint, value bigint"),
        ["key"],
        "time",
        "value",
        forward,
    )
    assert_rows(
        result, [(key, time, find_nearest_value(key, time)) for key, time in left_rows]
    )


def test_exact_quantiles_do_not_interpolate(spark, many_partitions):
    rng = random.Random(3)
    rows = [(rng.choice(SKEWED_KEYS), rng.randrange(40)) for _ in range(400)]
    quantiles = {"median": Fraction(1, 2), "high": Fraction(99, 100)}
    histogram = [(*row, frequency) for row, frequency in Counter(rows).items()]
    groups = {
        key: sorted(value for k, value in rows if k == key) for key in SKEWED_KEYS
    }
    assert_rows(
        compute_exact_quantiles(
            frame(spark, histogram, "key bigint, value bigint, frequency bigint"),
            ["key"],
            quantiles,
        ),
        [
            (key, *(values[ceil(q * len(values)) - 1] for q in quantiles.values()))
            for key, values in groups.items()
        ],
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi"])
def test_non_broadcast_lookup_join_avoids_skew_from_hot_and_null_keys(
    spark, many_partitions, how
):
    join_key = F.when(F.col("id") % 3 == 0, 7).when(
        F.col("id") % 3 == 1, F.col("id") % 500
    )
    facts = spark.range(6000).withColumn("key", join_key)
    lookup = spark.range(400).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("double")
    )
    assert not fits_broadcast(lookup)

    result = lookup_join(facts, lookup, ["key"], how)
    assert_rows(result, facts.join(lookup, "key", how).collect())
    assert largest_partition_fraction(result) < 0.25


def test_lookup_join_matches_hot_key_across_integer_types(spark, many_partitions):
    facts = spark.range(600).withColumn("key", F.lit(7).cast("int"))
    lookup = frame(
        spark, [(7, "found"), (2**40, "too wide")], "key bigint, name string"
    )
    assert_rows(
        lookup_join(facts, lookup, ["key"]).groupBy("name").count(), [("found", 600)]
    )


def test_only_small_lookup_fits_broadcast(spark):
    assert fits_broadcast(spark.range(400))
    assert not fits_broadcast(spark.range(10**9))


@pytest.mark.parametrize("min_shared", [2, 3])
def test_pairs_are_exact_when_most_groups_are_large(spark, min_shared):
    rng = random.Random(4)
    groups = {
        group: sorted(rng.sample(range(25), rng.choice([1, 2, 3, 4, 4, 9, 9, 25])))
        for group in range(30)
    }
    members = frame(
        spark,
        [(group, item) for group, items in groups.items() for item in items],
        "group int, item int",
    )
    occurrences = [
        (group, *pair)
        for group, items in groups.items()
        for pair in combinations(items, 2)
    ]
    pair_counts = Counter(occurrence[1:] for occurrence in occurrences)

    assert_rows(
        count_pairs(members, min_shared, tile_size=3),
        [(*pair, count) for pair, count in pair_counts.items() if count >= min_shared],
    )
    assert_rows(
        find_pair_occurrences(members, min_shared, tile_size=3).select(
            "group", "item_a", "item_b"
        ),
        [
            occurrence
            for occurrence in occurrences
            if pair_counts[occurrence[1:]] >= min_shared
        ],
    )


def test_count_pairs_avoids_pair_explosion_in_large_group(spark):
    large_group = spark.range(200_000).select(
        F.lit(0).alias("group"), F.col("id").alias("item")
    )
    small_groups = frame(
        spark,
        [(1, 5), (1, 6), (2, 5), (2, 6), (2, 8), (3, 9), (3, -1)],
        "group int, item bigint",
    )
    assert_rows(
        count_pairs(large_group.union(small_groups), 2),
        [(5, 6, 3), (5, 8, 2), (6, 8, 2)],
    )


@pytest.mark.parametrize("large_groups", [3, 8])
def test_nearest_neighbours_are_exact_with_large_and_small_groups(spark, large_groups):
    rng = random.Random(5)
    groups = [
        rng.sample(range(60), size) for size in [35] * large_groups + [2, 3, 4] * 15
    ]
    groups_by_item = {
        item: {group_id for group_id, items in enumerate(groups) if item in items}
        for item in range(60)
    }
    expected = []
    for item, item_groups in groups_by_item.items():
        overlaps = {
            other: len(item_groups & other_groups)
            for other, other_groups in groups_by_item.items()
            if len(item_groups & other_groups) > 1
        }
        overlaps.pop(item, None)
        neighbours = sorted(
            overlaps,
            key=lambda other: (
                -Fraction(overlaps[other] ** 2, len(groups_by_item[other])),
                other,
            ),
        )[:3]
        expected += [
            (item, rank, other, overlaps[other])
            for rank, other in enumerate(neighbours, 1)
        ]

    members = frame(
        spark,
        [
            (group_id, item)
            for item in groups_by_item
            for group_id in groups_by_item[item]
        ],
        "group int, item int",
    )
    assert_rows(
        find_nearest_neighbours(members, 2, 3, tile_size=4).drop("similarity"), expected
    )


def test_nearest_neighbours_avoid_pair_explosion_in_identical_large_groups(spark):
    members = spark.range(200_000).select(
        (F.col("id") % 2).alias("group"), F.floor(F.col("id") / 2).alias("item")
    )
    neighbours = find_nearest_neighbours(members, 2, 5)
    assert_rows(
        neighbours.groupBy("other").count(),
        [*((other, 99_999) for other in range(5)), (5, 5)],
    )
