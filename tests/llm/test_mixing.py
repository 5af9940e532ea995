"""Test that source mixing meets its targets using exponentially tilted sampling rates."""

import random
from collections import Counter, defaultdict
from math import log

import pytest

from tests.llm.corpus import collect_sorted_by_id
from tests.support import frame
from tillflow.llm.mixing import apply_mix, mix_sources, plan_mix
from tillflow.llm.reports import source_mix
from tillflow.llm.tables import DOCUMENTS

WEIGHTS_SCHEMA = "source string, weight double"
SIZED_SCHEMA = "doc_id bigint, source string, size bigint"


def reference_allocation(
    sizes: dict, weights: dict, budget: float, max_copies: int
) -> dict:
    """Allocate the budget by weight, repeatedly capping sources at their limit and redistributing the remainder."""
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining
            * weights[source]
            / sum(weights[name] for name in uncapped)
            for source in uncapped
        }
        over_cap = {
            source: max_copies * sizes[source]
            for source in uncapped
            if shares[source] > max_copies * sizes[source]
        }
        if not over_cap:
            return capped | shares
        capped |= over_cap


def assert_balanced(rows, targets: dict, max_copies: int) -> None:
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
        assert abs(row.copies - row.rate) < 1 and 0 <= row.copies <= max_copies
    for source, group in rows_by_source.items():
        assert [row.target for row in group] == pytest.approx(
            [targets[source]] * len(group)
        )
        assert {row.source_size for row in group} == {sum(row.size for row in group)}
        assert sum(row.rate * row.size for row in group) == pytest.approx(
            targets[source], rel=1e-5
        )
        assert (
            abs(sum(row.copies * row.size for row in group) - targets[source])
            <= max(r.size for r in group) / 2
        )
        tilts = [
            log(row.rate) / row.size for row in group if 1e-300 < row.rate < max_copies
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_report_meets_source_targets(spark, corpus):
    rows = collect_sorted_by_id(source_mix(spark, corpus))
    input_rows = collect_sorted_by_id(DOCUMENTS.read(spark, corpus))
    assert [row.size for row in rows] == [
        len((row.text or "").encode().split()) for row in input_rows
    ]
    assert all(row.taken == row.copies * row.size for row in rows)

    sources = sorted(
        {row.source for row in rows}, key=lambda name: (name is None, name)
    )
    sizes = {
        name: sum(row.size for row in rows if row.source == name) for name in sources
    }
    assert_balanced(
        rows,
        reference_allocation(
            sizes, {name: (3, 1, 2)[n % 3] for n, name in enumerate(sources)}, 1.5, 2
        ),
        2,
    )


def test_handles_skewed_weights_and_sizes_regardless_of_partitioning(
    spark, as_if_large
):
    weights = {
        "hot": 1e-3,
        "tiny": 50.0,
        "nearly full": 1.0,
        "wordless": 1.0,
        "unwanted": 0.0,
    }
    rows = [(n, "hot", 1 + n * n % 997) for n in range(600)] + [
        (600, "hot", 100_000),
        (601, "tiny", 3),
    ]
    rows += [(700 + n, "nearly full", 2**n) for n in range(17)] + [
        (800, "wordless", 0),
        (801, "unwanted", 9),
    ]
    sized_df = frame(spark, rows, SIZED_SCHEMA)
    weights_df = frame(spark, list(weights.items())[:-1], WEIGHTS_SCHEMA)
    baseline, repartitioned = (
        collect_sorted_by_id(apply_mix(df, plan_mix(df, weights_df, 1, 4)))
        for df in (sized_df, sized_df.repartition(7))
    )

    sizes = {
        name: sum(size for _, source, size in rows if source == name)
        for name in weights
    }
    assert_balanced(baseline, reference_allocation(sizes, weights, 1, 4), 4)
    assert baseline == repartitioned


def test_converges_for_many_sources_with_varied_sizes(spark):
    rng = random.Random(1)
    weights = {f"source {n}": 10 ** rng.uniform(-4, 1) for n in range(500)}
    lengths = {
        name: [int(10 ** rng.uniform(0, 6)) for _ in range(rng.choice([1, 2, 5, 40]))]
        for name in weights
    }
    rows = [(name, size) for name in weights for size in lengths[name]]
    sized_df = frame(spark, [(n, *row) for n, row in enumerate(rows)], SIZED_SCHEMA)
    mixed = apply_mix(
        sized_df,
        plan_mix(sized_df, frame(spark, weights.items(), WEIGHTS_SCHEMA), 1.5, 3),
    ).collect()
    assert_balanced(
        mixed,
        reference_allocation(
            {name: sum(lengths[name]) for name in weights}, weights, 1.5, 3
        ),
        3,
    )


def test_replicates_documents_by_copy_count(spark):
    docs = frame(
        spark,
        [(n, "a b c", "xy"[n % 2]) for n in range(40)],
        "doc_id bigint, text string, source string",
    )
    mixed = mix_sources(
        docs, frame(spark, [("x", 3.0), ("y", 1.0)], WEIGHTS_SCHEMA)
    ).collect()
    assert Counter(row.source for row in mixed) == {"x": 30, "y": 10}
    assert set(Counter(row for row in mixed if row.source == "x").values()) == {1, 2}
