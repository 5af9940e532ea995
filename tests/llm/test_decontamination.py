"""Test that benchmark items are detected if and only if they match within the edit distance threshold."""

import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    generate_text,
    generate_words,
)
from tests.support import frame
from tillflow.llm import decontamination
from tillflow.llm.decontamination import decontaminate, find_leaks
from tillflow.llm.edit_distance import best_match
from tillflow.llm.reports import benchmark_contamination
from tillflow.llm.tables import BENCHMARK, DOCUMENTS


def reference_edit_distances(pattern, text, anywhere: bool) -> list[int]:
    """Return the last row of the Levenshtein distance matrix."""
    row = [0 if anywhere else column for column in range(len(text) + 1)]
    for pattern_token in pattern:
        prev_row, row = row, [row[0] + 1]
        for column, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[column] + (pattern_token != text_token),
                    prev_row[column + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def search_leaks(items: list[str], texts: list[str], error_rate: float) -> list[tuple]:
    """Run a single task's search and return sorted (doc_id, item_id, distance) tuples."""
    index = decontamination._PieceIndex.of(
        pa.table({"item_id": range(len(items)), "text": items}), error_rate, 1
    )
    batches = index.search(
        [pa.record_batch({"doc_id": range(len(texts)), "text": texts})]
    )
    return sorted(
        (row["doc_id"], row["item_id"], row["distance"])
        for batch in batches
        for row in batch.to_pylist()
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.text("abc", min_size=1, max_size=90), st.text("abc", max_size=120))
def test_bit_parallel_search_matches_reference_edit_distance(pattern, text):
    match = best_match(pattern, text, len(pattern))
    assert match.distance == min(reference_edit_distances(pattern, text, anywhere=True))
    assert (
        match.distance
        == reference_edit_distances(
            pattern, text[match.start : match.stop], anywhere=False
        )[-1]
    )
    assert best_match(pattern, text, match.distance - 1) is None


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.text("abc", max_size=14), min_size=1, max_size=4),
    st.lists(st.text("abc", max_size=40), min_size=1, max_size=4),
    st.sampled_from([0, 0.125, 0.25, 0.5]),
)
def test_prefilters_have_no_false_negatives_at_any_error_rate(items, texts, error_rate):
    min_distances = {
        (d, i): min(reference_edit_distances(item, text, True))
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
    }
    expected = [
        (d, i, dist)
        for (d, i), dist in min_distances.items()
        if items[i] and dist <= error_rate * len(items[i])
    ]
    assert (
        search_leaks(list(map(" ".join, items)), list(map(" ".join, texts)), error_rate)
        == expected
    )


def test_shared_prompt_adds_no_comparisons(monkeypatch):
    calls = []
    monkeypatch.setattr(
        decontamination,
        "best_match",
        lambda *args: calls.append(args) or best_match(*args),
    )
    prompt = generate_text("prompt", 12)
    items = [f"{prompt} {generate_text(n, 48)}" for n in range(3_000)]
    texts = [
        f"{generate_text(f'before {n}')} {prompt} {generate_text(f'after {n}')}"
        for n in range(40)
    ]
    assert search_leaks(items, [*texts, items[7]], 0.2) == [(40, 7, 0)]
    assert len(calls) == 1


def test_leaks_match_brute_force_with_single_or_multiple_blocks(spark):
    rng = random.Random(0)
    items = [rng.choices("abcdefgh", k=length) for length in (5, 9, 10, 17, 30, 70)]
    texts = []
    for _ in range(150):
        mutated = list(rng.choice(items))
        for _ in range(rng.randint(0, len(mutated) // 3)):
            position = rng.randrange(len(mutated))
            mutated[position : position + rng.randint(0, 1)] = rng.choices(
                "abz", k=rng.randint(0, 1)
            )
        texts.append(
            rng.choices("abcd", k=rng.choice((0, 30)))
            + mutated
            + rng.choices("efg", k=rng.choice((0, 9)))
        )
    min_distances = {
        (d, i): min(reference_edit_distances(item, text, True))
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
    }
    expected = sorted(
        (d, i, dist)
        for (d, i), dist in min_distances.items()
        if dist <= len(items[i]) // 5
    )

    docs = documents(spark, map(" ".join, texts))
    benchmark_df = frame(spark, enumerate(map(" ".join, items)), BENCHMARK.schema)
    for block_bytes in (10**6, 50):
        leaks = find_leaks(docs, benchmark_df, block_bytes=block_bytes).collect()
        assert (
            sorted((row.doc_id, row.item_id, row.distance) for row in leaks) == expected
        )


def test_locates_reformatted_item_at_end_of_long_text(spark):
    item = generate_words("item", 20, "bb")
    docs = documents(
        spark,
        [
            generate_text(1, 50_000) + " " + "!!\n".join(item).upper(),
            " ".join(item[:12]),
            None,
            "short",
        ],
    )
    benchmark_df = frame(
        spark,
        [(7, " ".join(item)), (7, " ".join(item)), (8, "short"), (9, None)],
        BENCHMARK.schema,
    )
    assert [tuple(row) for row in find_leaks(docs, benchmark_df).collect()] == [
        (0, 7, 20, 0, 50_000, 50_020)
    ]
    assert [
        row.doc_id for row in collect_sorted_by_id(decontaminate(docs, benchmark_df))
    ] == [1, 2, 3]


def test_report_flags_every_exact_match(spark, corpus):
    items = [
        row.text
        for row in BENCHMARK.read(spark, corpus).filter("length(text) > 40").collect()
    ]
    exact_matches = [
        any(item in (row.text or "") for item in items)
        for row in collect_sorted_by_id(DOCUMENTS.read(spark, corpus))
    ]
    flagged = [
        row.contaminated
        for row in collect_sorted_by_id(benchmark_contamination(spark, corpus))
    ]
    assert all(
        flag
        for flag, has_match in zip(flagged, exact_matches, strict=True)
        if has_match
    )
    assert 0 < sum(flagged) <= 1.2 * sum(exact_matches)
