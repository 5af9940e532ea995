"""Tests that the similarity join finds the same links as a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import collect_sorted_by_id, documents, generate_words
from tests.support import frame
from tillflow.llm.classes import find_component_roots, local_connected_components
from tillflow.llm.cliques import find_cliques
from tillflow.llm.minhash import Screen, min_matches, compute_signatures
from tillflow.llm.reports import near_duplicate_classes
from tillflow.llm.similarity import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
    cluster_by_similarity,
)
from tillflow.llm.tables import DOCUMENTS


def brute_force_similarity(texts: dict) -> list[tuple]:
    """Return (document ID, cluster ID, link count) tuples based on the Jaccard similarity of every pair."""
    tokens = {key: (text or "").lower().encode().split() for key, text in texts.items()}
    shingles = {
        key: {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
        for key, words in tokens.items()
    }
    link_counts, clusters = dict.fromkeys(texts, 0), {key: {key} for key in texts}
    for left, right in combinations(texts, 2):
        overlap = len(shingles[left] & shingles[right])
        if 5 * overlap >= 4 * (len(shingles[left]) + len(shingles[right]) - overlap):
            link_counts[left], link_counts[right] = (
                link_counts[left] + 1,
                link_counts[right] + 1,
            )
            clusters |= dict.fromkeys(
                merged := clusters[left] | clusters[right], merged
            )
    return [(key, min(clusters[key]), link_counts[key]) for key in sorted(texts)]


def generate_near_duplicates(seed: int, count: int, length: int) -> list[str]:
    """Generate texts that each differ from a shared base text by up to three words."""
    rng, texts = random.Random(seed), []
    for _ in range(count):
        words = generate_words(seed, length)
        for position in rng.sample(range(length), rng.randint(0, 3)):
            words[position] = f"changed{rng.randrange(3)}"
        texts.append(" ".join(words))
    return texts


def test_report_matches_brute_force(spark, corpus):
    texts = {row.doc_id: row.text for row in DOCUMENTS.read(spark, corpus).collect()}
    assert [
        row[:3] for row in collect_sorted_by_id(near_duplicate_classes(spark, corpus))
    ] == brute_force_similarity(texts)


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(block_texts=16),
        SimilarityConfig(block_bytes=9_000),
    ],
)
def test_large_clusters_and_long_chains_match_brute_force_across_block_sizes(
    spark, as_if_large, similarity
):
    words = generate_words("chain", 700)
    texts = (
        generate_near_duplicates(1, 300, 120)
        + generate_near_duplicates(2, 20, 60)
        + [" ".join(words[n : n + 100]) for n in range(0, 600, 8)]
    )
    random.Random(0).shuffle(texts)
    corpus = documents(spark, texts)
    expected = brute_force_similarity(dict(enumerate(texts)))
    assert [
        row[:3] for row in collect_sorted_by_id(jaccard_join(corpus, similarity))
    ] == expected
    assert [
        tuple(row)
        for row in collect_sorted_by_id(cluster_by_similarity(corpus, similarity))
    ] == [row[:2] for row in expected]


def test_deduplicates_large_cluster_without_comparing_all_pairs(spark):
    base_text = " ".join(generate_words("common", 60))
    corpus = documents(spark, (f"{base_text} {number}" for number in range(10_000)))
    assert [
        row.doc_id
        for row in drop_near_duplicates(
            corpus, SimilarityConfig(block_texts=32)
        ).collect()
    ] == [0]


def test_counts_links_in_large_cluster_without_comparing_all_pairs(spark):
    base_words = generate_words("common", 100)
    texts = [
        " ".join([*base_words[: n % 100], str(n), *base_words[n % 100 + 1 :]])
        for n in range(20_000)
    ]
    joined = jaccard_join(
        documents(spark, [*texts, texts[0], "alone"]), SimilarityConfig(block_texts=32)
    )
    counts = joined.groupBy("class_id", "n_links").count().collect()
    assert sorted(map(tuple, counts)) == [(0, 20_000, 20_001), (20_001, 0, 1)]


def test_all_clique_pairs_meet_similarity_threshold(spark):
    rng = random.Random(0)
    unique_ngrams = [
        range(1_000 * n, 1_000 * n + rng.randint(0, 12)) for n in range(1, 301)
    ]
    sets = [
        {*rng.sample(range(100), rng.randint(88, 100)), *extra}
        for extra in unique_ngrams
    ]
    rows = [(n, 0, 2, list(ngrams)) for n, ngrams in enumerate(sets)]
    members = spark.createDataFrame(
        rows, "member bigint, leader bigint, rows bigint, ngrams array<bigint>"
    )
    clique = find_cliques(members, 0.8).collect()
    ids = [row.member for row in clique]
    assert 100 < len(ids) < 200 and {row[1:] for row in clique} == {
        (min(ids), 2 * len(ids) - 2)
    }
    min_jaccard = min(
        len(sets[i] & sets[j]) / len(sets[i] | sets[j]) for i, j in combinations(ids, 2)
    )
    assert 0.8 <= min_jaccard < 0.81


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{letter}{n}" for n in range(count))
        for letter, count in zip("aabb", (104, 84, 104, 83))
    ]
    assert [
        row.class_id
        for row in collect_sorted_by_id(jaccard_join(documents(spark, texts)))
    ] == [0, 0, 2, 3]


def test_duplicate_rows_are_counted_and_deduplicated(spark):
    text = " ".join(generate_words(1, 100))
    rows = [
        (7, text),
        (7, text),
        (8, text.upper()),
        (9, text + " more"),
        (None, text),
        (3, "other"),
    ]
    corpus = frame(spark, rows, "doc_id bigint, text string")
    expected = [
        (3, 3, 0, 0),
        (7, 7, 3, 2),
        (7, 7, 3, 2),
        (8, 7, 3, 2),
        (9, 7, 3, 0),
        (None, None, None, None),
    ]
    assert sorted(map(tuple, jaccard_join(corpus).collect()), key=str) == expected
    assert sorted(map(tuple, drop_near_duplicates(corpus).collect()), key=str) == [
        rows[5],
        rows[0],
        rows[4],
    ]


def test_min_matches_is_smallest_count_where_posterior_reaches_tolerance():
    grid = np.linspace(0, 1, 200_001)

    def posterior(matches: int) -> float:
        likelihood = grid**matches * (1 - grid) ** (64 - matches)
        return likelihood[grid >= 0.8].sum() / likelihood.sum()

    bound = min_matches(64, 0.8, 1e-3)
    assert posterior(bound - 1) < 1e-3 <= posterior(bound)


@pytest.mark.parametrize(("shared", "share_kept"), [(160, 1), (100, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    shared, share_kept
):
    num_pairs = 2_000
    shingles = np.random.default_rng(0).integers(
        2**63, size=(num_pairs, 2, 180), dtype=np.uint64
    )
    shingles[:, 1, :shared] = shingles[:, 0, :shared]
    signatures = compute_signatures(
        shingles.ravel(), np.arange(2 * num_pairs + 1) * 180, 160
    )
    screen = Screen.of(0.8, 1e-5, 160)
    left = np.arange(0, 2 * num_pairs, 2)
    left, right = screen.survivors(signatures, left, left + 1)
    assert (
        len(left) == share_kept * num_pairs
        and (screen.first_band(signatures, left, right) >= 0).all()
    )


def test_connected_components_use_min_id_regardless_of_node_order(spark):
    chains = [list(range(100)), random.Random(0).sample(range(100, 300), 200)]
    edges = [
        (max(pair), min(pair)) for chain in chains for pair in zip(chain, chain[1:])
    ]
    expected = [0] * 100 + [100] * 200
    assert local_connected_components(300, *np.array(edges).T).tolist() == expected
    roots = find_component_roots(
        frame(spark, edges, "member bigint, leader bigint")
    ).collect()
    assert sorted(map(tuple, roots)) == [
        pair for pair in enumerate(expected) if pair[0] != pair[1]
    ]
