"""Recommendations match the exact top-k, even though most rules for a best seller are pruned."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import pairwise

import pytest

from tests.support import assert_rows, write_shop_tables
from tillflow.models import recommendations


def write_shop_from_paths(folder, paths: dict[int, list[int]]) -> str:
    """Write shop tables where each customer's path is a sequence of views, then a purchase of the last product."""
    start, views, sales = datetime(2024, 1, 1), [], []
    for customer, (*viewed, purchased) in paths.items():
        for step, product in enumerate(viewed):
            views.append(
                {
                    "customer_id": customer,
                    "product_id": product,
                    "event_time": start + timedelta(hours=step),
                }
            )
        time = start + timedelta(hours=len(viewed))
        sales.append(
            {
                "customer_id": customer,
                "product_id": purchased,
                "date_time": time,
                "status": "completed",
            }
        )
    return write_shop_tables(folder, product_views=views, shop_transactions=sales)


def reference_scores(paths: dict[int, list[int]]) -> dict[int, dict[int, float]]:
    """Compute the expected score of every candidate product for each customer."""
    edge_weights, totals = Counter(), Counter()
    for path in paths.values():
        edge_weights.update(
            {
                edge
                for pair in pairwise(path)
                if pair[0] != pair[1]
                for edge in (pair, pair[::-1])
            }
        )
    for (source, _), weight in edge_weights.items():
        totals[source] += weight
    rules = {
        edge: weight / totals[edge[0]]
        for edge, weight in edge_weights.items()
        if weight >= 2
    }
    buyer_counts = Counter(path[-1] for path in paths.values())

    def score(path: list[int], product: int) -> float:
        rule_score = sum(
            n / len(path) * rules.get((source, product), 0)
            for source, n in Counter(path).items()
        )
        return (
            rule_score
            + 0.1 * (path.count(product) / len(path))
            + 0.5 * (buyer_counts[product] / len(paths))
        )

    return {
        customer: {p: score(path, p) for p in buyer_counts if p != path[-1]}
        for customer, path in paths.items()
    }


def test_best_seller_does_not_cause_customer_product_cross_join(
    spark, tmp_path, monkeypatch
):
    paths = {customer: [0, 1 + customer // 2] for customer in range(600)}
    pair_counts = []
    original_follow_rules = recommendations.follow_rules

    def follow_rules_spy(interests, rules):
        pairs = original_follow_rules(interests, rules)
        pair_counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(recommendations, "follow_rules", follow_rules_spy)
    expected = [
        (customer, rank, product, scores[product])
        for customer, scores in reference_scores(paths).items()
        for rank, product in enumerate(
            sorted(scores, key=lambda product: (-scores[product], product))[:10], 1
        )
    ]
    assert_rows(
        recommendations.recommend_products(
            spark, write_shop_from_paths(tmp_path, paths)
        ),
        expected,
    )
    assert sum(pair_counts) < 600 * 300 / 5


def test_low_confidence_rules_are_applied_when_they_affect_top_k(
    spark, as_if_large, tmp_path, monkeypatch
):
    rng = random.Random(3)
    weights = [1 / rank for rank in range(1, 61)]
    paths = {
        customer: rng.choices(range(60), weights, k=rng.randint(1, 25))
        for customer in range(300)
    }
    monkeypatch.setattr(recommendations, "_FIRST_DEPTH", 4)
    monkeypatch.setattr(recommendations, "_INTERESTS_PER_PART", 5)

    actual = sorted(
        recommendations.recommend_products(
            spark, write_shop_from_paths(tmp_path, paths)
        ).collect()
    )
    scores = reference_scores(paths)
    top_scores = [
        score
        for customer in paths
        for score in sorted(scores[customer].values(), reverse=True)[:10]
    ]
    assert len({(row.customer_id, row.product_id) for row in actual}) == len(top_scores)
    assert [row.score for row in actual] == pytest.approx(top_scores, rel=1e-12)
    assert [scores[row.customer_id][row.product_id] for row in actual] == pytest.approx(
        top_scores, rel=1e-12
    )
