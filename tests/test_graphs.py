"""Test graph algorithms against a brute-force reference and synthetic data with known communities."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import pairwise

import pytest

from tests.support import assert_rows, frame, write_shop_tables, sql_rows
from tillflow import reports


def reference_page_rank(nodes: set, weights: Counter, iterations: int) -> dict:
    out_weight = Counter(source for source, _ in weights.elements())
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes,
            sum(scores[node] for node in nodes if not out_weight[node]) / len(nodes),
        )
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weight[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


@pytest.mark.parametrize("shop", ["awkward_shop", "sample_shop"])
def test_browse_rank(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    views = sql_rows(
        "SELECT DISTINCT customer_id, event_time, product_id FROM product_views",
        data_dir,
    )
    clickstream = sorted(row for row in views if None not in row)
    transitions = Counter(
        (source, target)
        for (customer, source_time, source), (
            next_customer,
            target_time,
            target,
        ) in pairwise(clickstream)
        if customer == next_customer
        and source != target
        and target_time - source_time <= timedelta(minutes=30)
    )
    in_weight = Counter(target for _, target in transitions.elements())
    scores = reference_page_rank({row[2] for row in clickstream}, transitions, 20)
    assert_rows(
        reports.product_browse_rank(spark, data_dir),
        [(n, s, in_weight[n]) for n, s in scores.items()],
    )


def test_detects_known_communities_despite_hub_and_crawler(spark, tmp_path):
    rng = random.Random(5)
    hub = 999
    isolated_node = 1000
    clusters = [range(start, start + 8) for start in range(0, 48, 8)]

    def sample_product(customer: int) -> int:
        return rng.choice(
            [*clusters[customer % len(clusters)], hub, hub, rng.randrange(48)]
        )

    visits = [
        (customer, sample_product(customer))
        for customer in range(120)
        for _ in range(15)
    ]
    visits += [(500, rng.randrange(48)) for _ in range(900)] + [
        (None, isolated_node),
        (1, None),
    ]
    views = [
        {
            "customer_id": customer,
            "product_id": product,
            "event_time": datetime(2024, 1, 1) + timedelta(minutes=step),
        }
        for step, (customer, product) in enumerate(visits)
    ]
    communities = reports.product_communities(
        spark, write_shop_tables(tmp_path, product_views=views)
    )
    by_product = {row.product_id: row for row in communities.collect()}

    assert all(
        by_product[product].community_id == cluster[0]
        for cluster in clusters
        for product in cluster
    )
    assert tuple(by_product[isolated_node]) == (isolated_node, isolated_node, 1, None)
    assert by_product[hub].cohesion < min(
        by_product[product].cohesion for product in range(48)
    )
