"""Test that models outperform their baselines on holdout data, avoid data leakage and handle edge cases."""

from collections import Counter, defaultdict
from datetime import date, datetime
from math import isfinite

import numpy as np
import pytest

from tests.awkward_shop import generate_edge_case_tables
from tests.support import assert_rows, write_shop_tables, sql_rows
from tillflow.models.cancellation import predict_cancellation
from tillflow.models.churn import predict_churn
from tillflow.models.forecast import forecast_category_sales
from tillflow.models.recommendations import recommend_products
from tillflow.models.segments import customer_clusters
from tillflow.sinks.versions import VersionedFolder

SALES = "FROM shop_transactions WHERE status = 'completed'"


@pytest.fixture(params=["awkward_shop", "sample_shop"])
def shop(request) -> str:
    return request.getfixturevalue(request.param)


def published(spark, output_dir: str, table: str = "quality") -> dict:
    rows = spark.read.parquet(
        f"{VersionedFolder(spark, output_dir).current()}/{table}"
    ).collect()
    return {row[0]: row for row in rows}


def pairwise_auc(rows, score_col: str, label_col: str) -> float | None:
    """Return the area under the ROC curve, or None if either class is absent."""
    positives, negatives = (
        np.array([row[score_col] for row in rows if row[label_col] is label])
        for label in (True, False)
    )
    comparisons = np.sign(positives[:, None] - negatives)
    return (comparisons.mean() + 1) / 2 if comparisons.size else None


def test_recommendations(spark, shop, sample_shop, output_dir):
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    sales = sql_rows(
        f"SELECT customer_id, product_id, date_time < '2024-10-01' {SALES}", shop
    )
    for customer, product, before_cutoff in sales:
        if None not in (customer, product, before_cutoff):
            (train_purchases if before_cutoff else holdout_purchases)[customer].add(
                product
            )
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recommendations = defaultdict(list)
    for row in sorted(recommend_products(spark, shop, output_dir).collect()):
        recommendations[row.customer_id].append(row)
    assert recommendations.keys() <= train_purchases.keys()
    hits = Counter()
    for customer, products in train_purchases.items():
        eligible = [product for product in best_sellers if product not in products]
        recommended_ids = {row.product_id for row in recommendations[customer]}
        scores = [row.score for row in recommendations[customer]]
        assert [row.place for row in recommendations[customer]] == list(
            range(1, len(recommended_ids) + 1)
        )
        assert recommended_ids <= set(eligible) and len(recommended_ids) == min(
            10, len(eligible)
        )
        assert scores == sorted(scores, reverse=True) and all(map(isfinite, scores))
        hits["model"] += bool(holdout_purchases[customer] & recommended_ids)
        hits["best_sellers"] += bool(holdout_purchases[customer] & set(eligible[:10]))

    assert {
        method: row.hits for method, row in published(spark, output_dir).items()
    } == hits
    assert shop != sample_shop or hits["model"] > 1.2 * hits["best_sellers"]


def test_segments(spark, shop, output_dir):
    result = customer_clusters(spark, shop, output_dir)
    activity_sql = f"""SELECT customer_id, count(*) - count(status), count(status), coalesce(sum(price * quantity), 0)
        FROM ({SALES} UNION ALL BY NAME FROM product_views) WHERE customer_id IS NOT NULL GROUP BY ALL"""
    assert_rows(result.drop("segment"), sql_rows(activity_sql, shop))

    rows = sorted(result.collect())
    log_features = np.log1p(np.array([row[1:4] for row in rows], dtype=float).clip(0))
    points = (log_features - log_features.mean(0)) / log_features.std(0)
    labels = np.array([row.segment for row in rows])
    centroids = np.array([points[labels == segment].mean(0) for segment in range(5)])
    segments = published(spark, output_dir, "segments")
    assert np.allclose([segments[segment].centre for segment in range(5)], centroids)
    assert {
        segment: row.customer_count for segment, row in segments.items()
    } == Counter(labels)

    distances = ((points[:, None] - centroids) ** 2).sum(2)
    quintiles = np.array_split(points[np.argsort(points.sum(1), kind="stable")], 5)
    assert (distances.argmin(1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= sum(
        ((group - group.mean(0)) ** 2).sum() for group in quintiles
    )


def test_cancellation(spark, shop, sample_shop, output_dir):
    result = predict_cancellation(spark, shop, output_dir)
    label_expr = "CASE status WHEN 'canceled' THEN true WHEN 'completed' THEN false END"
    holdout_sql = f"SELECT doc_id, {label_expr} FROM shop_transactions WHERE date_time >= '2024-10-01'"
    assert_rows(result.drop("cancel_probability"), sql_rows(holdout_sql, shop))

    rows = result.collect()
    metrics = published(spark, output_dir)
    assert all(0 <= row.cancel_probability <= 1 for row in rows)
    assert metrics["model"].area_under_roc == pytest.approx(
        pairwise_auc(rows, "cancel_probability", "canceled")
    )
    if shop == sample_shop:
        base_rate_sql = f"SELECT avg(({label_expr})::INT) FROM shop_transactions WHERE date_time < '2024-10-01'"
        [(base_rate,)] = sql_rows(base_rate_sql, shop)
        assert np.mean([row.cancel_probability for row in rows]) == pytest.approx(
            base_rate, abs=0.02
        )
        assert (
            metrics["model"].area_under_roc
            > metrics["payment_method_rate"].area_under_roc
        )

    # This cutoff leaves no training data, so matching scores can only come from the saved model.
    model_dir = f"{VersionedFolder(spark, output_dir).current()}/model"
    rescored = predict_cancellation(
        spark, shop, cutoff=date(2000, 1, 1), model_dir=model_dir
    )
    assert_rows(
        rescored.join(result, "doc_id", "semi").select("doc_id", "cancel_probability"),
        [row[:2] for row in rows],
    )


def test_churn(spark, shop, sample_shop, output_dir):
    result = predict_churn(spark, shop, output_dir)
    buyers_sql = f"""SELECT customer_id, DATE '2024-10-01' - max(date_time::DATE) FILTER (date_time < '2024-10-01') AS idle,
            count(*) FILTER (date_time >= '2024-10-01' AND date_time < '2024-12-30') = 0
        {SALES} AND customer_id IS NOT NULL GROUP BY customer_id HAVING idle IS NOT NULL"""
    assert_rows(result.drop("churn_probability"), sql_rows(buyers_sql, shop))

    rows = result.collect()
    metrics = published(spark, output_dir)
    assert all(0 <= row.churn_probability <= 1 for row in rows)
    assert metrics["model"].area_under_roc == pytest.approx(
        pairwise_auc(rows, "churn_probability", "churned")
    )
    assert metrics["recency"].area_under_roc == pytest.approx(
        pairwise_auc(rows, "recency_days", "churned")
    )
    assert (
        shop != sample_shop
        or metrics["model"].area_under_roc > metrics["recency"].area_under_roc
    )


def test_forecast(spark, shop, sample_shop, output_dir):
    result = forecast_category_sales(spark, shop, output_dir)
    daily_units_sql = f"""SELECT category, DATE '2024-12-01' + ahead::INT AS day,
            coalesce(sum(quantity) FILTER (date_time::DATE BETWEEN '2024-11-03' AND '2024-11-30'
                                           AND weekday(date_time) = weekday(day)), 0) / 4,
            coalesce(sum(quantity) FILTER (date_time::DATE = day), 0)
        FROM (SELECT *, unnest(range(28)) AS ahead {SALES} AND category IS NOT NULL)
        GROUP BY category, ahead HAVING min(date_time) < '2024-12-01'"""
    assert_rows(result.drop("forecast_units"), sql_rows(daily_units_sql, shop))

    rows = result.collect()
    metrics = published(spark, output_dir)
    assert all(isfinite(row.forecast_units) and row.forecast_units >= 0 for row in rows)
    error = sum(abs(row.forecast_units - row.actual_units) for row in rows)
    assert metrics["model"].total_absolute_error == pytest.approx(error)
    assert shop != sample_shop or error < metrics["weekday_mean"].total_absolute_error


@pytest.mark.parametrize(
    ("model", "cutoff", "outcome"),
    [
        (recommend_products, datetime(2024, 10, 1), []),
        (predict_cancellation, datetime(2024, 10, 1), ["canceled"]),
        (predict_churn, datetime(2024, 10, 1), ["churned"]),
        (forecast_category_sales, datetime(2024, 12, 1), ["actual_units"]),
    ],
)
def test_post_cutoff_data_does_not_leak_into_predictions(
    spark, awkward_shop, tmp_path, model, cutoff, outcome
):
    tables = generate_edge_case_tables()
    modified_dir = write_shop_tables(
        tmp_path,
        shop_transactions=[
            (
                row | {"status": "canceled"}
                if (row.get("date_time") or cutoff) >= cutoff
                else row
            )
            for row in tables["shop_transactions"]
        ],
        product_views=[
            row
            for row in tables["product_views"]
            if (row.get("event_time") or cutoff) < cutoff
        ],
    )
    assert_rows(
        model(spark, modified_dir).drop(*outcome),
        model(spark, awkward_shop).drop(*outcome).collect(),
    )
