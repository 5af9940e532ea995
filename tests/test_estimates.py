"""Tests that approximate aggregations stay within their error bounds of the exact results."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, sql_rows
from tillflow import reports
from tillflow.jobs.exports import approx_reach_rollup
from tillflow.plans.estimates import sketches


@pytest.fixture(params=["awkward_shop", "sample_shop"])
def shop(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close_counts(estimated_df, exact_rows: list[tuple]) -> None:
    """Assert that the keys match and the counts in the last column are within 5% or 2, whichever is larger."""
    estimates = {row[:-1]: row[-1] for row in estimated_df.collect()}
    assert estimates.keys() == {row[:-1] for row in exact_rows}
    assert all(
        abs(estimates[row[:-1]] - row[-1]) <= max(2, 0.05 * row[-1])
        for row in exact_rows
    )


def test_product_viewers(spark, shop):
    exact_sql = """SELECT product_id, count(*), count(DISTINCT customer_id) FROM product_views
        WHERE product_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL"""
    assert_close_counts(
        reports.approx_product_viewers(spark, shop), sql_rows(exact_sql, shop)
    )


def test_product_viewers_with_cardinality_far_above_sketch_size(spark):
    views = spark.range(900_000).select(
        F.lit(7).alias("product_id"), (F.col("id") % 300_000).alias("customer_id")
    )
    assert_close_counts(sketches.approx_product_viewers(views), [(7, 900_000, 300_000)])


def test_reach(spark, shop):
    exact_sql = """SELECT grain, CASE WHEN grain <> 'all' THEN date_trunc(grain, event_time)::DATE END, category,
            count(*), count(DISTINCT customer_id)
        FROM (SELECT *, unnest(['day', 'week', 'month', 'all']) AS grain FROM product_views)
        WHERE customer_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL"""
    assert_close_counts(approx_reach_rollup(spark, shop), sql_rows(exact_sql, shop))


def test_sale_value_quantiles(spark, shop):
    exact_sql = """SELECT region, category, list(price * quantity) FROM shop_transactions
        WHERE status = 'completed' AND price * quantity IS NOT NULL GROUP BY ALL"""
    groups = {
        (region, category): values
        for region, category, values in sql_rows(exact_sql, shop)
    }
    for row in reports.approx_sale_value_quantiles(spark, shop).collect():
        values: list[Decimal] = groups.pop((row.region, row.category))
        assert row.sale_count == len(values)
        for name, quantile in sketches.QUANTILES.items():
            assert row[name] in values
            assert (
                sum(value < row[name] for value in values) / len(values)
                <= quantile + 0.005
            )
            assert (
                sum(value <= row[name] for value in values) / len(values)
                >= quantile - 0.005
            )
    assert not groups


def test_heavy_hitters(spark, shop):
    exact_sql = """SELECT id_column, id, count(*) AS seen, (sum(seen) OVER (PARTITION BY id_column))::BIGINT AS total
        FROM (UNPIVOT product_views ON product_id, customer_id INTO NAME id_column VALUE id)
        GROUP BY id_column, id QUALIFY seen * 200 >= total"""
    assert_rows(reports.approx_heavy_hitters(spark, shop), sql_rows(exact_sql, shop))
