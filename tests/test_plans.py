"""Test physical plan properties that do not affect results but determine performance at scale."""

import re
from datetime import date

import pytest

from tests.support import assert_rows, sql_rows
from tillflow import reports, sql
from tillflow.jobs.archives import archive_transactions_by_month
from tillflow.sources.feeds import PURCHASE_FEED
from tillflow.sources.messages import rejects
from tillflow.sources.tables import Period


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("report", "columns"),
    [
        (reports.revenue_by_region_rollup, {"region", "country"}),
        (reports.revenue_by_period, {"date_time", "customer_id"}),
        (reports.top_products_per_category, {"category", "product_id"}),
        (reports.cohort_retention, {"date_time", "customer_id"}),
    ],
)
def test_sales_reports_use_predicate_pushdown_and_column_pruning(
    spark, awkward_shop, plan_of, report, columns
):
    plan = plan_of(report(spark, awkward_shop))
    [schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", schema)) == {
        "status",
        "price",
        "quantity",
        *columns,
    }
    assert re.search(r"PushedFilters: .*EqualTo\(status,completed\)", plan)


def test_messages_are_parsed_once_when_filtering_on_decoded_fields(
    spark, awkward_shop, plan_of
):
    decoded = PURCHASE_FEED.message_format.decode(
        PURCHASE_FEED.messages.read(spark, awkward_shop)
    )
    plan = plan_of(rejects(decoded))
    assert plan.count("from_json(") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_top_n_limit_is_applied_before_shuffle(spark, awkward_shop, plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial",
        plan_of(reports.top_products_per_category(spark, awkward_shop)),
    )


@pytest.mark.parametrize(
    "report",
    [reports.rating_vs_sales, reports.customer_overview, reports.orphan_references],
)
def test_large_master_data_is_not_broadcast(
    spark, as_if_large, awkward_shop, plan_of, report
):
    assert "Broadcast" not in plan_of(report(spark, awkward_shop))


def test_date_filter_prunes_archive_partitions(
    spark, awkward_shop, output_dir, plan_of
):
    archive_transactions_by_month(spark, awkward_shop, output_dir)
    date_range = date(2024, 3, 9), date(2024, 7, 1)
    filtered_sql = f"FROM main.shop_transactions WHERE date_time >= '{date_range[0]}' AND date_time < '{date_range[1]}'"
    reference_sql = f"WITH shop_transactions AS ({filtered_sql}) FROM ({sql.load_definition('status_payment_cube')})"
    for data_dir in (awkward_shop, output_dir):
        report = reports.status_payment_cube(spark, Period(data_dir, *date_range))
        plan = plan_of(report)
        assert_rows(report, sql_rows(reference_sql, awkward_shop))
        assert re.search(r"PushedFilters: .*LessThan\(date_time", plan)
    assert re.search(r"PartitionFilters: .*event_month#\d+ >= 2024-03-01", plan)
