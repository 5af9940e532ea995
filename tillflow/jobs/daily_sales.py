"""Incrementally maintain the published daily sales table.

A load contains the purchases ingested in one calendar quarter. Late-arriving purchases are assigned to a load by
processing time and update the totals for their event date. Each load's deltas are first written to a journal, so
a load that has since received more rows, such as the current quarter, contributes only the difference.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.measures import MONEY_TYPE, is_sale, sales_measures
from tillflow.functions.times import utc_day, utc_quarter
from tillflow.functions.validation import all_not_null
from tillflow.operators.unions import union_by_name
from tillflow.scratch import checkpoint, resolve_output_folder
from tillflow.sinks.batches import BatchTable
from tillflow.sinks.upserts import UpsertTable, increment_by
from tillflow.sources.tables import TRANSACTIONS

_SCHEMA = """sale_day date, country string, sale_count bigint, units bigint, revenue decimal(38,2),
    load_count int, last_load date, sale_month date"""
_KEYS = ("load", "sale_day", "country")
_MEASURES = {
    "row_count": "bigint",
    "sale_count": "bigint",
    "units": "bigint",
    "revenue": MONEY_TYPE,
    "load_count": "int",
}


def upsert_daily_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert sales totals per day and country from quarterly loads that are new or have new rows."""
    folder = resolve_output_folder(spark, output_dir)
    target = UpsertTable(spark, f"{folder}/daily_sales", _SCHEMA, "sale_month")
    apply_loads(
        TRANSACTIONS.read(spark, data_dir), BatchTable(spark, f"{folder}/loads"), target
    )
    return target.read().drop("sale_month")


def apply_loads(
    transactions: DataFrame, journal: BatchTable, target: UpsertTable
) -> None:
    """Append each load's deltas to the journal, oldest first, then merge pending batches into `target`.

    Each batch rewrites only the affected monthly partitions. `transactions` must contain all rows received so far
    for every load it includes.
    """
    deltas = checkpoint(
        _filter_unjournalled_loads(
            transactions.withColumn("load", _load_id()), journal.recover()
        )
    )
    for load_id in _collect_load_ids(deltas):
        journal.append(deltas.filter(F.col("load") == load_id), journal.next_batch_id())

    merge_fn = increment_by(
        ["sale_month", "sale_day", "country"], greatest=["last_load"]
    )
    date_columns = {
        "last_load": F.date_from_unix_date("load"),
        "sale_month": F.trunc("sale_day", "month"),
    }
    for batch_id in range(target.next_batch_id(), journal.next_batch_id()):
        sales = (
            journal.read_batch(batch_id)
            .filter(all_not_null("sale_day"))
            .withColumns(date_columns)
        )
        target.merge(sales.drop("load", "row_count"), batch_id, merge_fn)


def _filter_unjournalled_loads(
    transactions: DataFrame, journal: BatchTable
) -> DataFrame:
    """Return the aggregate deltas not yet recorded in the journal.

    Counting rows per load scans only one column, and only loads with new rows are reaggregated.
    """
    if journal.next_batch_id() == 0:
        return _aggregate_loads(transactions)
    reversals = journal.read().withColumns({name: -F.col(name) for name in _MEASURES})
    by_load = union_by_name(
        transactions.select("load", F.lit(1).alias("row_count")), reversals
    ).groupBy("load")
    has_new_rows = F.col("load").isin(
        _collect_load_ids(
            by_load.agg(F.sum("row_count").alias("new")).filter(F.col("new") > 0)
        )
    )
    return (
        union_by_name(
            _aggregate_loads(transactions.filter(has_new_rows)),
            reversals.filter(has_new_rows),
        )
        .groupBy(*_KEYS)
        .agg(
            *(
                F.sum(name).cast(sql_type).alias(name)
                for name, sql_type in _MEASURES.items()
            )
        )
        .filter(F.col("row_count") != 0)
    )


def _aggregate_loads(transactions: DataFrame) -> DataFrame:
    """Aggregate by load, day and country. Non-sales and undated rows get a null day, used only for row counts."""
    dated = transactions.withColumn("sale_day", F.when(is_sale(), utc_day("date_time")))
    return dated.groupBy(*_KEYS).agg(
        F.count("*").alias("row_count"), *sales_measures(), F.lit(1).alias("load_count")
    )


def _load_id() -> Column:
    """Return the start of the row's UTC processing quarter as days since the epoch."""
    return F.unix_date(utc_quarter("processing_time"))


def _collect_load_ids(df: DataFrame) -> list[int]:
    # Safe to collect: one row per quarter.
    return sorted(row.load for row in df.select("load").dropna().distinct().collect())
