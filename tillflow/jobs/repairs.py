"""Repair data quality issues in the event stores caused by restarts and schema errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.domain import VIEW_KEY_COLUMNS
from tillflow.functions.validation import all_not_null
from tillflow.jobs.ledger import get_max_ids
from tillflow.operators.joins import lookup_join
from tillflow.operators.ordered import as_of_join, with_row_number
from tillflow.operators.ranking import get_oldest_per_key, rows_differ
from tillflow.operators.unions import union_by_name
from tillflow.scratch import checkpoint, resolve_output_folder, scratch_table
from tillflow.sinks.versions import VersionedFolder
from tillflow.sources.messages import TRANSACTION_FORMAT
from tillflow.sources.tables import PRODUCTS, TRANSACTIONS, VIEWS


def mark_duplicates(transactions: DataFrame) -> DataFrame:
    """Add `outcome`: 'kept' for the first stored row of each transaction id, 'removed' for any other row.

    `copy_count` is the number of rows with the id, and `id_reused` flags ids shared by different purchases.
    Only duplicate ids are joined back, so the wide rows are shuffled at most once.
    """
    duplicate_ids = scratch_table(
        transactions.filter(all_not_null("transaction_id"))
        .groupBy("transaction_id")
        .agg(
            F.min(F.struct("processing_time", "doc_id"))["doc_id"].alias(
                "first_doc_id"
            ),
            F.count("*").alias("copy_count"),
            rows_differ("customer_id", "product_id", "date_time").alias("id_reused"),
        )
        .filter(F.col("copy_count") > 1)
    )
    is_first = all_not_null("transaction_id") & (
        F.coalesce("first_doc_id", "doc_id") == F.col("doc_id")
    )
    return lookup_join(transactions, duplicate_ids, ["transaction_id"]).select(
        *TRANSACTION_FORMAT.columns,
        "doc_id",
        "processing_time",
        F.coalesce("copy_count", F.lit(1)).alias("copy_count"),
        F.coalesce("id_reused", F.lit(False)).alias("id_reused"),
        F.when(is_first, "kept").otherwise("removed").alias("outcome"),
    )


def dedup_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the store into `outcome=kept`, with one row per transaction id, and `outcome=removed`."""
    marked = mark_duplicates(TRANSACTIONS.read(spark, data_dir))
    published = VersionedFolder(
        spark, resolve_output_folder(spark, output_dir)
    ).publish(marked, partition_by=["outcome"])
    return published.filter(F.col("outcome") == "kept").drop("outcome")


def build_view_id_mapping(views: DataFrame) -> DataFrame:
    """Map each distinct view event to a unique `new_view_id`.

    When events share an id, the first one stored keeps it. The others get sequential ids after the table's
    max id, in the order they were stored. Only rows with duplicate ids need to be grouped into distinct
    events.
    """
    views_with_id = views.filter(all_not_null("view_id")).select(
        "doc_id", *VIEW_KEY_COLUMNS
    )
    id_stats = checkpoint(
        views_with_id.groupBy("view_id").agg(
            F.min("doc_id").alias("owner"), F.count("*").alias("rows")
        )
    )
    duplicate_ids = scratch_table(id_stats.filter(F.col("rows") > 1))
    to_reissue = (
        lookup_join(views_with_id, duplicate_ids, ["view_id"], "inner")
        .groupBy(*VIEW_KEY_COLUMNS, "owner")
        .agg(F.min("doc_id").alias("doc_id"))
        .filter(F.col("doc_id") != F.col("owner"))
        .select("doc_id", "view_id")
    )
    events = union_by_name(
        id_stats.withColumnRenamed("owner", "doc_id"),
        with_row_number(to_reissue, ["doc_id"], "number"),
    )
    return events.select(
        "doc_id",
        F.col("view_id").alias("old_view_id"),
        F.coalesce(
            F.col("number") + get_max_ids(id_stats, "view_id")["view_id"], "view_id"
        ).alias("new_view_id"),
        all_not_null("number").alias("reissued"),
    )


def reissue_reused_view_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a mapping that assigns new ids to views whose id was reused after a counter restart."""
    mapping = build_view_id_mapping(VIEWS.read(spark, data_dir))
    return VersionedFolder(spark, resolve_output_folder(spark, output_dir)).publish(
        mapping
    )


def backfill_prices(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Return all purchases, filling null prices with the product's last price as of the purchase, or its list price.

    `price_source` is 'history', 'catalog' or 'none' for rows that had a null price, and null for all other rows.
    """
    priced = transactions.filter(all_not_null("price"))
    unpriced = transactions.filter(F.isnull("price")).drop("price")
    prices = priced.select("doc_id", "product_id", "date_time", "price")
    price_history = lookup_join(
        prices, unpriced.select("product_id").distinct(), ["product_id"], "semi"
    )
    with_last_price = as_of_join(
        unpriced, price_history, ["product_id"], "date_time", "price"
    )
    list_prices = get_oldest_per_key(products, "product_id", "price").withColumnRenamed(
        "price", "list_price"
    )
    price_source = (
        F.when(all_not_null("price"), "history")
        .when(all_not_null("list_price"), "catalog")
        .otherwise("none")
    )
    backfilled = lookup_join(with_last_price, list_prices, ["product_id"]).withColumns(
        {"price_source": price_source, "price": F.coalesce("price", "list_price")}
    )
    return union_by_name(priced, backfilled.drop("list_price"))


def backfill_transaction_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a copy of the transactions with missing prices backfilled, and return the rows that had no price."""
    backfilled = backfill_prices(
        TRANSACTIONS.read(spark, data_dir), PRODUCTS.read(spark, data_dir)
    )
    published = VersionedFolder(
        spark, resolve_output_folder(spark, output_dir)
    ).publish(backfilled)
    return published.filter(all_not_null("price_source")).select(
        "doc_id", "product_id", "date_time", "price", "price_source"
    )
