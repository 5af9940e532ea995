"""Enrich streaming views from a product catalog that changes while the query runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow.functions.attributes import round_price
from tillflow.functions.times import utc_day
from tillflow.functions.validation import all_not_null
from tillflow.operators.joins import lookup_join
from tillflow.operators.ordered import with_running_aggregates, max_before
from tillflow.operators.ranking import get_oldest_per_key
from tillflow.operators.unions import union_by_name
from tillflow.scratch import scratch_table
from tillflow.sources.tables import PRODUCT_FEED, PRODUCTS, RAW_VIEWS
from tillflow.streaming.dedup import start_deduplicated_query
from tillflow.streaming.runner import AVAILABLE_NOW, Pace, StreamJob

_REQUEST_COLUMNS = ("request_id", "product_id", "received_time")
_ATTRIBUTE_COLUMNS = ("category", "supplier", "price")
_CATALOG_ENTRY_COLUMNS = ("feed_id", "origin", *_ATTRIBUTE_COLUMNS)
_SCHEMA = """request_id bigint, product_id bigint, received_time timestamp, origin string, feed_id bigint,
    category string, supplier string, price decimal(12,2)"""


def stream_enrich_with_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append deduplicated raw views, enriched with product attributes as of the preceding UTC midnight.

    The catalog and its change feed are reloaded for every batch. Written batches are never reprocessed, so later
    catalog changes do not affect rows already emitted.
    """
    with StreamJob(spark, output_dir, pace) as job:
        table = job.batch_table("enriched_views", StructType.fromDDL(_SCHEMA))

        def write_batch(views: DataFrame, batch_id: int) -> None:
            products = PRODUCTS.read(spark, data_dir)
            feed = PRODUCT_FEED.read(spark, data_dir)
            table.append(enrich_views(views, products, feed), batch_id)

        requests = job.read(RAW_VIEWS, data_dir).select(*_REQUEST_COLUMNS)
        keys = ["request_id", "received_time"]
        start_deduplicated_query(
            job, "enriched_views", requests, keys, "received_time", write_batch, [table]
        )
    return table.read()


def enrich_views(views: DataFrame, products: DataFrame, feed: DataFrame) -> DataFrame:
    """Join each view to its product's latest feed entry from an earlier day, falling back to the master record.

    `origin` identifies the source: 'feed', 'catalog', or 'unknown' if neither matches.
    """
    dated_views = views.withColumn("day", utc_day("received_time"))
    catalog = scratch_table(
        _get_catalog_as_of(
            dated_views.select("product_id", "day").distinct(), products, feed
        )
    )
    return lookup_join(dated_views, catalog, ["product_id", "day"]).select(
        *_REQUEST_COLUMNS,
        F.coalesce("origin", F.lit("unknown")).alias("origin"),
        "feed_id",
        *_ATTRIBUTE_COLUMNS
    )


def _get_catalog_as_of(
    product_days: DataFrame, products: DataFrame, feed: DataFrame
) -> DataFrame:
    """Return the effective catalog entry for each product and day.

    To avoid a range join, lookup days and changes are unioned into one timeline per product. A change takes effect
    the next day, and each lookup row takes the preceding entry with the highest `feed_id`.
    """
    product_ids = scratch_table(product_days.select("product_id").distinct())
    changes = (
        feed.filter(all_not_null("product_id"))
        .withColumns({"price": round_price("price"), "origin": F.lit("feed")})
        .groupBy("product_id", F.date_add(utc_day("feed_time"), 1).alias("day"))
        .agg(F.max_by(F.struct(*_CATALOG_ENTRY_COLUMNS), "feed_id").alias("entry"))
    )
    # Master records have a null day and feed_id, so they sort before every change.
    master_records = (
        get_oldest_per_key(
            lookup_join(products, product_ids, ["product_id"], "semi"),
            "product_id",
            *_ATTRIBUTE_COLUMNS
        )
        .withColumns(
            {"feed_id": F.lit(None).cast("bigint"), "origin": F.lit("catalog")}
        )
        .select("product_id", F.struct(*_CATALOG_ENTRY_COLUMNS).alias("entry"))
    )
    timeline = union_by_name(
        master_records, changes.join(product_ids, "product_id", "semi"), product_days
    )
    is_lookup = F.isnull("entry")
    effective_entries = with_running_aggregates(
        timeline,
        ["product_id"],
        ["day", is_lookup],
        keep=is_lookup,
        newest=max_before("entry"),
    )
    return effective_entries.select("product_id", "day", "newest.*")
