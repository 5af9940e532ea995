"""Export tables and files for BI tools. Each run publishes a new version; on failure, the previous one stays current."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.measures import MONEY_TYPE, activity_measures, purchase_amount
from tillflow.functions.times import utc_day
from tillflow.functions.validation import all_not_null
from tillflow.operators.joins import lookup_join
from tillflow.operators.ranking import get_oldest_per_key
from tillflow.operators.unions import union_by_name
from tillflow.plans.estimates.sketches import (
    build_daily_viewer_sketches,
    reach_by_period,
)
from tillflow.scratch import checkpoint, resolve_output_folder
from tillflow.sinks.csv_files import write_checked_csv
from tillflow.sinks.documents import DocumentCollection
from tillflow.sinks.versions import VersionedFolder, write_table
from tillflow.sources.tables import CUSTOMERS, PRODUCTS, TRANSACTIONS, VIEWS

# Maps each dashboard table to its key column.
KPI_DIMENSIONS = {
    "day": "event_day",
    "product": "product_id",
    "customer": "customer_id",
}


def publish_kpi_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Rebuild the dashboard's day, product and customer tables and publish them as a single version.

    If a MongoDB `database` is given, each table then also replaces its collection, e.g. `kpis_by_day`.
    """
    kpis = checkpoint(
        compute_kpis_by_dimension(
            TRANSACTIONS.read(spark, data_dir), VIEWS.read(spark, data_dir)
        )
    )
    measures = [name for name in kpis.columns if name not in KPI_DIMENSIONS.values()]
    with VersionedFolder(
        spark, resolve_output_folder(spark, output_dir, database)
    ).new_version() as version:
        tables = {
            dimension: write_table(
                kpis.filter(all_not_null(key)).select(key, *measures),
                f"{version}/{dimension}",
            )
            for dimension, key in KPI_DIMENSIONS.items()
        }
    if database:
        for dimension, key in KPI_DIMENSIONS.items():
            DocumentCollection(spark, database, f"kpis_by_{dimension}").replace(
                tables[dimension], key
            )

    def to_common_schema(dimension: str) -> DataFrame:
        key = F.col(KPI_DIMENSIONS[dimension]).cast("string")
        return tables[dimension].select(
            F.lit(dimension).alias("subject"), key.alias("subject_key"), *measures
        )

    return union_by_name(*map(to_common_schema, KPI_DIMENSIONS))


def compute_kpis_by_dimension(transactions: DataFrame, views: DataFrame) -> DataFrame:
    """Deduplicate replayed events and aggregate KPIs per day, per product and per customer in one pass.

    At most one of the three key columns is non-null in each row.
    """
    events = union_by_name(
        _deduplicate_replays(transactions).withColumns(
            {"event_day": utc_day("date_time"), "is_view": F.lit(False)}
        ),
        _deduplicate_replays(views).withColumns(
            {"event_day": utc_day("event_time"), "is_view": F.lit(True)}
        ),
    )
    keys = list(KPI_DIMENSIONS.values())
    return events.groupingSets([[key] for key in keys], *keys).agg(*activity_measures())


def export_sales_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the denormalized purchase extract as UTF-8 CSV, publishing it only if it passes a round-trip check."""
    extract = build_sales_extract(
        *(table.read(spark, data_dir) for table in (TRANSACTIONS, CUSTOMERS, PRODUCTS))
    )
    with VersionedFolder(
        spark, resolve_output_folder(spark, output_dir)
    ).new_version() as version:
        return write_checked_csv(extract, version)


def build_sales_extract(
    transactions: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Enrich every stored purchase with its product rating and customer attributes, where available."""
    purchase_cols = (
        "doc_id",
        "transaction_id",
        "date_time",
        "status",
        "country",
        "region",
    )
    product_cols = ("product_id", "pname", "category", "supplier")
    customer_cols = ("customer_name", "address", "age", "gender")
    enriched = lookup_join(
        transactions,
        get_oldest_per_key(products, "product_id", "rating"),
        ["product_id"],
    )
    return lookup_join(
        enriched,
        get_oldest_per_key(customers, "customer_id", *customer_cols),
        ["customer_id"],
    ).select(
        *purchase_cols,
        *product_cols,
        "rating",
        "quantity",
        purchase_amount().cast(MONEY_TYPE).alias("amount"),
        "customer_id",
        *customer_cols,
    )


def approx_reach_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a compact viewer sketch per day and category, then roll them up to estimate reach over longer periods."""
    sketches = build_daily_viewer_sketches(VIEWS.read(spark, data_dir))
    return reach_by_period(
        VersionedFolder(spark, resolve_output_folder(spark, output_dir)).publish(
            sketches
        )
    )


def _deduplicate_replays(events: DataFrame) -> DataFrame:
    return events.drop("doc_id", "processing_time").distinct()
