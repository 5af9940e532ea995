"""Upsert changes from the product feed into the product master data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.attributes import round_price, round_rating
from tillflow.functions.validation import is_accepted, first_failed_rule, all_not_null
from tillflow.operators.ranking import get_oldest_per_key
from tillflow.plans.products.catalog import PRODUCT_ATTRIBUTES
from tillflow.scratch import resolve_output_folder
from tillflow.sinks.versions import VersionedFolder
from tillflow.sources.tables import PRODUCT_FEED, PRODUCTS


def merge_product_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the product table with valid feed changes applied, and quarantine the invalid changes."""
    feed = PRODUCT_FEED.read(spark, data_dir)
    changes = feed.filter(all_not_null("product_id")).withColumn(
        "reason", first_failed_rule(**feed_validation_rules())
    )
    merged = apply_product_changes(
        PRODUCTS.read(spark, data_dir), changes.filter(is_accepted())
    )
    target = VersionedFolder(spark, resolve_output_folder(spark, output_dir))
    with target.new_version() as version:
        changes.filter(~is_accepted()).distinct().write.parquet(f"{version}/quarantine")
        merged.write.parquet(f"{version}/products")
    return spark.read.parquet(f"{target.current()}/products")


def apply_product_changes(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per product with its latest change applied. `outcome` is 'kept', 'updated' or 'inserted'.

    A change overwrites every attribute, even with nulls, except the name of an existing product.
    """
    latest_changes = (
        changes.withColumns(
            {"price": round_price("price"), "rating": round_rating("rating")}
        )
        .groupBy("product_id")
        .agg(
            F.max_by(F.struct(*PRODUCT_ATTRIBUTES, "feed_id"), "feed_id").alias(
                "change"
            )
        )
    )
    existing = get_oldest_per_key(products, "product_id", *PRODUCT_ATTRIBUTES, "doc_id")
    change = F.col("change")
    is_unchanged = F.isnull("change")
    is_new = F.isnull("doc_id")
    return existing.join(latest_changes, "product_id", "full").select(
        "product_id",
        F.when(is_new, change["product_name"])
        .otherwise(F.col("product_name"))
        .alias("product_name"),
        *(
            F.when(is_unchanged, F.col(name)).otherwise(change[name]).alias(name)
            for name in ("category", "price", "supplier", "rating")
        ),
        F.when(is_unchanged, "kept")
        .when(is_new, "inserted")
        .otherwise("updated")
        .alias("outcome"),
        change["feed_id"].alias("feed_id"),
    )


def feed_validation_rules() -> dict[str, Column]:
    """Return the validation rules for feed records, keyed by rejection reason."""
    return {
        "invalid_price": F.col("price") > 0,
        "invalid_rating": F.isnull("rating") | F.col("rating").between(1, 5),
    }
