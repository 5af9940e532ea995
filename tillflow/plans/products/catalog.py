"""Product master data, deduplicated to the record that lookups return."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.ranking import rows_differ

PRODUCT_ATTRIBUTES = ("product_name", "category", "price", "supplier", "rating")


def first_match_products(products: DataFrame) -> DataFrame:
    """Return the oldest document per product id, with the id's document count and a flag for conflicting attributes."""
    return (
        products.groupBy("product_id")
        .agg(
            F.min_by(F.struct(*PRODUCT_ATTRIBUTES, "doc_id"), "doc_id").alias("oldest"),
            F.count("*").alias("document_count"),
            rows_differ(*PRODUCT_ATTRIBUTES).alias("conflicting"),
        )
        .select("product_id", "oldest.*", "document_count", "conflicting")
    )
