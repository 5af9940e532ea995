"""Ingest document store collections into the source tables used by all other jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.ordered import with_row_number
from tillflow.operators.unions import union_by_name
from tillflow.scratch import resolve_output_folder, scratch_table
from tillflow.sinks.documents import is_mongodb
from tillflow.sinks.versions import VersionedFolder, write_table
from tillflow.sources.collections import COLLECTIONS

_ALL_COLUMNS = """
    target_table object_id doc_id transaction_id view_id customer_id product_id customer_name email address age gender
    account_created product_name cname pname category price supplier rating quantity date_time status payment_method
    country region event_time view_duration processing_time
""".split()


def import_collections(
    spark: SparkSession, database: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the four collections from a database or its export as typed tables, and return their union.

    `doc_id` is a per-table row number ordered by `_id`, which starts with the insertion timestamp. The published
    version serves as the data directory for reports and repair jobs. It also contains `object_ids`, which maps each
    row to its source document, and `unconverted`, which holds values that failed conversion and are null in the tables.
    """
    imported, unconverted = [], []
    with VersionedFolder(
        spark, resolve_output_folder(spark, output_dir)
    ).new_version() as version:
        for table, collection in COLLECTIONS.items():
            documents = collection.read(spark, database)
            # Sorting scans its input twice, so stage MongoDB documents to read the database only once.
            numbered = with_row_number(
                scratch_table(documents) if is_mongodb(database) else documents,
                ["_id"],
                "doc_id",
            )
            typed_rows = write_table(
                numbered.select("doc_id", *collection.typed_columns()),
                table.path(version),
            )
            id_mapping = numbered.select("doc_id", F.col("_id").alias("object_id"))
            id_mapping = write_table(
                id_mapping, f"{version}/object_ids/target_table={table.name}"
            )
            imported.append(
                typed_rows.join(id_mapping, "doc_id").withColumn(
                    "target_table", F.lit(table.name)
                )
            )
            unconverted.append(collection.unconverted(numbered))
        write_table(union_by_name(*unconverted), f"{version}/unconverted")
    return union_by_name(*imported).select(*_ALL_COLUMNS)
