"""The document store's four collections and their schema mappings to and from the typed tables.

`database` is either a MongoDB URI such as `mongodb://host/shop` or a directory containing a database export.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    StringType,
    StructField,
    StructType,
)

from tillflow.functions.times import parse_iso_date
from tillflow.sinks.documents import DocumentCollection, is_mongodb
from tillflow.sources import tables
from tillflow.sources.tables import Table, read_parquet

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_LARGE_EXPONENT_PATTERN = r"([eE][+-]?)0*[1-9][0-9]{3,}"


@dataclass(frozen=True, eq=False)
class Collection:
    """Maps a collection's `export` schema to `table`, applying the `renamed` mapping and casting types that differ."""

    name: str
    export: Table
    table: Table
    renamed: Mapping[str, str]

    def read(self, spark: SparkSession, database: str) -> DataFrame:
        """Read the current documents. Those added by a registration have their effective time in `known_from`."""
        schema = f"{self.export.schema}, known_from timestamp"
        if is_mongodb(database):
            return DocumentCollection(spark, database, self.name).read(schema)
        export_df = read_parquet(spark, self.export.path(database), schema)
        return (
            export_df.groupBy("_id")
            .agg(F.max_by(F.struct("*"), "export_id").alias("current"))
            .select("current.*")
        )

    def typed_columns(self) -> list[Column]:
        """Map document fields to table columns, excluding `doc_id`. Values that fail to cast become null."""
        return [
            _cast_field(field, column.dataType).alias(column.name)
            for field, column in self._pairs()
        ]

    def stored_fields(self) -> list[Column]:
        """Map table columns back to document fields; the inverse of `typed_columns`."""
        return [
            F.col(column.name).cast(field.dataType).alias(field.name)
            for field, column in self._pairs()
        ]

    def unconverted(self, documents: DataFrame) -> DataFrame:
        """Return a (`collection`, `object_id`, `field`, `value`) row for each value `typed_columns` fails to cast."""

        def capture_cast_failure(field: StructField, column: StructField) -> Column:
            value = F.when(
                _cast_field(field, column.dataType).isNull(),
                F.col(field.name).cast("string"),
            )
            return F.struct(F.lit(field.name).alias("field"), value.alias("value"))

        cast_failures = [
            capture_cast_failure(field, column)
            for field, column in self._pairs()
            if field.dataType != column.dataType
        ]
        id_columns = F.lit(self.name).alias("collection"), F.col("_id").alias(
            "object_id"
        )
        return documents.select(*id_columns, F.inline(F.array(*cast_failures))).filter(
            F.isnotnull("value")
        )

    def _pairs(self) -> list[tuple[StructField, StructField]]:
        table_schema = StructType.fromDDL(self.table.schema)
        fields = [
            field
            for field in StructType.fromDDL(self.export.schema)
            if field.name not in ("export_id", "_id")
        ]
        return [
            (field, table_schema[self.renamed.get(field.name, field.name)])
            for field in fields
        ]


# The shop's collections, keyed by target table.
COLLECTIONS = {
    collection.table: collection
    for collection in (
        Collection(
            "customers",
            tables.CUSTOMER_DOCUMENTS,
            tables.CUSTOMERS,
            {"name": "customer_name", "location": "address"},
        ),
        Collection(
            "products",
            tables.PRODUCT_DOCUMENTS,
            tables.PRODUCTS,
            {"name": "product_name"},
        ),
        Collection(
            "transactions",
            tables.TRANSACTION_DOCUMENTS,
            tables.TRANSACTIONS,
            {"processingTime": "processing_time"},
        ),
        Collection(
            "product_views",
            tables.VIEW_DOCUMENTS,
            tables.VIEWS,
            {"timestamp": "event_time", "processingTime": "processing_time"},
        ),
    )
}


def read_for_lookups(spark: SparkSession, database: str, table: Table) -> DataFrame:
    """Read the table's rows and `known_from` directly from its collection, using the object id as `doc_id`."""
    collection = COLLECTIONS[table]
    documents = collection.read(spark, database)
    return documents.select(
        F.col("_id").alias("doc_id"), *collection.typed_columns(), "known_from"
    )


def build_object_id(epoch_seconds: Column, counter: Column) -> Column:
    """Build an ObjectId string: 8 hex digits for the insertion time in seconds, then 16 for a counter."""
    return F.lower(
        F.concat(F.lpad(F.hex(epoch_seconds), 8, "0"), F.lpad(F.hex(counter), 16, "0"))
    )


def _cast_field(field: StructField, target_type: DataType) -> Column:
    """Cast a field, rounding half away from zero. Numeric strings must use ASCII digits and may be space-padded."""
    value = F.col(field.name)
    if field.dataType == target_type or field.dataType != StringType():
        return value.try_cast(target_type)
    if target_type == DateType():
        return parse_iso_date(value)
    trimmed = F.trim(value)
    if isinstance(target_type, DecimalType):
        # Rounding would expand a huge exponent in full. Capping it at three digits gives the same result.
        return F.when(
            trimmed.rlike(_DECIMAL_PATTERN),
            F.regexp_replace(trimmed, _LARGE_EXPONENT_PATTERN, r"$1\999").try_cast(
                target_type
            ),
        )
    return F.when(trimmed.rlike(_INTEGER_PATTERN), trimmed.try_cast(target_type))
