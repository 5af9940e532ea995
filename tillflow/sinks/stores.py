"""Storage backends for ingested events: a Parquet table or a MongoDB collection."""

from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow.sinks.batches import BatchTable
from tillflow.sinks.documents import DocumentCollection, is_mongodb
from tillflow.sources.collections import Collection, build_object_id

_POSITION_COLUMNS = ("msg_partition", "msg_offset")


@dataclass(frozen=True)
class DocumentStore:
    """Stores rows of `schema` as documents keyed by their first column.

    If `layout` is set to one of the shop's collections, the documents use its field names and types, with ids that
    sort in `doc_id` order. They can then be imported like any other documents in that collection.
    """

    collection: DocumentCollection
    schema: StructType
    layout: Collection | None

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch. Replays are idempotent, so the collection does not need to track batch ids."""
        if self.layout:
            object_id = build_object_id(F.lit(0), F.col("doc_id")).alias("_id")
            df = df.select(object_id, *_POSITION_COLUMNS, *self.layout.stored_fields())
        self.collection.upsert(df, df.columns[0])

    def read(self) -> DataFrame:
        if not self.layout:
            return self.collection.read(self.schema)
        documents = self.collection.read(
            f"{self.layout.export.schema}, msg_partition bigint, msg_offset bigint"
        )
        return documents.select(
            F.col("_id").alias("doc_id"),
            *_POSITION_COLUMNS,
            *self.layout.typed_columns(),
        )

    def has_batch(self, batch_id: int) -> bool:
        return False

    def next_batch_id(self) -> int:
        return 0


Store = BatchTable | DocumentStore


def open_store(
    spark: SparkSession,
    location: str,
    schema: StructType,
    layout: Collection | None = None,
) -> Store:
    """Open a MongoDB store for `mongodb://host/database.collection`; treat any other location as a directory."""
    if not is_mongodb(location):
        return BatchTable(spark, location, schema)
    uri = urlsplit(location)
    database, _, collection_name = uri.path.lstrip("/").partition(".")
    if not (database and collection_name):
        raise ValueError("a MongoDB location must end in /<database>.<collection>")
    collection = DocumentCollection(
        spark, uri._replace(path=f"/{database}").geturl(), collection_name
    )
    return DocumentStore(collection, schema, layout)
