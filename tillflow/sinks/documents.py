"""Read and write MongoDB collections. Requires the MongoDB Spark connector, version 10 or later, on the classpath."""

from dataclasses import dataclass, field
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MONGODB_FORMAT = "mongodb"


def is_mongodb(location: str) -> bool:
    return urlsplit(location).scheme in ("mongodb", "mongodb+srv")


@dataclass(frozen=True)
class DocumentCollection:
    """A collection in the MongoDB database at `uri`, such as `mongodb://host/shop`."""

    spark: SparkSession
    uri: str = field(repr=False)
    name: str

    def read(self, schema: str | StructType) -> DataFrame:
        return (
            self.spark.read.format(MONGODB_FORMAT)
            .options(**self._options())
            .schema(schema)
            .load()
        )

    def upsert(self, df: DataFrame, key: str = "_id") -> None:
        """Upsert each row using `key` as its `_id`, replacing any existing document with that ID."""
        self._write(df, key, "append")

    def replace(self, df: DataFrame, key: str) -> None:
        """Overwrite the entire collection with `df`."""
        self._write(df, key, "overwrite")

    def _write(self, df: DataFrame, key: str, mode: str) -> None:
        writer = df.withColumn("_id", F.col(key)).write.format(MONGODB_FORMAT)
        writer.options(**self._options(), operationType="replace").mode(mode).save()

    def _options(self) -> dict[str, str]:
        return {
            "connection.uri": self.uri,
            "database": urlsplit(self.uri).path.lstrip("/"),
            "collection": self.name,
        }
