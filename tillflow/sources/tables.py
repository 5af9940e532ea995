"""The shop's table definitions. Each is a Parquet file or directory named `<table>.parquet` in one data directory.

Schemas are declared, not inferred. Timestamps are stored as UTC without a time zone; reading them as `timestamp`
gives the same instant in any session time zone.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import files
from tillflow.functions.times import utc_midnight

MESSAGE_SCHEMA = """
    msg_offset bigint, msg_partition bigint, topic string, msg_time timestamp, msg_key binary, msg_value binary
"""


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file, or all files under a directory recursively."""
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)


def read_files(spark: SparkSession, uris: Iterable[str], schema: str) -> DataFrame:
    """Read specific Parquet files, given their URIs from `DataFrame.inputFiles`."""
    paths = (re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri)) for uri in uris)
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)


def file_key(address: str) -> str:
    """Return the path component of a file URI, which is the same across the URI forms that Spark reports."""
    return urlsplit(address).path


def stream_parquet(
    spark: SparkSession, path: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive, oldest first and at most `max_files` per micro-batch."""
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so wrap a single file name in a glob that matches only it.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


@dataclass(frozen=True)
class Period:
    """A data directory with events filtered to the UTC dates from `since` (inclusive) to `until` (exclusive)."""

    data_dir: str
    since: date = date.min
    until: date = date.max


DataFolder = str | Period


@dataclass(frozen=True)
class Table:
    """A table definition. For event tables, `time` names the event-time column."""

    name: str
    schema: str
    time: str | None = None

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def copy_path(self, spark: SparkSession, data_dir: str, output_dir: str) -> str:
        """Return the path for a job's copy of the table, so that `output_dir` has the same layout as `data_dir`."""
        if files.is_same_path(spark, data_dir, output_dir):
            raise ValueError(
                f"{self.name} cannot be copied into itself; choose another output folder"
            )
        return self.path(output_dir)

    def read(self, spark: SparkSession, data_dir: DataFolder) -> DataFrame:
        if isinstance(data_dir, Period):
            return (
                self._during(spark, data_dir)
                if self.time
                else self.read(spark, data_dir.data_dir)
            )
        return read_parquet(spark, self.path(data_dir), self.schema)

    def stream(
        self, spark: SparkSession, data_dir: str, max_files: int | None = None
    ) -> DataFrame:
        return stream_parquet(spark, self.path(data_dir), self.schema, max_files)

    def _during(self, spark: SparkSession, period: Period) -> DataFrame:
        """Read a date range, skipping data by partition pruning for monthly archives or Parquet statistics otherwise."""
        path = self.path(period.data_dir)
        event_time = F.col(self.time)
        if files.has_children(spark, path, "event_month="):
            archive_df = spark.read.schema(f"{self.schema}, event_month date").parquet(
                path
            )
            df = archive_df.filter(
                F.col("event_month").between(period.since.replace(day=1), period.until)
            )
        else:
            df = read_parquet(spark, path, self.schema)
        return df.filter(
            (event_time >= utc_midnight(period.since))
            & (event_time < utc_midnight(period.until))
        ).drop("event_month")


# Master data. `doc_id` is unique; the customer and product ids are not.
CUSTOMERS = Table(
    "shop_customers",
    """doc_id bigint, customer_id bigint, customer_name string, email string, address string, age int,
    gender string, account_created date""",
)
PRODUCTS = Table(
    "shop_products",
    """doc_id bigint, product_id bigint, product_name string, category string, price decimal(12,2),
    supplier string, rating decimal(2,1)""",
)

# Stored events. All columns are nullable except `doc_id` and `processing_time`, or the leading string id.
TRANSACTIONS = Table(
    "shop_transactions",
    """doc_id bigint, transaction_id bigint, customer_id bigint, product_id bigint, pname string,
    category string, price decimal(12,2), supplier string, quantity int, date_time timestamp, status string,
    payment_method string, country string, region string, processing_time timestamp""",
    "date_time",
)
VIEWS = Table(
    "product_views",
    """doc_id bigint, view_id bigint, customer_id bigint, product_id bigint, cname string, pname string,
    category string, price decimal(12,2), supplier string, event_time timestamp, view_duration int,
    processing_time timestamp""",
    "event_time",
)
INTERACTIONS = Table(
    "user_interactions",
    """interaction_id string, customer_id bigint, product_id bigint, event_time timestamp,
    interaction_type string, details string""",
    "event_time",
)
LOGS = Table(
    "system_logs",
    "log_id string, event_time timestamp, log_level string, message string",
    "event_time",
)

# File-backed versions of the two topics.
TRANSACTION_MESSAGES = Table("transaction_messages", MESSAGE_SCHEMA, "msg_time")
VIEW_MESSAGES = Table("view_messages", MESSAGE_SCHEMA, "msg_time")

# Raw requests, before id assignment and enrichment. Rows that share the leading id are exact duplicates.
RAW_PURCHASES = Table(
    "raw_purchases",
    """request_id bigint, customer_id string, product_id bigint, quantity int, date_time string, status string,
    payment_method string, country string, received_time timestamp""",
)
RAW_VIEWS = Table(
    "raw_views",
    """request_id bigint, customer_id bigint, product_id bigint, event_time timestamp, view_duration int,
    received_time timestamp""",
)
SIGNUPS = Table(
    "customer_signups",
    "signup_id bigint, customer_name string, address string, age int, gender string, account_created string",
)
PRODUCT_FEED = Table(
    "product_feed",
    """feed_id bigint, product_id bigint, product_name string, category string, price decimal(12,4),
    supplier string, rating decimal(3,2), feed_time timestamp""",
)

# Exports of the document store's collections, which store some ids and prices as strings. `export_id` is unique;
# for each `_id`, the row with the highest `export_id` is the current version.
CUSTOMER_DOCUMENTS = Table(
    "customer_documents",
    """export_id bigint, _id string, customer_id bigint, name string, email string, location string, age int,
    gender string, account_created string""",
)
PRODUCT_DOCUMENTS = Table(
    "product_documents",
    """export_id bigint, _id string, product_id bigint, name string, category string, price double, supplier string,
    rating double""",
)
TRANSACTION_DOCUMENTS = Table(
    "transaction_documents",
    """export_id bigint, _id string, transaction_id bigint, customer_id string, product_id bigint, pname string,
    category string, price double, supplier string, quantity int, date_time timestamp, status string,
    payment_method string, country string, region string, processingTime timestamp""",
)
VIEW_DOCUMENTS = Table(
    "view_documents",
    """export_id bigint, _id string, view_id string, customer_id string, product_id string, cname string,
    pname string, category string, price string, supplier string, timestamp timestamp, view_duration int,
    processingTime timestamp""",
)

ALL_TABLES = (
    CUSTOMERS,
    PRODUCTS,
    TRANSACTIONS,
    VIEWS,
    INTERACTIONS,
    LOGS,
    TRANSACTION_MESSAGES,
    VIEW_MESSAGES,
    RAW_PURCHASES,
    RAW_VIEWS,
    SIGNUPS,
    PRODUCT_FEED,
    CUSTOMER_DOCUMENTS,
    PRODUCT_DOCUMENTS,
    TRANSACTION_DOCUMENTS,
    VIEW_DOCUMENTS,
)
