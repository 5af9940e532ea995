"""Lossless CSV output with round-trip verification."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow.scratch import checkpoint
from tillflow.sinks import WriteVerificationError

# RFC 4180 quoting, with no whitespace trimming. Nulls are written as empty fields and empty strings as "".
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def write_checked_csv(df: DataFrame, folder: str) -> DataFrame:
    """Write `df` as CSV and return the data read back; raise if the row count or checksum differs."""
    df = checkpoint(df)
    df.write.options(**CSV_DIALECT).csv(folder)
    read_back = read_csv(df.sparkSession, folder, df.schema)
    if _compute_count_and_checksum(read_back) != _compute_count_and_checksum(df):
        raise WriteVerificationError(
            f"the CSV files in {folder} differ from the rows written to them"
        )
    return read_back


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    # Spark reads both an empty field and `nullValue` as null, so use a sentinel that never occurs in the data.
    reader = spark.read.options(
        **CSV_DIALECT, multiLine=True, mode="FAILFAST", nullValue=uuid.uuid4().hex
    )
    return reader.schema(schema).csv(folder)


def _compute_count_and_checksum(df: DataFrame) -> tuple:
    """Return the row count and an order-independent checksum. `xxhash64` skips nulls, so null flags are hashed too."""
    row_hash = F.xxhash64(*df.columns, *(F.isnull(name) for name in df.columns))
    return tuple(df.agg(F.count("*"), F.sum(row_hash.cast("decimal(38,0)"))).first())
