"""Date spines for filling gaps in daily time series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def build_date_spine(df: DataFrame, date_col: str, *keys: str) -> DataFrame:
    """Return one row per day across the full `date_col` range of `df`, for each distinct value of `keys`."""
    date_range = df.agg(F.sequence(F.min(date_col), F.max(date_col)).alias("_days"))
    if keys:
        date_range = (
            df.select(*keys).distinct().withColumn("_days", date_range.scalar())
        )
    return date_range.select(*keys, F.explode("_days").alias(date_col))
