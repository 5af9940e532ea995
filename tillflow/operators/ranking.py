"""Select the top rows per group. Each task keeps only its local top rows before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions import ColumnOrName


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, ranked from 1 in `place`. `order_by` must break all ties.

    Spark limits each group on the map side for `n` up to `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= n)


def get_oldest_per_key(documents: DataFrame, key: str, *columns: str) -> DataFrame:
    """Deduplicate a master table by `key`, keeping `columns` from the oldest document (the one a lookup returns)."""
    oldest = F.min_by(F.struct(*columns), "doc_id")
    return documents.groupBy(key).agg(oldest.alias("oldest")).select(key, "oldest.*")


def rows_differ(*columns: str) -> Column:
    """Return an aggregate that is true if any two rows in the group differ in `columns`, using null-safe comparison."""
    values = F.struct(*columns)
    return F.min(values) != F.max(values)
