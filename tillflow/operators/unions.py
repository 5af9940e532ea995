"""Union multiple DataFrames."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables with `union_by_name`, adding each row's table name as a leading `source_table` column."""
    return union_by_name(
        *(
            df.select(F.lit(name).alias("source_table"), "*")
            for name, df in tables.items()
        )
    )
