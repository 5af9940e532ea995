"""Column expressions for row-level validation."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Check that all `columns` are non-null. Unlike `dropna`, this predicate is pushed down to Parquet scans."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns))


def first_failed_rule(**rules: Column) -> Column:
    """Return the name of the first rule that evaluates to false or null, or null if all rules pass."""
    return F.coalesce(
        *(
            F.when(~condition.eqNullSafe(True), name)
            for name, condition in rules.items()
        )
    )


def is_accepted() -> Column:
    """Check that the row has no rejection `reason`."""
    return F.col("reason").isNull()
