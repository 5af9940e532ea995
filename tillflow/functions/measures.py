"""Metric definitions shared by all reports: sale predicates, purchase amounts and null-safe aggregates."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.domain import CANCELED, COMPLETED
from tillflow.functions import ColumnOrName, as_column

PRICE_TYPE = "decimal(12,2)"
MONEY_TYPE = "decimal(38,2)"


def is_sale() -> Column:
    return F.col("status") == COMPLETED


def is_canceled() -> Column:
    return F.col("status") == CANCELED


def purchase_amount() -> Column:
    """Return price times quantity, or null if either is null."""
    return F.col("price") * F.col("quantity")


def total(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_money(value: ColumnOrName) -> Column:
    return total(value).cast(MONEY_TYPE)


def sales_measures() -> list[Column]:
    """Return the `sale_count`, `units` and `revenue` aggregates, assuming every input row is a sale."""
    return [
        F.count("*").alias("sale_count"),
        total("quantity").alias("units"),
        sum_money(purchase_amount()).alias("revenue"),
    ]


def activity_measures() -> list[Column]:
    """Return the five dashboard aggregates for a union of views and purchases, distinguished by `is_view`."""
    return [
        F.count_if("is_view").alias("view_count"),
        F.count_if(~F.col("is_view")).alias("transaction_count"),
        F.count_if(is_sale()).alias("sale_count"),
        total(F.when(is_sale(), F.col("quantity"))).alias("units"),
        sum_money(F.when(is_sale(), purchase_amount())).alias("revenue"),
    ]


def count_labels(column: str, labels: Mapping[str, str]) -> list[Column]:
    """Return one count per label, aliased by its key, plus `other_count` for all other values including null."""
    counts = [
        F.count_if(F.col(column) == label).alias(name) for name, label in labels.items()
    ]
    return [
        *counts,
        (F.count("*") - F.count_if(F.col(column).isin(*labels.values()))).alias(
            "other_count"
        ),
    ]


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null when the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def floor_divide(dividend: Column, divisor: Column) -> Column:
    """Perform exact integer division, rounding toward negative infinity. The divisor must be positive."""
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)
