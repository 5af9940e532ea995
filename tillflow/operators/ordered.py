"""Order-dependent computations (row numbers, running totals, lag/lead, as-of joins, exact quantiles).

A window function processes each key in a single task, or the whole table if there is no key. These operators
range-partition by key and sort order instead, so a hot key spans many evenly sized partitions. The window runs
within each partition, and one row per partition carries the running result over to the next.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions import ColumnOrName, as_column
from tillflow.functions.validation import all_not_null
from tillflow.operators.unions import union_by_name
from tillflow.scratch import checkpoint
from tillflow.session import get_shuffle_partitions


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` whose partial results can be merged with `combine(earlier, later)`."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: ColumnOrName) -> RunningAggregate:
    """Build a running sum over the preceding rows, which is 0 for the first row."""
    return RunningAggregate(
        as_column(value),
        F.sum,
        lambda earlier, later: F.zeroifnull(earlier) + F.zeroifnull(later),
    )


def max_before(value: ColumnOrName) -> RunningAggregate:
    """Build a running maximum over the preceding rows."""
    return RunningAggregate(as_column(value), F.max, F.greatest)


def last_before(value: ColumnOrName) -> RunningAggregate:
    """Build a running aggregate for the last non-null value in the preceding rows."""
    return RunningAggregate(
        as_column(value),
        lambda column: F.last(column, ignorenulls=True),
        lambda earlier, later: F.coalesce(later, earlier),
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    keep: Column | None = None,
    **measures: RunningAggregate,
) -> DataFrame:
    """Add one column per measure, aggregated over the preceding rows with the same keys, sorted by `order_by`.

    Rows that tie on keys and sort order stay in one partition, so `order_by` should end in a unique column. If
    `keep` is given, all rows contribute but only those that satisfy it are materialised and returned.
    """
    keep = F.lit(True) if keep is None else keep
    partitioned = (
        df.repartitionByRange(*keys, *order_by)
        .withColumn("_slice", F.spark_partition_id())
        .repartitionById(get_shuffle_partitions(df.sparkSession), "_slice")
    )
    preceding_window = (
        Window.partitionBy("_slice", *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_last_in_partition = (
        F.lead("_slice")
        .over(Window.partitionBy("_slice").orderBy(*keys, *order_by))
        .isNull()
    )
    # Spark resamples the range boundaries on each evaluation; checkpoint so both uses see the same partitions.
    partials = checkpoint(
        partitioned.withColumns(
            {
                name: m.aggregate(m.value).over(preceding_window)
                for name, m in measures.items()
            }
        )
        .withColumn("_ends_slice", is_last_in_partition)
        .filter(keep | F.col("_ends_slice"))
    )

    carry_window = Window.partitionBy(*keys).orderBy("_slice")
    carry_columns = [
        m.aggregate(m.combine(F.col(name), m.value)).over(carry_window).alias(name)
        for name, m in measures.items()
    ]
    carry_rows = partials.filter("_ends_slice").select(
        F.struct((F.col("_slice") + 1).alias("_slice"), *keys, *carry_columns).alias(
            "_carry"
        )
    )
    carry = F.col("_carry")
    join_condition = [carry[name].eqNullSafe(F.col(name)) for name in ("_slice", *keys)]
    results = [
        m.combine(carry[name], F.col(name)).alias(name) for name, m in measures.items()
    ]
    # Safe to broadcast: there is one carry row per shuffle partition, regardless of data size.
    return (
        partials.filter(keep)
        .join(F.broadcast(carry_rows), join_condition, "left")
        .select(*df.columns, *results)
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add consecutive row numbers from 1 as `output_col`. A unique `order_by` makes the result deterministic.

    Rows are numbered within each sorted partition, then offset by the sizes of the preceding partitions.
    """
    numbered = checkpoint(
        df.orderBy(*order_by).withColumns(
            {
                "_slice": F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = numbered.groupBy("_slice").agg(
        F.count("*").alias("size"), F.max(output_col).alias("last")
    )
    offset = F.sum("size").over(Window.orderBy("_slice")) - F.col("last")
    # Safe to broadcast: there is one offset per shuffle partition, regardless of data size.
    offsets = F.broadcast(partition_stats.select("_slice", offset.alias("_shift")))
    return numbered.join(offsets, "_slice").select(
        *df.columns, (F.col(output_col) + F.col("_shift")).alias(output_col)
    )


def as_of_join(
    probes: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    forward: bool = False,
) -> DataFrame:
    """Add `value_col` to each probe row from the latest history row with the same keys at or before its `time_col`.

    With `forward`, use the earliest row at or after it. `history` must have the keys, `time_col`, `value_col` and
    a unique `doc_id`; timestamp ties are broken by highest `doc_id`. Null keys or timestamps never match.
    """
    timeline = history.filter(all_not_null(*keys, time_col)).select(
        *keys,
        time_col,
        value_col,
        F.lit(False).alias("_is_probe"),
        F.col("doc_id").alias("_tie"),
    )
    timeline = timeline.unionByName(
        probes.withColumns(
            {"_is_probe": F.lit(True), "_tie": F.xxhash64(*probes.columns)}
        ),
        allowMissingColumns=True,
    )
    time_order = (
        F.desc_nulls_first(time_col) if forward else F.asc_nulls_first(time_col)
    )
    matched = with_running_aggregates(
        timeline,
        keys,
        [time_order, "_is_probe", "_tie"],
        keep=F.col("_is_probe"),
        _match=last_before(value_col),
    )
    return matched.select(*probes.columns, F.col("_match").alias(value_col))


def compute_exact_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, Fraction],
    *extra_aggregates: Column,
) -> DataFrame:
    """Compute each named quantile q as the value at rank ceil(q * n) in each group of n values.

    `histogram` has one row per group and distinct non-null `value`, with its `frequency`. `extra_aggregates` are
    computed over these rows and returned before the quantile columns.
    """
    # A group's total has a null value, so it sorts first and propagates to later rows, avoiding a skewed join.
    totals = histogram.groupBy(*keys).agg(F.sum("frequency").alias("_total"))
    ranked = with_running_aggregates(
        union_by_name(totals, histogram),
        keys,
        ["value"],
        keep=all_not_null("value"),
        _below=sum_before("frequency"),
        _size=max_before("_total"),
    )
    cumulative_count = F.col("_below") + F.col("frequency")
    quantile_columns = [
        value_at_quantile(quantile, cumulative_count, F.col("_size")).alias(name)
        for name, quantile in quantiles.items()
    ]
    return ranked.groupBy(*keys).agg(*extra_aggregates, *quantile_columns)


def value_at_quantile(
    quantile: Fraction, cumulative_count: Column, total_count: Column
) -> Column:
    """Aggregate a histogram to the smallest `value` whose `cumulative_count` is at least `quantile * total_count`."""
    return F.min(
        F.when(
            cumulative_count * quantile.denominator >= total_count * quantile.numerator,
            F.col("value"),
        )
    )
