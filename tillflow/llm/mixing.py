"""Mix sources to target weights by entropy balancing (Hainmueller, 2012), using only DataFrame operations.

Sampling rates minimise the relative entropy to sampling each document once, subject to each source meeting its
target word count and no rate exceeding a cap. A document of n words gets the rate r = min(cap, exp(tilt * n)),
where a source's tilt is the dual variable of its constraint. The tilts are solved by Newton's method over a
histogram of document sizes, and the rates are then rounded to integer copy counts.

The tilt applies per word, so long documents deviate most from one copy: changing their rate moves the most words.
"""

from collections.abc import Sequence
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.measures import total
from tillflow.llm.sampling import uniform
from tillflow.operators.joins import lookup_join
from tillflow.operators.ordered import (
    with_running_aggregates,
    with_row_number,
    sum_before,
)
from tillflow.scratch import scratch_table

_MAX_NEWTON_STEPS = 200
_RELATIVE_TOLERANCE = 1e-6
_MIX_COLUMNS = ("source_size", "target", "rate", "copies")


def with_word_counts(documents: DataFrame) -> DataFrame:
    """Add `size`, the number of words delimited by ASCII whitespace, or 0 for null text."""
    return documents.withColumn(
        "size",
        F.zeroifnull(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))).cast("long"),
    )


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `cycle`, ordering sources by code point with nulls last."""
    ranked = with_row_number(
        documents.select("source").distinct(), [F.asc_nulls_last("source")], "rank"
    )
    cycle_index = F.pmod(F.col("rank") - 1, F.lit(len(cycle))).cast("int")
    return ranked.select(
        "source",
        F.lit([float(weight) for weight in cycle])[cycle_index].alias("weight"),
    )


def plan_mix(
    documents: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Build a sampling plan with one row per source from documents with `doc_id`, `source` and `size`.

    `budget` times the total word count is allocated across sources by `weights` (`source`, `weight`). Each target is
    capped at `max_copies` times the source size, and the excess is redistributed by weight. A null source is treated
    like any other, and sources without a positive weight get a target of 0. `documents` is scanned multiple times.
    """
    if max_copies < 1 or budget < 0:
        raise ValueError(
            "max_copies must be at least 1, and the budget must not be negative"
        )
    keyed_docs = documents.select(_source_key(), "size", _random_draw())
    histogram = scratch_table(
        keyed_docs.groupBy("key", "size").agg(F.sum("size").alias("words"))
    )
    sources = histogram.groupBy("key").agg(
        F.sum("words").alias("source_size"),
        F.min(F.nullifzero("size")).alias("shortest"),
        F.max(F.nullifzero("size")).alias("longest"),
    )
    weighted_sources = sources.join(
        weights.groupBy(_source_key()).agg(F.max("weight").alias("weight")),
        "key",
        "left",
    )
    weighted_sources = scratch_table(
        weighted_sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    tilts = _solve_tilts(
        histogram, _allocate_targets(weighted_sources, budget, max_copies), max_copies
    )
    return scratch_table(
        tilts.join(_compute_rank_cutoffs(keyed_docs, tilts), "key", "left")
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the source's `source_size` and `target` to each row, with its sampling `rate` and integer `copies`.

    Rates are rounded up or down so that each source is within half a document of its target. Rounding is
    deterministic by document ID, so reruns and duplicate rows get the same result. Documents with no words get
    zero copies. Existing output columns are overwritten, and empty input gives empty output.
    """
    packed = documents.select(
        _source_key(), "size", _random_draw(), F.struct("*").alias("document")
    )
    with_rates = lookup_join(packed, plan, ["key"]).withColumn("rate", _sampling_rate())
    rounds_up = F.coalesce(_pareto_rank() <= F.col("last_turn"), F.lit(False))
    with_copies = with_rates.withColumn(
        "copies", F.floor("rate").cast("int") + rounds_up.cast("int")
    )
    document = F.col("document")
    for name in _MIX_COLUMNS:
        document = document.withField(name, F.col(name))
    return with_copies.select(document.alias("document")).select("document.*")


def mix_sources(
    documents: DataFrame, weights: DataFrame, budget: float = 1.0, max_copies: int = 4
) -> DataFrame:
    """Resample the corpus, emitting each document unchanged once per copy assigned by `plan_mix` and `apply_mix`."""
    with_sizes = with_word_counts(
        documents.select("doc_id", "source", "text", F.struct("*").alias("original"))
    )
    plan = plan_mix(
        scratch_table(with_sizes.select("doc_id", "source", "size")),
        weights,
        budget,
        max_copies,
    )
    with_copies = apply_mix(with_sizes.drop("text"), plan)
    return with_copies.select(
        "original", F.explode(F.array_repeat(F.lit(0), "copies"))
    ).select("original.*")


def _source_key() -> Column:
    """Return a null-safe join key for `source`."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key")


def _random_draw() -> Column:
    return uniform("mix", F.col("doc_id").cast("long")).alias("draw")


def _allocate_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Allocate targets by water-filling: raise words per unit weight until uncapped sources use up the budget."""
    weight = F.col("weight")
    capacity = (max_copies * F.col("source_size")).cast("double")
    level = 0.0
    while True:
        is_capped = weight * level >= capacity
        total_words, capped_words, uncapped_weight = sources.agg(
            total("source_size"),
            total(F.when(is_capped, capacity)),
            total(F.when(~is_capped, weight)),
        ).first()
        next_level = (
            (budget * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(weight * level, capacity))
        level = next_level


def _sampling_rate() -> Column:
    exponent = F.col("tilt") * F.col("size")
    cap = F.col("cap")
    return (
        F.when(F.col("size") == 0, 0.0)
        .when(exponent >= F.log(cap), cap)
        .otherwise(F.exp(exponent))
    )


def _solve_tilts(
    histogram: DataFrame, sources: DataFrame, max_copies: int
) -> DataFrame:
    """Solve for each source's `tilt`. The dual is separable by source, so their Newton steps run in parallel."""
    target = F.col("target")
    tilt = F.col("tilt")
    supply = F.col("supply")
    # The optimal tilt is infinite when the target is zero or the source's full capacity.
    boundary_tilt = F.when(target == 0, float("-inf")).when(
        target >= max_copies * F.col("source_size"), float("inf")
    )
    # The mean rate lies between the rates of the shortest and longest documents, which brackets the tilt.
    bracket = [
        F.log(F.try_divide(target, "source_size")) / F.col(size)
        for size in ("shortest", "longest")
    ]
    state = sources.select(
        "key",
        "source_size",
        "target",
        F.lit(float(max_copies)).alias("cap"),
        F.coalesce(boundary_tilt, bracket[1]).alias("tilt"),
        F.least(*bracket).alias("low"),
        F.greatest(*bracket).alias("high"),
    )

    converged = F.abs(supply - target) <= _RELATIVE_TOLERANCE * target
    low = F.when(supply < target, tilt).otherwise(F.col("low"))
    high = F.when(supply > target, tilt).otherwise(F.col("high"))
    # The dual's gradient is supply - target. Find its root on a log scale, where supply is nearly linear.
    newton_tilt = tilt - F.try_divide(
        F.log(F.try_divide(supply, target)) * supply, "curvature"
    )
    next_tilt = (
        F.when(converged, tilt)
        .when(newton_tilt.between(low, high), newton_tilt)
        .otherwise((low + high) / 2)
    )
    expected_words = F.col("words") * _sampling_rate()
    uncapped = tilt * F.col("size") < log(max_copies)
    state = scratch_table(state)
    for _ in range(_MAX_NEWTON_STEPS):
        totals = (
            lookup_join(histogram, state, ["key"], "inner")
            .groupBy(*state.columns)
            .agg(
                F.sum(expected_words).alias("supply"),
                total(F.when(uncapped, expected_words * F.col("size"))).alias(
                    "curvature"
                ),
            )
        )
        updated = scratch_table(
            totals.withColumns(
                {"tilt": next_tilt, "low": low, "high": high, "solved": converged}
            )
        )
        if updated.filter(~F.col("solved")).count() == 0:
            # Round to single precision to drop the trailing digits, which depend on Spark's summation order.
            rounded_tilt = tilt.cast("float").cast("double")
            return updated.select(
                "key", "source_size", "target", "cap", rounded_tilt.alias("tilt")
            )
        state = updated.select(*state.columns)
    raise ArithmeticError(f"the tilts did not converge in {_MAX_NEWTON_STEPS} steps")


def _pareto_rank() -> Column:
    """Return the Pareto sampling rank (Rosén, 1997).

    In this order, each rate is rounded up with a probability given by its fractional part.
    """
    fraction = F.col("rate") - F.floor("rate")
    draw = F.col("draw")
    return F.try_divide(draw / (1 - draw) * (1 - fraction), fraction)


def _compute_rank_cutoffs(documents: DataFrame, tilts: DataFrame) -> DataFrame:
    """Compute `last_turn`, the inclusive rank cutoff for rounding up that brings each source closest to its target."""
    with_rates = lookup_join(documents, tilts, ["key"], "inner").withColumn(
        "rate", _sampling_rate()
    )
    # Words from the integer part of each rate get a null rank, so they sort first within each source.
    contributions = F.array(
        F.struct(
            F.lit(None).cast("double").alias("turn"),
            (F.floor("rate") * F.col("size")).alias("words"),
        ),
        F.struct(
            _pareto_rank().alias("turn"),
            F.when(_pareto_rank().isNotNull(), F.col("size")).alias("words"),
        ),
    )
    words_by_rank = with_rates.select("key", "target", F.inline(contributions)).groupBy(
        "key", "target", "turn"
    )
    words_by_rank = scratch_table(words_by_rank.agg(F.sum("words").alias("words")))
    running_totals = with_running_aggregates(
        words_by_rank, ["key"], ["turn"], before=sum_before("words")
    )
    within_cutoff = running_totals.filter(
        F.col("before") + F.col("words") / 2 < F.col("target")
    )
    return within_cutoff.groupBy("key").agg(F.max("turn").alias("last_turn"))
