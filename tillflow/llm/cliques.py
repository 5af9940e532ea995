"""Find cliques of mutually similar texts without pairwise comparisons.

Take any set of c n-grams as a centroid. Two texts containing s and s' of them share at least s + s' - c. For texts with
n and n' n-grams, a Jaccard similarity of t means sharing t / (1 + t) * (n + n'). Any two texts that each satisfy
(1 + t) * (2s - c) >= 2tn therefore meet the threshold. A poor centroid shrinks the clique but adds no false positives.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.joins import lookup_join
from tillflow.scratch import scratch_table

_CENTROID_SAMPLE_SIZE = 7


def find_cliques(members: DataFrame, threshold: float) -> DataFrame:
    """Return the clique of texts near each component's centroid.

    Each output row has a `member`, the clique's minimum id as `leader`, and `links`, the number of rows represented
    by the clique's other members.

    `members` holds each `member` with its component's `leader`, its distinct `ngrams` and the number of `rows` it
    represents. It is scanned several times.
    """
    numerator, denominator = Fraction(threshold).limit_denominator().as_integer_ratio()
    overlap, ngram_count = (
        F.size(ngrams).cast("long")
        for ngrams in (F.array_intersect("ngrams", "centre"), "ngrams")
    )
    is_near_centroid = (denominator + numerator) * (
        2 * overlap - F.size("centre")
    ) >= 2 * numerator * ngram_count
    grouped = lookup_join(
        members, _compute_centroids(members), ["leader"], "inner"
    ).groupBy("leader", "member")
    clique_members = scratch_table(
        grouped.agg(
            F.max("rows").alias("rows"), F.bool_and(is_near_centroid).alias("near")
        ).filter("near")
    )
    clique_stats = clique_members.groupBy("leader").agg(
        F.min("member").alias("least"), F.sum("rows").alias("all_rows")
    )
    joined = lookup_join(
        clique_members, scratch_table(clique_stats), ["leader"], "inner"
    )
    return joined.select(
        "member",
        F.col("least").alias("leader"),
        (F.col("all_rows") - F.col("rows")).alias("links"),
    )


def _compute_centroids(members: DataFrame) -> DataFrame:
    """Return the n-grams found in a majority of sampled members per `leader`, which drops member-specific n-grams."""
    bucket = F.pmod(F.xxhash64("member"), F.lit(_CENTROID_SAMPLE_SIZE))
    sampled = members.groupBy("leader", bucket).agg(
        F.min_by("ngrams", "member").alias("ngrams")
    )
    pooled_ngrams = sampled.groupBy("leader").agg(
        F.sort_array(F.flatten(F.collect_list("ngrams"))).alias("votes"),
        (F.count("*") / 2).cast("int").alias("half"),
    )
    majority_ngrams = F.filter(
        "votes", lambda ngram, i: ngram == F.get("votes", i + F.col("half"))
    )
    return scratch_table(
        pooled_ngrams.select(
            "leader", F.array_distinct(majority_ngrams).alias("centre")
        )
    )
