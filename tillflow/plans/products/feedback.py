"""Wishlist, rating and review metrics. Redelivered interactions are counted once."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.domain import RATING, REVIEW, WISHLIST_ADDITION
from tillflow.functions.measures import count_labels, safe_divide
from tillflow.functions.text import distinct_words
from tillflow.functions.validation import all_not_null
from tillflow.operators.joins import lookup_join
from tillflow.operators.ranking import get_oldest_per_key, top_n_per_group
from tillflow.scratch import checkpoint

# Sentinel token appended to every review, so that one aggregation counts both terms and reviews.
_ANY_REVIEW = ""


def interaction_counts(interactions: DataFrame) -> DataFrame:
    """Count each product's wishlist additions, reviews, ratings, other interactions and distinct customers."""
    interaction_types = {
        "wishlist_count": WISHLIST_ADDITION,
        "review_count": REVIEW,
        "rating_count": RATING,
    }
    return (
        interactions.filter(all_not_null("product_id"))
        .select("interaction_id", "product_id", "customer_id", "interaction_type")
        .distinct()
        .groupBy("product_id")
        .agg(
            *count_labels("interaction_type", interaction_types),
            F.count_distinct("customer_id").alias("customer_count")
        )
    )


def review_terms(
    interactions: DataFrame,
    products: DataFrame,
    top_n: int = 20,
    min_lift: Fraction = Fraction(3, 2),
) -> DataFrame:
    """Return each category's most frequent review terms among those with a lift of at least `min_lift`.

    A term's `lift` is the share of the category's reviews that contain it divided by the share of all reviews that do.
    """
    reviews = (
        interactions.filter(
            (F.col("interaction_type") == REVIEW) & all_not_null("details")
        )
        .select("interaction_id", "product_id", "details")
        .distinct()
    )
    categories = get_oldest_per_key(products, "product_id", "category").filter(
        all_not_null("category")
    )
    term_counts = checkpoint(
        lookup_join(reviews, categories, ["product_id"], "inner")
        .select(
            "category",
            F.explode(F.array_append(distinct_words("details"), _ANY_REVIEW)).alias(
                "term"
            ),
        )
        .groupBy("category", "term")
        .agg(F.count("*").alias("review_count"))
    )
    category_totals = term_counts.filter(F.col("term") == _ANY_REVIEW).select(
        "category", F.col("review_count").alias("size")
    )
    term_stats = term_counts.filter(F.col("term") != _ANY_REVIEW).withColumns(
        {
            "uses_anywhere": F.sum("review_count").over(Window.partitionBy("term")),
            "all_reviews": category_totals.agg(F.sum("size")).scalar(),
        }
    )
    # Cross-multiply as decimals so that rounding cannot exclude a lift exactly at the threshold.
    observed = F.col("review_count").cast("decimal(38,0)") * F.col("all_reviews")
    expected = F.col("uses_anywhere").cast("decimal(38,0)") * F.col("size")
    high_lift_terms = lookup_join(term_stats, category_totals, ["category"]).filter(
        observed * min_lift.denominator >= expected * min_lift.numerator
    )
    top_terms = top_n_per_group(
        high_lift_terms, ["category"], [F.desc("review_count"), "term"], top_n
    )
    return top_terms.select(
        "category",
        "place",
        "term",
        "review_count",
        safe_divide(observed, expected).alias("lift"),
    )
