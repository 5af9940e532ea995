"""Next-purchase product recommendations for each buyer.

A product's score for a customer is a weighted sum of three terms: how often other customers transition to it from
products this customer interacted with, the customer's own interest in it, and its popularity among all buyers.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.measures import is_sale, safe_divide, total
from tillflow.functions.times import utc_midnight
from tillflow.functions.validation import all_not_null
from tillflow.operators.joins import lookup_join
from tillflow.operators.ordered import (
    with_running_aggregates,
    with_row_number,
    sum_before,
)
from tillflow.operators.ranking import top_n_per_group
from tillflow.operators.unions import union_by_name
from tillflow.plans.graphs.paths import product_links, product_steps, views_and_sales
from tillflow.scratch import checkpoint, resolve_output_folder, scratch_table
from tillflow.sinks.versions import VersionedFolder, write_table
from tillflow.sources.tables import TRANSACTIONS, VIEWS

OWN_INTEREST_WEIGHT = 0.1
POPULARITY_WEIGHT = 0.5

_CUSTOMER_PRODUCT_KEYS = ["customer_id", "product_id"]
_RANKS_PER_ROW = 1_000

# Approximate number of rules per shard when distributing a product's rules across tasks.
_RULES_PER_SHARD = 100

# A customer's candidates are distributed across tasks, with one salt bucket per roughly this many interests.
_INTERESTS_PER_PART = 1_000

# Number of rules applied per product in the first iteration, and its multiplier for each subsequent iteration.
# These affect runtime only, not the recommendations.
_FIRST_DEPTH = 32
_DEPTH_GROWTH_FACTOR = 8


def learn_rules(steps: DataFrame, min_support: int) -> DataFrame:
    """Learn `source` to `target` product rules, with their share of the source's link weight as `confidence`."""
    links = scratch_table(product_links(steps))
    totals = links.groupBy("source").agg(F.sum("weight").alias("all_weight"))
    frequent_links = lookup_join(
        links.filter(F.col("weight") >= min_support), totals, ["source"]
    )
    return frequent_links.select(
        "source", "target", safe_divide("weight", "all_weight").alias("confidence")
    )


def follow_rules(interests: DataFrame, rules: DataFrame) -> DataFrame:
    """Join interests to rules on `source`, sharding the join because best sellers skew both sides."""
    shard_counts = scratch_table(
        rules.groupBy("source").agg(
            F.ceil(F.count("*") / _RULES_PER_SHARD).alias("shards")
        )
    )
    sharded_rules = lookup_join(rules, shard_counts, ["source"]).withColumn(
        "shard", F.pmod(F.xxhash64("target"), F.col("shards"))
    )
    all_shards = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    replicated_interests = lookup_join(
        interests, shard_counts, ["source"], "inner"
    ).withColumn("shard", all_shards)
    return lookup_join(
        replicated_interests.drop("shards"),
        scratch_table(sharded_rules.drop("shards")),
        ["source", "shard"],
        "inner",
    )


def compute_buyer_interests(steps: DataFrame, buyers: DataFrame) -> DataFrame:
    """Compute each buyer's `interest` in each `source` product as its share of their views and purchases."""
    interactions = scratch_table(
        steps.groupBy("customer_id", F.col("target").alias("source")).count()
    )
    totals = (
        interactions.groupBy("customer_id")
        .agg(F.sum("count").alias("all_count"))
        .join(buyers, "customer_id", "semi")
    )
    interests = lookup_join(
        interactions, scratch_table(totals), ["customer_id"], "inner"
    )
    return interests.select(
        "customer_id", "source", safe_divide("count", "all_count").alias("interest")
    )


def best_sellers(owned: DataFrame) -> DataFrame:
    """Return sold products with their `rank` by distinct buyer count and their share of the total as `popularity`."""
    ranked = with_row_number(
        owned.groupBy("product_id").count(), [F.desc("count"), "product_id"], "rank"
    )
    return ranked.select(
        "product_id",
        "rank",
        safe_divide("count", owned.agg(F.count("*")).scalar()).alias("popularity"),
    )


def get_popular_candidates(
    owned: DataFrame, ranking: DataFrame, count: int
) -> DataFrame:
    """Return each buyer's top `count` unowned best sellers. Their rank is at most `count` + the number owned."""
    depths = owned.groupBy("customer_id").agg((F.count("*") + count).alias("depth"))
    # Explode in two steps, so that no row holds all the ranks of a customer who owns most of the catalogue.
    chunk_starts = depths.withColumn(
        "start", F.explode(F.sequence(F.lit(1), "depth", F.lit(_RANKS_PER_ROW)))
    )
    ranks = F.sequence("start", F.least(F.col("start") + (_RANKS_PER_ROW - 1), "depth"))
    candidates = lookup_join(
        chunk_starts.select("customer_id", F.explode(ranks).alias("rank")),
        ranking,
        ["rank"],
        "inner",
    )
    top_candidates = top_n_per_group(
        candidates.join(owned, _CUSTOMER_PRODUCT_KEYS, "anti"),
        ["customer_id"],
        ["rank"],
        count,
    )
    return top_candidates.select(*_CUSTOMER_PRODUCT_KEYS, "place", "popularity")


def recommend(
    interests: DataFrame,
    rules: DataFrame,
    popular: DataFrame,
    owned: DataFrame,
    ranking: DataFrame,
    count: int,
) -> DataFrame:
    """Return each buyer's `count` highest-scoring products among all sold products they do not own.

    Most customers interact with a best seller, which has a rule for most products, so applying every rule would
    cross join customers and products. As in the threshold algorithm (Fagin, Lotem and Naor, 2003), each product's
    rules are applied in descending confidence up to a depth limit, and the next rule gives an upper bound on what
    any remaining rule can add. The top candidates are then scored exactly, using all rules. A customer's list is
    final once no other product can enter it; unresolved customers are reprocessed at a greater depth.
    """
    sold_products = ranking.select(F.col("product_id").alias("target"), "popularity")
    eligible_rules = lookup_join(rules, sold_products, ["target"], "inner")
    confidence_order = [F.desc("confidence"), "target"]
    rules = scratch_table(
        with_running_aggregates(
            eligible_rules, ["source"], confidence_order, stronger=sum_before(F.lit(1))
        )
    )
    own_interest = (F.col("interest") * OWN_INTEREST_WEIGHT).alias("evidence")
    direct_evidence = interests.select(
        "customer_id", F.col("source").alias("product_id"), own_interest
    )
    direct_evidence = lookup_join(
        direct_evidence, ranking.drop("rank"), ["product_id"], "inner"
    )
    base_candidates = union_by_name(
        direct_evidence,
        popular.drop("place"),
        owned.withColumn("is_owned", F.lit(True)),
    )
    salt_counts = interests.groupBy("customer_id").agg(
        F.ceil(F.count("*") / _INTERESTS_PER_PART).alias("parts")
    )
    salt_counts = scratch_table(salt_counts.filter(F.col("parts") > 1))

    results, depth = [], _FIRST_DEPTH
    while True:
        length = count + depth // 4
        next_rules = rules.filter(F.col("stronger") == depth).select(
            "source", "target", "confidence"
        )
        next_rules = scratch_table(
            next_rules.toDF("source", "next_target", "next_confidence")
        )
        top_rules = lookup_join(
            rules.filter(F.col("stronger") < depth), next_rules, ["source"]
        ).drop("stronger", "next_target")
        shortlist = scratch_table(
            _shortlist_candidates(
                follow_rules(interests, top_rules), base_candidates, salt_counts, length
            )
        )
        pending_interests = scratch_table(
            lookup_join(interests, next_rules, ["source"], "inner")
        )
        scored = _compute_exact_scores(
            shortlist,
            pending_interests,
            scratch_table(rules.filter(F.col("stronger") >= depth)),
        )
        top_products = scratch_table(
            top_n_per_group(
                scored, ["customer_id"], [F.desc("score"), "product_id"], count
            )
        )
        unresolved = scratch_table(
            _find_unresolved_customers(
                _filter_by_rank(top_products, count),
                _filter_by_rank(shortlist, length),
                _filter_by_rank(popular, count),
                pending_interests,
            )
        )
        results.append(top_products.join(unresolved, "customer_id", "anti"))
        if unresolved.isEmpty():
            return union_by_name(*results).select(
                "customer_id", "place", "product_id", "score"
            )
        interests = scratch_table(
            lookup_join(interests, unresolved, ["customer_id"], "semi")
        )
        base_candidates = scratch_table(
            lookup_join(base_candidates, unresolved, ["customer_id"], "semi")
        )
        depth *= _DEPTH_GROWTH_FACTOR


def _score(evidence: Column) -> Column:
    return evidence + POPULARITY_WEIGHT * F.col("popularity")


def _filter_by_rank(ranked: DataFrame, rank: int) -> DataFrame:
    return ranked.filter(F.col("place") == rank)


def _shortlist_candidates(
    rule_matches: DataFrame,
    base_candidates: DataFrame,
    salt_counts: DataFrame,
    length: int,
) -> DataFrame:
    """Return each customer's top `length` unowned products by `promise`, with their partial `evidence`.

    A product's score is bounded by `promise` plus the contribution of all the customer's next rules. A source has
    at most one rule per product, so if that rule was applied, `promise` subtracts the next rule's contribution.
    """
    rule_evidence = rule_matches.select(
        "customer_id",
        F.col("target").alias("product_id"),
        "popularity",
        (F.col("interest") * F.col("confidence")).alias("evidence"),
        (F.col("interest") * F.col("next_confidence")).alias("spent"),
    )
    salt = F.pmod(F.xxhash64("product_id"), F.col("parts"))
    # Co-locate each customer's products in a few partitions, so the top N are selected before the next shuffle.
    score_terms = lookup_join(
        union_by_name(rule_evidence, base_candidates), salt_counts, ["customer_id"]
    ).withColumn("part", salt)
    candidates = (
        score_terms.repartition("customer_id", "part")
        .groupBy(*_CUSTOMER_PRODUCT_KEYS, "part")
        .agg(
            *(total(name).alias(name) for name in ("evidence", "spent")),
            *(F.max(name).alias(name) for name in ("popularity", "is_owned")),
        )
        .filter(F.col("is_owned").isNull())
        .select(
            *_CUSTOMER_PRODUCT_KEYS,
            "evidence",
            "popularity",
            _score(F.col("evidence") - F.col("spent")).alias("promise"),
        )
    )
    return top_n_per_group(
        candidates, ["customer_id"], [F.desc("promise"), "product_id"], length
    )


def _compute_exact_scores(
    shortlist: DataFrame, pending_interests: DataFrame, remaining_rules: DataFrame
) -> DataFrame:
    """Compute each shortlisted product's exact `score` by also applying `remaining_rules` to `pending_interests`."""
    targets = shortlist.select("customer_id", F.col("product_id").alias("target"))
    lookups = lookup_join(
        pending_interests.select("customer_id", "source", "interest"),
        targets,
        ["customer_id"],
        "inner",
    )
    matches = lookup_join(
        lookups,
        remaining_rules.select("source", "target", "confidence"),
        ["source", "target"],
        "inner",
    )
    extra_evidence = matches.select(
        "customer_id", "target", F.col("interest") * F.col("confidence")
    ).toDF(*_CUSTOMER_PRODUCT_KEYS, "evidence")
    return (
        union_by_name(shortlist, extra_evidence)
        .groupBy(*_CUSTOMER_PRODUCT_KEYS)
        .agg(
            F.sum("evidence").alias("evidence"), F.max("popularity").alias("popularity")
        )
        .select(*_CUSTOMER_PRODUCT_KEYS, _score(F.col("evidence")).alias("score"))
    )


def _find_unresolved_customers(
    last_recommended: DataFrame,
    last_shortlisted: DataFrame,
    last_popular: DataFrame,
    pending_interests: DataFrame,
) -> DataFrame:
    """Find customers whose last recommendation could be outranked by a product without an exact score.

    Such a product either missed the shortlist, or has no evidence yet and ranks below the popular candidates. In the
    latter case it reaches its upper bound only by tying with every next rule, so its id is at least their largest
    target id.
    """
    remaining_bounds = pending_interests.groupBy("customer_id").agg(
        F.sum(F.col("interest") * F.col("next_confidence")).alias("rest"),
        F.max("next_target").alias("next_target"),
    )
    unseen = last_popular.withColumns(
        {"promise": _score(F.lit(0.0)), "is_unseen": F.lit(True)}
    )
    thresholds = last_recommended.select(
        "customer_id", "score", F.col("product_id").alias("listed_id")
    )
    candidates = (
        union_by_name(last_shortlisted, unseen)
        .join(remaining_bounds, "customer_id")
        .join(thresholds, "customer_id")
    )
    upper_bound = F.col("promise") + F.col("rest")
    lowest_id = F.greatest(
        "product_id", F.when(F.col("is_unseen"), F.col("next_target"))
    )
    may_outrank = (upper_bound > F.col("score")) | (
        (upper_bound == F.col("score")) & (lowest_id < F.col("listed_id"))
    )
    return candidates.filter(may_outrank).select("customer_id").distinct()


def get_new_purchases(
    holdout_sales: DataFrame, owned: DataFrame, ranking: DataFrame
) -> DataFrame:
    """Return purchases eligible for evaluation: existing buyers' first purchases of previously sold products."""
    new_purchases = checkpoint(
        holdout_sales.select(*_CUSTOMER_PRODUCT_KEYS)
        .distinct()
        .join(owned, _CUSTOMER_PRODUCT_KEYS, "anti")
    )
    known_product_purchases = lookup_join(
        new_purchases, ranking, ["product_id"], "semi"
    )
    return lookup_join(
        known_product_purchases,
        owned.select("customer_id").distinct(),
        ["customer_id"],
        "semi",
    )


def compute_hit_rates(
    recommendations_by_method: dict[str, DataFrame], holdout_purchases: DataFrame
) -> DataFrame:
    """Compute, per method, the share of customers in `holdout_purchases` who bought a recommended product."""

    def compute_hit_rate(method: str, recommendations: DataFrame) -> DataFrame:
        hits = F.count_distinct(F.when(all_not_null("place"), F.col("customer_id")))
        return holdout_purchases.join(
            recommendations, _CUSTOMER_PRODUCT_KEYS, "left"
        ).agg(
            F.lit(method).alias("method"),
            F.count_distinct("customer_id").alias("test_customers"),
            hits.alias("hits"),
        )

    hit_counts = union_by_name(
        *(
            compute_hit_rate(method, df)
            for method, df in recommendations_by_method.items()
        )
    )
    return hit_counts.withColumn("hit_rate", safe_divide("hits", "test_customers"))


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2024, 10, 1),
    count: int = 10,
    min_support: int = 2,
) -> DataFrame:
    """Recommend products each buyer has not yet purchased, based on views and sales before `cutoff`.

    A rule requires at least `min_support` customers to transition between two products; a single transition is
    mostly noise. Publishes `rules`, `recommendations` and `quality`. The baseline recommends the best sellers.
    """
    transactions = TRANSACTIONS.read(spark, data_dir)
    sales = transactions.filter(is_sale() & all_not_null(*_CUSTOMER_PRODUCT_KEYS))
    events = views_and_sales(VIEWS.read(spark, data_dir), transactions)
    steps = product_steps(events.filter(F.col("event_time") < utc_midnight(cutoff)))
    owned = scratch_table(
        sales.filter(F.col("date_time") < utc_midnight(cutoff))
        .select(*_CUSTOMER_PRODUCT_KEYS)
        .distinct()
    )
    ranking = scratch_table(best_sellers(owned))
    popular = scratch_table(get_popular_candidates(owned, ranking, count))

    with VersionedFolder(
        spark, resolve_output_folder(spark, output_dir)
    ).new_version() as version:
        rules = write_table(learn_rules(steps, min_support), f"{version}/rules")
        interests = scratch_table(
            compute_buyer_interests(steps, owned.select("customer_id").distinct())
        )
        top_products = recommend(interests, rules, popular, owned, ranking, count)
        recommendations = write_table(top_products, f"{version}/recommendations")

        holdout_purchases = get_new_purchases(
            sales.filter(F.col("date_time") >= utc_midnight(cutoff)), owned, ranking
        )
        write_table(
            compute_hit_rates(
                {"model": recommendations, "best_sellers": popular}, holdout_purchases
            ),
            f"{version}/quality",
        )
    return recommendations
