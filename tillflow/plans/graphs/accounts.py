"""Identity resolution: link customer accounts that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.text import normalize_join_key
from tillflow.functions.validation import all_not_null
from tillflow.operators.graphs import connected_components
from tillflow.operators.joins import lookup_join
from tillflow.operators.ranking import get_oldest_per_key
from tillflow.scratch import checkpoint, scratch_table


def linked_customer_accounts(customers: DataFrame) -> DataFrame:
    """Group accounts that match on email, or on name and address, directly or transitively.

    Matching ignores case and leading or trailing spaces. `person_id` is the lowest customer id in the group.
    """
    match_keys = ("email", "customer_name", "address")
    accounts = checkpoint(
        get_oldest_per_key(customers, "customer_id", *match_keys).withColumns(
            {name: normalize_join_key(name) for name in match_keys}
        )
    )
    edges = _build_account_edges(accounts, "email").unionByName(
        _build_account_edges(accounts, "customer_name", "address")
    )
    components = connected_components(edges).withColumnRenamed("node", "customer_id")
    component_stats = components.groupBy("component").agg(
        F.min("customer_id").alias("lowest"), F.count("*").alias("accounts")
    )
    linked_accounts = scratch_table(
        lookup_join(components, component_stats, ["component"])
    )
    return accounts.join(linked_accounts, "customer_id", "left").select(
        "customer_id",
        F.coalesce("lowest", "customer_id").alias("person_id"),
        F.coalesce("accounts", F.lit(1)).alias("account_count"),
    )


def _build_account_edges(accounts: DataFrame, *match_keys: str) -> DataFrame:
    """Link each account to the lowest customer id with the same `match_keys`: one edge per account, not per pair."""
    sources = accounts.filter(all_not_null(*match_keys)).select(
        *match_keys, F.col("customer_id").alias("source")
    )
    targets = sources.groupBy(*match_keys).agg(
        F.min("source").alias("target"), F.count("*").alias("accounts")
    )
    return lookup_join(
        sources, targets.filter(F.col("accounts") > 1), match_keys, "inner"
    ).select("source", "target")
