"""Compute connected components, labeling each with its minimum id."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.joins import lookup_join
from tillflow.scratch import scratch_table


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum id in the component of each node in `range(num_nodes)`, given edges from `src` to `dst`."""
    roots = np.arange(num_nodes)
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return each `member` with its component's minimum id as `leader`, given edges from `member` to a smaller `leader`.

    Each iteration links a member's other leaders to its smallest one, then points every edge at its leader's leader,
    similar to the small-star and large-star operations of Kiveris et al. (2014). The edge count never grows and path
    lengths halve, so nearly star-shaped graphs converge in two or three iterations. Each iteration is materialized
    in the shared scratch directory.
    """
    member = F.col("member")
    leader = F.col("leader")
    min_leader = F.col("least")
    while True:
        min_leaders = scratch_table(
            edges.groupBy("member").agg(F.min("leader").alias("least"))
        )
        relinked = lookup_join(edges, min_leaders, ["member"], "inner").select(
            F.when(leader == min_leader, member).otherwise(leader).alias("member"),
            min_leader.alias("leader"),
            (leader != min_leader).alias("changed"),
        )
        with_next_leader = lookup_join(
            relinked, min_leaders.withColumnRenamed("member", "leader"), ["leader"]
        )
        updated_edges = scratch_table(
            with_next_leader.groupBy(
                "member", F.coalesce(min_leader, leader).alias("leader")
            ).agg(F.bool_or(F.col("changed") | min_leader.isNotNull()).alias("changed"))
        )
        edges = updated_edges.select("member", "leader")
        if updated_edges.filter("changed").count() == 0:
            return edges
