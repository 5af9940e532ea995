"""Consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018)."""

from itertools import chain
from math import ceil

import numpy as np
import xxhash


def place_on_ring(
    loads: np.ndarray, num_shards: int, virtual_nodes: int, slack: float
) -> np.ndarray:
    """Assign a shard to each evenly spaced position on a hash ring, given the load at each position.

    A position is assigned to the first virtual node clockwise whose shard has enough remaining capacity. Each shard's
    capacity is `1 + slack` times the mean load. Positions are assigned in descending load order, so smaller ones fill
    the leftover capacity. If no shard can fit a position, it goes to the least-loaded shard, so any overflow is less
    than one position's load.
    """
    nodes = sorted(
        (xxhash.xxh3_64_intdigest(f"{shard}/{node}".encode()) / 2**64, shard)
        for shard in range(num_shards)
        for node in range(virtual_nodes)
    )
    node_hashes, node_shards = zip(*nodes)
    next_nodes = np.searchsorted(node_hashes, np.arange(len(loads)) / len(loads)) % len(
        nodes
    )
    assignments = np.array(node_shards)[next_nodes]

    free_capacity = [ceil((1 + slack) * int(loads.sum()) / num_shards)] * num_shards
    for position in np.argsort(-loads, kind="stable")[: np.count_nonzero(loads)]:
        load, shard, start = (
            int(loads[position]),
            assignments[position],
            next_nodes[position],
        )
        if free_capacity[shard] < load:
            required = min(load, max(free_capacity))
            clockwise_shards = (
                node_shards[node]
                for node in chain(range(start, len(nodes)), range(start))
            )
            shard = assignments[position] = next(
                s for s in clockwise_shards if free_capacity[s] >= required
            )
        free_capacity[shard] -= load
    return assignments
