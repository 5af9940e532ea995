"""Assign documents to size-balanced shards, with little data movement when the corpus or shard count changes.

Each document hashes to one of a fixed number of ring positions. Spark sums the bytes per position, positions are
mapped to shards by consistent hashing with bounded loads, and each document is assigned its position's shard.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.ring import place_on_ring
from tillflow.llm.segments import bounds_from_lengths
from tillflow.operators.ordered import with_row_number
from tillflow.scratch import scratch_table

RECORD_OVERHEAD_BYTES = 16


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    slack: float = 0.0,
    virtual_nodes: int = 512,
    positions: int = 2**17,
    max_copies: int = 1_000,
) -> DataFrame:
    """Add `size` (in bytes), `ring_position`, `shard` and `slot` (a contiguous, zero-based index within the shard).

    A shard holds at most `1 + slack` times the mean size, to within one position's load; more slack means less data
    movement. Use a few hundred `positions` per shard. The hash key is the text, so identical texts share a shard. Only
    skewed positions are salted: those that would fill over half a shard, or exceed twice the mean row count by more
    than `max_copies`. They are salted by `doc_id`, then by row number if duplicate or null ids still cause skew.

    Null text is treated as empty. A text larger than a shard goes to the least-loaded shard without being split.
    Duplicate rows each get a slot, existing columns with these names are overwritten, and empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long") + RECORD_OVERHEAD_BYTES
    position = _ring_position(text, positions)
    located = documents.drop("shard", "slot").withColumns(
        {"size": size, "ring_position": position}
    )

    row_counts, sizes = _compute_position_loads(located, positions)
    for apply_salt in (_salt_by_id, _salt_by_row_number):
        too_many_rows = row_counts > max_copies + 2 * row_counts.mean()
        too_many_bytes = sizes > sizes.sum() / num_shards / 2
        if skewed_positions := np.flatnonzero(
            too_many_rows | too_many_bytes & (row_counts > 1)
        ).tolist():
            located = apply_salt(
                located, F.col("ring_position").isin(skewed_positions), positions
            )
            row_counts, sizes = _compute_position_loads(located, positions)

    plan = documents.sparkSession.createDataFrame(
        _build_shard_plan(
            place_on_ring(sizes, num_shards, virtual_nodes, slack), row_counts
        )
    )
    # The plan has at most one row per position, so it is safe to broadcast.
    assigned = located.join(F.broadcast(plan), "ring_position")
    slot_offset = (
        F.row_number().over(
            Window.partitionBy("ring_position").orderBy("doc_id", "size")
        )
        - 1
    )
    return assigned.select(
        located["*"], "shard", (F.col("slot") + slot_offset).alias("slot")
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` as Parquet partitioned by shard, with file names sorting in slot order."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _ring_position(key: Column, positions: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(positions))


def _salt_by_id(located: DataFrame, is_crowded: Column, positions: int) -> DataFrame:
    salted_position = _ring_position(F.col("doc_id").cast("long"), positions)
    return located.withColumn(
        "ring_position",
        F.when(is_crowded, salted_position).otherwise(F.col("ring_position")),
    )


def _salt_by_row_number(
    located: DataFrame, is_crowded: Column, positions: int
) -> DataFrame:
    """Rehash skewed rows by row number. A materialized tiebreaker lets identical rows be split across tasks."""
    packed = located.filter(is_crowded).select(
        F.struct("*").alias("row"), F.monotonically_increasing_id().alias("tie")
    )
    numbered = with_row_number(
        scratch_table(packed), ["row.doc_id", F.xxhash64("row.text"), "tie"], "number"
    )
    salted_row = F.col("row").withField(
        "ring_position", _ring_position(F.struct(F.lit("repeat"), "number"), positions)
    )
    return located.filter(~is_crowded).union(
        numbered.select(salted_row.alias("row")).select("row.*")
    )


def _compute_position_loads(
    located: DataFrame, positions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row count and total bytes at each ring position."""
    grouped = located.groupBy("ring_position")
    used_positions, used_counts, used_sizes = map(
        np.asarray, grouped.agg(F.count("*"), F.sum("size")).toArrow().columns
    )
    row_counts, sizes = np.zeros((2, positions), np.int64)
    row_counts[used_positions], sizes[used_positions] = used_counts, used_sizes
    return row_counts, sizes


def _build_shard_plan(shard_ids: np.ndarray, row_counts: np.ndarray) -> pa.Table:
    """Map each non-empty ring position to its shard and starting slot."""
    used_positions = np.flatnonzero(row_counts)
    used_positions = used_positions[
        np.argsort(shard_ids[used_positions], kind="stable")
    ]
    row_offsets = bounds_from_lengths(row_counts[used_positions])[:-1]
    slots = (
        row_offsets
        - row_offsets[
            np.searchsorted(shard_ids[used_positions], shard_ids[used_positions])
        ]
    )
    return pa.table(
        {
            "ring_position": used_positions,
            "shard": shard_ids[used_positions].astype(np.int32),
            "slot": slots,
        }
    )
