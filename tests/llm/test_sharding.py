"""Tests for shard balance, contiguous slots and minimal data movement when a shard is added."""

import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import frame
from tillflow.llm.reports import shard_assignments
from tillflow.llm.ring import place_on_ring
from tillflow.llm.sharding import assign_shards, write_shards
from tillflow.llm.tables import DOCUMENTS

LOADS = np.random.default_rng(1).integers(0, 100, 20_000)


def shard_bytes(rows) -> list[int]:
    """Return each shard's size in bytes, and assert that its slots are contiguous from zero."""
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return list(sizes.values())


@pytest.mark.parametrize("slack", [0, 0.05])
def test_shard_load_is_bounded_with_few_virtual_nodes(slack):
    shard_loads = np.bincount(place_on_ring(LOADS, 20, 2, slack), LOADS)
    assert shard_loads.max() < (1 + slack) * shard_loads.mean() + LOADS.max()


def test_adding_shard_moves_bounded_fraction_of_load():
    moved = place_on_ring(LOADS, 40, 512, 0) != place_on_ring(LOADS, 41, 512, 0)
    assert LOADS[moved].sum() < 3 * LOADS.sum() / 41


def test_positions_move_only_to_new_shard_without_load_bound():
    before = place_on_ring(LOADS, 40, 64, 100)
    after = place_on_ring(LOADS, 41, 64, 100)
    assert set(after[before != after]) == {40}


def test_duplicates_are_colocated_except_for_hot_keys(spark):
    texts = (
        [generate_text(n // 2, 20) for n in range(2_000)]
        + [generate_text("hot", 20)] * 1_000
        + [None] * 1_500
    )
    rows = collect_sorted_by_id(assign_shards(documents(spark, texts), 8))
    sizes = shard_bytes(rows)
    assert len(sizes) == 8 and max(sizes) < 1.01 * min(sizes)
    assert all(
        first.shard == second.shard
        for first, second in zip(rows[:2_000:2], rows[1:2_000:2])
    )
    assert max(Counter(row.ring_position for row in rows).values()) < 10


@pytest.mark.parametrize("doc_id", [5_000, None])
def test_heavily_duplicated_row_is_distributed_evenly(spark, doc_id):
    input_rows = [(n, generate_text(n, 20)) for n in range(2_000)] + [
        (doc_id, generate_text("hot", 20))
    ] * 1_000
    corpus = with_conflicting_columns(
        frame(spark, input_rows, "doc_id bigint, text string")
    )
    rows, repartitioned_rows = (
        assign_shards(df, 8).collect() for df in (corpus, corpus.repartition(7))
    )
    sizes = shard_bytes(rows)
    assert len(sizes) == 8 and max(sizes) < 1.01 * min(sizes)
    assert max(Counter(row.ring_position for row in rows).values()) < 10
    assert Counter(row[:2] for row in rows) == Counter(input_rows) and Counter(
        rows
    ) == Counter(repartitioned_rows)


def test_shards_are_written_in_slot_order(spark, output_dir):
    write_shards(
        assign_shards(documents(spark, [generate_text(n, 5) for n in range(300)]), 3),
        output_dir,
    )
    shards = [
        sorted(folder.glob("*.parquet")) for folder in Path(output_dir).glob("shard=*")
    ]
    shard_slots = [
        [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
        for files in shards
    ]
    assert (
        all(slots == list(range(len(slots))) for slots in shard_slots)
        and sum(map(len, shard_slots)) == 300
    )


def test_report_includes_sizes_and_checksums(spark, corpus):
    rows = collect_sorted_by_id(shard_assignments(spark, corpus))
    payloads = [
        (row.text or "").encode()
        for row in collect_sorted_by_id(DOCUMENTS.read(spark, corpus))
    ]
    assert [(row.size, row.text_crc32) for row in rows] == [
        (len(text) + 16, zlib.crc32(text)) for text in payloads
    ]
    sizes = shard_bytes(rows)
    assert max(sizes) - min(sizes) <= max(row.size for row in rows)
    assert rows == collect_sorted_by_id(shard_assignments(spark, corpus))
