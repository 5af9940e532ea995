"""Tests for sinks and scratch storage under retries and failures."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import Interrupted, assert_rows, dying_before, frame
from tillflow.scratch import checkpoint, scratch_scope, get_shared_folder
from tillflow.sinks.batches import BatchTable
from tillflow.sinks.history import History
from tillflow.sinks.keyed import KeyedTable
from tillflow.sinks.upserts import UpsertTable, increment_by, upsert_by
from tillflow.sinks.versions import VersionedFolder
from tillflow.sources.tables import read_parquet

COUNTS_SCHEMA = "key string, count bigint, part int"


def test_batch_is_invisible_until_published_then_immutable(spark, output_dir):
    table = BatchTable(spark, output_dir)
    table.append(spark.range(1), 0)
    with pytest.raises(Exception, match="made up for the test"):
        table.append(
            spark.range(100, 200).filter(
                "id < 190 OR raise_error('made up for the test') IS NULL"
            ),
            1,
        )
    assert_rows(read_parquet(spark, output_dir, "id bigint"), [(0,)])

    with dying_before("batch_id=1"):
        table.append(spark.range(1, 2), 1)
    assert_rows(table.read(), [(0,)])
    visible_files = read_parquet(spark, output_dir, "id bigint").inputFiles()
    table.append(spark.range(300, 400), 1)
    assert_rows(table.read(), [(0,), (1,)])
    assert sorted(table.read().inputFiles()) == sorted(visible_files)


def test_partial_object_store_move_is_completed(spark, output_dir):
    table = BatchTable(spark, output_dir)
    with dying_before("batch_id=0"):
        table.append(spark.range(0, 4, 1, 4), 0)
    unmoved_file = next(Path(output_dir, "batch_id=0").glob("part-*"))
    Path(output_dir, "_unpublished-0").mkdir()
    unmoved_file.rename(Path(output_dir, "_unpublished-0", unmoved_file.name))
    table.append_missing(spark.range(5), "id")
    assert_rows(table.read(), [(number,) for number in range(5)])


def test_history_table_compacts_batches_and_prunes_partitions(spark, output_dir):
    schema = "day bigint, batch bigint"
    history = History(
        spark, output_dir, StructType.fromDDL(schema), F.col("day"), fan_in=3
    )
    batches = [
        [(-1, batch), (7 * batch, batch)] + [(500, batch)] * (batch % 4 == 0)
        for batch in range(10)
    ]
    for batch_id, rows in enumerate(batches):
        if batch_id == 8:
            with dying_before("_applied"):
                history.append(frame(spark, rows, schema), batch_id)
        history.append(frame(spark, rows, schema), batch_id)

    for before in (0, 2, 8, 10):
        assert_rows(history.read(range(-9, 501), before), sum(batches[:before], []))
    hot_slot_df = history.read({-1, 15}, before=10)
    assert_rows(hot_slot_df, [(-1, batch) for batch in range(10)])
    folders = {"/".join(Path(file).parts[-3:-1]) for file in hot_slot_df.inputFiles()}
    assert folders == {
        "period=-1/batch_id=8",
        "period=-1/batch_id=9",
        "period=2/batch_id=2",
    }


def test_increments_are_applied_once_after_crash_following_swap(spark, output_dir):
    table = UpsertTable(spark, output_dir, COUNTS_SCHEMA, "part")
    merge_fn = increment_by(["key", "part"])
    table.merge(
        frame(spark, [("a", 1, 0), (None, 1, 0), ("b", 1, 1)], COUNTS_SCHEMA),
        0,
        merge_fn,
    )
    untouched_files = set(Path(output_dir, "part=1").iterdir())

    increments = frame(spark, [(None, 10, 0), ("c", 10, 2)], COUNTS_SCHEMA)
    with dying_before("_applied"):
        table.merge(increments, 1, merge_fn)
    for _ in range(2):
        table.merge(increments, 1, merge_fn)
    assert_rows(table.read(), [("a", 1, 0), (None, 11, 0), ("b", 1, 1), ("c", 10, 2)])
    assert set(Path(output_dir, "part=1").iterdir()) == untouched_files


def test_unchanged_rows_survive_crash_during_partition_swap(spark, output_dir):
    table = UpsertTable(spark, output_dir, COUNTS_SCHEMA, "part")
    table.merge(
        frame(spark, [("a", 1, 0), (None, 1, 0)], COUNTS_SCHEMA), 0, upsert_by(["key"])
    )
    changes = frame(spark, [(None, 2, 0)], COUNTS_SCHEMA)
    with dying_before("_applied"):
        table.merge(changes, 1, upsert_by(["key"]))
    for file in Path(output_dir, "part=0").iterdir():
        file.unlink()

    table.merge(changes, 1, upsert_by(["key"]))
    assert_rows(table.read(), [("a", 1, 0), (None, 2, 0)])


def test_retried_first_batch_is_not_double_counted(spark, output_dir):
    table = UpsertTable(spark, output_dir, COUNTS_SCHEMA, "part")
    increments = frame(spark, [("a", 1, 0)], COUNTS_SCHEMA)
    with dying_before("_applied"):
        table.merge(increments, 0, increment_by(["key", "part"]))
    assert_rows(table.read(), [])

    table.merge(increments, 0, increment_by(["key", "part"]))
    assert_rows(table.read(), [("a", 1, 0)])


def test_min_date_partition_can_be_updated(spark, output_dir):
    schema = "count bigint, month date"
    table = UpsertTable(spark, output_dir, schema, "month")
    for batch_id in range(2):
        table.merge(
            frame(spark, [(1, date.min)], schema), batch_id, increment_by(["month"])
        )
    assert_rows(table.read(), [(2, date.min)])


def test_keyed_table_writes_deltas_and_compacts_them_into_snapshots(spark, output_dir):
    schema = "key string, count bigint"
    table = KeyedTable(
        spark, output_dir, StructType.fromDDL(schema), "key", snapshot_every=3
    )
    expected = {}
    batches = [{"a": 1, "b": 1}, {"a": 2}, {"a": None, "c": 3}, {}, {"b": 5}]
    for batch_id, changes in enumerate(batches):
        changes_df = frame(spark, changes.items(), schema)
        if batch_id == 3:
            with dying_before("snapshots/batch_id=3"):
                table.upsert(changes_df, batch_id)
            assert_rows(table.read(), expected.items())
        table.upsert(changes_df, batch_id)
        expected |= changes
        assert_rows(table.read(), expected.items())

    folders_read = {
        "/".join(Path(file).parts[-3:-1]) for file in table.read().inputFiles()
    }
    assert folders_read == {"snapshots/batch_id=3", "changes/batch_id=4"}


def test_failed_version_never_becomes_current(spark, output_dir):
    versions = VersionedFolder(spark, output_dir)
    with pytest.raises(FileNotFoundError):
        versions.current()
    versions.publish(spark.range(1))
    with pytest.raises(Interrupted), versions.new_version() as folder:
        spark.range(5).write.parquet(folder)
        raise Interrupted
    assert spark.read.parquet(versions.current()).count() == 1

    versions.publish(spark.range(2))
    assert spark.read.parquet(versions.current()).count() == 2


def test_scratch_scope_uses_shared_folder_and_cleans_up_on_exit(spark):
    with scratch_scope(spark):
        file = Path(urlsplit(checkpoint(spark.range(3)).inputFiles()[0]).path)
        assert file.exists() and file.is_relative_to(
            urlsplit(get_shared_folder(spark)).path
        )
    assert not file.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
