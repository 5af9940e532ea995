"""Helpers for writing small shop datasets and comparing results against reference SQL."""

import os
import re
import time
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from threading import Event

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from tillflow import files, sql
from tillflow.session import build_session
from tillflow.sources.tables import ALL_TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us"),
}

# Maps commands whose last column cannot be expressed in SQL to the reference query for their other columns.
_PARTIAL_SQL_REFERENCES = {
    "ingest_transactions": "accepted_purchases",
    "ingest_product_views": "accepted_views",
    "publish_transactions": "numbered_purchases",
    "publish_product_views": "numbered_views",
    "relay_interactions_and_logs": "relayed_records",
}


def start_session() -> SparkSession:
    """Start Spark in a DST time zone with Python in UTC; results must not depend on the session time zone."""
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = build_session(
        "tillflow tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            # The next three settings only speed up the tests.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.artifact.isolation.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _arrow_schema(ddl: str) -> pa.Schema:
    columns = re.findall(r"(\w+) (\w+)(?:\((\d+),(\d+)\))?", ddl)
    return pa.schema(
        (
            name,
            (
                pa.decimal128(int(precision), int(scale))
                if dtype == "decimal"
                else _ARROW_TYPES[dtype]
            ),
        )
        for name, dtype, precision, scale in columns
    )


def frame(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema, treating naive timestamps as UTC."""
    utc_type = pa.timestamp("us", "UTC")
    schema = pa.schema(
        f.with_type(utc_type) if pa.types.is_timestamp(f.type) else f
        for f in _arrow_schema(ddl)
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def append_to_tables(data_dir: str | Path, **tables: list[dict]) -> None:
    """Append one Parquet file to each named table. Missing columns default to null."""
    tables_by_name = {table.name: table for table in ALL_TABLES}
    for name, rows in tables.items():
        table_dir = Path(tables_by_name[name].path(str(data_dir)))
        table_dir.mkdir(parents=True, exist_ok=True)
        part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        # Spark ignores underscore-prefixed files, so a running stream never reads a partial write.
        temp_file = table_dir / "_unfinished"
        pq.write_table(
            pa.Table.from_pylist(rows, _arrow_schema(tables_by_name[name].schema)),
            temp_file,
        )
        temp_file.rename(part_file)
    # File streams order input by modification time in milliseconds, so keep successive appends apart.
    time.sleep(0.02)


def write_shop_tables(base_dir: Path, **tables: list[dict]) -> str:
    """Write a shop dataset with the given rows and return its path. Unspecified tables are empty."""
    append_to_tables(
        base_dir / "shop", **{table.name: [] for table in ALL_TABLES} | tables
    )
    return str(base_dir / "shop")


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            path = Path(table.path(data_dir))
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table.name} AS FROM '{source}'")
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def sql_rows(statement: str, data_dir: str) -> list[tuple]:
    return run_sql(statement, data_dir)[1]


def is_defined(command) -> bool:
    return command.__name__ in _PARTIAL_SQL_REFERENCES or sql.has_definition(
        command.__name__
    )


def assert_matches_reference(result: DataFrame, command, data_dir: str) -> int:
    """Assert that a command's result matches its reference SQL, and return the row count."""
    name = command.__name__
    columns, expected = run_sql(
        sql.load_definition(_PARTIAL_SQL_REFERENCES.get(name, name)), data_dir
    )
    assert columns == (
        result.columns[:-1] if name in _PARTIAL_SQL_REFERENCES else result.columns
    )
    assert_rows(result.select(*columns), expected)
    return len(expected)


def assert_rows(result: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order. Floats are compared with a tolerance, other values exactly."""

    def sort_key(row: tuple) -> list:
        doubles_last = sorted(
            zip(result.dtypes, row), key=lambda column: column[0][1] == "double"
        )
        return [(value is None, value) for _, value in doubles_last]

    def to_approx(row: tuple) -> tuple:
        return tuple(
            pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
            for v in row
        )

    assert sorted(map(tuple, result.collect()), key=sort_key) == [
        to_approx(row) for row in sorted(expected, key=sort_key)
    ]


def uncommit_last_batches(output_dir: str) -> None:
    """Delete each query's latest checkpoint commit to simulate a crash between writing and committing a batch."""
    for commits_dir in Path(output_dir).glob("progress/*/commits"):
        last_batch_id = max(
            int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
        )
        for entry in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            entry.unlink(missing_ok=True)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


class Interrupted(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def dying_before(marker: str) -> Iterator[None]:
    """Inject a crash just before a marker file matching the `marker` regex is created, and expect the block to fail."""
    original_touch = files.touch

    def touch_or_crash(spark: SparkSession, path: str) -> bool:
        if re.search(marker, path):
            Path(path).unlink(missing_ok=True)
            raise Interrupted(f"interrupted before {path}")
        return original_touch(spark, path)

    errors = (Interrupted, StreamingQueryException)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        errors, match="interrupted before"
    ):
        patch.setattr(files, "touch", touch_or_crash)
        yield


@contextmanager
def losing_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by unregistering all shuffle output once during each Spark job in the block."""
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    affected_jobs, stop_event = set(), Event()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.005):
            if new_jobs := set(status_tracker.getActiveJobsIds()) - affected_jobs:
                affected_jobs.update(new_jobs)
                map_output_tracker.removeOutputsOnExecutor(
                    spark.conf.get("spark.executor.id")
                )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield
        finally:
            stop_event.set()
        future.result()
    assert affected_jobs
