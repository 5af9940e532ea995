"""Materialize intermediate DataFrames for reuse, in a folder shared by all executors."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillflow import files
from tillflow.session import is_local_mode

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_scratch: ContextVar[str | None] = ContextVar("scoped_scratch", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a single-machine session may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        folder = files.make_temporary_folder(
            spark, files.temporary_root(spark), "tillflow"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, *destinations: str | None
) -> str:
    """Return `output_dir` or, for a trial run, a temporary folder that is deleted when the application exits.

    A trial run does not persist its progress, so it must not be given durable `destinations`.
    """
    if not output_dir and any(destinations):
        raise ValueError(
            "a job that writes to a topic or a store, or keeps running, needs a lasting output folder"
        )
    return output_dir or files.make_temporary_folder(
        spark, get_shared_folder(spark), "trial"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared folder so that they are computed once and survive executor loss."""
    if _scoped_scratch.get():
        return scratch_table(rows)
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize `rows` like `checkpoint`, but as Parquet, so that downstream plans use accurate size statistics.

    A checkpoint inherits the size estimate of its plan. That estimate is far too high after an aggregation and
    grows without bound in iterative joins.
    """
    spark = rows.sparkSession
    folder = _scoped_scratch.get() or files.make_temporary_folder(
        spark, get_shared_folder(spark), "scratch"
    )
    path = files.unique_path(folder, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this block's checkpoints and scratch tables on exit, so long-running streams do not accumulate them."""
    with files.temporary_folder(spark, get_shared_folder(spark), "scratch") as folder:
        token = _scoped_scratch.set(folder)
        try:
            yield
        finally:
            _scoped_scratch.reset(token)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
