"""Helpers for marker files and folder listings on any Hadoop-compatible file system (HDFS, object store, local)."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_same_path(spark: SparkSession, path: str, other: str) -> bool:
    """Return whether two paths refer to the same location, even if one is relative or has no scheme."""
    return qualify_path(spark, path) == qualify_path(spark, other)


def touch(spark: SparkSession, path: str) -> bool:
    """Create an empty file and return whether it is new. Safe as a marker because it cannot be partially written."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.createNewFile(hadoop_path)


def write_if_absent(spark: SparkSession, path: str, text: str) -> str:
    """Atomically write a short string unless the file exists, and return the file's contents."""
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path):
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()
    with closing(fs.create(hadoop_path.suffix(".unfinished"))) as stream:
        stream.write(text.encode())
    move(spark, f"{path}.unfinished", path)
    return text


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or a folder of files. If the rename is not atomic, retrying completes a partial move."""
    (fs, source_path), (_, target_path) = _resolve(spark, source), _resolve(
        spark, target
    )
    moves = [(source_path, target_path)]
    if fs.exists(target_path):
        remaining_files = (
            [entry.getPath() for entry in fs.listStatus(source_path)]
            if fs.exists(source_path)
            else []
        )
        moves = [
            (file, target_path.suffix(f"/{file.getName()}")) for file in remaining_files
        ]
    for src, dst in moves:
        if not (fs.exists(dst) or fs.rename(src, dst)):
            raise OSError(f"cannot move {src.toString()} to {dst.toString()}")


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def has_children(spark: SparkSession, folder: str, prefix: str) -> bool:
    fs, pattern = _resolve(spark, f"{folder}/{prefix}*")
    return len(fs.globStatus(pattern)) > 0


def list_child_numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Return the integer suffixes of the entries in `folder` named `<prefix><n>`, in ascending order."""
    fs, pattern = _resolve(spark, f"{folder}/{prefix}*")
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.globStatus(pattern))
    # Fetch all names in one Py4J call; a call per entry would slow a stream down as batches accumulate.
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
    return sorted(
        map(int, re.findall(rf"/{re.escape(prefix)}(-?\d+)(?=,|}}$)", listing))
    )


def temporary_root(spark: SparkSession) -> str:
    """Return the root folder for temporary data on the session's default file system."""
    return qualify_path(spark, spark._jsc.hadoopConfiguration().get("hadoop.tmp.dir"))


def make_temporary_folder(spark: SparkSession, parent: str, purpose: str) -> str:
    """Create a uniquely named folder under `parent` that is deleted when the application exits."""
    folder = unique_path(parent, purpose)
    fs, hadoop_path = _resolve(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, purpose: str) -> Iterator[str]:
    """Yield a unique folder path under `parent` and delete the folder when the context exits."""
    folder = unique_path(parent, purpose)
    try:
        yield folder
    finally:
        fs, hadoop_path = _resolve(spark, folder)
        fs.delete(hadoop_path, True)


def unique_path(parent: str, purpose: str) -> str:
    return f"{parent}/{purpose}-{uuid.uuid4().hex}"
