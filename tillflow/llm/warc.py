"""Archive web pages as WARC records in seekable Zstandard bundles that support cheap random access.

An archive is a folder with `bundles/*.warc.zst` and a Parquet `index`, which maps each record ID to its bundle, its
frame, and its offset in that frame. Every task attempt writes bundles under unique names, and Spark commits the
index rows of only one attempt. The index is therefore the source of truth for the archive's contents, and a lost
executor leaves at worst an orphaned file.
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillflow import files
from tillflow.llm.batches import limit_arrow_batch_size, iter_text_chunks
from tillflow.llm.seekable import SeekableReader, SeekableWriter
from tillflow.llm.warc_records import decode, encode, record_id
from tillflow.operators.joins import lookup_join
from tillflow.scratch import scratch_table
from tillflow.session import get_shuffle_partitions

INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int64(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
    }
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Uncompressed frame and bundle sizes. Larger frames compress better; smaller ones make point reads cheaper."""

    frame_bytes: int = 2**20
    bundle_bytes: int = 256 * 2**20
    compression_level: int = 3


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    layout: ArchiveLayout = ArchiveLayout(),
) -> DataFrame:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to a new archive and return its index.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the largest ID is written as a response, and the others as revisits that refer to it.
    Duplicate rows produce identical records, a row with a null ID is always a response, and other columns are ignored.
    Empty input produces an empty archive. Executors access `archive_dir` through PyArrow file systems.
    """
    spark = pages.sparkSession
    limit_arrow_batch_size(spark)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    # Deduplicate on SHA-256, because SHA-1 has known collisions.
    digest = F.when(
        F.length(payload) >= min_revisit_bytes, F.unhex(F.sha2(payload, 256))
    )
    pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        digest.alias("content"),
    )
    originals = pages.groupBy("content").agg(
        F.max("page_id").alias("original"), F.count("*").alias("pages")
    )
    originals = scratch_table(originals.where(F.col("pages") > 1).drop("pages"))
    refers_to = F.when(F.col("page_id") != F.col("original"), F.col("original")).alias(
        "refers_to"
    )
    records = lookup_join(pages, originals, ["content"]).select(
        "page_id", "url", "payload", refers_to
    )

    files.make_folder(spark, f"{archive_dir}/bundles")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_bundles,
        files.qualify_path(spark, f"{archive_dir}/bundles"),
        date,
        layout,
    )
    records.mapInArrow(write_partition, from_arrow_schema(INDEX_SCHEMA)).write.parquet(
        f"{archive_dir}/index"
    )
    return read_index(spark, archive_dir)


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
        f"{archive_dir}/index"
    )


def read_records(index: DataFrame, archive_dir: str) -> DataFrame:
    """Read the records referenced by the given index rows into a DataFrame with `RECORD_SCHEMA`.

    Only the frames that contain them are read. Frame and payload checksums are verified, so corruption fails the job.
    """
    spark = index.sparkSession
    entries = index.select("bundle", "frame", "offset", "length")
    # Set the partition count explicitly, because Spark would underestimate the work from the small index rows.
    sorted_entries = entries.repartition(
        get_shuffle_partitions(spark), "bundle", "frame"
    ).sortWithinPartitions(*entries.columns)
    read_partition = partial(
        _read_frames, files.qualify_path(spark, f"{archive_dir}/bundles")
    )
    return sorted_entries.mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))


def _resolve_file_system(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path."""
    scheme, _, path = location.partition(":")
    if scheme == "file":
        return LocalFileSystem(), path
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{path}")


def _write_bundles(
    location: str, date: str, layout: ArchiveLayout, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, bundle_dir = _resolve_file_system(location)
    pages = (
        page
        for batch in batches
        for chunk in iter_text_chunks(batch["payload"])
        for page in batch[chunk].to_pylist()
    )
    page = next(pages, None)
    while page:
        name = f"{uuid.uuid4().hex}.warc.zst"
        entries = []
        size = 0
        with file_system.open_output_stream(
            f"{bundle_dir}/{name}", compression=None
        ) as file:
            writer = SeekableWriter(file, layout.frame_bytes, layout.compression_level)
            while page and size < layout.bundle_bytes:
                record = encode(**page, captured_at=date)
                entries.append(
                    (
                        record_id(page["page_id"]),
                        page["page_id"],
                        name,
                        *writer.add(record),
                        len(record),
                    )
                )
                page, size = next(pages, None), size + len(record)
            writer.finish()
        yield pa.record_batch(list(zip(*entries)), INDEX_SCHEMA)


def _read_frames(
    location: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, bundle_dir = _resolve_file_system(location)
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for name, bundle_entries in groupby(entries, itemgetter("bundle")):
        with file_system.open_input_file(f"{bundle_dir}/{name}") as file:
            reader = SeekableReader(file)
            for frame, frame_entries in groupby(bundle_entries, itemgetter("frame")):
                data = reader.frame(frame)
                records = [
                    decode(data[entry["offset"] : entry["offset"] + entry["length"]])
                    for entry in frame_entries
                ]
                yield pa.record_batch(list(zip(*records)), RECORD_SCHEMA)
