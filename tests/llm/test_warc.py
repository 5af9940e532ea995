"""Tests for lossless WARC round trips and frame-level random access."""

import base64
import hashlib
import io
import shutil
from datetime import UTC, datetime
from pathlib import Path

import pytest
import zstandard

from tests.llm.corpus import assert_matches_sql, generate_text, with_conflicting_columns
from tests.support import frame
from tillflow.llm.reports import archived_pages
from tillflow.llm.seekable import SeekableReader, SeekableWriter
from tillflow.llm.tables import PAGES
from tillflow.llm.warc import ArchiveLayout, read_index, read_records, write_archive
from tillflow.llm.warc_records import decode, encode

SMALL_LAYOUT = ArchiveLayout(frame_bytes=3_000, bundle_bytes=20_000)

# Synthetic page content that mimics the end of one WARC record and the start of another.
EMBEDDED_WARC_RECORD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"


@pytest.fixture
def archive(spark, tmp_path) -> str:
    pages = frame(
        spark,
        [(n, f"http://example.org/{n}", generate_text(n)) for n in range(100)],
        PAGES.schema,
    )
    write_archive(
        pages.coalesce(2),
        archive_dir := str(tmp_path / "an archive"),
        layout=SMALL_LAYOUT,
    )
    return archive_dir


def test_report_matches_reference_sql(spark, corpus):
    result = archived_pages(spark, corpus)
    assert_matches_sql(result, "page_revisits", corpus)
    payloads = {
        row.page_id: (row.html or "").encode()
        for row in PAGES.read(spark, corpus).collect()
    }
    digests = {
        key: base64.b32encode(hashlib.sha1(payload).digest()).decode()
        for key, payload in payloads.items()
    }
    assert {row.page_id: row.payload_digest for row in result.collect()} == digests


def test_edge_case_pages_round_trip(spark, as_if_large, output_dir):
    rows = [
        (1, "http://é.example/a b\r\n", EMBEDDED_WARC_RECORD),
        (2, None, EMBEDDED_WARC_RECORD),
        (-3, "u", "é"),
        (4, "u", "é"),
    ]
    pages = with_conflicting_columns(
        frame(spark, [*rows, rows[-1], (None, "", None)], PAGES.schema)
    )
    index = write_archive(
        pages,
        output_dir,
        min_revisit_bytes=3,
        captured_at=datetime(2024, 5, 6, tzinfo=UTC),
    )
    records = sorted(
        read_records(index, output_dir).collect(),
        key=lambda record: record.page_id or 0,
    )
    assert [
        (record.page_id, record.url, record.payload, record.refers_to)
        for record in records
    ] == [
        (-3, "u", "é".encode(), None),
        (None, None, b"", None),
        (1, "http://é.example/a%20b%0D%0A", None, 2),
        (2, None, EMBEDDED_WARC_RECORD.encode(), None),
        *[(4, "u", "é".encode(), None)] * 2,
    ]
    assert {record.captured_at for record in records} == {"2024-05-06T00:00:00Z"}


def test_bundles_are_readable_by_standard_zstd_decoder(archive):
    bundles = [
        path.read_bytes() for path in Path(archive, "bundles").glob("*.warc.zst")
    ]
    readers = [
        zstandard.ZstdDecompressor().stream_reader(bundle, read_across_frames=True)
        for bundle in bundles
    ]
    assert (
        len(bundles) > 2
        and b"".join(reader.read() for reader in readers).count(b"WARC/1.1\r\n") == 100
    )


def test_record_lookup_reads_only_its_own_frame(spark, archive):
    index = read_index(spark, archive)
    entry = index.filter("frame = 2 AND offset > 0").first()
    with Path(archive, "bundles", entry.bundle).open("r+b") as bundle:
        bundle.write(b"damage made up for the test")
    (record,) = read_records(
        index.filter(index.record_id == entry.record_id), archive
    ).collect()
    assert record.payload.decode() == generate_text(entry.page_id)
    with pytest.raises(Exception, match="ZstdError"):
        read_records(index, archive).collect()


def test_ignores_orphaned_bundle_from_failed_task(spark, archive):
    shutil.copy(
        next(Path(archive, "bundles").glob("*.zst")),
        Path(archive, "bundles", "lost.warc.zst"),
    )
    assert read_records(read_index(spark, archive), archive).count() == 100


def test_rejects_truncated_files_and_corrupted_records():
    record = encode(1, "u", b"payload", None, "2024-01-01T00:00:00Z")
    file = io.BytesIO()
    writer = SeekableWriter(file, 10, 3)
    assert [writer.add(record), writer.add(record)] == [(0, 0), (1, 0)]
    writer.finish()
    assert len(SeekableReader(file)) == 2 and SeekableReader(file).frame(1) == record
    for truncated in (file.getvalue()[:-1], file.getvalue()[1:], b""):
        with pytest.raises(ValueError):
            SeekableReader(io.BytesIO(truncated))
    for corrupted in (record.replace(b"payload", b"paylaod"), record[:-1]):
        with pytest.raises(ValueError):
            decode(corrupted)
