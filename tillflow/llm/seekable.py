"""Read and write the Zstandard seekable format: independent frames followed by a seek table in a skippable frame.

Any Zstandard decoder can read the file sequentially. The seek table stores frame sizes to allow random access.
"""

import os
import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers defined by the format for the seek table's skippable frame and its footer.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1

_FRAME_HEADER = "<II"
_ENTRY = "<II"
_ENTRY_WITH_CHECKSUM = "<II4x"
_FOOTER = "<IBI"
_CHECKSUM_FLAG = 0x80


class SeekableWriter:
    """Buffers records into frames of about `frame_bytes`. Records are never split across frames."""

    def __init__(self, file: BinaryIO, frame_bytes: int, level: int) -> None:
        self._file, self._frame_bytes = file, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._open_frame = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within the uncompressed frame."""
        if len(self._open_frame) + len(record) > self._frame_bytes:
            self._end_frame()
        self._open_frame += record
        return len(self._entries), len(self._open_frame) - len(record)

    def finish(self) -> None:
        self._end_frame()
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._file.write(
            struct.pack(_FRAME_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        if self._open_frame:
            frame = self._compressor.compress(self._open_frame)
            self._file.write(frame)
            self._entries.append(struct.pack(_ENTRY, len(frame), len(self._open_frame)))
            self._open_frame.clear()


class SeekableReader:
    """Loads the seek table eagerly and reads frames on demand."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        header_size = struct.calcsize(_FRAME_HEADER)
        footer_size = struct.calcsize(_FOOTER)
        table_end = file.seek(0, os.SEEK_END) - footer_size
        if table_end < header_size:
            raise ValueError("the file is too short for a seek table")
        num_frames, flags, magic = struct.unpack(
            _FOOTER, self._read(table_end, footer_size)
        )
        entry_format = _ENTRY_WITH_CHECKSUM if flags & _CHECKSUM_FLAG else _ENTRY
        table_start = table_end - num_frames * struct.calcsize(entry_format)
        if magic != _SEEKABLE_MAGIC or table_start < header_size:
            raise ValueError("the file does not end in a seek table")
        self._sizes = list(
            struct.iter_unpack(
                entry_format, self._read(table_start, table_end - table_start)
            )
        )
        self._starts = list(
            accumulate(
                (compressed_size for compressed_size, _ in self._sizes), initial=0
            )
        )
        if self._starts[-1] != table_start - header_size:
            raise ValueError("the seek table does not match the file's size")

    def __len__(self) -> int:
        return len(self._sizes)

    def frame(self, index: int) -> bytes:
        compressed_size, uncompressed_size = self._sizes[index]
        return self._decompressor.decompress(
            self._read(self._starts[index], compressed_size), uncompressed_size
        )

    def _read(self, offset: int, length: int) -> bytes:
        self._file.seek(offset)
        return self._file.read(length)
