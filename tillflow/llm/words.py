"""Vectorized tokenization of text batches, without creating a Python object per word."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillflow.llm.segments import (
    bounds_from_lengths,
    segment_ids,
    concat_ranges,
    segment_sums,
)


def build_byte_class(pattern: bytes) -> bytes:
    """Build a lookup table that flags the byte values matching the pattern."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NON_WHITESPACE_BYTES = build_byte_class(rb"[^\x20\x09-\x0D]")
NON_NEWLINE_BYTES = build_byte_class(rb"[^\n]")
ALPHANUMERIC_BYTES = build_byte_class(rb"[0-9A-Za-z\x80-\xFF]")

_NON_ASCII_PUNCTUATION_PATTERN = r"[^\pL\pM\pN\x00-\x7F]+"
_UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"

# The 64-bit golden ratio constant: an odd multiplier with good bit mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch. Text i has `codes[bounds[i]:bounds[i + 1]]`, which index `vocabulary`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def total(self, values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum `values`, given per vocabulary entry, over the words of each text."""
        return segment_sums(np.asarray(values)[self.codes], self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word. Unlike the codes, hashes are stable across tasks."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]

    def spell(self, start: int, stop: int) -> list[str]:
        return (
            self.vocabulary.take(self.codes[start:stop])
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    def windows(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each n-gram and the per-text n-gram bounds. N-grams never span texts."""
        counts = np.maximum(self.counts - ngram_size + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), bounds_from_lengths(counts)

    def padded(self, min_length: int) -> "Words":
        """Right-pad each text to `min_length` words with empty strings. Texts with no words are not padded."""
        pad_counts = np.where(
            self.counts > 0, np.maximum(min_length - self.counts, 0), 0
        )
        vocabulary = pa.concat_arrays(
            [self.vocabulary, pa.array([""], self.vocabulary.type)]
        )
        codes = np.insert(
            self.codes, np.repeat(self.bounds[1:], pad_counts), len(self.vocabulary)
        )
        return Words(vocabulary, codes, bounds_from_lengths(self.counts + pad_counts))


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the per-text byte bounds. The texts must be non-null."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_utf8_buffer(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a string array from a byte buffer and bounds. This is the inverse of `to_utf8_buffer`."""
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )


def match_byte_class(data: np.ndarray, byte_class: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that match a lookup table from `build_byte_class`."""
    return np.frombuffer(data.tobytes().translate(byte_class), bool)


def split(texts: pa.Array, word_bytes: bytes = NON_WHITESPACE_BYTES) -> Words:
    """Tokenize each text into maximal runs of `word_bytes`."""
    data, text_bounds = to_utf8_buffer(texts)
    is_word_byte = match_byte_class(data, word_bytes)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
    is_boundary[text_bounds] = True
    run_bounds = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(is_word_byte[run_bounds[:-1]])
    encoded = from_utf8_buffer(data, run_bounds).take(word_runs).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    return Words(
        encoded.dictionary, codes, np.searchsorted(run_bounds[word_runs], text_bounds)
    )


def tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Tokenize into lowercase alphanumeric words. In scripts written without spaces, each character is a word."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION_PATTERN, " "
    )
    normalized = pc.replace_substring_regex(
        normalized, _UNSPACED_SCRIPT_PATTERN, r" \0 "
    )
    # Case-fold sharp s and final sigma explicitly, because they do not round-trip through uppercase.
    return split(
        pc.replace_substring(pc.replace_substring(normalized, "ß", "ss"), "ς", "σ"),
        ALPHANUMERIC_BYTES,
    )


def hash_ngrams(values: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a 64-bit hash of each full sliding window of `ngram_size` unsigned values."""
    num_ngrams = max(len(values) - ngram_size + 1, 0)
    hashes = np.full(num_ngrams, ngram_size, np.uint64)
    for offset in range(ngram_size):
        hashes += values[offset : offset + num_ngrams]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes


def encode_ngrams(words: Words, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a dense, collision-free integer code for each word n-gram, and the per-text bounds."""
    starts, bounds = words.windows(ngram_size)
    base = len(words.vocabulary)
    codes = np.zeros(len(starts), np.int64)
    code_limit = 1
    for offset in range(ngram_size):
        if code_limit * base >= 2**63:
            codes, code_limit = factorize(codes), len(codes)
        codes = codes * base + words.codes[starts + offset]
        code_limit = code_limit * base
    return factorize(codes), bounds


def factorize(values: np.ndarray) -> np.ndarray:
    """Dictionary-encode the values as consecutive integer codes starting at 0."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def deduplicate_per_text(
    codes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct codes of each text and the new per-text bounds."""
    base = codes.max(initial=0) + 1
    keys = np.sort(segment_ids(bounds) * base + codes)
    keys = keys[np.diff(keys, prepend=-1) != 0]
    return keys % base, np.searchsorted(keys, np.arange(len(bounds)) * base)
