"""Find documents that contain an exact or approximate match of a benchmark item.

An item that allows k word edits is split into k + 1 pieces. Every match contains at least one piece unchanged, so
looking up the pieces finds all occurrences. Edit distance is then computed only on candidate spans around these
hits. Matching ignores case, punctuation and whitespace.

Thousands of items may share a piece, such as a common prompt, so candidates are prefiltered: a span must contain all but
2k of the item's bigrams. One edit changes at most two (Jokinen and Ukkonen, 1991), so there are no false negatives.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillflow.llm.batches import limit_arrow_batch_size, iter_text_chunks, sanitize_text
from tillflow.llm.edit_distance import Match, best_match
from tillflow.llm.segments import (
    bounds_from_lengths,
    iter_chunks,
    concat_ranges,
    segment_sums,
)
from tillflow.llm.selection import exclude_documents
from tillflow.llm.words import Words, tokenize_alphanumeric, hash_ngrams
from tillflow.operators.ordered import with_running_aggregates, sum_before
from tillflow.scratch import scratch_table

LEAK_SCHEMA = pa.schema(
    (name, pa.int64())
    for name in (
        "doc_id",
        "item_id",
        "item_words",
        "distance",
        "start_word",
        "stop_word",
    )
)

_MIN_FILTER_BITS = 22
_HITS_PER_CHUNK = 2**16
_WORDS_PER_CHUNK = 2**18


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    min_words: int = 5,
    block_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Return one `LEAK_SCHEMA` row for each document and `benchmark` item (`item_id`, `text`) it contains.

    An item matches if its word-level edit distance to a span of the document is at most `error_rate` times its word
    count. Each row has the minimum `distance` and the first span with that distance, as zero-based word offsets.

    Items shorter than `min_words` words, including null and empty ones, are skipped to avoid chance matches. Null
    texts never match. Duplicate items count once, while duplicate documents produce duplicate rows. The benchmark is
    broadcast in blocks of `block_bytes`, with one document scan per block and no document shuffle. Texts are searched
    in full, other columns are ignored, and the result is empty if either input is empty.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    items = with_running_aggregates(
        items, [], ["item_id", "text"], before=sum_before(F.octet_length("text"))
    )
    items = scratch_table(
        items.withColumn("block", F.floor(F.col("before") / block_bytes))
    )
    limit_arrow_batch_size(documents.sparkSession)
    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )

    def search_block(block_id: int) -> DataFrame:
        index = _PieceIndex.of(
            items.where(F.col("block") == block_id).toArrow(),
            error_rate,
            max(min_words, 1),
        )
        return scratch_table(
            texts.mapInArrow(index.search, from_arrow_schema(LEAK_SCHEMA))
        )

    block_ids = [row.block for row in items.select("block").distinct().collect()]
    empty_df = documents.sparkSession.createDataFrame(LEAK_SCHEMA.empty_table())
    return reduce(DataFrame.union, map(search_block, block_ids), empty_df)


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop documents that contain a benchmark item. `options` are passed to `find_leaks`."""
    return exclude_documents(documents, find_leaks(documents, benchmark, **options))


class _HashFilter:
    """Single-hash Bloom filter for 64-bit hashes, with a false positive rate of at most 1/8."""

    def __init__(self, hashes: np.ndarray):
        prefix_bits = max(_MIN_FILTER_BITS, (8 * len(hashes)).bit_length())
        self._shift = np.uint64(64 - prefix_bits)
        self._is_open = np.zeros(2**prefix_bits, bool)
        self._is_open[hashes >> self._shift] = True

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        return self._is_open[hashes >> self._shift]


@dataclass(frozen=True)
class _PieceIndex:
    """Index of benchmark item pieces, sorted by hash, with each piece's item and its offset within that item.

    `budgets` holds the maximum edit distance per item, and `pair_hashes` holds one hash per (item, bigram).
    """

    item_ids: list[int | None]
    items: Words
    budgets: np.ndarray
    widths: np.ndarray
    piece_hashes: np.ndarray
    piece_items: np.ndarray
    piece_offsets: np.ndarray
    pair_hashes: np.ndarray

    @classmethod
    def of(
        cls, benchmark: pa.Table, error_rate: float, min_words: int
    ) -> "_PieceIndex":
        items = tokenize_alphanumeric(benchmark["text"].combine_chunks())
        max_edits = (items.counts * error_rate + 1e-9).astype(np.int64)
        num_pieces = np.where(items.counts >= min_words, max_edits + 1, 0)
        item_idx = np.repeat(np.arange(len(num_pieces)), num_pieces)
        piece_idx = concat_ranges(np.zeros_like(num_pieces), num_pieces)
        offsets = piece_idx * items.counts[item_idx] // num_pieces[item_idx]
        widths = (piece_idx + 1) * items.counts[item_idx] // num_pieces[
            item_idx
        ] - offsets

        word_hashes = items.hashes()
        hashes = np.zeros(len(item_idx), np.uint64)
        for width in np.unique(widths):
            mask = widths == width
            hashes[mask] = hash_ngrams(word_hashes, width)[
                items.bounds[item_idx[mask]] + offsets[mask]
            ]
        order = np.argsort(hashes)
        item_ids = benchmark["item_id"].to_pylist()
        starts, bounds = items.windows(2)
        bigram_hashes = _salt_hashes_by_item(
            hash_ngrams(word_hashes, 2)[starts],
            np.arange(len(item_ids)),
            np.diff(bounds),
        )
        return cls(
            item_ids,
            items,
            max_edits,
            np.unique(widths),
            hashes[order],
            item_idx[order],
            offsets[order],
            bigram_hashes,
        )

    def search(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_filter = _HashFilter(self.piece_hashes)
        bigram_filter = _HashFilter(self.pair_hashes)
        item_lengths = self.items.counts
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"]):
                doc_ids, words = batch["doc_id"][
                    chunk
                ].to_pylist(), tokenize_alphanumeric(batch["text"][chunk])
                leaks = [
                    dict(
                        zip(
                            LEAK_SCHEMA.names,
                            (
                                doc_ids[text],
                                self.item_ids[item],
                                item_lengths[item],
                                *match,
                            ),
                        )
                    )
                    for (text, item), spans in self._suspects(
                        words, piece_filter, bigram_filter
                    ).items()
                    if (match := self._verify(item, words, text, spans))
                ]
                yield pa.RecordBatch.from_pylist(leaks, LEAK_SCHEMA)

    def _suspects(
        self, words: Words, piece_filter: _HashFilter, bigram_filter: _HashFilter
    ) -> dict[tuple[int, int], list[tuple[int, int]]]:
        """Return candidate spans per (text, item) that contain one of the item's pieces and enough of its bigrams."""
        word_hashes = words.hashes()
        candidates = defaultdict(list)
        bigram_hashes = hash_ngrams(word_hashes, 2)
        min_shared = self.items.counts - 1 - 2 * self.budgets
        for hits in self._hits(word_hashes, piece_filter):
            spans = self._surroundings(words, *hits)
            _, items, starts, stops = spans.T
            for chunk in iter_chunks(stops - starts, _WORDS_PER_CHUNK):
                counts = stops[chunk] - starts[chunk] - 1
                is_shared = bigram_filter.passes(
                    _salt_hashes_by_item(
                        bigram_hashes[concat_ranges(starts[chunk], counts)],
                        items[chunk],
                        counts,
                    )
                )
                is_candidate = (
                    segment_sums(is_shared, bounds_from_lengths(counts))
                    >= min_shared[items[chunk]]
                )
                for text, item, start, stop in spans[chunk][is_candidate].tolist():
                    candidates[text, item].append((start, stop))
        return candidates

    def _hits(
        self, word_hashes: np.ndarray, piece_filter: _HashFilter
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the word positions and piece indices of all piece hash matches, in chunks."""
        for width in self.widths:
            hashes = hash_ngrams(word_hashes, width)
            # Prefilter to skip the binary search for nearly all positions.
            positions = np.flatnonzero(piece_filter.passes(hashes))
            lower, upper = (
                np.searchsorted(self.piece_hashes, hashes[positions], side)
                for side in ("left", "right")
            )
            counts = upper - lower
            for chunk in iter_chunks(counts, _HITS_PER_CHUNK):
                yield np.repeat(positions[chunk], counts[chunk]), concat_ranges(
                    lower[chunk], counts[chunk]
                )

    def _surroundings(
        self, words: Words, positions: np.ndarray, pieces: np.ndarray
    ) -> np.ndarray:
        """Expand hits into (text, item, start, stop) candidate spans, merging overlaps per text and item."""
        texts = np.searchsorted(words.bounds, positions, "right") - 1
        items = self.piece_items[pieces]
        aligned_starts = positions - self.piece_offsets[pieces]
        texts, items, aligned_starts = np.stack([texts, items, aligned_starts])[
            :, np.lexsort((aligned_starts, items, texts))
        ]
        starts = np.maximum(aligned_starts - self.budgets[items], words.bounds[texts])
        stops = np.minimum(
            aligned_starts + self.items.counts[items] + self.budgets[items],
            words.bounds[texts + 1],
        )
        is_new_span = np.ones(len(positions), bool)
        is_new_span[1:] = (
            (texts[1:] != texts[:-1])
            | (items[1:] != items[:-1])
            | (starts[1:] > stops[:-1])
        )
        first_hits = np.flatnonzero(is_new_span)
        return np.column_stack(
            [
                texts[first_hits],
                items[first_hits],
                starts[first_hits],
                np.maximum.reduceat(stops, first_hits),
            ]
        )

    def _verify(
        self, item: int, words: Words, text: int, spans: list[tuple[int, int]]
    ) -> Match | None:
        pattern = self.items.spell(*self.items.bounds[item : item + 2])
        matches = []
        for start, stop in _merge_intervals(spans):
            if match := best_match(
                pattern, words.spell(start, stop), self.budgets[item]
            ):
                offset = start - words.bounds[text]
                matches.append(
                    Match(match.distance, match.start + offset, match.stop + offset)
                )
        return min(matches, default=None)


def _salt_hashes_by_item(
    hashes: np.ndarray, items: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Salt each hash with its item index, where `items[i]` applies to the next `counts[i]` hashes."""
    return hashes ^ np.repeat(hash_ngrams(items.astype(np.uint64), 1), counts)


def _merge_intervals(intervals: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping intervals so that no word is compared with an item twice."""
    merged = []
    for start, stop in sorted(intervals):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    return merged
