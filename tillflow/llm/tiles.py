"""Executor-side steps of the Jaccard join: fingerprinting, candidate pair pruning and exact verification.

A tile is a bounded set of texts to compare. Input rows are sorted by `tile` and `doc_id`. Rows with `side` 0 are
paired with each other, and side 1 rows are paired with side 2 rows. Pairs in the same `settled` group are skipped.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillflow.llm.batches import Columns, group_bounds, rebatch_by_group
from tillflow.llm.classes import local_connected_components
from tillflow.llm.minhash import SIGNATURE_TYPE, Screen, compute_signatures
from tillflow.llm.segments import (
    bounds_from_lengths,
    segment_ids,
    iter_chunks,
    concat_ranges,
    segment_sums,
)
from tillflow.llm.words import (
    Words,
    deduplicate_per_text,
    split,
    to_utf8_buffer,
    encode_ngrams,
    hash_ngrams,
)

FINGERPRINT_SCHEMA = "digest binary, bytes bigint, signature binary"
NGRAM_SCHEMA = "ngrams array<bigint>"
CANDIDATE_SCHEMA = (
    "tile bigint, doc_id bigint, rows bigint, partners array<int>, seat int"
)
LINK_SCHEMA = "member bigint, leader bigint, links bigint"

_PAIRS_PER_CHUNK = 2**16
_BYTES_PER_CHUNK = 2**20


def fingerprints(ngram: int, signature_length: int, texts: pa.Array) -> Columns:
    """Compute each text's `digest` (a hash of its word sequence), size in `bytes` and MinHash `signature`."""
    words = _words(texts, ngram)
    hashes = words.hashes()
    starts, bounds = words.windows(ngram)
    signatures = compute_signatures(
        hash_ngrams(hashes, ngram)[starts], bounds, signature_length
    )
    return {
        "digest": [
            xxhash.xxh3_128_digest(text_hashes.tobytes())
            for text_hashes in np.split(hashes, words.bounds[1:-1])
        ],
        "bytes": pc.binary_length(texts),
        "signature": [signature.tobytes() for signature in signatures],
    }


def hashed_ngrams(ngram: int, texts: pa.Array) -> Columns:
    """Return each text's `ngrams` as 64-bit hashes, including duplicates."""
    words = _words(texts, ngram)
    starts, bounds = words.windows(ngram)
    hashes = hash_ngrams(words.hashes(), ngram)[starts]
    return {"ngrams": pa.LargeListArray.from_arrays(bounds, hashes.view(np.int64))}


def screen_tiles(
    screen: Screen, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each candidate row with its index in the tile (`seat`) and the later indices it pairs with (`partners`)."""
    for batch in rebatch_by_group(batches, "tile"):
        signatures = (
            to_utf8_buffer(batch["signature"])[0]
            .view(SIGNATURE_TYPE)
            .reshape(len(batch), -1)
        )
        sides = batch["side"].to_numpy()
        bands = batch["band"].to_numpy()
        bounds = group_bounds(batch["tile"])
        row_indices = np.arange(len(batch))
        tile_ids = segment_ids(bounds)
        cluster_ids = batch["settled"].to_numpy()
        pair_counts = bounds[tile_ids + 1] - row_indices - 1

        pairs = []
        for chunk in iter_chunks(pair_counts, _PAIRS_PER_CHUNK):
            left = np.repeat(row_indices[chunk], pair_counts[chunk])
            right = concat_ranges(row_indices[chunk] + 1, pair_counts[chunk])
            should_compare = ((sides[left] == 0) | (sides[left] != sides[right])) & (
                cluster_ids[left] != cluster_ids[right]
            )
            left, right = screen.survivors(
                signatures, left[should_compare], right[should_compare]
            )
            pairs.append(
                np.stack([left, right])[
                    :, screen.first_band(signatures, left, right) == bands[left]
                ]
            )
        left, right = np.concatenate(pairs, axis=1)

        local_indices = (row_indices - bounds[tile_ids]).astype(np.int32)
        partners = pa.ListArray.from_arrays(
            bounds_from_lengths(np.bincount(left, minlength=len(row_indices))),
            local_indices[right],
        )
        with_partners = batch.select(["tile", "doc_id", "rows"]).append_column(
            "partners", partners
        )
        yield with_partners.append_column("seat", pa.array(local_indices)).take(
            np.union1d(left, right)
        )


def verify_tiles(
    ngram: int, threshold: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify `screen_tiles` rows joined with their `text`. Yield each linked `member` with its `links` and `leader`."""
    for batch in rebatch_by_group(_deduplicate_tile_documents(batches), "tile"):
        bounds = group_bounds(batch["tile"])
        for chunk in iter_chunks(
            segment_sums(pc.binary_length(batch["text"]).to_numpy(), bounds),
            _BYTES_PER_CHUNK,
        ):
            yield _verify(
                ngram,
                Fraction(threshold).limit_denominator(),
                batch[bounds[chunk.start] : bounds[chunk.stop]],
            )


def _words(texts: pa.Array, ngram: int) -> Words:
    return split(pc.utf8_lower(texts)).padded(ngram)


def _deduplicate_tile_documents(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep the first row per (`tile`, `doc_id`), dropping the extra rows introduced by duplicate ids."""
    previous_key = None
    for batch in filter(len, batches):
        keys = np.column_stack([batch["tile"], batch["doc_id"]])
        yield batch.filter(
            np.append(
                tuple(keys[0]) != previous_key, (keys[1:] != keys[:-1]).any(axis=1)
            )
        )
        previous_key = tuple(keys[-1])


def _verify(ngram: int, threshold: Fraction, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return each linked text's component root (minimum id) and linked row count. `batch` must hold complete tiles."""
    row_keys = segment_ids(group_bounds(batch["tile"])) << 32 | batch["seat"].to_numpy()
    left = pc.list_parent_indices(batch["partners"]).to_numpy()
    partner_keys = row_keys[left] >> 32 << 32 | batch["partners"].flatten().to_numpy()
    right = np.searchsorted(row_keys, partner_keys).clip(max=len(row_keys) - 1)
    left = left[row_keys[right] == partner_keys]
    right = right[row_keys[right] == partner_keys]

    ngrams, bounds = deduplicate_per_text(
        *encode_ngrams(_words(batch["text"], ngram), ngram)
    )
    sizes = np.diff(bounds)
    shared_counts = _count_shared_ngrams(ngrams, bounds, left, right)
    is_similar = (
        shared_counts * threshold.denominator
        >= (sizes[left] + sizes[right] - shared_counts) * threshold.numerator
    )
    left, right = left[is_similar], right[is_similar]

    doc_ids, doc_indices = np.unique(batch["doc_id"].to_numpy(), return_inverse=True)
    link_counts = np.zeros(len(doc_ids), np.int64)
    np.add.at(
        link_counts,
        doc_indices[np.append(left, right)],
        batch["rows"].to_numpy()[np.append(right, left)],
    )
    roots = doc_ids[
        local_connected_components(len(doc_ids), doc_indices[left], doc_indices[right])
    ]
    return pa.record_batch(
        {"member": doc_ids, "leader": roots, "links": link_counts}
    ).filter(link_counts > 0)


def _count_shared_ngrams(
    ngrams: np.ndarray, bounds: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the n-gram intersection size for each pair of texts. `left` must be sorted."""
    shared_counts = np.zeros(len(left), np.int64)
    in_left_text = np.zeros(ngrams.max(initial=0) + 1, bool)
    sizes = np.diff(bounds)
    for text_index, start, count in zip(
        *np.unique(left, return_index=True, return_counts=True)
    ):
        left_ngrams = ngrams[bounds[text_index] : bounds[text_index + 1]]
        partners = right[start : start + count]
        in_left_text[left_ngrams] = True
        is_shared = in_left_text[
            ngrams[concat_ranges(bounds[partners], sizes[partners])]
        ]
        shared_counts[start : start + count] = segment_sums(
            is_shared, bounds_from_lengths(sizes[partners])
        )
        in_left_text[left_ngrams] = False
    return shared_counts
