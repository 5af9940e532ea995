"""Subword segmentation lattices, marginalised with the forward-backward algorithm in log space."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from tillflow.llm.segments import segment_ids
from tillflow.llm.words import to_utf8_buffer


@dataclass(frozen=True)
class PieceTrie:
    """Byte trie of subword pieces, rooted at node 0.

    Edge i is keyed by 256 * node + byte and leads to `children[i]`. `pieces[i]` is the piece ID ending there, or -1.
    """

    keys: pd.Index
    children: np.ndarray
    pieces: np.ndarray

    @classmethod
    def of(cls, pieces: Sequence[bytes]) -> "PieceTrie":
        children: dict[int, int] = {}
        piece_by_node: dict[int, int] = {}
        for piece_id, piece in enumerate(pieces):
            node = 0
            for byte in piece:
                node = children.setdefault(256 * node + byte, len(children) + 1)
            piece_by_node[node] = piece_id
        nodes = list(children.values())
        return cls(
            pd.Index(list(children)),
            np.array(nodes),
            np.array([piece_by_node.get(node, -1) for node in nodes]),
        )

    def occurrences(
        self, data: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, length and ID of every piece in `data` that ends at or before `limits[start]`."""
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        length = 0
        matches = []
        while len(starts):
            edges = self.keys.get_indexer(256 * nodes + data[starts + length])
            starts = starts[edges >= 0]
            edges = edges[edges >= 0]
            length = length + 1
            is_piece = self.pieces[edges] >= 0
            matches.append(
                (
                    starts[is_piece],
                    np.full(is_piece.sum(), length),
                    self.pieces[edges[is_piece]],
                )
            )
            can_extend = starts + length < limits[starts]
            starts = starts[can_extend]
            nodes = self.children[edges[can_extend]]
        return tuple(np.concatenate(column) for column in zip(*matches))


class Lattice:
    """Segmentation lattice over space-prefixed words, with byte boundaries as nodes and matching pieces as edges.

    Requires at least one word. Every single byte must be a piece, so that each word has a valid segmentation.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie) -> None:
        data, bounds = to_utf8_buffer(words)
        data = np.insert(data, bounds[:-1], ord(" "))
        bounds = bounds + np.arange(len(bounds))
        word_ids = segment_ids(bounds)
        starts, lengths, self._pieces = trie.occurrences(data, bounds[word_ids + 1])
        self._words = word_ids[starts]
        # A word of n bytes has n + 1 nodes.
        self._firsts = bounds[:-1] + np.arange(len(words))
        self._lasts = bounds[1:] + np.arange(len(words))
        self._sources, self._targets = (
            starts + self._words,
            starts + self._words + lengths,
        )

    def log_marginals(self, log_weights: np.ndarray) -> np.ndarray:
        """Return each word's log marginal: the log of the sum, over segmentations, of the product of piece weights."""
        return self._forward(log_weights)[self._lasts]

    def expected_counts(
        self, log_weights: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting the words by their `frequencies`."""
        log_alpha = self._forward(log_weights)
        log_beta = self._sweep(
            log_weights,
            self._targets,
            self._sources,
            self._lasts[self._words] - self._sources,
        )
        edge_log_marginals = (
            log_alpha[self._sources]
            + log_weights[self._pieces]
            + log_beta[self._targets]
        )
        posteriors = np.exp(edge_log_marginals - log_alpha[self._lasts][self._words])
        return np.bincount(
            self._pieces, posteriors * frequencies[self._words], len(log_weights)
        )

    def _forward(self, log_weights: np.ndarray) -> np.ndarray:
        return self._sweep(
            log_weights,
            self._sources,
            self._targets,
            self._targets - self._firsts[self._words],
        )

    def _sweep(
        self,
        log_weights: np.ndarray,
        tails: np.ndarray,
        heads: np.ndarray,
        depths: np.ndarray,
    ) -> np.ndarray:
        """Return the log total weight of all paths into each node, vectorised across words one depth at a time."""
        order = np.argsort(depths * (self._lasts[-1] + 1) + heads)
        tails = tails[order]
        heads = heads[order]
        weights = log_weights[self._pieces[order]]
        offsets = np.flatnonzero(np.diff(heads, prepend=-1, append=-1))
        depth_bounds = np.flatnonzero(
            np.diff(depths[order][offsets[:-1]], prepend=0, append=0)
        )
        totals = np.zeros(self._lasts[-1] + 1)
        for start, stop in zip(depth_bounds[:-1], depth_bounds[1:]):
            edges = slice(offsets[start], offsets[stop])
            incoming = totals[tails[edges]] + weights[edges]
            totals[heads[offsets[start:stop]]] = np.logaddexp.reduceat(
                incoming, offsets[start:stop] - edges.start
            )
        return totals
