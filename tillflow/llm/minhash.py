"""MinHash signatures and Bayesian pruning of candidate pairs (Satuluri and Parthasarathy, 2012)."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from math import comb

import numpy as np

# Signatures store the low 16 bits of each minimum. Collisions can only increase a pair's estimated similarity.
SIGNATURE_TYPE = np.dtype("<u2")

_VALUES_PER_STEP = 32


def compute_signatures(
    shingles: np.ndarray, bounds: np.ndarray, num_perm: int
) -> np.ndarray:
    """Return a row of `num_perm` MinHash values per segment of 64-bit shingle hashes. Empty segments get zeros."""
    non_empty = bounds[:-1] < bounds[1:]
    starts = bounds[:-1][non_empty]
    hashes = shingles.astype(np.uint32)
    minima = np.zeros((num_perm, len(non_empty)), SIGNATURE_TYPE)
    permuted = np.empty_like(hashes)
    # Multiplying by an odd number permutes the 32-bit values. The legacy RandomState is stable across NumPy versions.
    for row, factor in enumerate(
        np.random.RandomState(0).randint(2**32, size=num_perm, dtype=np.uint32) | 1
    ):
        minima[row, non_empty] = np.minimum.reduceat(
            np.multiply(hashes, factor, out=permuted), starts
        )
    return np.ascontiguousarray(minima.T)


@dataclass(frozen=True)
class Screen:
    """Signature-based filter that selects candidate pairs for exact comparison.

    A pair is a candidate if it matches in any of the LSH `bands`, each of `band_width` values. `steps` is the pruning
    schedule, as cumulative (values compared, minimum matches required) pairs.
    """

    bands: int
    band_width: int
    steps: tuple[tuple[int, int], ...]

    @classmethod
    def of(cls, threshold: float, tolerance: float, num_perm: int) -> "Screen":
        """Build a filter with the widest bands whose false negative rate at `threshold` is at most `tolerance`."""
        widths = [
            w
            for w in range(1, num_perm + 1)
            if (1 - threshold**w) ** (num_perm // w) <= tolerance
        ]
        if not widths:
            raise ValueError(
                f"{num_perm} MinHash values are too few for this threshold and tolerance"
            )
        prefix_lengths = [
            *range(_VALUES_PER_STEP, num_perm, _VALUES_PER_STEP),
            num_perm,
        ]
        steps = tuple(
            (length, min_matches(length, threshold, tolerance))
            for length in prefix_lengths
        )
        return cls(num_perm // max(widths), max(widths), steps)

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row pairs that pass every pruning step. Most pairs are pruned after the first few values."""
        matches, start = np.zeros(len(left), np.int64), 0
        for stop, required_matches in self.steps:
            matches += np.count_nonzero(
                signatures[left, start:stop] == signatures[right, start:stop], axis=1
            )
            is_candidate = matches >= required_matches
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
            start = stop
        return left, right

    def first_band(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the index of each pair's first matching band, or -1 if none matches."""
        stop = self.bands * self.band_width
        matches = (
            (signatures[left, :stop] == signatures[right, :stop])
            .reshape(-1, self.bands, self.band_width)
            .all(axis=2)
        )
        return np.where(matches.any(axis=1), matches.argmax(axis=1), -1)


def min_matches(num_compared: int, threshold: float, tolerance: float) -> int:
    """Return the minimum matches out of `num_compared` for which P(similarity >= threshold) is at least `tolerance`.

    Under a uniform prior, m matches in n values give a Beta(m + 1, n - m + 1) posterior. Its mass above t equals
    the binomial probability of at most m successes in n + 1 trials with success probability t.
    """
    p, trials = Fraction(threshold), num_compared + 1
    pmf = (
        comb(trials, count) * p**count * (1 - p) ** (trials - count)
        for count in range(trials)
    )
    return next(
        (
            count
            for count, posterior in enumerate(accumulate(pmf))
            if posterior >= tolerance
        ),
        num_compared,
    )
