"""Approximate matching with the bit-parallel algorithm of Myers (1999)."""

from collections.abc import Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple


class Match(NamedTuple):
    distance: int
    start: int
    stop: int


def best_match(
    pattern: Sequence[Hashable], text: Sequence[Hashable], max_distance: int
) -> Match | None:
    """Return the first span of `text` with the minimum edit distance to `pattern`, or None if above `max_distance`."""
    distance, stop = min(
        (distance, stop)
        for stop, distance in enumerate(_iter_edit_distances(pattern, text))
    )
    if distance > max_distance:
        return None
    # Scan backwards from the end of the match to find its start.
    reverse_distances = _iter_edit_distances(pattern[::-1], reversed(text[:stop]))
    length = next(
        length
        for length, reverse_distance in enumerate(reverse_distances)
        if reverse_distance == distance
    )
    return Match(distance, stop - length, stop)


def _iter_edit_distances(
    pattern: Sequence[Hashable], text: Iterable[Hashable]
) -> Iterator[int]:
    """For each prefix of `text`, including the empty one, yield the minimum edit distance of its suffixes to `pattern`.

    Each column of the dynamic programming matrix is stored as two bit vectors, marking the +1 and -1 vertical deltas.
    """
    symbol_masks: dict[Hashable, int] = {}
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << row
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = all_rows_mask ^ all_rows_mask >> 1

    vertical_pos = all_rows_mask
    vertical_neg = 0
    distance = len(pattern)
    yield distance
    for symbol in text:
        match_or_neg = symbol_masks.get(symbol, 0) | vertical_neg
        diagonal_zero = (
            (match_or_neg & vertical_pos) + vertical_pos
        ) ^ vertical_pos | match_or_neg
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance += bool(horizontal_pos & last_row_mask) - bool(
            horizontal_neg & last_row_mask
        )
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos << 1)
        ) & all_rows_mask
        vertical_neg = horizontal_pos << 1 & diagonal_zero & all_rows_mask
        yield distance
