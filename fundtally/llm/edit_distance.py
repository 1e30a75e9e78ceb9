"""Exact edit distance between a word sequence and its best-matching span in a text."""

from collections.abc import Hashable, Iterator, Sequence
from typing import NamedTuple


class Alignment(NamedTuple):
    """A span `text[start:end]` and its Levenshtein distance (`edits`) from the pattern."""

    edits: int
    start: int
    end: int


def find_best_alignment(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> Alignment:
    """Find the span of `text` closest to the non-empty `pattern`, breaking ties by earliest end, then shortest span."""
    edits, end = min(
        (edits, end)
        for end, edits in enumerate(_iter_edit_distances(pattern, text, anchored=False))
    )
    length = list(
        _iter_edit_distances(pattern[::-1], text[:end][::-1], anchored=True)
    ).index(edits)
    return Alignment(edits, end - length, end)


def _iter_edit_distances(
    pattern: Sequence[Hashable], text: Sequence[Hashable], anchored: bool
) -> Iterator[int]:
    """Yield the edit distance from `pattern` to each prefix of `text`, or to its closest suffix if not `anchored`.

    Each column of the dynamic programming matrix is stored as two bit vectors marking vertical deltas
    of +1 and -1 (Myers, "A Fast Bit-Vector Algorithm for Approximate String Matching", 1999).
    """
    symbol_masks: dict[Hashable, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << len(pattern) - 1
    vert_pos = all_rows_mask
    vert_neg = 0
    distance = len(pattern)
    yield distance
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_mask) - bool(horiz_neg & last_row_mask)
        horiz_pos = horiz_pos << 1 | anchored
        horiz_neg = horiz_neg << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & all_rows_mask
        vert_neg = horiz_pos & diag_zero & all_rows_mask
        yield distance
