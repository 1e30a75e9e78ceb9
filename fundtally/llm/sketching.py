"""Word shingling, fast similarity sketches and locality-sensitive hashing (LSH) banding.

Implements Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017). In each round, every
element of a set is hashed to a bin and a value, and each bin keeps the minimum value from the earliest
round that fills it. After as many random rounds as there are bins, each further round sends all
elements to one fixed bin, so no bin stays empty. Two sketches match in a bin with probability equal to
their sets' Jaccard similarity, and the number of matching bins obeys the same Chernoff bounds as
independent MinHash values. Unlike MinHash, a large set is hashed only once, not once per bin.
"""

from dataclasses import dataclass

import numpy as np

from fundtally.llm.arrays import (
    GOLDEN_RATIO,
    enumerate_runs,
    mix64,
    split_on_whitespace,
)

_EMPTY_BIN = np.iinfo(np.uint64).max
_ROUND_BITS = 16


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the ASCII-lowercased shingles of `width` words. A shorter text has one shingle, or none if it has no words."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def compute_shingle_hashes(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Return the `shingle_set` of each text as sorted 64-bit hashes."""
    words = split_on_whitespace([text.lower() for text in texts])
    # Zero-pad each text so that short texts fill a shingle and no shingle crosses a text boundary.
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width), 0)
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        hashes = (hashes ^ (hashes >> 29)) * GOLDEN_RATIO + padded[
            offset : offset + len(hashes)
        ]
    starts = words.bounds[:-1] + width * np.arange(len(texts))
    shingle_counts = np.maximum(words.counts - width + 1, words.counts > 0)
    return [
        _sorted_distinct(hashes[start : start + count])
        for start, count in zip(starts, shingle_counts)
    ]


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def compute_similarity_sketches(sets: list[np.ndarray], num_bins: int) -> np.ndarray:
    """Return one sketch row of `num_bins` values for each set of 64-bit hashes."""
    sketches = np.full((len(sets), num_bins), _EMPTY_BIN, np.uint64)
    elements, (set_indices, _) = np.concatenate(sets), enumerate_runs(
        np.array([len(members) for members in sets])
    )
    next_round = 0
    while len(elements):
        # Later rounds never overwrite earlier ones, so batching rounds does not change the result.
        rounds = np.arange(
            next_round, min(max(1, 2 * next_round), 2 * num_bins), dtype=np.uint64
        )[:, None]
        hashes = mix64(elements + (rounds + 1) * GOLDEN_RATIO)
        bin_indices = np.where(
            rounds < num_bins,
            ((hashes & 0xFFFFFFFF) * num_bins) >> 32,
            rounds - num_bins,
        ).astype(np.intp)
        values = (rounds << (64 - _ROUND_BITS)) | (hashes >> _ROUND_BITS)
        np.minimum.at(
            sketches.reshape(-1),
            (set_indices * num_bins + bin_indices).ravel(),
            values.ravel(),
        )
        has_empty_bins = (sketches == _EMPTY_BIN).any(axis=1)[set_indices]
        elements = elements[has_empty_bins]
        set_indices = set_indices[has_empty_bins]
        next_round = next_round + len(rounds)
    return sketches


@dataclass(frozen=True)
class Banding:
    """LSH banding of a sketch into `bands` bands of `rows` bins. Sets that match on a whole band share its bucket."""

    bands: int
    rows: int

    @classmethod
    def for_similarity(cls, similarity: float, false_negative_rate: float) -> "Banding":
        """Choose a banding where two sets of this similarity share no bucket with probability at most `false_negative_rate`.

        Uses the most rows per band for which such sets still match in about a third of the bands.
        """
        similarity = min(similarity, 0.95)
        rows = max(1, int(np.log(0.3) / np.log(similarity)))
        return cls(
            int(np.ceil(np.log(false_negative_rate) / np.log1p(-(similarity**rows)))),
            rows,
        )

    def buckets(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one row of `bands` LSH bucket keys for each set."""
        sketches = compute_similarity_sketches(sets, self.bands * self.rows).reshape(
            len(sets), self.rows, self.bands
        )
        keys = np.arange(self.bands, dtype=np.uint64) * GOLDEN_RATIO
        for row in range(self.rows):
            keys = mix64(keys + sketches[:, row])
        return keys.view(np.int64)
