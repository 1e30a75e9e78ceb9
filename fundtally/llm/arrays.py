"""Vectorized NumPy helpers for tokenizing and hashing batches of texts."""

from dataclasses import dataclass

import numpy as np

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand consecutive run lengths into each element's run index and its offset within that run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - (np.cumsum(lengths) - lengths)[run_ids]


@dataclass(frozen=True)
class WordSpans:
    """Word offsets into `data`, a buffer of concatenated texts with at least eight bytes of trailing padding.

    The words of text `i` have indices from `bounds[i]` (inclusive) to `bounds[i + 1]` (exclusive).
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in eight-byte blocks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        run_ids, block_indices = enumerate_runs((lengths[long_words] - 1) // 8)
        word_ids = long_words[run_ids]
        offsets = 8 * (block_indices + 1)
        blocks = (
            uint64_view[self.starts[word_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_ids] - offsets, 8)]
        )
        np.add.at(
            hashes,
            word_ids,
            mix64(mix64(blocks) + offsets.astype(np.uint64) * GOLDEN_RATIO),
        )
        return hashes


def compute_text_offsets(texts: list[bytes] | list[str]) -> np.ndarray:
    """Return each text's start offset, assuming one separator before each, plus the offset a next text would have."""
    return np.cumsum([1, *(len(text) + 1 for text in texts)])


def split_on_whitespace(texts: list[bytes]) -> WordSpans:
    """Split texts on ASCII whitespace and return the word spans."""
    data = np.frombuffer(b" ".join([b"", *texts, b" " * 8]), np.uint8)
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    return WordSpans(
        data,
        boundaries[::2],
        boundaries[1::2],
        np.searchsorted(boundaries, compute_text_offsets(texts)) // 2,
    )
