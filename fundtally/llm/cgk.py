"""Locality-sensitive hashing (LSH) index for approximate matches of short sequences within long ones.

Uses the CGK embedding from Chakraborty, Goldenberg and Koucký, "Streaming Algorithms for Embedding and
Computing Edit Distance in the Low Distance Regime" (2016). A pointer performs a random walk over a
sequence. Each step emits the current symbol, and a random function of step and symbol decides whether
the pointer advances. Two walks misaligned by an edit tend to realign and stay aligned, so a small edit
distance maps to a small Hamming distance. Embeddings are searched by bit sampling: each hash table is
keyed on the embedding at a few random steps.

Items are grouped into size classes. Texts are scanned with sliding windows whose stride is about a fifth
of the class size and whose length is about the class size minus the stride. Items are indexed at every
shift within a stride, so every occurrence aligns with a window. Walks and tables are added until
synthetic copies with the maximum allowed edits reach the target recall.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil, isqrt, log, sqrt

import numpy as np

from fundtally.llm.arrays import enumerate_runs

SYMBOL_DTYPE = np.uint16

# Walks never advance past this symbol, so a single trailing one acts as infinite padding.
PADDING = 0

# Walks diverge permanently in longer windows. Longer items are matched through any of their chunks of this size.
_MAX_SIZE_CLASS = 64

_TABLES_PER_WALK = 3
_MAX_WALKS = 200
_TRIALS_PER_CLASS = 1000
_FALSE_POSITIVES_PER_LOOKUP = 1e-5
_WINDOW_BATCH_SIZE = 16_384
_KEY_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Sequences:
    """Concatenated sequences of non-zero symbols, each terminated by `PADDING`."""

    symbols: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray, lengths: np.ndarray) -> "Sequences":
        ends = np.cumsum(lengths)
        return cls(
            np.insert(symbols.astype(SYMBOL_DTYPE), ends, PADDING),
            ends - lengths + np.arange(len(ends)),
            lengths,
        )

    def __getitem__(self, number: int) -> np.ndarray:
        return self.symbols[self.firsts[number] :][: self.lengths[number]]


def allowed_edits(length: int, edit_rate: float) -> int:
    return int(length * edit_rate + 1e-9)


def _compute_advance_bits(symbols: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    return (symbols * multipliers) >> 15


def embed(symbols: np.ndarray, starts: np.ndarray, walk: np.ndarray) -> np.ndarray:
    """Embed the windows at `starts`, one per column. `walk` holds a random multiplier for each step."""
    embedding = np.empty((len(walk), len(starts)), SYMBOL_DTYPE)
    pointers = starts.astype(np.intp)
    for row, multiplier in zip(embedding, walk):
        symbols.take(pointers, out=row, mode="clip")
        pointers += _compute_advance_bits(row, multiplier)
    return embedding


def _compute_lsh_keys(embedding: np.ndarray, steps: np.ndarray) -> np.ndarray:
    keys = np.zeros(embedding.shape[1], np.uint32)
    for step in steps:
        keys += embedding[step]
        keys *= _KEY_MULTIPLIER
    return keys


class _LshTable:
    """Lookup table of entries, keyed on their embedding's symbols at the sampled `steps`."""

    def __init__(self, steps: np.ndarray, embedding: np.ndarray, entries: np.ndarray):
        keys = _compute_lsh_keys(embedding, steps)[entries]
        order = np.argsort(keys)
        self._steps = steps
        self._keys = keys[order]
        self._entries = entries[order].astype(np.int32)
        # A bitmap of key prefixes filters out nearly all windows before the binary search.
        self._dropped_bits = max(14, 25 - len(keys).bit_length())
        self._occupied = np.zeros(1 << 32 - self._dropped_bits, bool)
        self._occupied[keys >> self._dropped_bits] = True

    def collisions(self, embedding: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of `embedding` column indices and the entries with the same key."""
        keys = _compute_lsh_keys(embedding, self._steps)
        columns = np.flatnonzero(
            self._occupied.take(keys >> self._dropped_bits, mode="clip")
        )
        starts, ends = (
            self._keys.searchsorted(keys[columns], side) for side in ("left", "right")
        )
        hits, offsets = enumerate_runs(ends - starts)
        return columns[hits], self._entries[starts[hits] + offsets]


def _get_size_class(length: int) -> tuple[int, int]:
    """Return the stride and window size for items of this length."""
    length = min(length, _MAX_SIZE_CLASS)
    stride = 1 << max(0, length.bit_length() - 3)
    return stride, length - length % stride - stride + 1


def _get_walk_length(window_size: int) -> int:
    """Return how many steps usually stay within a window, given that a walk advances on half of its steps."""
    return 2 * window_size - isqrt(2 * window_size)


class _StrideIndex:
    """Index of the items searched at one stride. Size classes share walks but have separate tables.

    Each entry is the suffix of an item starting at a given shift.
    """

    def __init__(self, items: Sequences, stride: int, window_by_item: dict[int, int]):
        item_ids = np.array(list(window_by_item))
        window_sizes = np.array(list(window_by_item.values()))
        entries, shifts = enumerate_runs(items.lengths[item_ids] - window_sizes + 1)
        # These shifts give every chunk of a long item two aligned windows, wherever it occurs in a text.
        mask = shifts % _MAX_SIZE_CLASS < 2 * stride
        self._item = item_ids[entries[mask]]
        self._window = window_sizes[entries[mask]]
        self._shift = shifts[mask]
        self._items, self._stride = items, stride
        self._repetitions: list[tuple[np.ndarray, list[_LshTable]]] = []

    def fit(
        self,
        edit_rate: float,
        recall: float,
        collision_prob: float,
        rng: np.random.Generator,
    ) -> None:
        """Add walks until each size class reaches `recall` and every entry is indexed, which guarantees exact matches."""
        window_sizes = np.unique(self._window)
        items_by_class = [
            np.unique(self._item[self._window == window_size])
            for window_size in window_sizes
        ]
        source_items = np.concatenate(
            [rng.choice(item_ids, _TRIALS_PER_CLASS) for item_ids in items_by_class]
        )
        copies = [self._trial_copy(item_id, edit_rate, rng) for item_id in source_items]
        trials = Sequences.of(
            np.concatenate(copies), np.array([len(copy) for copy in copies])
        )
        recall_threshold = min(
            1.0, recall + 2 * sqrt(recall * (1 - recall) / _TRIALS_PER_CLASS)
        )
        found = np.zeros(len(copies), bool)
        indexed = np.zeros(len(self._item), bool)
        pending_sizes = window_sizes
        while len(pending_sizes):
            if len(self._repetitions) == _MAX_WALKS:
                raise ValueError(
                    f"{_MAX_WALKS} walks do not reach a recall of {recall} at edit rate {edit_rate}"
                )
            indexed[self._add_walk(pending_sizes.tolist(), collision_prob, rng)] = True
            for trial_ids, item_ids, _ in self.candidates(
                trials, self._repetitions[-1:]
            ):
                found[trial_ids[item_ids == source_items[trial_ids]]] = True
            pending_sizes = np.union1d(
                window_sizes[
                    found.reshape(len(window_sizes), -1).mean(axis=1) < recall_threshold
                ],
                self._window[~indexed],
            )

    def candidates(
        self, texts: Sequences, repetitions: Sequence | None = None
    ) -> Iterator[np.ndarray]:
        """Yield candidate batches as three-row arrays: text index, item index and the item's start offset in the text."""
        text_ids, window_indices = enumerate_runs(-(-texts.lengths // self._stride))
        for start in range(0, len(text_ids), _WINDOW_BATCH_SIZE):
            batch_text_ids = text_ids[start:][:_WINDOW_BATCH_SIZE]
            offsets = window_indices[start:][:_WINDOW_BATCH_SIZE] * self._stride
            pairs = []
            for walk, tables in repetitions or self._repetitions:
                embedding = embed(
                    texts.symbols, texts.firsts[batch_text_ids] + offsets, walk
                )
                pairs += (table.collisions(embedding) for table in tables)
            columns, entries = np.concatenate(pairs, axis=1)
            columns, entries = np.divmod(
                np.unique(columns * len(self._item) + entries), len(self._item)
            )
            yield np.stack(
                [
                    batch_text_ids[columns],
                    self._item[entries],
                    offsets[columns] - self._shift[entries],
                ]
            )

    def _add_walk(
        self, window_sizes: list[int], collision_prob: float, rng: np.random.Generator
    ) -> np.ndarray:
        """Add a walk with tables for the given window sizes and return a mask of the entries they index."""
        walk = rng.integers(
            1 << 16, size=_get_walk_length(max(window_sizes)), dtype=SYMBOL_DTYPE
        )
        embedding = embed(
            self._items.symbols, self._items.firsts[self._item] + self._shift, walk
        )
        advance_bits = _compute_advance_bits(embedding, walk[:, None])
        pointers = np.cumsum(advance_bits, axis=0, dtype=SYMBOL_DTYPE) - advance_bits
        tables = []
        indexed = np.zeros(len(self._item), bool)
        for window_size in window_sizes * _TABLES_PER_WALK:
            in_class = self._window == window_size
            num_samples = min(
                ceil(log(_FALSE_POSITIVES_PER_LOOKUP / in_class.sum(), collision_prob)),
                (window_size + 1) // 2,
            )
            strata = np.linspace(
                0, _get_walk_length(window_size), num_samples + 1
            ).astype(int)
            steps = rng.integers(strata[:-1], strata[1:])
            # Keys that sample the padding or the same position twice are not selective enough to index.
            selective = (
                in_class
                & (embedding[steps[-1]] != PADDING)
                & np.diff(pointers[steps], axis=0).all(axis=0)
            )
            tables.append(_LshTable(steps, embedding, np.flatnonzero(selective)))
            indexed |= selective
        self._repetitions.append((walk, tables))
        return indexed

    def _trial_copy(
        self, item_id: int, edit_rate: float, rng: np.random.Generator
    ) -> list[int]:
        """Return a copy of the item with the maximum allowed random edits, at a random offset among random symbols."""
        copy = self._items[item_id].tolist()
        for _ in range(allowed_edits(len(copy), edit_rate)):
            position, (num_removed, num_added) = (
                rng.integers(len(copy)),
                ((1, 1), (1, 0), (0, 1))[rng.integers(3)],
            )
            copy[position : position + num_removed] = rng.integers(
                1, 1 << 16, num_added
            ).tolist()
        noise = rng.integers(1, 1 << 16, 2 * self._stride).tolist()
        return noise[: rng.integers(self._stride, 2 * self._stride)] + copy + noise


class WindowIndex:
    """Finds candidate occurrences of `items` in texts, allowing edits to at most `edit_rate` of their symbols.

    Candidates include all exact matches and at least a `recall` fraction of matches with the maximum allowed edits.
    """

    def __init__(
        self, items: Sequences, edit_rate: float, recall: float, seed: int = 0
    ):
        rng, by_stride = np.random.default_rng(seed), {}
        for item_id, length in enumerate(items.lengths.tolist()):
            stride, window_size = _get_size_class(length)
            by_stride.setdefault(stride, {})[item_id] = window_size
        frequencies = np.bincount(items.symbols)[1:] / max(1, items.lengths.sum())
        collision_prob = float(np.clip(frequencies @ frequencies, 0.005, 0.1))
        self._grids = [
            _StrideIndex(items, stride, window_by_item)
            for stride, window_by_item in sorted(by_stride.items())
        ]
        for stride_index in self._grids:
            stride_index.fit(edit_rate, recall, collision_prob, rng)

    def candidates(self, texts: Sequences) -> list[tuple[int, int, int]]:
        """Return sorted, distinct (text index, item index, start offset) tuples. Edits may shift the true offset."""
        batches = (
            batch
            for stride_index in self._grids
            for batch in stride_index.candidates(texts)
        )
        return sorted(
            {candidate for batch in batches for candidate in zip(*batch.tolist())}
        )
