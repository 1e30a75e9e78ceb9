"""Detect benchmark contamination in documents, including near-duplicate matches.

Texts are compared as word sequences, ignoring case, punctuation and spacing. Benchmark items are
indexed by their random-walk embeddings (see `cgk`), documents are searched without a shuffle, and each
candidate match is verified by its exact edit distance to the full item.
"""

import unicodedata
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, lit, pmod, struct, xxhash64

from fundtally.llm.arrays import WordSpans, compute_text_offsets
from fundtally.llm.cgk import Sequences, WindowIndex, allowed_edits
from fundtally.llm.edit_distance import find_best_alignment
from fundtally.llm.workers import decoded, per_text, encode_utf8
from fundtally.sources.scratch import materialize

# All letters and digits are in the first four Unicode planes.
_CODE_POINTS = 0x40000

_SEPARATOR, _STANDS_ALONE = 0, 0x80
_THAI_AND_LAO = range(0x0E00, 0x0F00)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match thresholds and index settings for leak detection.

    A passage is a leak if it can be produced by inserting, deleting or replacing at most `edit_rate` of
    an item's words. The search finds all exact matches and at least a `recall` fraction of those with the
    maximum allowed edits. Items shorter than `min_words` words are ignored because they match by chance.
    Each index holds about `index_bytes` of item text; larger benchmarks are searched in multiple passes.
    """

    edit_rate: float = 0.15
    recall: float = 0.95
    min_words: int = 5
    index_bytes: int = 2 << 20

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_rate < 0.5 and 0 < self.recall < 1 and self.min_words >= 1
        ):
            raise ValueError(
                "edit_rate must be below 0.5, recall between 0 and 1, and min_words positive"
            )


@cache
def _build_character_codes() -> np.ndarray:
    """Map each code point to a case-insensitive byte. In scripts without spaces, each letter is flagged as a word."""
    codes = np.full(_CODE_POINTS, _SEPARATOR, np.uint8)
    for code_point in range(_CODE_POINTS):
        character = chr(code_point)
        if unicodedata.category(character)[0] in "LMN":
            folded = character.casefold()
            code = (
                ord(folded[0])
                if folded.isascii()
                else 1 + zlib.crc32(folded.encode()) % 0x7F
            )
            is_standalone = (
                code_point in _THAI_AND_LAO
                or unicodedata.east_asian_width(character) == "W"
            )
            codes[code_point] = code | _STANDS_ALONE * is_standalone
    return codes


class _TokenizedTexts:
    """Texts tokenized into words, which are hashed to 16-bit `symbols` for the index."""

    def __init__(self, texts: list[str]):
        self._joined = " ".join(["", *texts, " " * 8])
        self._offsets = compute_text_offsets(texts)
        codes = _build_character_codes().take(
            np.frombuffer(self._joined.encode("utf-32-le"), "<u4"), mode="clip"
        )
        in_word = codes != _SEPARATOR
        is_joinable = in_word & (codes < _STANDS_ALONE)
        is_boundary = ~(is_joinable[:-1] & is_joinable[1:])
        starts = np.flatnonzero(is_boundary & in_word[1:]) + 1
        ends = np.flatnonzero(is_boundary & in_word[:-1]) + 1
        self._words = WordSpans(
            codes, starts, ends, np.searchsorted(starts, self._offsets)
        )
        self.symbols = Sequences.of(
            np.maximum(self._words.hashes() >> 48, 1), self._words.counts
        )

    def words(
        self, text_index: int, start: int = 0, end: int | None = None
    ) -> list[str]:
        starts, ends = (
            offsets[start:end].tolist() for offsets in self._edges(text_index)
        )
        return [
            self._joined[word_start:word_end].casefold()
            for word_start, word_end in zip(starts, ends)
        ]

    def characters(self, text_index: int, start: int, end: int) -> tuple[int, int]:
        """Convert a range of words in a text to character offsets."""
        starts, ends = self._edges(text_index)
        return int(starts[start] - self._offsets[text_index]), int(
            ends[end - 1] - self._offsets[text_index]
        )

    def _edges(self, text_index: int) -> tuple[np.ndarray, np.ndarray]:
        word_slice = slice(*self._words.bounds[text_index : text_index + 2])
        return self._words.starts[word_slice], self._words.ends[word_slice]


class _LeakFinder:
    """Indexes benchmark items, given as (id, text) pairs, and verifies candidate matches against them."""

    def __init__(self, items: list[Row], config: LeakSearchConfig):
        lengths = _TokenizedTexts([decoded(text) for _, text in items]).symbols.lengths
        items = [
            item for item, length in zip(items, lengths) if length >= config.min_words
        ]
        tokenized = _TokenizedTexts([decoded(text) for _, text in items])
        self._ids = [item_id for item_id, _ in items]
        self._words = [tokenized.words(item_index) for item_index in range(len(items))]
        self._index = WindowIndex(tokenized.symbols, config.edit_rate, config.recall)
        self._edit_rate = config.edit_rate

    def leaks(self, texts: list[bytes]) -> list[list[tuple]]:
        tokenized = _TokenizedTexts([decoded(text) for text in texts])
        leaks, last_match_end = [[] for _ in texts], {}
        for text_index, item_index, offset in self._index.candidates(tokenized.symbols):
            pattern = self._words[item_index]
            max_edits = allowed_edits(len(pattern), self._edit_rate)
            search_start = max(
                offset - max_edits, last_match_end.get((text_index, item_index), 0)
            )
            search_end = offset + len(pattern) + max_edits
            if search_end - search_start < len(pattern) - max_edits:
                continue
            edits, start, end = find_best_alignment(
                pattern, tokenized.words(text_index, search_start, search_end)
            )
            if 0 < edits <= max_edits:
                # The candidate may start slightly early and truncate the match, so retry with a wider window.
                edits, start, end = find_best_alignment(
                    pattern,
                    tokenized.words(
                        text_index, search_start, search_end + 2 * max_edits
                    ),
                )
            if edits <= max_edits:
                leaks[text_index].append(
                    (
                        self._ids[item_index],
                        edits,
                        *tokenized.characters(
                            text_index, search_start + start, search_start + end
                        ),
                    )
                )
                last_match_end[text_index, item_index] = search_start + end
        return leaks


def _batch_items(items: DataFrame, batch_bytes: int) -> Iterator[list[Row]]:
    """Yield deduplicated items in deterministic order, in one or more batches of about `batch_bytes` of text."""
    items = items.distinct()
    total_bytes = items.agg(F.sum(F.length("text"))).first()[0] or 1
    num_batches = -(-total_bytes // batch_bytes)
    for batch_index in range(num_batches):
        rows = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_batches)) == batch_index
        ).collect()
        yield sorted(rows, key=lambda item: (item.text, str(item.item_id)))


def _build_leaks_column(
    spark: SparkSession, text: Column, finder: _LeakFinder, return_type: str
) -> Column:
    broadcast_finder = spark.sparkContext.broadcast(finder)
    return per_text(
        spark, text, lambda texts: broadcast_finder.value.leaks(texts), return_type
    )


def with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    text_column: str = "text",
) -> DataFrame:
    """Add a `leaks` column listing the passages that match items in `benchmark` (`item_id`, `text`).

    Each leak has an `item_id`, a word-level `edits` count, and `start` and `end` character offsets.
    Leaks of the same item do not overlap. Null and empty texts have no leaks, null or too-short items
    never match, and duplicate items count once. All rows and columns are preserved, except that an
    existing `leaks` column is overwritten.
    """
    items = benchmark.select("item_id", encode_utf8("text").alias("text"))
    return_type = f"array<struct<item_id: {items.dtypes[0][1]}, edits: int, start: long, end: long>>"
    result = docs.withColumn("leaks", array().cast(return_type))
    for batch_index, batch in enumerate(_batch_items(items, config.index_bytes)):
        if batch_index:
            result = materialize(result, "searched-documents")
        batch_leaks = _build_leaks_column(
            docs.sparkSession,
            result[text_column],
            _LeakFinder(batch, config),
            return_type,
        )
        result = result.withColumn("leaks", concat("leaks", batch_leaks))
    return result


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    text_column: str = "text",
) -> DataFrame:
    """Drop the documents in which `with_leaks` finds a leak, preserving all input columns."""
    nested_docs = docs.select(
        struct(docs["*"]).alias("row"), docs[text_column].alias("text")
    )
    return (
        with_leaks(nested_docs, benchmark, config)
        .filter("size(leaks) = 0")
        .select("row.*")
    )
