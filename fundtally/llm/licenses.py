"""Detect license texts and notices in documents using conditional compression.

Candidate blocks are the spans of text around license keywords. Each block is compressed once without a
dictionary and once with each template as a raw Zstandard dictionary. If the block contains a template, its
compressed size drops by roughly the template's own compressed size. Templates are ranked by that reduction,
and the top candidates are verified with a word-level alignment and diff against the block.
"""

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import zstandard
from pyspark.sql import DataFrame

from fundtally.llm.edit_distance import find_best_alignment
from fundtally.llm.license_templates import (
    DECISIVE_WORDS,
    STANDARD_LICENSE_KEYWORDS,
    STANDARD_TEMPLATES,
    LicenseTemplate,
)
from fundtally.llm.workers import with_regex_prefilter, per_text

_WORD = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")
_SPELLING_VARIANTS = {"licence": "license", "licenced": "licensed"}

# Use optimal parsing: with a greedy strategy, noise in the compressed size rivals the savings from a short notice.
_COMPRESSION_PARAMS = zstandard.ZstdCompressionParameters(
    strategy=zstandard.STRATEGY_BTOPT,
    window_log=17,
    hash_log=12,
    chain_log=12,
    search_log=5,
    min_match=6,
    target_length=64,
)

# Shortlist the top-ranked templates, plus any that save at least this fraction of their estimated compressed size.
_MAX_CANDIDATE_RANKS = 6
_MIN_REDUCTION = 0.25

# Text after a license's opening matches the rest of the template if at most this fraction of the words differ.
_MIN_SIMILARITY = 0.5


class LicenseMatch(NamedTuple):
    """A license match spanning character offsets `start` (inclusive) to `end` (exclusive).

    `reduction` is the number of bytes the template saved, as a fraction of its estimated compressed size.
    `missing` and `added` are the word-level diff against the template.

    If only a template's opening is confirmed, the span covers the opening, but the diff is still against
    the full wording. An absent remainder is reported entirely in `missing`. If the remainder is present but
    modified or preceded by extra clauses, the license is reported as `LicenseRef-Modified-<identifier>`.
    """

    license: str
    start: int
    end: int
    reduction: float
    missing: list[str]
    added: list[str]


def _normalise_word(word: str) -> str:
    return _SPELLING_VARIANTS.get(word.lower(), word.lower())


def _words(text: str) -> list[str]:
    return [_normalise_word(word) for word in _WORD.findall(text)]


def _diff_words(expected: list[str], actual: list[str]) -> tuple[list[str], list[str]]:
    """Return the words missing from and added to `actual`, relative to `expected`."""
    missing, added = [], []
    for tag, *ranges in SequenceMatcher(
        None, expected, actual, autojunk=False
    ).get_opcodes():
        if tag != "equal":
            missing += expected[slice(*ranges[:2])]
            added += actual[slice(*ranges[2:])]
    return missing, added


def _encode_words(words: Sequence[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


class _Candidate:
    """A template's full wording or opening, preprocessed for matching against blocks."""

    def __init__(self, template: LicenseTemplate, text: str):
        self.license = template.license
        self.words = _words(text)
        self.remainder = _words(template.wording)[len(self.words) :]
        self.content = _encode_words(self.words)
        # Pad the dictionary because Zstandard does not index its last bytes.
        dictionary = zstandard.ZstdCompressionDict(
            self.content + bytes(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        self.compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=_COMPRESSION_PARAMS
        )

    def confirm(
        self, block: list[str], reduction: float, tolerance: float
    ) -> LicenseMatch | None:
        """Align this candidate with `block` and return a match with word offsets.

        Return None if the edits exceed `tolerance`, a decisive word differs or a number is missing.
        """
        edits, start, end = find_best_alignment(self.words, block)
        if edits > tolerance * len(self.words):
            return None
        missing, added = _diff_words(self.words, block[start:end])
        if DECISIVE_WORDS.intersection(missing + added) or any(
            word[0].isdigit() for word in missing
        ):
            return None
        return LicenseMatch(
            self.license, start, end, round(reduction, 3), missing, added
        )

    def with_remainder(
        self, match: LicenseMatch, trailing_words: list[str]
    ) -> LicenseMatch:
        """Diff `trailing_words` against the rest of the template and add the result to the opening's match."""
        if not self.remainder:
            return match
        edits, _, end = find_best_alignment(self.remainder, trailing_words)
        if edits > _MIN_SIMILARITY * len(self.remainder):
            return match._replace(missing=match.missing + self.remainder)
        missing, added = _diff_words(self.remainder, trailing_words[:end])
        license_id = (
            f"LicenseRef-Modified-{self.license}" if missing or added else self.license
        )
        return match._replace(
            license=license_id,
            missing=match.missing + missing,
            added=match.added + added,
        )


class LicenseScanner:
    """Fuzzy-match `templates` in text, allowing up to a `tolerance` fraction of their words to differ."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        keywords: Sequence[str],
        tolerance: float,
    ):
        self.cue = re.compile("(?i)" + "|".join(map(re.escape, keywords)), re.ASCII)
        self._candidates = [
            _Candidate(template, text)
            for template in templates
            for text in filter(None, (template.wording, template.opening))
        ]
        self._plain = zstandard.ZstdCompressor(compression_params=_COMPRESSION_PARAMS)
        self._tolerance = tolerance
        # Use twice the context the templates need, to allow for indentation, comment markers and changed words.
        self._reach = 2 * max(map(self._longest_gap, templates), default=0) + 40
        self._overlap = 2 * max(
            (len(candidate.words) for candidate in self._candidates), default=1
        )

    def scan(self, text: str) -> list[LicenseMatch]:
        """Return non-overlapping matches in text order.

        Overlaps are resolved by earliest start, then longest span, then fewest missing words.
        """
        matches = []
        for block in self._blocks(text):
            for match in self._matches([_normalise_word(word[0]) for word in block]):
                matches.append(
                    match._replace(
                        start=block[match.start].start(), end=block[match.end - 1].end()
                    )
                )
        non_overlapping = []
        for match in sorted(
            matches, key=lambda match: (match.start, -match.end, len(match.missing))
        ):
            if not non_overlapping or match.start >= non_overlapping[-1].end:
                non_overlapping.append(match)
        return non_overlapping

    def ranking(self, words: list[str]) -> list[tuple[float, _Candidate]]:
        """Return the shortlisted (reduction, candidate) pairs for a block, highest reduction first."""
        content = _encode_words(words)
        baseline_size = len(self._plain.compress(content))
        cost_per_byte = min(1.0, baseline_size / len(content))
        ranked = []
        for candidate in self._candidates:
            bytes_saved = baseline_size - len(candidate.compressor.compress(content))
            ranked.append(
                (bytes_saved / (cost_per_byte * len(candidate.content)), candidate)
            )
        ranked.sort(key=lambda pair: -pair[0])
        return [
            pair
            for rank, pair in enumerate(ranked)
            if rank < _MAX_CANDIDATE_RANKS or pair[0] >= _MIN_REDUCTION
        ]

    def _longest_gap(self, template: LicenseTemplate) -> int:
        keyword_offsets = [
            keyword.start() for keyword in self.cue.finditer(template.wording)
        ]
        if not keyword_offsets:
            raise ValueError(f"a template of {template.license} has none of the cues")
        return max(
            end - start
            for start, end in pairwise([0, *keyword_offsets, len(template.wording)])
        )

    def _blocks(self, text: str) -> Iterator[list[re.Match]]:
        """Yield the words around each cluster of keywords.

        Long spans are split into sliding windows whose overlap is longer than any template.
        """
        spans = []
        for keyword in self.cue.finditer(text):
            if spans and keyword.start() - self._reach <= spans[-1][1]:
                spans[-1][1] = keyword.end() + self._reach
            else:
                spans.append(
                    [max(0, keyword.start() - self._reach), keyword.end() + self._reach]
                )
        for start, end in spans:
            words = list(_WORD.finditer(text, start, end))
            for offset in range(0, max(1, len(words) - self._overlap), self._overlap):
                yield words[offset : offset + 2 * self._overlap]

    def _matches(self, words: list[str]) -> Iterator[LicenseMatch]:
        """Yield the highest-scoring confirmed match, then repeat on the unmatched words on either side."""
        pending_spans = [(0, len(words))]
        while pending_spans:
            start, end = pending_spans.pop()
            block = words[start:end]
            if not self.cue.search(" ".join(block)):
                continue
            matches = {
                candidate: candidate.confirm(block, reduction, self._tolerance)
                for reduction, candidate in self.ranking(block)
            }
            if best_candidate := max(
                filter(matches.get, matches),
                key=lambda c: _score_match(matches[c]),
                default=None,
            ):
                match = best_candidate.with_remainder(
                    matches[best_candidate], block[matches[best_candidate].end :]
                )
                yield match._replace(start=start + match.start, end=start + match.end)
                pending_spans += (start, start + match.start), (start + match.end, end)


def _score_match(match: LicenseMatch) -> int:
    return match.end - match.start - 2 * len(match.added) - len(match.missing)


_get_cached_scanner = lru_cache(maxsize=1)(LicenseScanner)


def _scan(text: str, scanner_args: tuple) -> list[LicenseMatch]:
    return _get_cached_scanner(*scanner_args).scan(text)


def with_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES,
    keywords: Sequence[str] = STANDARD_LICENSE_KEYWORDS,
    tolerance: float = 0.1,
    text_column: str = "text",
) -> DataFrame:
    """Add a `licenses` column listing each document's template matches in text order (see `LicenseMatch`).

    Matching ignores case, punctuation and layout. Up to a `tolerance` fraction of a template's words may
    differ, but versions and negations must match. Every template must contain one of the `keywords`. Null and
    empty texts have no matches. All rows and columns are preserved; an existing `licenses` column is replaced.
    """
    scanner_args = (tuple(templates), tuple(keywords), tolerance)
    scan = with_regex_prefilter(
        _get_cached_scanner(*scanner_args).cue.pattern,
        lambda text: _scan(text, scanner_args),
        otherwise=[],
    )
    fields = "license: string, start: long, end: long, reduction: double, missing: array<string>, added: array<string>"
    return docs.withColumn(
        "licenses",
        per_text(docs.sparkSession, text_column, scan, f"array<struct<{fields}>>"),
    )
