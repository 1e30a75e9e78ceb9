"""Detect and redact PII: email addresses, IP addresses, payment card numbers and phone numbers, even if obfuscated.

Detection runs twice: on the raw text, and on the text as normalised by `deobfuscation`.
Matches found only in the second pass are mapped back to offsets in the raw text.
"""

import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from fundtally.llm.deobfuscation import OBFUSCATION_PREFILTER, NormalisedText
from fundtally.llm.workers import with_regex_prefilter, per_text

_Finder = Callable[[str], Iterator[tuple[int, int]]]

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NON_DIGIT = re.compile("[^0-9]")

_PII_PREFILTER = f"[0-9@]|{OBFUSCATION_PREFILTER}"


class PiiSpan(NamedTuple):
    """A PII match at character offsets [`start`, `end`). `plain` is true if it was found without deobfuscation."""

    kind: str
    start: int
    end: int
    plain: bool


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email offsets. Anchors on the at sign, as matching from every letter is quadratic in a long word."""
    offset = 0
    for domain in _DOMAIN.finditer(text):
        start = offset + len(text[offset : domain.start()].rstrip(_LOCAL_PART))
        offset = domain.start()
        if start < domain.start():
            offset = domain.end()
            yield start, offset


def _make_validating_finder(pattern: str, is_valid: Callable[[str], bool]) -> _Finder:
    compiled = re.compile(pattern)
    return lambda text: (
        match.span() for match in compiled.finditer(text) if is_valid(match[0])
    )


def _is_ip_address(found: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in found.split(".")
    )


def _is_card_number(found: str) -> bool:
    digits = _NON_DIGIT.sub("", found)[::-1]
    luhn_terms = (
        sum(divmod(int(digit) << index % 2, 10)) for index, digit in enumerate(digits)
    )
    return 13 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_phone_number(found: str) -> bool:
    return 9 <= len(_NON_DIGIT.sub("", found)) <= 15


_FINDERS: dict[str, _Finder] = {
    "email": _find_emails,
    "ip": _make_validating_finder(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address),
    "card": _make_validating_finder(r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": _make_validating_finder(r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number),
}
PII_KINDS = tuple(_FINDERS)

_ADJACENT_CARD_FINDER = _make_validating_finder(
    r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])", _is_card_number
)


def _find_identifiers(text: str) -> list[tuple[str, int, int]]:
    """Return the leftmost non-overlapping matches of each PII kind that pass its validation."""
    return [
        (kind, *offsets)
        for kind, finder in _FINDERS.items()
        for offsets in finder(text)
    ]


def _find_adjacent_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield matches, masking the least ambiguous first, as adjacent numbers otherwise match as one invalid number."""
    for kind, finder in (
        ("ip", _FINDERS["ip"]),
        ("card", _ADJACENT_CARD_FINDER),
        *_FINDERS.items(),
    ):
        parts, position = [], 0
        for start, end in finder(text):
            yield kind, start, end
            parts += text[position:start], "\n" * (end - start)
            position = end
        text = "".join([*parts, text[position:]])


def find_spans(text: str) -> list[PiiSpan]:
    """Return the PII spans in a text, sorted by kind (in `PII_KINDS` order) and then by start offset."""
    normalised = NormalisedText(text)
    normalised_matches = {
        *_find_identifiers(normalised.text),
        *_find_adjacent_identifiers(normalised.text),
    }
    candidates = [
        PiiSpan(*identifier, plain=True) for identifier in _find_identifiers(text)
    ]
    candidates += (
        PiiSpan(kind, *normalised.source_range(start, end), plain=False)
        for kind, start, end in normalised_matches
    )
    spans, max_end = [], 0
    for span in sorted(
        candidates, key=lambda span: (span.start, -span.end, not span.plain, span.kind)
    ):
        if span.plain or span.end > max_end:
            spans.append(span)
            max_end = max(max_end, span.end)
    return sorted(
        spans, key=lambda span: (PII_KINDS.index(span.kind), span.start, span.end)
    )


def _redact_text(text: str) -> str | None:
    """Replace each group of overlapping PII spans with one placeholder. Return None if there are no spans."""
    parts, position = [], 0
    for span in sorted(find_spans(text), key=lambda span: (span.start, -span.end)):
        if span.start >= position:
            parts += text[position : span.start], f"<{span.kind.upper()}>"
        position = max(position, span.end)
    return "".join([*parts, text[position:]]) if parts else None


def with_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add `personal_data`, an array of (`kind`, `start`, `end`, `plain`) structs (see `PiiSpan` and `find_spans`).

    Offsets are in code points. Spans of different kinds may overlap, as may an obfuscated identifier
    and its unobfuscated part. Null and empty texts have no spans. All rows and columns are preserved,
    except that an existing `personal_data` column is overwritten.
    """
    detect_pii = with_regex_prefilter(_PII_PREFILTER, find_spans, otherwise=[])
    return_type = "array<struct<kind: string, start: long, end: long, plain: boolean>>"
    return docs.withColumn(
        "personal_data",
        per_text(docs.sparkSession, text_column, detect_pii, return_type),
    )


def redact_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace each PII match, including any obfuscation, with `<EMAIL>`, `<IP>`, `<CARD>` or `<PHONE>`.

    All rows are preserved. Other characters, texts without PII, null texts and other columns are unchanged.
    """
    redact = with_regex_prefilter(_PII_PREFILTER, _redact_text, otherwise=None)
    redacted = per_text(docs.sparkSession, text_column, redact, "string")
    return docs.withColumn(text_column, coalesce(redacted, text_column))
