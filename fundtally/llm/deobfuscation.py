"""Normalise common obfuscations of addresses and numbers, tracking character offsets back to the source text."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass

# Cyrillic and Greek homoglyphs, mapped to the Latin letters they resemble.
_HOMOGLYPHS = {
    **dict(
        zip(
            "аеорсухіјѕԁһԛԝӏАВЕКМНОРСТУХІЈЅ",
            "aeopcyxijsdhqwlABEKMHOPCTYXIJS",
            strict=True,
        )
    ),
    **dict(zip("αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aikvopuABEZHIKMNOPTYX", strict=True)),
    "\N{IDEOGRAPHIC FULL STOP}": ".",
    "\N{MINUS SIGN}": "-",
}

_INVISIBLE_CHARS = (
    "[\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}-\N{RIGHT-TO-LEFT MARK}\N{LEFT-TO-RIGHT EMBEDDING}-\N{RIGHT-TO-LEFT OVERRIDE}"
    "\N{WORD JOINER}-\N{INVISIBLE PLUS}\N{ZERO WIDTH NO-BREAK SPACE}]+"
)

_DIGIT_WORDS = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)
_WORD_TO_DIGIT = {word: str(digit) for digit, word in enumerate(_DIGIT_WORDS)} | {
    "oh": "0"
}
_REPEAT_COUNTS = {"": 1, "double": 2, "triple": 3}
_DIGIT_WORD_PATTERN = "|".join(_WORD_TO_DIGIT)
_SPELLED_DIGIT = rf"\b(?:(double|triple) )?({_DIGIT_WORD_PATTERN})\b(?:[ -](?=(?:(?:double|triple) )?(?:{_DIGIT_WORD_PATTERN})\b))?"

# A bare "at" is a common word, so it only matches before a domain with an obfuscated dot and one of these TLDs.
_COMMON_TLDS = (
    "com|org|net|edu|gov|info|biz|io|co|eu|uk|de|fr|es|nl|ch|ca|au|jp|cn|ru|br|example"
)


def _build_bracketed_pattern(symbol: str) -> str:
    return rf" {{0,3}}[\[({{<] ?(?:{symbol}) ?[\])}}>] {{0,3}}"


_DOT = "|".join(
    [_build_bracketed_pattern(r"dot|\."), r"(?<=\w) dot (?=\w)", "(?-i:_DOT_)"]
)
_LABEL = r"[\w-]{1,63}"
_OBFUSCATED_DOMAIN = rf"(?:{_LABEL}\.){{0,4}}{_LABEL}(?:{_DOT})(?:{_LABEL}(?:\.|{_DOT})){{0,4}}(?:{_COMMON_TLDS})\b"
_CAPITAL_AT = "(?-i:(?<=[a-z0-9])(?: AT |_AT_)(?=[a-z0-9]))"
_AT = "|".join(
    [
        _build_bracketed_pattern("at|@"),
        r"(?<=\w) @ (?=\w)",
        _CAPITAL_AT,
        rf"(?<=\w) at (?={_OBFUSCATED_DOMAIN})",
    ]
)
_SYMBOLS = {"at": "@", "dot": ".", "plus": "+"}
_SPELLED_SYMBOL = rf"(?P<at>{_AT})|(?P<dot>{_DOT})|(?P<plus>\bplus ?(?=[0-9]))"

# Matches the UTF-8 bytes of any text in which normalisation could reveal a digit or an at sign.
OBFUSCATION_PREFILTER = rf"(?i)\b(?:{_DIGIT_WORD_PATTERN}|dot)\b|[\[({{<] ?(?:at|\.)|(?-i:[\xc2\xc9-\xff]|[ _]AT[ _][a-z0-9]|_AT_|_DOT_)"


class _AsciiFoldingTable(dict):
    """Lazy `str.translate` table that maps a character to its single-character ASCII look-alike, if any."""

    def __missing__(self, code_point: int) -> str:
        character = folded = chr(code_point)
        if code_point >= 0x250 or character == "\N{NO-BREAK SPACE}":
            if character.isdecimal():
                folded = str(unicodedata.decimal(character))
            elif unicodedata.category(character) == "Pd":
                folded = "-"
            else:
                folded = _HOMOGLYPHS.get(character) or unicodedata.normalize(
                    "NFKC", character
                )
        self[code_point] = (
            folded if len(folded) == 1 and folded.isascii() else character
        )
        return self[code_point]


_ASCII_FOLDING_TABLE = _AsciiFoldingTable()

# One transducer replacement: (output start, output end, source start, source end).
_Edit = tuple[int, int, int, int]


@dataclass(frozen=True)
class _Transducer:
    pattern: re.Pattern
    replacement: Callable[[re.Match], str]

    def apply(self, text: str) -> tuple[str, list[_Edit]]:
        edits = [(0, 0, 0, 0)]

        def replace(match: re.Match) -> str:
            _, output_end, _, source_end = edits[-1]
            start = output_end + match.start() - source_end
            output = self.replacement(match)
            edits.append((start, start + len(output), *match.span()))
            return output

        return self.pattern.sub(replace, text), edits


_TRANSDUCERS = (
    _Transducer(re.compile(_INVISIBLE_CHARS), lambda match: ""),
    _Transducer(
        re.compile(_SPELLED_DIGIT, re.ASCII | re.IGNORECASE),
        lambda match: _WORD_TO_DIGIT[match[2].lower()]
        * _REPEAT_COUNTS[(match[1] or "").lower()],
    ),
    _Transducer(
        re.compile(_SPELLED_SYMBOL, re.ASCII | re.IGNORECASE),
        lambda match: _SYMBOLS[match.lastgroup],
    ),
)


def _get_source_span(edits: list[_Edit], position: int) -> tuple[int, int]:
    """Return the input span that produced the character at `position` in a transducer's output."""
    _, end, source_start, source_end = edits[
        bisect_right(edits, position, key=lambda edit: edit[0]) - 1
    ]
    if position < end:
        return source_start, source_end
    return source_end + position - end, source_end + position - end + 1


class NormalisedText:
    """Holds `text` with homoglyphs folded, invisible characters removed, and English digit and symbol words converted."""

    def __init__(self, source: str):
        self.text = (
            source if source.isascii() else source.translate(_ASCII_FOLDING_TABLE)
        )
        self._edits = []
        for transducer in _TRANSDUCERS:
            self.text, edits = transducer.apply(self.text)
            self._edits.append(edits)

    def source_range(self, start: int, end: int) -> tuple[int, int]:
        """Map the non-empty span `text[start:end]` back to character offsets in the source."""
        for edits in reversed(self._edits):
            start = _get_source_span(edits, start)[0]
            end = _get_source_span(edits, end - 1)[1]
        return start, end
