"""Match many glob patterns at once with a bit-parallel automaton (Shift-And).

Each pattern has one bit for its start state and one per required character, and all patterns are packed
into a bit vector of 64-bit words. Each input character shifts the vector by one and ANDs it with that
character's transition mask; a second mask gives the state before a star wildcard a self-loop. The
cost per character does not depend on what matches, so no pattern can cause backtracking.

    *      zero or more characters other than /      ?       one character other than /
    **     zero or more characters                   [a-z]   one character in a set; [!a-z] negates it
    \\x     the literal character x
"""

import re
from collections.abc import Sequence

import numpy as np

_TOKEN = re.compile(
    r"(?P<stars>\*+)|(?P<one>\?)|\[(?P<outside>!?)(?P<set>[^\]]+)\]|\\?(?P<literal>.)",
    re.DOTALL,
)
_SET_MEMBER = re.compile(r"(.)(?:-(.))?", re.DOTALL)

_WORDS_PER_BATCH = 1 << 16

# Inclusive character ranges, and whether the class is negated.
_CharacterClass = tuple[list[tuple[str, str]], bool]
_ANY, _NO_SLASH = ([], True), ([("/", "/")], True)


def escape(text: str) -> str:
    """Escape glob metacharacters so that the resulting pattern matches `text` literally."""
    return re.sub(r"([*?\[\\])", r"\\\1", text)


def _parse_character_class(token: re.Match) -> _CharacterClass:
    if token["literal"]:
        return [(token["literal"], token["literal"])], False
    if token["set"]:
        return [
            (low, high or low) for low, high in _SET_MEMBER.findall(token["set"])
        ], bool(token["outside"])
    return _ANY if token[0].startswith("**") else _NO_SLASH


class GlobAutomaton:
    """Multi-pattern glob matcher that finds the first of `patterns` to fully match each text."""

    def __init__(self, patterns: Sequence[str]):
        start_bits = []
        accept_bits = []
        transitions = []
        self_loops = []
        bit = -1
        for pattern in patterns:
            start_bits.append(bit := bit + 1)
            for token in _TOKEN.finditer(pattern):
                if token["stars"]:
                    self_loops.append((bit, _parse_character_class(token)))
                else:
                    transitions.append((bit := bit + 1, _parse_character_class(token)))
            accept_bits.append(bit)
        self._words = bit // 64 + 1
        # Characters that no pattern distinguishes form an equivalence class and share a mask.
        ranges = {pair for _, (pairs, _) in transitions + self_loops for pair in pairs}
        self._edges = np.unique(
            [edge for low, high in ranges for edge in (ord(low), ord(high) + 1)]
        )
        self._advance, self._stay = self._masks(transitions), self._masks(self_loops)
        self._initial = self._masks([(start, _ANY) for start in start_bits])[0]
        self._ends = np.array(accept_bits, np.intp)

    def first_matches(self, texts: Sequence[str]) -> np.ndarray:
        """Return the index of the first matching pattern for each text, or -1 if none matches."""
        matches = np.full(len(texts), -1, np.int32)
        if self._words:
            longest_first = np.argsort([-len(text) for text in texts])
            batch_size = max(1, _WORDS_PER_BATCH // self._words)
            for start in range(0, len(texts), batch_size):
                batch_indices = longest_first[start : start + batch_size]
                states = self._run([texts[index] for index in batch_indices])
                accepted = np.unpackbits(
                    states.astype("<u8").view(np.uint8), axis=1, bitorder="little"
                )[:, self._ends]
                matches[batch_indices] = np.where(
                    accepted.any(axis=1), accepted.argmax(axis=1), -1
                )
        return matches

    def _masks(self, transitions: list[tuple[int, _CharacterClass]]) -> np.ndarray:
        """Build one bitmask per character equivalence class, setting the bits of the states that accept it."""
        masks = np.zeros((len(self._edges) + 1, self._words), np.uint64)
        for bit, (ranges, negated) in transitions:
            accepted = np.full(len(masks), negated)
            for low, high in ranges:
                first, last = self._edges.searchsorted([ord(low), ord(high)], "right")
                accepted[first : last + 1] = not negated
            masks[accepted, bit // 64] |= np.uint64(1 << bit % 64)
        return masks

    def _run(self, texts: list[str]) -> np.ndarray:
        """Process all texts in lockstep and return their final states. Texts must be sorted longest first."""
        classes = self._edges.searchsorted(
            np.frombuffer("".join(texts).encode("utf-32-le"), "<u4"), "right"
        )
        lengths = np.array([len(text) for text in texts])
        offsets = np.cumsum(lengths) - lengths
        states = np.tile(self._initial, (len(texts), 1))
        for position, active_count in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            state = states[:active_count]
            current_classes = classes[offsets[:active_count] + position]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state[:] = (
                shifted & self._advance[current_classes]
                | state & self._stay[current_classes]
            )
        return states
