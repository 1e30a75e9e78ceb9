"""Test detection and redaction of plain and obfuscated PII. All addresses and numbers are synthetic."""

import hashlib
import re
import time

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from fundtally.llm import personal_data, queries
from fundtally.llm.deobfuscation import NormalisedText
from fundtally.llm.personal_data import (
    PII_KINDS,
    find_spans,
    redact_personal_data,
    with_personal_data,
)
from fundtally.llm.workers import with_regex_prefilter
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    collect_row_counts,
    make_documents_df,
    with_extra_columns,
)

CARD_NUMBER = "4111111111111111"
FRAGMENTS = [
    *"@@...  --+()a0199é\n",
    *(
        CARD_NUMBER,
        "255",
        "256",
        "0007",
        "1.2.3.4",
        "+44 20 7946",
        "x@y.z",
        "com",
        " at ",
        " dot ",
        "[at]",
        " (DOT) ",
        "{.}",
    ),
    *(" AT ", "_AT_", "_DOT_"),
    *(
        "five ",
        "double oh",
        "plus ",
        "\N{ZERO WIDTH SPACE}",
        "\N{FULLWIDTH COMMERCIAL AT}",
        "\N{FULLWIDTH DIGIT ONE}",
    ),
]
TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)


def passes_luhn(digits: str) -> bool:
    doubled = "".join(
        str(int(digit) * (1 + position % 2))
        for position, digit in enumerate(reversed(digits))
    )
    return sum(map(int, doubled)) % 10 == 0


def reference_pii_spans(text: str) -> list[tuple]:
    def extract_digits(value: str) -> str:
        return "".join(re.findall("[0-9]", value))

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    matches = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    ]


@settings(max_examples=1500)
@given(TEXT_STRATEGY)
@example("jo at example_DOT_com")
def test_plain_spans_match_reference_and_prefilter_has_no_false_negatives(text):
    spans = find_spans(text)
    assert [span[:3] for span in spans if span.plain] == reference_pii_spans(text)
    assert all(0 <= span.start < span.end <= len(text) for span in spans)
    assert with_regex_prefilter(personal_data._PII_PREFILTER, find_spans, [])(
        [text.encode()]
    ) == [spans]


@given(TEXT_STRATEGY)
def test_normalised_characters_map_to_source_ranges_in_order(text):
    normalised = NormalisedText(text)
    source_ranges = [
        normalised.source_range(position, position + 1)
        for position in range(len(normalised.text))
    ]
    assert source_ranges == sorted(source_ranges)
    for character, (start, end) in zip(normalised.text, source_ranges):
        assert text[start:end] == character or character in "@.+0123456789"


@pytest.mark.parametrize(
    ("kind", "disguised"),
    [
        ("email", "jo.doe [at] example [dot] com"),
        ("email", "jo(AT)mail(.)example(dot)org"),
        ("email", "jo dot doe at mail.example dot com"),
        ("email", "jo @ example.net"),
        ("email", "jo AT example.net"),
        ("email", "jo_AT_example_DOT_net"),
        (
            "email",
            "j\N{CYRILLIC SMALL LETTER O}e\N{FULLWIDTH COMMERCIAL AT}ex\N{ZERO WIDTH SPACE}ample.com",
        ),
        ("email", "\N{MATHEMATICAL BOLD SMALL J}o@example\N{IDEOGRAPHIC FULL STOP}com"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot one seven"),
        ("card", "four " + "one " * 14 + "ONE"),
        (
            "card",
            "four triple one 1111\N{EN DASH}1111\N{NO-BREAK SPACE}111\N{ARABIC-INDIC DIGIT ONE}",
        ),
        ("phone", "plus one (two oh two) five-five-five oh one double four"),
    ],
)
def test_detects_obfuscated_pii_at_source_offsets(kind, disguised):
    text = f"\N{SOFT HYPHEN}Ünï 𝔷 two (dot) more: {disguised}, thanks"
    [span] = find_spans(text)
    assert (span.kind, text[span.start : span.end], span.plain) == (
        kind,
        disguised,
        False,
    )


@pytest.mark.parametrize(
    "text",
    [
        "Look at the dot on the map.",
        "It is sold at example.com now",
        "one or two, plus three",
        "MEET AT NOON.BYE",
    ],
)
def test_ordinary_prose_has_no_false_positives(text):
    assert find_spans(text) == []


def test_detects_adjacent_numbers_as_separate_spans():
    text = f"+1 (202) 555-0144 {CARD_NUMBER} 192.0.2.1"
    assert [text[span.start : span.end] for span in find_spans(text)] == [
        "192.0.2.1",
        CARD_NUMBER,
        "+1 (202) 555-0144",
    ]


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "1",
        "1.",
        "@",
        "a@",
        " ",
        "+1 ",
        "one ",
        "a at b dot ",
        "a.",
        "[",
        pytest.param("0" * 5000 + ".", id="0."),
    ],
)
def test_scans_long_repetitive_text_in_linear_time(unit):
    start_time = time.process_time()
    find_spans(f"@ {unit * (300_000 // len(unit))}")
    assert time.process_time() - start_time < 5


def test_detects_and_redacts_pii_in_edge_case_rows(spark):
    overlapping_pii = "\N{CYRILLIC SMALL LETTER A}b@192.0.2.1"
    rows = [
        (1, None),
        (2, ""),
        (None, f"{overlapping_pii} or {CARD_NUMBER}."),
        (3, "clean 12"),
        (3, "clean 12"),
    ]
    rows.append((4, "word " * 500_000 + "jo [at] example.com"))
    docs_df = with_extra_columns(make_documents_df(spark, rows), "personal_data")
    span_counts = collect_row_counts(
        with_personal_data(docs_df), "doc_id", "size(personal_data)"
    )
    assert span_counts == {(1, 0): 1, (2, 0): 1, (None, 4): 1, (3, 0): 2, (4, 1): 1}
    redacted_df = redact_personal_data(docs_df)
    expected_suffixes = {
        (None,): 1,
        ("",): 1,
        ("<EMAIL> or <CARD>.",): 1,
        ("clean 12",): 2,
        (" word word <EMAIL>",): 1,
    }
    assert collect_row_counts(redacted_df, "right(text, 18)") == expected_suffixes
    assert_extra_columns_preserved(redacted_df, "personal_data")
    assert redact_personal_data(make_documents_df(spark, [])).collect() == []


def test_redacts_email_when_uppercase_dot_is_the_only_marker(spark):
    docs_df = make_documents_df(spark, [(1, "Write to jo at example_DOT_com soon")])
    assert collect_row_counts(redact_personal_data(docs_df), "text") == {
        ("Write to <EMAIL> soon",): 1
    }


def test_sample_corpus_report_matches_reference_spans(spark, medium_store):
    report = {
        row.doc_id: row
        for row in queries.personal_data_report(spark, medium_store).collect()
    }
    for doc in queries.read_table(spark, medium_store, "documents").collect():
        expected_spans = [
            ":".join(map(str, span)) for span in reference_pii_spans(doc.text)
        ]
        counts = [
            sum(span.startswith(kind) for span in expected_spans) for kind in PII_KINDS
        ]
        assert list(report[doc.doc_id][1:6]) == [
            *counts,
            hashlib.sha256(",".join(expected_spans).encode()).hexdigest(),
        ]
        assert set(expected_spans) <= set(report[doc.doc_id].spans.split(","))
