"""Test detection of licenses embedded in other text. Any changes to license wording are deliberate."""

import random
import textwrap

import pytest

from fundtally.llm import queries
from fundtally.llm.license_templates import (
    STANDARD_LICENSE_KEYWORDS,
    STANDARD_TEMPLATES,
    LicenseTemplate,
)
from fundtally.llm.licenses import LicenseScanner, with_licenses
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    collect_row_counts,
    make_documents_df,
    generate_prose,
    with_extra_columns,
)

SCANNER = LicenseScanner(STANDARD_TEMPLATES, STANDARD_LICENSE_KEYWORDS, tolerance=0.1)
FULL_TEXTS = {
    template.license: template.wording for template in reversed(STANDARD_TEMPLATES)
}


def scan_license_ids(text: str) -> list[str]:
    return [match.license for match in SCANNER.scan(text)]


@pytest.mark.parametrize("number", range(len(STANDARD_TEMPLATES)))
def test_identifies_every_template_regardless_of_formatting(number):
    rng = random.Random(number)
    template = STANDARD_TEMPLATES[number]
    comment_block = textwrap.fill(
        template.wording.upper(), 40, initial_indent=" * ", subsequent_indent=" * "
    )
    for wording in (template.wording, comment_block):
        prefix = generate_prose(rng, rng.randrange(20)) + "\n"
        [match] = SCANNER.scan(
            f"{prefix}{wording}\n{generate_prose(rng, rng.randrange(20))}"
        )
        assert (match.license, match.missing, match.added) == (template.license, [], [])
        assert (
            len(prefix) <= match.start < len(prefix) + 4
            and match.end > len(prefix) + len(wording) - 3
        )


def test_matching_template_ranks_first_by_size_reduction():
    reduction, best_template = SCANNER.ranking(
        FULL_TEXTS["ISC"].lower().replace(",", "").replace("/", " ").split()
    )[0]
    assert best_template.license == "ISC" and reduction > 0.7


def test_reports_missing_and_added_words():
    [match] = SCANNER.scan(
        FULL_TEXTS["BSD-3-Clause"].replace("the copyright holder", "Made Up Ltd")
    )
    assert match.license == "BSD-3-Clause"
    assert (match.missing, match.added) == (
        ["the", "copyright", "holder"],
        ["made", "up", "ltd"],
    )


@pytest.mark.parametrize(
    "text",
    [
        FULL_TEXTS["ISC"].replace("hereby", "not hereby"),
        FULL_TEXTS["GPL-3.0"].replace("version 3", "version 4"),
        " ".join(reversed(FULL_TEXTS["MIT"].split())),
        "Licensed under the Apache License, Version 1.1.",
        "You need a driving licence and permission to park in a reserved space.",
    ],
)
def test_rejects_text_that_only_resembles_a_license(text):
    assert scan_license_ids(text) == []


def make_license_with_clause(clause: str) -> str:
    return FULL_TEXTS["BSD-2-Clause"].replace(
        "with the distribution.", f"with the distribution.\n{clause}."
    )


# These clauses are made up for the test.
@pytest.mark.parametrize(
    ("clause", "name"),
    [
        ("Military use is forbidden", "BSD-2-Clause"),
        ("It may not be sold", "LicenseRef-Modified-BSD-2-Clause"),
        (
            "Every user must send us a postcard each year " * 4,
            "LicenseRef-Modified-BSD-2-Clause",
        ),
    ],
)
def test_reports_clause_inserted_before_disclaimer(clause, name):
    [match] = SCANNER.scan(make_license_with_clause(clause))
    assert (match.license, match.missing, match.added) == (
        name,
        [],
        clause.lower().split(),
    )


def test_bsd_with_advertising_clause_is_identified_as_bsd_4_clause():
    clause = """All advertising materials mentioning features or use of this software must display the following
    acknowledgement: This product includes software developed by Made Up Ltd."""
    [match] = SCANNER.scan(
        FULL_TEXTS["BSD-3-Clause"].replace("Neither", f"{clause}\nNeither")
    )
    assert (match.license, match.added) == ("BSD-4-Clause", ["made", "up", "ltd"])


@pytest.mark.parametrize(
    ("name", "last_words"),
    [
        ("ISC", "all copies."),
        ("BSD-2-Clause", "the distribution."),
        ("Unlicense", "public domain."),
    ],
)
def test_detects_truncated_license_and_reports_missing_words(name, last_words):
    [match] = SCANNER.scan(FULL_TEXTS[name].partition(last_words)[0] + last_words)
    assert (match.license, match.added) == (name, []) and "liable" in match.missing


def test_detects_consecutive_licenses_once_each():
    templates = random.Random(1).choices(STANDARD_TEMPLATES, k=150)
    assert scan_license_ids("\n".join(template.wording for template in templates)) == [
        template.license for template in templates
    ]


def test_scans_edge_case_rows_with_custom_templates(spark):
    notice = "Shared under the Made Up Terms, edition 5"
    long_text = f"{generate_prose(random.Random(2), 20_000)} {notice}"
    rows = [
        (1, None),
        (2, ""),
        (None, notice),
        (3, "terms"),
        (3, "terms"),
        (4, long_text),
    ]
    result_df = with_licenses(
        with_extra_columns(make_documents_df(spark, rows), "licenses"),
        [LicenseTemplate("Made-Up-5", notice)],
        ["terms"],
    )
    actual = collect_row_counts(
        result_df, "doc_id", "array_join(licenses.license, ',')"
    )
    assert actual == {
        (1, ""): 1,
        (2, ""): 1,
        (None, "Made-Up-5"): 1,
        (3, ""): 2,
        (4, "Made-Up-5"): 1,
    }
    assert_extra_columns_preserved(result_df)
    assert with_licenses(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="none of the cues"):
        with_licenses(
            make_documents_df(spark, []), [LicenseTemplate("Made-Up-5", notice)]
        )


def test_detects_license_notices_in_sample_corpus(spark, medium_store):
    notices = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "under the MIT License",
    }
    docs = queries.read_table(spark, medium_store, "documents").collect()
    expected = {
        doc.doc_id: ",".join(name for name in notices if notices[name] in doc.text)
        or None
        for doc in docs
    }
    assert {
        row.doc_id: row.license_ids
        for row in queries.document_licenses(spark, medium_store).collect()
    } == expected
