"""Tests for span deduplication, checked against a sequential, set-based reference implementation."""

import random

import pytest

from fundtally.llm import queries
from fundtally.llm.repeated_spans import remove_repeated_spans
from fundtally.session import session_settings
from tests.llm.corpus import (
    LARGE_INPUT_SETTINGS,
    assert_extra_columns_preserved,
    collect_row_counts,
    make_documents_df,
    generate_prose,
    generate_sentence,
    with_extra_columns,
)


def reference_deduplicate_spans(corpus: list[list[str]], min_chars: int) -> list[str]:
    seen, results = set(), []
    for sentences in corpus:
        duplicate_mask = [False] * len(sentences)
        for start in range(len(sentences)):
            ngrams = [
                tuple(sentences[start:end])
                for end in range(start + 1, min(start + 3, len(sentences)) + 1)
            ]
            long_ngrams = [
                ngram for ngram in ngrams if len(" ".join(ngram)) >= min_chars
            ]
            for span in {*long_ngrams[:1], *ngrams[2:]}:
                if span in seen:
                    duplicate_mask[start : start + len(span)] = [True] * len(span)
                seen.add(span)
        results.append(
            " ".join(
                text
                for is_duplicate, text in zip(duplicate_mask, sentences)
                if not is_duplicate
            )
        )
    return results


@pytest.mark.parametrize("plans", [{}, LARGE_INPUT_SETTINGS])
def test_matches_sequential_reference_in_doc_id_order(spark, plans):
    rng = random.Random(1)
    sentence_pool = [
        generate_sentence(rng, rng.choice([1, 3, 8, 14, 30])) for _ in range(150)
    ]

    def sample_passage() -> list[str]:
        return sentence_pool[rng.randrange(150) :][: rng.randrange(7)]

    corpus = [
        [
            text
            for _ in range(rng.randrange(6))
            for text in [*sample_passage(), generate_sentence(rng)]
        ]
        for _ in range(300)
    ]
    rows = rng.sample(list(enumerate(map(" ".join, corpus))), len(corpus))
    with session_settings(spark, plans):
        actual = sorted(remove_repeated_spans(make_documents_df(spark, rows)).collect())
    assert [row.text.strip() for row in actual] == reference_deduplicate_spans(
        corpus, 150
    )
    assert [len(row.text) + row.removed_chars for row in actual] == [
        len(" ".join(sentences)) for sentences in corpus
    ]
    assert 50 < sum(row.removed_passages > 0 for row in actual) < 290


def test_ignores_whitespace_differences_and_preserves_surrounding_lines(spark):
    passage = generate_prose(random.Random(2), 5)
    rows = [
        (1, passage),
        (2, f"Before.\n{passage}\nAfter."),
        (3, f"Earlier. {passage.replace(' ', '  ')}\nLater."),
        (4, "Yes. No. Maybe. Other words."),
        (5, "Yes. No. Maybe. More words."),
    ]
    actual = [
        row.text
        for row in sorted(
            remove_repeated_spans(make_documents_df(spark, rows)).collect()
        )
    ]
    assert actual == [
        passage,
        "Before.\nAfter.",
        "Earlier. \nLater.",
        rows[3][1],
        "More words.",
    ]


def test_removes_short_inner_sentences_when_duplicate_starts_and_ends_mid_sentence(
    spark,
):
    rng = random.Random(4)
    before = generate_sentence(rng, 25)
    after = generate_sentence(rng, 25)[:-1]
    inner = " ".join(generate_sentence(rng, 2) for _ in range(3))
    rows = [
        (1, f"First {before} {inner} {after} here."),
        (2, f"Second {before} {inner} {after} there."),
    ]
    assert collect_row_counts(
        remove_repeated_spans(make_documents_df(spark, rows)),
        "text",
        "removed_passages",
        "removed_chars",
    ) == {
        (rows[0][1], 0, 0): 1,
        (f"Second {before} {after} there.", 1, len(inner) + 1): 1,
    }


def test_preserves_edge_case_rows_with_expected_text(spark):
    rng = random.Random(3)
    passage = generate_prose(rng, 5)
    long_text = generate_prose(rng, 20_000)
    rows = [
        (None, passage),
        (7, passage),
        (7, passage),
        (8, None),
        (9, ""),
        (10, f"{long_text} {long_text} {passage}"),
    ]
    result = remove_repeated_spans(
        with_extra_columns(
            make_documents_df(spark, rows), "cuts", "rank", "result", "removed_chars"
        )
    )
    assert collect_row_counts(result, "doc_id", "text", "removed_passages") == {
        (None, "", 1): 1,
        (7, passage, 0): 2,
        (8, None, 0): 1,
        (9, "", 0): 1,
        (10, f"{long_text} ", 1): 1,
    }
    assert_extra_columns_preserved(result, "cuts", "rank", "result")
    assert remove_repeated_spans(make_documents_df(spark, [])).collect() == []


def test_empties_later_duplicates_in_sample_corpus(spark, medium_store):
    docs = sorted(
        queries.read_table(spark, medium_store, "documents")
        .select("doc_id", "text")
        .collect()
    )
    first_id_by_text = {text: doc_id for doc_id, text in reversed(docs)}
    duplicate_ids = {
        doc_id
        for doc_id, text in docs
        if first_id_by_text[text] != doc_id and len(text) > 300
    }
    emptied_ids = {
        row.doc_id
        for row in queries.documents_without_repeats(spark, medium_store).collect()
        if not row.text
    }
    assert (
        duplicate_ids
        and duplicate_ids <= emptied_ids
        and len(emptied_ids) < 2 * len(duplicate_ids)
    )
