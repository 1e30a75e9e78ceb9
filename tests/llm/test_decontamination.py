"""Test leak detection against a reference edit distance search, and index recall on randomly edited copies."""

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fundtally.llm import queries
from fundtally.llm.cgk import PADDING, Sequences, embed
from fundtally.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    with_leaks,
)
from fundtally.llm.edit_distance import find_best_alignment
from tests.builders import make_df
from tests.comparison import get_physical_plan
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    collect_row_counts,
    make_documents_df,
    apply_random_edits,
    generate_prose,
    with_extra_columns,
    words,
)


def reference_edit_distance(pattern, text, match_substring: bool) -> int:
    row = [0 if match_substring else j for j in range(len(text) + 1)]
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if match_substring else row[-1]


def make_benchmark_df(spark, rows):
    return make_df(spark, "item_id long, text string", list(rows))


@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=100))
def test_best_alignment_matches_reference_edit_distance(pattern, text):
    distance, start, end = find_best_alignment(pattern, text)
    assert (
        distance
        == reference_edit_distance(pattern, text, True)
        == reference_edit_distance(pattern, text[start:end], False)
    )


def test_embedding_walk_repeats_or_advances_and_stops_at_padding():
    sequences = Sequences.of(np.arange(1, 13), np.array([6, 6]))
    walk = np.random.default_rng(1).integers(1 << 16, size=60, dtype=np.uint16)
    embeddings = embed(sequences.symbols, sequences.firsts, walk).T.tolist()
    assert [list(dict.fromkeys(embedding)) for embedding in embeddings] == [
        [*range(1, 7), PADDING],
        [*range(7, 13), PADDING],
    ]


@pytest.mark.parametrize("length", [5, 10, 20, 31, 40, 60, 200])
def test_finds_all_exact_copies_and_meets_target_recall_at_max_edits(spark, length):
    rng = random.Random(length)
    items = [words(rng, length) for _ in range(30)]
    max_edits = length * 15 // 100
    copies = [
        apply_random_edits(rng, items[i % 30], num_edits)
        for num_edits in (0, max_edits, 3 * max_edits + 2)
        for i in range(300)
    ]
    texts = [
        words(rng, rng.randrange(20)) + copy + words(rng, rng.randrange(3))
        for copy in copies
    ]
    docs_df = make_documents_df(spark, enumerate(map(" ".join, texts)))
    result_df = with_leaks(
        docs_df, make_benchmark_df(spark, enumerate(map(" ".join, items)))
    )
    leaks_by_doc = {row.doc_id: row.leaks for row in result_df.collect()}
    assert all(leaks_by_doc[doc_id] for doc_id in range(300))
    assert sum(bool(leaks_by_doc[doc_id]) for doc_id in range(300, 600)) >= 0.93 * 300
    for doc_id in range(0, 900, 7):
        distance = reference_edit_distance(items[doc_id % 30], texts[doc_id], True)
        assert [leak[:2] for leak in leaks_by_doc[doc_id]] in (
            [],
            [(doc_id % 30, distance)] * (distance <= max_edits),
        )


def test_matching_ignores_case_and_punctuation_and_handles_unspaced_scripts(spark):
    question = "What is the square root of 144, and why?"
    cjk_text = "三人行必有我师焉择其善者而从之"
    reformatted = "WHAT  is the\nsquare-root of 144 ... and why"
    rows = [
        (1, f"Él asked: {reformatted}!! Then again: {question}"),
        (2, f"子曰{cjk_text}其不善者"),
        (3, "What is the root?"),
    ]
    result_rows = with_leaks(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, [(7, question), (8, cjk_text)]),
    ).collect()
    passages = [
        [(leak.item_id, row.text[leak.start : leak.end]) for leak in row.leaks]
        for row in sorted(result_rows)
    ]
    assert passages == [[(7, reformatted), (7, question[:-1])], [(8, cjk_text)], []]


@pytest.mark.parametrize(
    "search", [LeakSearchConfig(), LeakSearchConfig(index_bytes=250)]
)
def test_handles_edge_case_documents_and_benchmark_items_in_single_or_multiple_passes(
    spark, search
):
    rng = random.Random(3)
    first_item = generate_prose(rng, 3)
    second_item = generate_prose(rng, 3)
    filler = generate_prose(rng, 20_000)
    benchmark_df = make_benchmark_df(
        spark,
        [
            (1, first_item),
            (1, first_item),
            (None, second_item),
            (2, None),
            (3, ""),
            (4, "Too short"),
        ],
    )
    rows = [
        (1, f"{filler} {first_item}"),
        (2, filler),
        (3, None),
        (4, ""),
        (None, second_item),
        (5, first_item),
        (5, first_item),
    ]
    rows += [(6, "Too short"), (6, "Too short")]
    docs_df = with_extra_columns(make_documents_df(spark, rows), "leaks", "item_id")
    leak_counts = collect_row_counts(
        with_leaks(docs_df, benchmark_df, search), "doc_id", "size(leaks)"
    )
    assert leak_counts == {
        (1, 1): 1,
        (2, 0): 1,
        (3, 0): 1,
        (4, 0): 1,
        (None, 1): 1,
        (5, 1): 2,
        (6, 0): 2,
    }
    clean_df = drop_contaminated(docs_df, benchmark_df, search)
    assert collect_row_counts(clean_df, "doc_id") == {
        (2,): 1,
        (3,): 1,
        (4,): 1,
        (6,): 2,
    }
    assert_extra_columns_preserved(clean_df, "leaks", "item_id")


def test_empty_tables_have_no_leaks(spark):
    assert (
        with_leaks(
            make_documents_df(spark, [(1, "some text")]), make_benchmark_df(spark, [])
        )
        .first()
        .leaks
        == []
    )
    assert (
        with_leaks(
            make_documents_df(spark, []),
            make_benchmark_df(spark, [(1, "one two three four five")]),
        ).collect()
        == []
    )


def test_finds_exact_leaks_in_sample_corpus_without_shuffle(spark, medium_store):
    def normalise(text: str) -> str:
        return f" {' '.join(re.findall(r'[^\W_]+', text.casefold()))} "

    items = [
        normalise(row.text)
        for row in queries.read_table(spark, medium_store, "benchmark").collect()
    ]
    docs = {
        row.doc_id: normalise(row.text)
        for row in queries.read_table(spark, medium_store, "documents").collect()
    }
    result_df = queries.contaminated_documents(spark, medium_store)
    exact_match_ids = {
        row.doc_id
        for row in result_df.filter("exists(leaks, leak -> leak.edits = 0)").collect()
    }
    assert exact_match_ids and exact_match_ids == {
        doc_id for doc_id, text in docs.items() if any(item in text for item in items)
    }
    assert "Exchange" not in get_physical_plan(result_df)
