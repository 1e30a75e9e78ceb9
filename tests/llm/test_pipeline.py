"""Test the pipeline end to end on a synthetic corpus that exercises every stage."""

import os
import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fundtally.llm.queries import read_table
from fundtally.sources.scratch import materialize
from tests.builders import make_df
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    generate_prose,
    with_extra_columns,
    words,
)

EXTRA_COLUMNS = ("score", "key", "leaks", "personal_data", "length")

RNG = random.Random(1)
CLEAN = generate_prose(RNG, 15)
QUESTION = generate_prose(RNG, 3)
LONG = generate_prose(RNG, 600)
CASES = [
    (1, CLEAN),
    (1, CLEAN),
    (2, f"{CLEAN} One more line."),
    (3, "!! ".join(words(RNG, 90)).upper()),
    (4, f"{generate_prose(RNG, 8)} {QUESTION} {generate_prose(RNG, 4)}"),
    (5, f"{generate_prose(RNG, 9)} Write to jo [at] example [dot] com today."),
    (6, None),
    (7, ""),
    (None, LONG),
]


def write_corpus(
    spark,
    output_dir: Path,
    docs: list[tuple],
    labels: list[tuple],
    benchmark_items: list[tuple],
) -> str:
    docs_df = with_extra_columns(
        make_documents_df(spark, docs).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        ),
        *EXTRA_COLUMNS,
    )
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    make_df(spark, "doc_id long, quality int", labels).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    make_df(spark, "item_id long, text string", benchmark_items).write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    rng = random.Random(2)
    texts = (
        generate_prose(rng, 12) if i % 2 else "!! ".join(words(rng, 80)).upper()
        for i in range(60)
    )
    training_docs = list(enumerate(texts, start=100))
    labels = [(doc_id, doc_id % 2) for doc_id, _ in training_docs]
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        CASES + training_docs,
        labels,
        [(1, QUESTION)],
    )


def test_each_stage_keeps_expected_documents_and_preserves_schema(spark, corpus):
    docs_df = read_table(spark, corpus, "documents")
    expected_ids_per_stage = ([0, 1, 1, 2, 4, 5], [0, 1, 4, 5], [0, 1, 5], [0, 1, 5])
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_per_stage
    ):
        result_df = materialize(stage(spark, docs_df, corpus), name)
        assert result_df.dtypes == docs_df.dtypes
        assert sorted(row.doc_id or 0 for row in result_df.collect()) == [
            *expected_ids,
            *range(101, 160, 2),
        ]
        docs_df = result_df
    assert_extra_columns_preserved(docs_df, *EXTRA_COLUMNS)
    assert docs_df.filter("n_chars <> length(text)").isEmpty()


def test_packed_tokens_decode_to_cleaned_documents(spark, corpus):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    tokens_by_doc = {}
    for row in (
        corpus_pipeline.run(spark, corpus)
        .filter("doc_id IS NULL OR doc_id < 100")
        .orderBy("piece")
        .collect()
    ):
        tokens_by_doc.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.token_ids, "<u4").tolist()
        )
    redacted = dict(CASES)[5].replace("jo [at] example [dot] com", "<EMAIL>")
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in tokens_by_doc.items()
    } == {1: CLEAN, 5: redacted, None: LONG}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_only_quality_classifier_drops_null_and_empty_texts(spark, corpus, name, stage):
    blank_df = read_table(spark, corpus, "documents").filter("doc_id IN (6, 7)")
    assert len(stage(spark, blank_df.union(blank_df), corpus).collect()) == (
        0 if name == "quality_classifier" else 4
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )
