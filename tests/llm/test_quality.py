"""Tests for the k-NN quality classifier: held-out accuracy, score computation and edge cases."""

import random

import numpy as np
import pytest

from fundtally.llm import queries
from fundtally.llm.quality import (
    QualityModel,
    drop_low_quality,
    fit_quality_model,
    compute_term_frequencies,
    with_quality,
)
from tests.builders import make_df
from tests.comparison import get_physical_plan
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    collect_row_counts,
    make_documents_df,
    generate_prose,
    with_extra_columns,
    words,
)


def make_labelled_texts(seed: int, count: int) -> list[tuple[str, int]]:
    """Generate (text, label) pairs: 1 for normal prose, 0 for all-caps or repetitive text."""
    rng = random.Random(seed)
    generators = (
        lambda: (generate_prose(rng, 12), 1),
        lambda: ("!! ".join(words(rng, 100)).upper(), 0),
        lambda: (generate_prose(rng, 4), 1),
        lambda: (" ".join(word for word in words(rng, 5) for _ in range(30)), 0),
    )
    return [generators[i % 4]() for i in range(count)]


def labels_frame(spark, rows):
    return make_df(spark, "doc_id long, quality int", list(rows))


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_store, tmp_path
):
    result = queries.document_quality(spark, medium_store)
    labels = queries.read_table(spark, medium_store, "labels")
    labelled_df = result.join(labels, "doc_id")
    hits_df = labelled_df.filter("held_out").selectExpr(
        "quality", "int(quality = predicted) AS hit"
    )
    recall_by_label = dict(hits_df.groupBy("quality").avg("hit").collect())
    assert recall_by_label[1] >= 0.98 and recall_by_label[0] >= 0.9
    assert "Exchange" not in get_physical_plan(result)

    (tmp_path / "documents.parquet").symlink_to(f"{medium_store}/documents.parquet")
    flipped_labels_df = labelled_df.selectExpr(
        "doc_id", "if(held_out, 1 - quality, quality) AS quality"
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert collect_row_counts(
        queries.document_quality(spark, str(tmp_path)), "*"
    ) == collect_row_counts(result, "*")


def test_blockwise_scores_match_reference_svd_and_knn():
    texts, labels = zip(*make_labelled_texts(1, 60))
    labels = np.array(labels, float)
    labels[::7] = 1 - labels[::7]
    train_tf = compute_term_frequencies([text.encode() for text in texts]).astype(float)
    query_texts = [text.encode() for text, _ in make_labelled_texts(2, 300)]
    idf = 1 + np.log(61 / (1 + (train_tf > 0).sum(axis=0)))

    def l2_normalise(vector):
        return vector / np.linalg.norm(vector, axis=-1, keepdims=True)

    projection = (
        np.linalg.svd(l2_normalise(train_tf * idf), full_matrices=False).Vh[:10].T
    )
    expected = []
    for text in query_texts:
        similarities = l2_normalise(train_tf * idf @ projection) @ l2_normalise(
            compute_term_frequencies([text])[0] * idf @ projection
        )
        nearest = np.argsort(-similarities)[:5]
        expected.append(np.average(labels[nearest], weights=similarities[nearest] ** 8))
    assert QualityModel(train_tf, labels, dimensions=10, neighbours=5).scores(
        query_texts
    ) == pytest.approx(expected, abs=1e-7)


def test_score_includes_all_tied_neighbours():
    model = QualityModel(
        compute_term_frequencies([b"the same text"] * 4),
        np.array([1.0, 0, 1, 1]),
        dimensions=8,
        neighbours=1,
    )
    assert model.scores([b"the same text"]).tolist() == [0.75]


def test_training_and_scoring_handle_edge_case_rows(spark):
    texts, label_values = zip(*make_labelled_texts(3, 80))
    train_df = make_documents_df(
        spark,
        [*enumerate(texts), (0, texts[0]), (90, None), (91, ""), (None, texts[1])],
    )
    labels = labels_frame(
        spark,
        [
            *enumerate(label_values),
            (1, 0),
            (2, None),
            (None, 1),
            (90, 1),
            (91, 1),
            (99, 1),
            (3, 7),
        ],
    )
    model = fit_quality_model(
        with_extra_columns(train_df, "label", "id", "quality"), labels, max_examples=60
    )
    assert 55 <= len(model._labels) <= 60

    good_text = generate_prose(random.Random(4), 10)
    bad_text = make_labelled_texts(5, 2)[1][0]
    rows = [
        (1, good_text),
        (1, good_text),
        (None, bad_text),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, generate_prose(random.Random(6), 20_000)),
    ]
    docs = with_extra_columns(make_documents_df(spark, rows), "score")
    scores = {row.doc_id: row.score for row in with_quality(docs, model).collect()}
    assert (
        scores == {1: 1, None: 0, 2: 0, 3: 0, 4: 0, 5: scores[5]}
        and 0 <= scores[5] <= 1
    )
    filtered_df = drop_low_quality(docs.filter("doc_id IS DISTINCT FROM 5"), model)
    assert collect_row_counts(filtered_df, "doc_id") == {(1,): 2}
    assert_extra_columns_preserved(filtered_df, "score")


def test_model_without_labels_accepts_any_text_with_words(spark):
    model = fit_quality_model(make_documents_df(spark, []), labels_frame(spark, []))
    assert collect_row_counts(
        with_quality(make_documents_df(spark, [(1, "any"), (2, "")]), model), "score"
    ) == {(1,): 1, (0,): 1}
    assert with_quality(make_documents_df(spark, []), model).collect() == []
