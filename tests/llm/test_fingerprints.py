"""Test fingerprints against the weighted sampling formulas and exact generalised Jaccard similarity."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from fundtally.llm.fingerprints import compute_fingerprints, estimate_similarity
from tests.builders import make_df
from tests.comparison import get_physical_plan
from tests.llm.corpus import make_documents_df, with_extra_columns, words


def generalised_jaccard(left: list[str], right: list[str]) -> float:
    return (Counter(left) & Counter(right)).total() / (
        Counter(left) | Counter(right)
    ).total()


def reference_weighted_sample(
    weights: Counter, term_hashes: dict[str, int]
) -> tuple[str, int]:
    """Return the sampled term and its `t` value, using the paper's formulas without simplification."""
    candidates = []
    for term, weight in weights.items():
        bit_fields = ((0, 22), (22, 22), (44, 10), (54, 10))
        u1, u2, u3, u4 = (
            ((term_hashes[term] >> shift & 2**width - 1) + 0.5) / 2**width
            for shift, width in bit_fields
        )
        r, c = -math.log(u1 * u2), -math.log(u3 * u4)
        beta = -math.log(u1) / r
        t = math.floor(math.log(weight) / r + beta)
        candidates.append((c / math.exp(r * (t - beta + 1)), term, t))
    return min(candidates)[1:]


def test_sample_collisions_match_published_formulas(spark):
    rng, num_samples = random.Random(1), 16
    vocabulary = sorted(set(words(rng, 60)))
    frequencies = [1 / rank for rank in range(1, len(vocabulary) + 1)]
    texts = [
        rng.choices(vocabulary, frequencies, k=size)
        for size in (3, 30, 300, 400, 3000) * 3
    ]
    hashes_expr = f"transform(sequence(0, {num_samples - 1}), sample -> xxhash64(sample, xxhash64(word)))"
    word_hashes = dict(
        make_df(spark, "word string", [(word,) for word in vocabulary])
        .selectExpr("word", hashes_expr)
        .collect()
    )
    fingerprints = dict(
        compute_fingerprints(
            make_documents_df(spark, enumerate(map(" ".join, texts))), num_samples
        ).collect()
    )
    for sample in range(num_samples):
        expected = [
            reference_weighted_sample(
                Counter(text), {word: word_hashes[word][sample] for word in word_hashes}
            )
            for text in texts
        ]
        actual = [
            fingerprints[doc_id][8 * sample :][:8] for doc_id in range(len(texts))
        ]
        assert len(set(expected)) == len(set(actual)) == len(set(zip(expected, actual)))


@pytest.mark.parametrize(
    ("vocabulary", "length", "stretch"), [(5, 200, 2), (300, 400, 1), (40, 30, 3)]
)
def test_collision_rate_estimates_generalised_jaccard_similarity(
    spark, vocabulary, length, stretch
):
    rng, pairs = random.Random(vocabulary), []
    for _ in range(150):
        terms = words(rng, vocabulary)
        pairs.append(
            (rng.choices(terms, k=length), rng.choices(terms, k=length * stretch))
        )
    docs_df = make_documents_df(
        spark, enumerate(" ".join(text) for pair in pairs for text in pair)
    )
    fingerprints = dict(compute_fingerprints(docs_df).collect())
    pairs_df = make_df(
        spark,
        "a string, b string",
        [(fingerprints[2 * i], fingerprints[2 * i + 1]) for i in range(len(pairs))],
    )
    estimates = [
        row[0] for row in pairs_df.select(estimate_similarity("a", "b")).collect()
    ]
    errors = np.array(estimates) - [generalised_jaccard(*pair) for pair in pairs]
    assert abs(errors.mean()) < 0.02 and errors.std() < 0.075


def test_fingerprints_edge_case_texts_without_python_udfs(spark):
    long_text = " ".join(words(random.Random(2), 200_000))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Bb aa"),
        (4, "Bb aa"),
        (4, "other"),
        (None, "aa\tbb "),
        (5, long_text),
    ]
    result_df = compute_fingerprints(
        with_extra_columns(
            make_documents_df(spark, rows), "term", "weight", "fingerprint"
        ),
        keys=["doc_id", "term"],
    )
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Python", "Arrow", "Pandas")
    )
    doc_ids_by_fingerprint = {}
    for doc_id, _, fingerprint in result_df.collect():
        doc_ids_by_fingerprint.setdefault(fingerprint, []).append(doc_id or 0)
    assert sorted(map(sorted, doc_ids_by_fingerprint.values())) == [
        [0, 4],
        [1, 2, 3],
        [4],
        [5],
    ]
    assert {len(fingerprint) for fingerprint in doc_ids_by_fingerprint} == {512}


def test_empty_input_returns_no_fingerprints(spark):
    assert compute_fingerprints(make_documents_df(spark, []), samples=2).collect() == []
