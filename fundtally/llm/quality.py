"""Score document quality with a weighted k-nearest-neighbours (k-NN) vote over labelled examples.

Texts are vectorised by feature hashing of words, word shapes, shape bigrams and word recurrence
distances. Latent semantic analysis (LSA), a truncated SVD of the labelled texts' TF-IDF matrix, defines
the space in which texts are compared. The labelled vectors are broadcast, and every document is
compared with all of them by exact cosine similarity, one block of rows at a time.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from fundtally.llm.arrays import (
    GOLDEN_RATIO,
    enumerate_runs,
    mix64,
    split_on_whitespace,
)
from fundtally.llm.workers import per_text

QUALITY_THRESHOLD = 0.7

# The number of hash buckets for words, word shapes, shape bigrams and recurrence distances.
_FEATURE_GROUP_SIZES = (512, 192, 288, 32)
_NUM_TERMS = sum(_FEATURE_GROUP_SIZES)

# All prose is fairly similar, so weight votes by this power of the cosine to let a few close examples outweigh many distant ones.
_SIMILARITY_EXPONENT = 8

_BLOCK_ROWS = 128
_EPSILON = 1e-9


def _build_byte_classes() -> np.ndarray:
    """Map each byte to a class: lowercase (including non-ASCII), uppercase or digit. Other bytes map to themselves."""
    classes = np.arange(256, dtype=np.uint64)
    for first, last in ("az", "AZ", "09"):
        classes[ord(first) : ord(last) + 1] = ord(first)
    classes[0x80:] = ord("a")
    return classes


_BYTE_CLASSES = _build_byte_classes()


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    """Return the bit length of each value."""
    return np.frexp(values)[1].astype(np.uint64)


def compute_term_frequencies(texts: list[bytes]) -> np.ndarray:
    """Return one row per text of sqrt(term count / word count). Texts without words get a row of zeros."""
    words = split_on_whitespace(texts)
    hashes, (text_indices, word_positions) = words.hashes(), enumerate_runs(
        words.counts
    )
    shapes = _bit_lengths(words.ends - words.starts)
    for byte_offsets in (
        words.starts,
        (words.starts + words.ends - 1) // 2,
        words.ends - 1,
    ):
        shapes = shapes << 8 | _BYTE_CLASSES[words.data[byte_offsets]]
    shape_bigrams = np.where(word_positions > 0, np.roll(shapes, 1), 0) << 32 | shapes

    text_word_keys = hashes + text_indices.astype(np.uint64) * GOLDEN_RATIO
    order = np.argsort(text_word_keys, kind="stable")
    distances = np.zeros(len(order), np.int64)
    distances[order[1:]] = np.where(
        np.diff(text_word_keys[order]) == 0, np.diff(order), 0
    )

    feature_groups = zip(
        (hashes >> 8, mix64(shapes), mix64(shape_bigrams), _bit_lengths(distances)),
        _FEATURE_GROUP_SIZES,
    )
    counts = [
        np.bincount(
            text_indices * size + (terms % size).astype(np.intp),
            minlength=len(texts) * size,
        ).reshape(-1, size)
        for terms, size in feature_groups
    ]
    return np.sqrt(np.hstack(counts) / np.maximum(words.counts, 1)[:, None]).astype(
        np.float16
    )


def _l2_normalise_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), _EPSILON
    )


class QualityModel:
    """A k-NN model that stores labelled texts as unit vectors in LSA space. Create one with `fit_quality_model`."""

    def __init__(
        self,
        frequencies: np.ndarray,
        labels: np.ndarray,
        dimensions: int,
        neighbours: int,
    ):
        idf = 1 + np.log(
            (1 + len(labels)) / (1 + np.count_nonzero(frequencies, axis=0))
        )
        tfidf = _l2_normalise_rows(frequencies * idf)
        eigenvalues, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
        self._projection = (
            idf[:, None] * eigenvectors[:, eigenvalues > _EPSILON][:, -dimensions:]
        )
        self._vectors = _l2_normalise_rows(frequencies @ self._projection)
        self._labels = labels
        self._neighbours = min(neighbours, len(labels))

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        """Return a score from 0 to 1: the mean label of a text's nearest neighbours, weighted by cosine similarity.

        Ties with the k-th neighbour are included. Null texts and texts without words score 0. A text with no
        similar example, as is always the case for an empty model, scores 1: there is no evidence of low quality.
        """
        broadcast_model = spark.sparkContext.broadcast(self)
        return per_text(
            spark, text, lambda texts: broadcast_model.value.scores(texts), "double"
        )

    def scores(self, texts: list[bytes]) -> np.ndarray:
        starts = range(0, len(texts), _BLOCK_ROWS)
        return np.concatenate(
            [
                self._vote(compute_term_frequencies(texts[start : start + _BLOCK_ROWS]))
                for start in starts
            ]
        )

    def _vote(self, frequencies: np.ndarray) -> np.ndarray:
        scores = frequencies.any(axis=1).astype(float)
        if self._neighbours:
            similarities = (
                _l2_normalise_rows(frequencies @ self._projection) @ self._vectors.T
            )
            kth_similarity = np.partition(similarities, -self._neighbours, axis=1)[
                :, -self._neighbours, None
            ]
            rows, neighbours = np.nonzero(
                similarities >= np.maximum(kth_similarity - _EPSILON, _EPSILON)
            )
            weights = similarities[rows, neighbours] ** _SIMILARITY_EXPONENT
            total = np.bincount(rows, weights, len(scores))
            np.divide(
                np.bincount(rows, weights * self._labels[neighbours], len(scores)),
                total,
                scores,
                where=total > 0,
            )
        return scores.round(9)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    dimensions: int = 48,
    neighbours: int = 9,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Fit a quality model on the documents that `labels` marks as good (1) or bad (0).

    At most `max_examples` documents are sampled by id hash. This bounds the size of the model, which
    stores `dimensions` values per example. A text is scored by its `neighbours` nearest examples.

    Null ids, labels other than 0 and 1, and texts without words are excluded. Multiple labels for an
    id are averaged, and repeated documents are deduplicated. Other columns are ignored.
    """
    if min(max_examples, dimensions, neighbours) < 1:
        raise ValueError("max_examples, dimensions and neighbours must be at least 1")
    texts = docs.select(id_column, text_column).toDF("id", "text")
    doc_labels = (
        labels.select(id_column, col(label_column).cast("double"))
        .toDF("id", "label")
        .filter("label IN (0, 1)")
    )
    doc_labels = (
        doc_labels.groupBy("id")
        .agg(avg("label").alias("label"))
        .join(texts, "id", "left_semi")
    )
    sampled = texts.join(
        broadcast(doc_labels.orderBy(xxhash64("id"), "id").limit(max_examples)), "id"
    )

    def extract_features(batch: list[bytes]) -> list[bytes | None]:
        return [
            row.tobytes() if row.any() else None
            for row in compute_term_frequencies(batch)
        ]

    features = sampled.select(
        "id",
        "label",
        per_text(docs.sparkSession, "text", extract_features, "binary").alias("terms"),
    )
    examples = (
        features.dropna()
        .distinct()
        .orderBy(xxhash64("id"), "id", "terms")
        .limit(max_examples)
        .collect()
    )
    frequencies = np.frombuffer(
        b"".join(row.terms for row in examples), np.float16
    ).reshape(-1, _NUM_TERMS)
    return QualityModel(
        frequencies, np.array([row.label for row in examples]), dimensions, neighbours
    )


def with_quality(
    docs: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add or overwrite the `score` column (see `QualityModel.score`). All rows and other columns are preserved."""
    return docs.withColumn("score", model.score(docs.sparkSession, text_column))


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    min_score: float = QUALITY_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows whose text scores at least `min_score`, with all their columns. Null and blank texts are dropped."""
    return docs.filter(model.score(docs.sparkSession, text_column) >= min_score)
