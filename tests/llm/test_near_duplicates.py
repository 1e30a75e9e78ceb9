"""Test sketches against their definition, and near-duplicate groups against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fundtally.llm import near_duplicates, queries
from fundtally.llm.arrays import GOLDEN_RATIO, mix64
from fundtally.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from fundtally.llm.sketching import (
    Banding,
    compute_shingle_hashes,
    shingle_set,
    compute_similarity_sketches,
)
from fundtally.session import session_settings
from tests.llm.corpus import (
    LARGE_INPUT_SETTINGS,
    assert_extra_columns_preserved,
    collect_row_counts,
    make_documents_df,
    apply_random_edits,
    with_extra_columns,
    words,
)


def plain_shingles(text: str | None) -> set[tuple]:
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def reference_duplicate_groups(rows: list[tuple]) -> Counter:
    shingles = {doc_id: plain_shingles(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        if shingles[left] and 100 * len(shingles[left] & shingles[right]) >= 75 * len(
            shingles[left] | shingles[right]
        ):
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return Counter(
        (doc_id, len(shingles[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    )


def make_edge_case_corpus() -> list[tuple]:
    """Build clusters above and below the similarity threshold, a long chain, shared passages and very short texts."""
    rng, texts = random.Random(2), []
    for size, copies in ((150, 150), (60, 40), (400, 20), (12, 10)):
        original = words(rng, size)
        for _ in range(copies):
            edited = apply_random_edits(rng, original, rng.randrange(size // 12 + 2))
            texts.append(edited[: rng.randint(size * 3 // 4, size * 2)])
    source_words = words(rng, 600)
    shared_passage = words(rng, 60)
    texts += [source_words[start : start + 100] for start in range(0, 500, 12)]
    texts += [
        words(rng, rng.randrange(30)) + shared_passage + words(rng, rng.randrange(12))
        for _ in range(120)
    ]
    combined = crowds_that_combine_the_same_passages(rng, copies=20)
    texts += combined + [text[: rng.randint(90, 120)] for text in combined[::25]]
    threshold_words = words(rng, 9)
    texts += [
        threshold_words[:7],
        threshold_words[:8],
        threshold_words[1:],
        ["one"],
        ["ONE"],
        ["É"],
        ["é"],
        ["a"] * 4,
        ["a"] * 5,
        ["a"] * 900,
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))


@given(
    st.lists(
        st.text("aAbé \n\x0b\x1c\x00", max_size=40)
        | st.just("x" * 17 + " " + "x" * 16 + "y"),
        min_size=2,
    )
)
def test_hashing_preserves_shingle_overlap(texts):
    hashed = [
        set(hashes)
        for hashes in compute_shingle_hashes([text.encode() for text in texts], 5)
    ]
    exact = [shingle_set(text.encode(), 5) for text in texts]
    reference = list(map(plain_shingles, texts))
    for left, right in ((0, 0), (0, 1), (-1, -1)):
        assert (
            len(hashed[left] & hashed[right])
            == len(exact[left] & exact[right])
            == len(reference[left] & reference[right])
        )


@pytest.mark.parametrize("size", [1, 3, 40, 500])
def test_sketch_matches_running_all_rounds_sequentially(size):
    hashes = mix64(np.arange(size, dtype=np.uint64))
    num_bins = 16
    expected = {}
    for round_index in range(2 * num_bins):
        for value in mix64(
            hashes + np.array([round_index + 1], np.uint64) * GOLDEN_RATIO
        ).tolist():
            bin_index = (
                (value & 0xFFFFFFFF) * num_bins >> 32
                if round_index < num_bins
                else round_index - num_bins
            )
            expected[bin_index] = min(
                expected.get(bin_index, 2**64), round_index << 48 | value >> 16
            )
    assert compute_similarity_sketches([hashes[:1], hashes], num_bins)[1].tolist() == [
        expected[i] for i in range(num_bins)
    ]


@pytest.mark.parametrize("union", [4, 40, 1000])
def test_sketches_at_threshold_estimate_similarity_accurately_and_share_lsh_bucket(
    union,
):
    hashes = np.random.default_rng(3).integers(
        2**63, size=(1000, union), dtype=np.uint64
    )
    full_sets = list(hashes)
    subsets = list(hashes[:, : union * 3 // 4])
    estimates = (
        compute_similarity_sketches(full_sets, 160)
        == compute_similarity_sketches(subsets, 160)
    ).mean(axis=1)
    assert (
        estimates.mean() == pytest.approx(0.75, abs=0.005)
        and estimates.std() < 1.05 * (0.75 * 0.25 / 160) ** 0.5
    )
    banding = Banding.for_similarity(0.75, SimilarityConfig().miss_rate)
    assert (banding.buckets(full_sets) == banding.buckets(subsets)).any(axis=1).all()


@pytest.mark.parametrize(
    ("plans", "crowd"), [({}, near_duplicates._CROWD), (LARGE_INPUT_SETTINGS, 3)]
)
def test_groups_match_brute_force_comparison(spark, plans, crowd):
    rows = [*make_edge_case_corpus(), (900, None), (901, ""), (902, " \t\n")]
    with session_settings(spark, plans), patch.object(near_duplicates, "_CROWD", crowd):
        assert collect_row_counts(
            find_near_duplicate_groups(make_documents_df(spark, rows)), "*"
        ) == reference_duplicate_groups(rows)


def test_sample_corpus_groups_match_brute_force_comparison(spark, small_store):
    rows = (
        queries.read_table(spark, small_store, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert collect_row_counts(
        queries.near_duplicate_documents(spark, small_store), "*"
    ) == reference_duplicate_groups(rows)


def crowd_with_outsiders(draw: random.Random) -> list[list[str]]:
    original = words(draw, 150)
    shared_passage = words(draw, 80)
    copies = [
        apply_random_edits(draw, original, draw.choice([1, 2, 12])) for _ in range(1500)
    ]
    return copies + [shared_passage + words(draw, 40) for _ in range(1500)]


def crowds_of_related_variants(draw: random.Random) -> list[list[str]]:
    original = words(draw, 200)
    return [
        apply_random_edits(draw, original[:length], 1)
        for length in (200, 200, 140, 95)
        for _ in range(500)
    ]


def crowd_without_a_centre(draw: random.Random) -> list[list[str]]:
    source_words = words(draw, 400)
    return [
        apply_random_edits(
            draw, source_words[draw.randrange(200) :][: draw.randint(100, 200)], 1
        )
        for _ in range(1500)
    ]


def crowds_that_combine_the_same_passages(
    draw: random.Random, copies: int = 400
) -> list[list[str]]:
    """Generate edited copies of every body and footer pair, so dissimilar texts share their rarest (body) shingles."""
    bodies = [words(draw, 100) for _ in range(3)]
    footers = [words(draw, 22) for _ in range(2)]
    originals = [body + footer for body in bodies for footer in footers]
    return [
        apply_random_edits(draw, original, 1)
        for original in originals
        for _ in range(copies)
    ]


@pytest.mark.parametrize(
    ("crowds", "largest", "per_text"),
    [
        (crowd_with_outsiders, 901, 2),
        (crowds_of_related_variants, 1000, 2),
        (crowds_that_combine_the_same_passages, 400, 2),
        (crowd_without_a_centre, 1500, 6),
    ],
)
def test_large_clusters_need_few_comparisons_per_document(
    spark, crowds, largest, per_text
):
    texts = crowds(random.Random(4))
    original_confirm = near_duplicates._confirmed
    pair_counts = []

    def count_and_confirm(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirm(pairs_df, *args)

    with patch.object(near_duplicates, "_confirmed", count_and_confirm):
        groups_df = find_near_duplicate_groups(
            make_documents_df(spark, enumerate(map(" ".join, texts)))
        )
    assert max(
        collect_row_counts(groups_df, "component_id").values()
    ) >= largest and sum(pair_counts) < per_text * len(texts)


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    long_text, other_text = (
        " ".join(words(random.Random(seed), 100_000)) for seed in (5, 6)
    )
    rows = [
        (None, long_text),
        (8, long_text + " end"),
        (3, "twice over"),
        (3, "twice over"),
        (4, "Twice  over"),
    ]
    rows += [
        (5, "same id"),
        (5, other_text),
        (None, "only without id"),
        (None, "only without id"),
        (6, None),
        (6, None),
    ]
    docs_df = with_extra_columns(
        make_documents_df(spark, rows), "key", "node", "size", "kept"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_row_counts(deduplicated_df, "doc_id", "text") == Counter(
        [rows[1], rows[2], *rows[5:8], *rows[9:]]
    )
    assert_extra_columns_preserved(deduplicated_df, "key", "node", "size", "kept")
    assert collect_row_counts(
        find_near_duplicate_groups(docs_df), "doc_id", "component_id", "kept"
    ) == {
        (None, 8, False): 1,
        (8, 8, True): 1,
        (3, 3, True): 2,
        (4, 3, False): 1,
        (5, 5, True): 2,
        (None, None, True): 2,
        (6, 6, True): 2,
    }


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
