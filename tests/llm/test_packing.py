"""Test token chunks against the reference tokenizer, and sequence packing against a naive best-fit decreasing."""

import os
import random
import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fundtally.llm import queries
from fundtally.llm.packing import assemble_sequences, best_fit_decreasing, pack_pieces
from fundtally.llm.tokens import TOKEN_ID_DTYPE, Encoder, tokenize_and_chunk
from fundtally.session import session_settings
from tests.builders import make_df
from tests.llm.corpus import (
    LARGE_INPUT_SETTINGS,
    assert_extra_columns_preserved,
    collect_row_counts,
    make_documents_df,
    generate_prose,
    with_extra_columns,
)

BYTE_LEVEL_TOKENIZER_PATH = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_LEVEL_TOKENIZER_PATH = BYTE_LEVEL_TOKENIZER_PATH.with_name("word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(BYTE_LEVEL_TOKENIZER_PATH))


@pytest.fixture(scope="module")
def encoder():
    return Encoder(BYTE_LEVEL_TOKENIZER_PATH.read_text(encoding="utf-8"))


def reference_best_fit(sizes: list[int], capacity: int) -> list[int]:
    bin_loads = []
    for size in sorted(sizes, reverse=True):
        candidate_bins = [
            bin_index
            for bin_index, load in enumerate(bin_loads)
            if load + size <= capacity
        ]
        if candidate_bins:
            bin_loads[max(candidate_bins, key=bin_loads.__getitem__)] += size
        else:
            bin_loads.append(size)
    return sorted(bin_loads)


def get_validated_sequence_lengths(rows, capacity: int) -> list[int]:
    """Return the sorted sequence lengths, asserting that each sequence is contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    sequence_lengths = []
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        *expected_offsets, total_length = accumulate(lengths, initial=0)
        assert list(offsets) == expected_offsets and total_length <= capacity
        sequence_lengths.append(total_length)
    return sorted(sequence_lengths)


def expected_chunks(tokenizer, rows, capacity: int):
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        starts = sorted({0, *range(len(token_ids) - capacity, 0, -capacity)})
        for chunk_index, (start, end) in enumerate(
            zip(starts, [*starts[1:], len(token_ids)])
        ):
            yield doc_id, chunk_index, start, end - start, np.array(
                token_ids[start:end], TOKEN_ID_DTYPE
            ).tobytes()


@settings(max_examples=300)
@given(
    st.lists(
        st.text()
        | st.sampled_from(
            [" ", "\n", "'s", "'LL", "12", "<|endoftext|>", "\x1c", "\x85", "\xa0"]
        )
    )
)
def test_fast_encoder_matches_tokenizer(encoder, tokenizer, parts):
    text = "".join(parts)
    assert (
        encoder.encode(text).tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize("run", [" ", "a", "ab1"])
def test_encodes_long_repetitive_text(encoder, tokenizer, run):
    text = f"x{run * 300_000}y"
    assert (
        encoder.encode(text).tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_encoder_supports_word_level_tokenizer():
    expected = (
        Tokenizer.from_file(str(WORD_LEVEL_TOKENIZER_PATH))
        .encode("Two Words", add_special_tokens=False)
        .ids
    )
    assert (
        Encoder(WORD_LEVEL_TOKENIZER_PATH.read_text(encoding="utf-8"))
        .encode("Two Words")
        .tolist()
        == expected
    )


@given(st.lists(st.integers(1, 20), min_size=1))
def test_best_fit_decreasing_matches_reference(sizes):
    bins, _ = best_fit_decreasing(np.array(sizes), 20)
    assert sorted(np.bincount(bins, sizes)) == reference_best_fit(sizes, 20)


def test_edge_case_documents_round_trip_through_packing(spark, tokenizer):
    long_text = generate_prose(random.Random(1), 2000)
    rows = [(1, None), (2, ""), (None, "no id"), (3, "twice"), (3, "twice")]
    rows += [(4, long_text), (5, " a" * 63), (6, " a" * 64)]
    packed_df = pack_pieces(
        tokenize_and_chunk(
            with_extra_columns(make_documents_df(spark, rows), "piece", "length"),
            capacity=64,
        ),
        capacity=64,
    )
    sequences = {
        row.sequence_id: bytes(row.token_ids)
        for row in assemble_sequences(packed_df).collect()
    }
    actual = [
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed_df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        expected_chunks(tokenizer, rows, 64), key=repr
    )
    get_validated_sequence_lengths(packed_df.collect(), 64)


@pytest.mark.parametrize("plans", [{}, LARGE_INPUT_SETTINGS])
def test_tree_merges_residual_bins_across_partitions(spark, plans):
    one_per_partition_df = spark.range(0, 16, numPartitions=16).selectExpr(
        "id", "25 AS length"
    )
    chunks_df = with_extra_columns(one_per_partition_df, "bin", "shift", "offset")
    with session_settings(spark, plans):
        packed_df = pack_pieces(chunks_df, capacity=200, fan_in=2)
        assert get_validated_sequence_lengths(packed_df.collect(), 200) == [200, 200]
    assert_extra_columns_preserved(packed_df, "bin", "shift")


def test_small_blocks_preserve_all_chunks_and_pack_efficiently(spark):
    chunks_df = spark.range(0, 6000, numPartitions=6).selectExpr(
        "id", "1 + pmod(hash(id), 70) AS length"
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        packed_rows = pack_pieces(
            chunks_df, capacity=100, fan_in=4, block_rows=200
        ).collect()
    assert sorted(row.id for row in packed_rows) == list(range(6000))
    assert (
        len(get_validated_sequence_lengths(packed_rows, 100))
        <= 1.02 * sum(row.length for row in packed_rows) / 100
    )


def test_drops_null_or_zero_length_chunks_and_raises_on_oversized_chunk(spark):
    assert collect_row_counts(
        pack_pieces(make_df(spark, "length int", [(None,), (0,), (5,)])),
        "length",
        "offset",
    ) == {(5, 0): 1}
    with pytest.raises(Exception, match="length 11 fits no sequence"):
        pack_pieces(make_df(spark, "length int", [(11,)]), capacity=10)


def test_empty_input_returns_no_chunks(spark):
    assert pack_pieces(tokenize_and_chunk(make_documents_df(spark, []))).collect() == []


def test_sample_corpus_packs_as_tightly_as_global_best_fit(
    spark, tokenizer, small_store
):
    rows = (
        queries.read_table(spark, small_store, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in expected_chunks(tokenizer, rows, 1024)
    ]
    packed_rows = queries.packed_documents(spark, small_store).collect()
    assert sorted(tuple(row[:5]) for row in packed_rows) == sorted(expected)
    assert len(get_validated_sequence_lengths(packed_rows, 1024)) == len(
        reference_best_fit([chunk[3] for chunk in expected], 1024)
    )
