"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import json
import os
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from fundtally.llm.workers import decoded, flat_map_texts

TOKEN_ID_DTYPE = np.dtype("<u4")

_DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The pre-tokenization regex that byte-level BPE applies before merging.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LONG_RUN_CHARS = 4096


def _extract_byte_level_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ranks, or return None unless the tokenizer is plain byte-level BPE with ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        (
            model.get("type"),
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
        )
        != ("BPE", "ByteLevel", True)
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        or any(
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or not token["special"]
            for token in added_tokens
        )
    ):
        return None
    printable_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unicode_to_byte = dict(
        enumerate(sorted(set(range(0x100)) - set(printable_bytes)), start=0x100)
    )
    byte_tokens = [chr(code) for code in (*printable_bytes, *unicode_to_byte)]
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    merged_ids = [model["vocab"][token] for token in merged_tokens]
    if merged_ids != sorted(set(merged_ids)) or not model["vocab"].keys() >= set(
        byte_tokens
    ):
        return None
    return {
        token.translate(unicode_to_byte).encode("latin-1"): model["vocab"][token]
        for token in (*byte_tokens, *merged_tokens)
    }


def _has_long_run(text: str) -> bool:
    """Check for a run of thousands of consecutive whitespace or non-whitespace characters."""
    starts = range(0, len(text) - _LONG_RUN_CHARS + 1, _LONG_RUN_CHARS)
    return any(
        len(text[start : start + _LONG_RUN_CHARS].split(maxsplit=1)) < 2
        for start in starts
    )


class Encoder:
    """Encodes text to the same ids as the `tokenizers` library for a tokenizer file, without adding special tokens.

    Plain byte-level BPE uses `tiktoken` with the file's vocabulary, which is many times faster. Other
    tokenizer types, and texts with runs too long for its regex engine, fall back to `tokenizers`.
    """

    def __init__(self, tokenizer_json: str):
        self._json = tokenizer_json
        config = json.loads(tokenizer_json)
        ranks = _extract_byte_level_ranks(config)
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._byte_level = ranks and tiktoken.Encoding(
            "byte-level",
            pat_str=_BYTE_LEVEL_SPLIT,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.empty(0, TOKEN_ID_DTYPE)
        if self._byte_level and not _has_long_run(text):
            return self._byte_level.encode_to_numpy(text, allowed_special="all").astype(
                TOKEN_ID_DTYPE, copy=False
            )
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
        )


@lru_cache(maxsize=1)
def _get_encoder(tokenizer_json: str) -> Encoder:
    return Encoder(tokenizer_json)


def tokenize_and_chunk(
    docs: DataFrame,
    capacity: int = 1024,
    eos_token_id: int = 2,
    tokenizer_file: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append `eos_token_id` and split the ids into chunks of at most `capacity` tokens.

    Only longer documents are split, and only the first chunk may be short. Each row has the id, `piece`
    (zero-based chunk index), `start` (token offset in the document), `length` and `token_ids` (little-endian
    uint32). `tokenizer_file` is read on the driver and defaults to the byte-level vocabulary in the
    directory given by the TOKENIZER_DIR environment variable.

    A null or empty text yields just `eos_token_id`. Document ids are passed through, so rows with a null or
    duplicate id are chunked like any other. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    path = (
        Path(tokenizer_file)
        if tokenizer_file
        else Path(os.environ["TOKENIZER_DIR"], _DEFAULT_TOKENIZER)
    )
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )
    eos_suffix = np.array([eos_token_id], TOKEN_ID_DTYPE)

    def chunk_texts(texts: list[bytes]) -> list[tuple]:
        encoder = _get_encoder(tokenizer_json.value)
        chunks = []
        for text_index, text in enumerate(texts):
            ids = np.concatenate([encoder.encode(decoded(text)), eos_suffix])
            start = 0
            for chunk_index, end in enumerate(
                range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
            ):
                chunks.append(
                    (
                        text_index,
                        chunk_index,
                        start,
                        end - start,
                        ids[start:end].tobytes(),
                    )
                )
                start = end
        return list(zip(*chunks))

    return flat_map_texts(
        docs,
        [id_column],
        text_column,
        chunk_texts,
        "piece int, start long, length long, token_ids binary",
    )
