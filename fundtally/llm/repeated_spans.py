"""Deduplicate passages across the corpus using a sliding window of sentences.

Every span of consecutive sentences is hashed. A corpus-wide aggregation finds the first document that
contains each span, and the span's sentences are removed from all other occurrences. Spans are
partially aggregated before the shuffle, so even a passage shared by a third of the corpus does not
skew the aggregation.
"""

import re
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from fundtally.llm.workers import decoded, flat_map_texts, encode_utf8
from fundtally.sources.scratch import materialize

_SENTENCE_BOUNDARY = re.compile(r"""[.!?]["')\]»”’]{0,3}\s+|[\n。！？]\s*""")

_MAX_ID = 2**63 - 1

_SPAN_SCHEMA = "digest long, length int, start int, end int, again boolean"
_RESULT_TYPE = "struct<text: string, passages: long, characters: long>"
_ARROW_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "passages": pa.int64(), "characters": pa.int64()}
)


def iter_sentence_spans(
    text: str, sentences: int, min_chars: int
) -> Iterator[tuple[str, int, int]]:
    """Yield each span's whitespace-normalised text and character range. Ranges include trailing whitespace.

    A span is a window of `sentences` consecutive sentences. A shorter window is also yielded when it first
    reaches `min_chars` characters, so that passages of one or two long sentences are not missed.
    """
    boundaries = [
        0,
        *(match.end() for match in _SENTENCE_BOUNDARY.finditer(text)),
        len(text),
    ]
    segments = (
        (" ".join(text[start:end].split()), start, end)
        for start, end in pairwise(boundaries)
    )
    non_empty_segments = [segment for segment in segments if segment[0]]
    for index, (_, start, _) in enumerate(non_empty_segments):
        span_text = ""
        for sentence_count, (sentence, _, end) in enumerate(
            non_empty_segments[index : index + sentences], start=1
        ):
            was_short = len(span_text) < min_chars
            span_text = f"{span_text} {sentence}" if span_text else sentence
            if sentence_count == sentences or was_short and len(span_text) >= min_chars:
                yield span_text, start, end


def _remove_ranges(text: str, ranges: list[dict]) -> tuple[str | None, int, int]:
    """Merge and remove sorted `ranges`. Return (new text or None if unchanged, passages removed, characters removed)."""
    merged_ranges = []
    for span in ranges:
        if merged_ranges and span["start"] <= merged_ranges[-1][1]:
            merged_ranges[-1][1] = max(merged_ranges[-1][1], span["end"])
        else:
            merged_ranges.append([span["start"], span["end"]])
    parts, position = [], 0
    for start, end in merged_ranges:
        passage = text[start:end].rstrip()
        # Keep the line break after a passage if other text precedes the passage on its line.
        keep_line_break = "\n" in text[start + len(passage) : end] and text[
            start - 1 : start
        ] not in ("", "\n")
        parts.append(text[position:start])
        position = start + len(passage) if keep_line_break else end
    cleaned_text = "".join([*parts, text[position:]])
    return cleaned_text if parts else None, len(parts), len(text) - len(cleaned_text)


def remove_repeated_spans(
    docs: DataFrame,
    sentences: int = 3,
    min_chars: int = 150,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove the sentences of every span (see `iter_sentence_spans`) that has an earlier occurrence.

    Occurrences are ordered by integer id, then by position in the text. A duplicate window of `sentences`
    sentences is removed regardless of length; `min_chars` only adds long windows of fewer sentences. The
    `removed_passages` and `removed_chars` columns are added or overwritten; all other columns are preserved.

    All rows are preserved, even if their text becomes empty, and null texts stay null. Null ids sort last.
    Rows that share an id are not deduplicated against each other, so duplicate rows get the same result.
    """
    if sentences < 1:
        raise ValueError("sentences must be at least 1")

    def hash_spans(texts: list[bytes]) -> list:
        rows = []
        for text_index, text in enumerate(texts):
            seen = set()
            for span_text, start, end in iter_sentence_spans(
                decoded(text), sentences, min_chars
            ):
                digest = xxhash.xxh3_64_intdigest(span_text.encode()) - 2**63
                rows.append(
                    (text_index, digest, len(span_text), start, end, digest in seen)
                )
                seen.add(digest)
        return list(zip(*rows)) or [[]] * 6

    def remove_ranges_batch(texts: pa.Array, range_lists: pa.Array) -> pa.Array:
        results = (
            _remove_ranges(decoded(text.as_py()), ranges.as_py() or [])
            for text, ranges in zip(texts, range_lists)
        )
        return pa.array(results, _ARROW_RESULT_TYPE)

    rank = coalesce(docs[id_column].cast("long"), lit(_MAX_ID))
    text_hash = xxhash64(docs[text_column])
    spans = flat_map_texts(
        docs,
        [rank.alias("rank"), text_hash.alias("version")],
        text_column,
        hash_spans,
        _SPAN_SCHEMA,
    )
    spans = materialize(spans, "sentence-spans")
    repeated_spans = (
        spans.groupBy("digest", "length")
        .agg(F.min("rank").alias("first_rank"), count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )
    removals = (
        spans.join(
            materialize(repeated_spans.drop("occurrences"), "repeated-spans"),
            ["digest", "length"],
        )
        .filter("again OR rank > first_rank")
        .groupBy("rank", "version")
        .agg(sort_array(collect_set(struct("start", "end"))).alias("cuts"))
    )
    text_to_clean = when(removals["cuts"].isNotNull(), docs[text_column])
    result = arrow_udf(remove_ranges_batch, _RESULT_TYPE)(
        encode_utf8(text_to_clean), removals["cuts"]
    )
    rows = docs.join(
        removals,
        (rank == removals["rank"]) & (text_hash == removals["version"]),
        "left",
    ).select(struct(docs["*"]).alias("row"), result.alias("result"))
    updated_row = (
        col("row")
        .withField(f"`{text_column}`", coalesce("result.text", col("row")[text_column]))
        .withField("removed_passages", col("result.passages"))
        .withField("removed_chars", col("result.characters"))
    )
    return rows.select(updated_row.alias("row")).select("row.*")
