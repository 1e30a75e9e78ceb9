"""Apply Python functions to a text column in size-bounded slices.

The functions receive texts as UTF-8 bytes, with nulls replaced by empty bytes.
"""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from fundtally.sources.filesystem import write_new_file
from fundtally.sources.scratch import get_shared_folder

# Intermediate arrays are many times larger than the input texts. At this size they fit in the CPU cache.
_SLICE_BYTES = 1 << 19

# Several copies of each Arrow batch are held off-heap, and the default batch limit is 64 MB.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"

_prepared_contexts = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the Python workers, and cap Arrow batches at a few MB unless a limit is already set."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors. No-op if it was passed to `spark-submit` as an archive."""
    package_dir = Path(__file__).resolve().parents[1]
    context = spark.sparkContext
    if context in _prepared_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    path = f"{get_shared_folder(spark)}/fundtally/library-{uuid.uuid4().hex}.zip"
    write_new_file(spark, path, buffer.getvalue())
    context.addPyFile(path)
    _prepared_contexts.add(context)


def encode_utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def decoded(text: bytes) -> str:
    """Decode UTF-8 bytes, substituting the replacement character for invalid sequences."""
    return text.decode(errors="replace")


def with_regex_prefilter(
    pattern: str, func: Callable[[str], object], otherwise: object
) -> Callable:
    """Wrap `func` in a batch function that skips texts not matching `pattern` and returns `otherwise` for them.

    `func` must itself return `otherwise` for such texts. The pattern uses RE2 syntax and is matched
    against bytes, which is many times faster than matching in Python.
    """

    def evaluate(texts: list[bytes]) -> list:
        matches = pc.match_substring_regex(
            pa.array(texts, pa.large_binary()), pattern
        ).to_pylist()
        return [
            func(decoded(text)) if matched else otherwise
            for text, matched in zip(texts, matches)
        ]

    return evaluate


def _iter_slices(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Yield (start index, texts) for slices of about `_SLICE_BYTES`, without splitting any text."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // _SLICE_BYTES
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    for start, end in pairwise([*starts, len(texts)]):
        yield start, texts[start:end].to_pylist()


def per_text(
    spark: SparkSession,
    text: Column | str,
    func: Callable[[list[bytes]], Sequence],
    return_type: str,
) -> Column:
    """Apply `func` as an Arrow UDF. It takes a list of texts and returns one `return_type` value per text."""
    prepare_workers(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def evaluate(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(func(text_slice), arrow_type)
                for _, text_slice in _iter_slices(texts)
            ]
        )

    # Mark the UDF nondeterministic so that Spark does not duplicate the call in each filter on its result.
    return arrow_udf(evaluate, return_type).asNondeterministic()(encode_utf8(text))


def flat_map_texts(
    docs: DataFrame,
    keys: Sequence[Column | str],
    text: Column | str,
    func: Callable[[list[bytes]], Sequence[Sequence]],
    columns_ddl: str,
) -> DataFrame:
    """Map each text to zero or more rows containing its `keys` and the new columns defined by `columns_ddl`.

    Given a list of texts, `func` returns the index of each output row's source text in that list,
    followed by one sequence of values per new column.
    """
    prepare_workers(docs.sparkSession)
    source = docs.select(*keys, encode_utf8(text).alias("utf8_text"))
    schema = StructType(
        source.schema.fields[:-1] + StructType.fromDDL(columns_ddl).fields
    )
    arrow_schema = to_arrow_schema(schema)

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *key_values, texts = batch.columns
            for start, text_slice in _iter_slices(texts):
                row_indices, *values = func(text_slice)
                row_indices = np.asarray(row_indices, np.int64) + start
                yield pa.record_batch(
                    [*(key.take(row_indices) for key in key_values), *values],
                    schema=arrow_schema,
                )

    return source.mapInArrow(evaluate, schema)
