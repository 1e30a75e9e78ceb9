"""Read the CSV files that funds deliver to the drop folder. Modification time is used as arrival time.

Files are listed first, and only the selected ones are then opened by path. Small files are read whole.
The rest are read line by line, so Spark can split a large file into blocks across tasks. Line numbers
and the header position are derived from one small aggregate per block.
"""

import hashlib
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    unix_micros,
)

from fundtally.functions.csv_lines import BYTE_ORDER_MARK, is_filled
from fundtally.functions.file_names import extract_file_name
from fundtally.session import get_small_file_settings, session_settings
from fundtally.sources.filesystem import (
    GLOB_CHARACTER,
    is_readable,
    copy_file,
    exists,
    list_hidden_or_empty_files,
    load_files,
)
from fundtally.sources.scratch import new_scratch_path

_BLOCK_KEY = ("file_key", "block_start")

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

_LISTING_SCHEMA = pa.schema(
    {"name": pa.string(), "arrived": pa.int64(), "key": pa.string()}
)

# Hadoop cannot build the checksum file name for a local file with a colon in its name.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Setting up a line reader takes longer than reading a file of up to this size.
_SMALL_FILE_BYTES = 256 * 1024
_SMALL_FILE_BYTES_PER_TASK = 16 * 1024 * 1024

_IN_PROGRESS_SUFFIX = "._COPYING_"

# Key prefix for files that are read from a copy. No file name starts with it, so keys cannot collide.
_COPIED_FILE_MARKER = "/"


class DroppedFile(NamedTuple):
    """File metadata. `arrived` is in epoch microseconds, `key` identifies the file in scans, `size` may be unknown."""

    name: str
    arrived: int
    key: str
    path: str
    size: int | None = None


def get_file_stream_options(max_files_per_batch: int | None = None) -> dict[str, str]:
    """Return options for a file stream that processes every file once.

    By default Spark silently skips a file that is a week older than the newest one it has seen.
    """
    rate_limit = (
        {"maxFilesPerTrigger": str(max_files_per_batch)} if max_files_per_batch else {}
    )
    return {"maxFileAge": "36500d", **rate_limit}


def _select_file_metadata(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        extract_file_name("_metadata.file_name").alias("name"),
        unix_micros("modificationTime").alias("arrived"),
        col("_metadata.file_name").alias("key"),
        "path",
        "length",
    )


def stream_files(
    spark: SparkSession, folder: str, max_files_per_batch: int
) -> DataFrame:
    """Stream metadata for new files, oldest first, without opening them. See `list_skipped_files` for exclusions."""
    reader = spark.readStream.options(
        **get_file_stream_options(max_files_per_batch), ignoreMissingFiles=True
    )
    return _select_file_metadata(reader.load(folder, "binaryFile", _BINARY_FILE_SCHEMA))


def list_batch_files(batch_df: DataFrame) -> list[DroppedFile]:
    """Return a batch's files, deduplicated. Spark repeats the whole batch for each name that looks like a glob."""
    return [DroppedFile(*row) for row in batch_df.distinct().collect()]


def list_skipped_files(spark: SparkSession, folder: str) -> list[DroppedFile]:
    """List the files that Spark scans skip: empty files and those whose name starts with `_` or `.`."""
    return [
        DroppedFile(
            name,
            1000 * mtime_ms,
            _COPIED_FILE_MARKER + hashlib.sha1(name.encode()).hexdigest(),
            f"{folder}/{name}",
        )
        for name, mtime_ms in list_hidden_or_empty_files(spark, folder).items()
        if not name.endswith(_IN_PROGRESS_SUFFIX)
    ]


def find_files_by_name(
    spark: SparkSession, folder: str, names: Collection[str]
) -> list[DroppedFile]:
    """Return the named files that exist. Spark lists the folder only for names not found by direct path lookup."""
    reader = spark.read.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    files_by_name = {
        file.name: file
        for file in list_skipped_files(spark, folder)
        if file.name in names
    }
    paths = [
        f"{folder}/{name}"
        for name in names
        if name not in files_by_name and not _needs_listing(name)
    ]
    files_by_name |= {
        file.name: file
        for file in list_batch_files(
            _select_file_metadata(_load_existing(spark, reader, paths))
        )
    }
    if missing := [name for name in names if name not in files_by_name]:
        missing_df = spark.createDataFrame(pa.table({"name": missing}))
        return [
            *files_by_name.values(),
            *list_batch_files(
                _select_file_metadata(reader.load(folder)).join(
                    missing_df, "name", "left_semi"
                )
            ),
        ]
    return list(files_by_name.values())


def _needs_listing(path: str) -> bool:
    """Return whether a path cannot be loaded directly: Hadoop rejects glob-like paths with a colon in the file name."""
    return ":" in path.rpartition("/")[2] and bool(GLOB_CHARACTER.search(path))


def _load_existing(
    spark: SparkSession, reader: DataFrameReader, paths: Sequence[str]
) -> DataFrame:
    """Load the paths that still exist, without listing their parent folder."""
    if not paths:
        return reader.load([])
    try:
        with session_settings(spark, get_small_file_settings(spark)):
            return load_files(spark, reader, paths)
    except AnalysisException:
        if len(
            existing_paths := [path for path in paths if exists(spark, path)]
        ) == len(paths):
            raise
        return _load_existing(spark, reader, existing_paths)


def _is_small_csv(file: DroppedFile) -> bool:
    return (
        file.size is not None
        and file.size <= _SMALL_FILE_BYTES
        and file.name.lower().endswith(".csv")
    )


@dataclass(frozen=True)
class Arrivals:
    """A batch of files from a drop folder."""

    spark: SparkSession
    folder: str
    files: Sequence[DroppedFile]

    def only(self, names: Collection[str]) -> "Arrivals":
        return replace(self, files=[file for file in self.files if file.name in names])

    def unreadable(self) -> set[str]:
        """Return the names of unreadable files. Files are checked sequentially, so use this only after a failure."""
        return {
            file.name for file in self.files if not is_readable(self.spark, file.path)
        }

    def listing(self) -> DataFrame:
        """Return one row per file with `file_name`, `arrived_at` and `file_key`, the join key for its content."""
        columns = {
            field: [getattr(file, field) for file in self.files]
            for field in _LISTING_SCHEMA.names
        }
        files_df = self.spark.createDataFrame(pa.table(columns, _LISTING_SCHEMA))
        return files_df.selectExpr(
            "name AS file_name",
            "timestamp_micros(arrived) AS arrived_at",
            "key AS file_key",
        )

    def lines(self) -> DataFrame:
        """Return one row per `line`, with its `file_key` and the `block_start` offset of its file block."""
        line_expr = (
            r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line"
        )
        small_csv_names = {file.name for file in self.files if _is_small_csv(file)}
        other_files = self.only({file.name for file in self.files} - small_csv_names)
        reader = (
            self.spark.read.format("text")
            .schema("value string")
            .option("lineSep", "\n")
        )
        lines_df = other_files._scan(
            reader, "_metadata.file_block_start AS block_start", "value"
        )
        return lines_df.union(
            self.only(small_csv_names)._lines_of_whole_files()
        ).selectExpr(*_BLOCK_KEY, line_expr)

    def contents(self) -> DataFrame:
        """Return one `feed_files` row per file."""
        text_df = self._scan(
            self.spark.read.format("binaryFile").schema(_BINARY_FILE_SCHEMA),
            "string(content) AS csv_text",
        )
        return (
            self.listing()
            .join(text_df, "file_key", "left")
            .drop("file_key")
            .fillna({"csv_text": ""})
        )

    def _lines_of_whole_files(self) -> DataFrame:
        files_df = self._scan(
            self.spark.read.format("binaryFile").schema(_BINARY_FILE_SCHEMA),
            "string(content) AS text",
        )
        num_partitions = (
            sum(file.size for file in self.files) // _SMALL_FILE_BYTES_PER_TASK
        )
        text = regexp_replace("text", rf"\A{BYTE_ORDER_MARK}", "")
        return (
            files_df.coalesce(
                max(num_partitions, self.spark.sparkContext.defaultParallelism)
            )
            .select(
                "file_key",
                explode(regexp_extract_all(text, lit(r"(?!\z)([^\n]*+)\n?"))).alias(
                    "value"
                ),
            )
            .selectExpr("file_key", "0L AS block_start", "value")
        )

    def _scan(self, reader: DataFrameReader, *columns: str) -> DataFrame:
        reader = reader.options(**_NO_CHECKSUM_OPTIONS)
        visible_files = [
            file for file in self.files if not file.key.startswith(_COPIED_FILE_MARKER)
        ]
        scans = [
            _load_existing(
                self.spark,
                reader,
                [file.path for file in visible_files if not _needs_listing(file.path)],
            )
        ]
        # Keys are URL-encoded, so the single quote is the only character that needs escaping in SQL.
        if keys := "', '".join(
            file.key.replace("'", r"\'")
            for file in visible_files
            if _needs_listing(file.path)
        ):
            scans.append(
                reader.load(self.folder).filter(f"_metadata.file_name IN ('{keys}')")
            )
        df = reduce(
            DataFrame.union,
            (
                scan.selectExpr("_metadata.file_name AS file_key", *columns)
                for scan in scans
            ),
        )
        hidden_files = [
            file
            for file in self.files
            if file.key.startswith(_COPIED_FILE_MARKER)
            and file.name.startswith(("_", "."))
        ]
        if not hidden_files:
            return df
        scratch_path = new_scratch_path(self.spark, "hidden-files")
        for file in hidden_files:
            copy_file(self.spark, file.path, scratch_path + file.key)
        return df.union(
            reader.load(scratch_path).selectExpr(
                f"'{_COPIED_FILE_MARKER}' || _metadata.file_name", *columns
            )
        )


def with_row_ids(lines_df: DataFrame) -> DataFrame:
    """Add row IDs and flag non-blank lines. Call right after reading, while each block's lines are still in order."""
    return lines_df.withColumns(
        {"row_id": monotonically_increasing_id(), "filled": is_filled(col("line"))}
    )


def index_blocks(lines_df: DataFrame) -> DataFrame:
    """Aggregate the output of `with_row_ids` to one row per block.

    `shift` is the offset from the block's row IDs to line numbers, and `header_no` is the file's header line number.
    """
    file_window = Window.partitionBy("file_key")
    preceding_lines = F.sum("lines").over(file_window.orderBy("block_start")) - col(
        "lines"
    )
    return (
        lines_df.groupBy(*_BLOCK_KEY)
        .agg(
            count("*").alias("lines"),
            F.min("row_id").alias("first_row"),
            expr("min(row_id) FILTER (WHERE filled)").alias("first_filled_row"),
        )
        .withColumn("shift", preceding_lines + 1 - col("first_row"))
        .select(
            *_BLOCK_KEY,
            "shift",
            F.min(expr("first_filled_row + shift"))
            .over(file_window)
            .alias("header_no"),
        )
    )


def extract_data_lines(lines_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Return the non-blank lines after the header in the given blocks, with `line_no` and their block's columns.

    A batch has roughly one block per file, so the blocks are broadcast to avoid shuffling the lines.
    """
    return (
        lines_df.join(broadcast(blocks_df), list(_BLOCK_KEY))
        .withColumn("line_no", expr("row_id + shift"))
        .filter("filled AND line_no > header_no")
        .drop(*_BLOCK_KEY, "row_id", "filled", "shift", "header_no")
    )
