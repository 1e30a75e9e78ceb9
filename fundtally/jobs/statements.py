"""Export one CSV statement of material price breaks per fund, for delivery to that fund."""

import io
import shutil
import uuid
from collections.abc import Iterator
from posixpath import dirname
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    input_file_name,
    monotonically_increasing_id,
    regexp_replace,
)

from fundtally.functions.dates import month_start
from fundtally.operators.reconciliation import is_material
from fundtally.schemas import MONTH_KEY, heading
from fundtally.session import (
    get_small_file_settings,
    session_settings,
    get_shuffle_partitions,
)
from fundtally.sources.csv_reports import WRITE_OPTIONS, read_report
from fundtally.sources.filesystem import replacing
from fundtally.sources.scratch import materialize

# Readable, safe on any file system, and distinct even for names that differ only in case or accents.
_FOLDER_NAME = "concat(left(regexp_replace(fund_name, '[^A-Za-z0-9]+', '-'), 80), '-', md5(fund_name))"


def sort_material_breaks(details: DataFrame) -> DataFrame:
    """Range-partition and sort material breaks by fund, month and instrument, adding the folder name as `fund`.

    Large funds and heavily duplicated keys span multiple partitions, which avoids skew in the sort.
    """
    with_row_id = details.filter(is_material()).withColumn(
        "row_id", monotonically_increasing_id()
    )
    breaks = materialize(with_row_id, "material-breaks").withColumn(
        "fund", expr(_FOLDER_NAME)
    )
    sort_columns = ("fund", *MONTH_KEY, "instrument_id")
    partitioned = breaks.repartitionByRange(
        get_shuffle_partitions(details.sparkSession), *sort_columns, "row_id"
    )
    return partitioned.sortWithinPartitions(*sort_columns).drop("row_id")


def _merge_part_files(spark: SparkSession, folder: str) -> None:
    """Concatenate each statement's part files into a single file, in partition order."""

    # Nested so that it is pickled by value and executors do not need to import this package.
    def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uris in batch["parts"].to_pylist():
                resolved = [
                    FileSystem.from_uri(
                        quote(uri.replace("s3a://", "s3://", 1), safe=":/@%")
                    )
                    for uri in uris
                ]
                file_system, parts = resolved[0][0], [path for _, path in resolved]
                merged_path, temp_path = (
                    f"{dirname(parts[0])}/{name}"
                    for name in ("part-joined.csv", f".{uuid.uuid4().hex}")
                )
                # On a task retry, the merge or the cleanup may already be partly done.
                if not file_system.get_file_info(merged_path).is_file:
                    with file_system.open_output_stream(temp_path) as writer:
                        for part in parts:
                            with io.BufferedReader(
                                file_system.open_input_stream(part)
                            ) as reader:
                                header = reader.readline()
                                writer.write(header if part == parts[0] else b"")
                                shutil.copyfileobj(reader, writer)
                    file_system.move(temp_path, merged_path)
                for part in file_system.get_file_info(parts):
                    if part.is_file:
                        file_system.delete_file(part.path)
            yield batch

    files = spark.read.load(folder, "binaryFile", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS uri"
    )
    sorted_uris_sql = "sort_array(collect_list(struct(int(regexp_extract(uri, '/part-([0-9]+)[^/]*$')), uri))).uri"
    statements = files.groupBy(regexp_replace("uri", "/[^/]*$", "")).agg(
        expr(f"{sorted_uris_sql} AS parts")
    )
    multipart = (
        statements.select("parts")
        .filter("size(parts) > 1")
        .repartition(get_shuffle_partitions(spark))
    )
    multipart.mapInArrow(merge_parts, multipart.schema).write.format("noop").mode(
        "overwrite"
    ).save()


def export_statements(details: DataFrame, destination: str) -> DataFrame:
    """Overwrite all statements at `destination`, then read them back with a `file` column.

    Each statement is a single file in its own folder, sorted by month and instrument. Existing
    statements are replaced only after all new ones have been written.
    """
    spark = details.sparkSession
    with session_settings(spark, get_small_file_settings(spark)):
        with replacing(spark, destination) as staging_path:
            breaks = sort_material_breaks(details).toDF(
                *map(heading, details.columns), "fund"
            )
            breaks.write.partitionBy("fund").options(
                **WRITE_OPTIONS, maxRecordsPerFile=0
            ).csv(staging_path)
            _merge_part_files(spark, staging_path)
        return read_report(spark, destination, details.schema).withColumn(
            "file", input_file_name()
        )


def summarise_statements(statements: DataFrame) -> DataFrame:
    """Return one row per exported file with its fund, break count, month range and gross value impact."""
    return (
        statements.groupBy("file", "fund_name")
        .agg(
            count("*").alias("breaks"),
            F.min(month_start()).alias("first_month"),
            F.max(month_start()).alias("last_month"),
            expr("coalesce(sum(abs(value_impact)), 0)").alias("gross_impact"),
        )
        .drop("file")
    )
