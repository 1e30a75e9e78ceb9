"""Parsing of fund feed files into positions.

`files` has one row per file: `file_name`, `arrived_at` and, where needed, `csv_text`. `rules` has one
row per registered fund: `fund_name` and the `date_format` of its file names. To onboard a fund, add
a rule.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, month, when, year
from pyspark.sql.types import StructType

from fundtally.functions.csv_lines import (
    parse_csv_line,
    find_header_line_number,
    is_filled,
    split_lines,
    try_cast_field,
)
from fundtally.functions.dates import date_to_unix_seconds
from fundtally.functions.evaluation import prevent_filter_pushdown
from fundtally.functions.file_names import (
    DATE_FORMATS,
    extract_fund_name,
    extract_date_candidates,
    report_date,
)
from fundtally.operators.joins import lookup_join
from fundtally.schemas import FEED_FIELDS, FILE_NAME_FIELDS, LINEAGE_COLUMNS
from fundtally.session import get_shuffle_partitions

_MIN_CHUNK_LINES = 500

# Slicing out a chunk costs a pass over all lines, so cap the chunk count and give long files larger chunks.
_MAX_CHUNKS = 64


def parse_file_names(files: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `status`, `fund_name`, `report_date` and derived date columns parsed from each file name.

    `status` is `ok` or the first validation error: `unknown_fund`, `no_rule` (no supported date format
    is configured), `no_date`, `multiple_dates` or `invalid_date`. The date columns are null unless it is `ok`.
    """
    status_sql = """CASE WHEN fund_name IS NULL THEN 'unknown_fund'
                     WHEN date_format IS NULL THEN 'no_rule'
                     WHEN size(pieces) = 0 THEN 'no_date'
                     WHEN size(pieces) > 1 THEN 'multiple_dates'
                     WHEN report_date IS NULL THEN 'invalid_date'
                     ELSE 'ok' END"""
    date_format = col("date_format")
    supported_format = when(date_format.isin(*DATE_FORMATS), date_format).alias(
        "date_format"
    )
    registered_funds = rules.select(
        col("fund_name").alias("claimed_fund"), "fund_name", supported_format
    )
    return (
        lookup_join(
            files.withColumn("claimed_fund", extract_fund_name("file_name")),
            registered_funds,
            ["claimed_fund"],
            "left",
        )
        .withColumn("pieces", extract_date_candidates("file_name", date_format))
        .withColumn(
            "report_date",
            prevent_filter_pushdown(report_date(col("pieces"), date_format)),
        )
        .select(
            *files.columns,
            expr(status_sql).alias("status"),
            "fund_name",
            "report_date",
            date_to_unix_seconds("report_date").alias("report_ts"),
            year("report_date").alias("report_year"),
            month("report_date").alias("report_month"),
        )
    )


def filter_valid_files(files: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the `parse_file_names` rows whose file name has a registered fund and exactly one valid report date."""
    return (
        parse_file_names(files, rules).filter("report_date IS NOT NULL").drop("status")
    )


def extract_data_lines(files: DataFrame) -> DataFrame:
    """Return one row per non-blank `line` after the header, with its 1-based `line_no` in the original file.

    Files are split into chunks of lines and repartitioned, so that a very large file is parsed in parallel.
    """
    passthrough_cols = [name for name in files.columns if name != "csv_text"]
    chunks_sql = "transform(sequence(0, size(lines) - 1, step), start -> struct(start, slice(lines, start + 1, step)))"
    return (
        files.select(*passthrough_cols, split_lines("csv_text").alias("lines"))
        .withColumn("header_no", find_header_line_number("lines"))
        .withColumn(
            "step",
            expr(
                f"greatest({_MIN_CHUNK_LINES}, int(ceil(size(lines) / {_MAX_CHUNKS})))"
            ),
        )
        .selectExpr(
            *passthrough_cols, "header_no", f"inline({chunks_sql}) AS (skipped, chunk)"
        )
        .repartition(get_shuffle_partitions(files.sparkSession), "file_name", "skipped")
        .selectExpr(
            *passthrough_cols,
            "header_no",
            "skipped",
            "posexplode(chunk) AS (place, line)",
        )
        .filter(expr("skipped + place >= header_no") & is_filled(col("line")))
        .selectExpr(*passthrough_cols, "skipped + place + 1L AS line_no", "line")
    )


def parse_lines(lines: DataFrame, schema: StructType = FEED_FIELDS) -> DataFrame:
    """Replace `line` with the columns of `schema`, mapped by position regardless of the header.

    Missing fields, empty fields and unparseable numbers become null. Extra fields are dropped.
    """
    passthrough_cols = [name for name in lines.columns if name != "line"]
    raw_fields = col("texts")
    return lines.select(
        *passthrough_cols,
        prevent_filter_pushdown(parse_csv_line("line", schema.names)).alias("texts"),
    ).select(
        *(
            try_cast_field(raw_fields[field.name], field.dataType).alias(field.name)
            for field in schema
        ),
        *passthrough_cols,
    )


def offered_positions(files: DataFrame, rules: DataFrame) -> DataFrame:
    """Parse each data line of the valid files into a position with lineage columns. No key is enforced yet."""
    valid_files = filter_valid_files(files, rules).select(
        *FILE_NAME_FIELDS.names, "arrived_at", "file_name", "csv_text"
    )
    return parse_lines(extract_data_lines(valid_files)).select(
        *FEED_FIELDS.names, *FILE_NAME_FIELDS.names, *LINEAGE_COLUMNS
    )
