"""Incremental tables that track fund file deliveries.

Each job resumes from the checkpoint in `folder`, processes all available data and returns the stored
table. File contents are reduced to a line count or a hash on read, so they are never shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit, month, sha2, year

from fundtally.functions.csv_lines import count_data_lines, split_lines
from fundtally.functions.dates import to_utc_date
from fundtally.operators.feeds import parse_file_names, filter_valid_files
from fundtally.operators.ranking import compute_cumulative_counts
from fundtally.schemas import MONTH_KEY
from fundtally.streaming.maintained_table import MaintainedTable

_ARRIVAL_MONTH_KEY = ("arrival_year", "arrival_month")
_REPORT_KEY = (*MONTH_KEY, "fund_name", "report_date")


def maintain_arrival_counts(
    file_stream: DataFrame, rules_df: DataFrame, folder: str
) -> DataFrame:
    """Update file, fund and data line counts per UTC arrival date and file name status, including all late files."""
    daily_key = (*_ARRIVAL_MONTH_KEY, "arrival_date", "status")

    def aggregate_by_fund(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy(*daily_key, "fund_name").agg(
            *(F.sum(name).alias(name) for name in ("files", "data_lines"))
        )

    def summarise_batch(files_df: DataFrame) -> DataFrame:
        counts_df = files_df.select(
            "file_name",
            to_utc_date("arrived_at").alias("arrival_date"),
            lit(1).alias("files"),
            count_data_lines(split_lines("csv_text")).alias("data_lines"),
        )
        month_columns = {
            "arrival_year": year("arrival_date"),
            "arrival_month": month("arrival_date"),
        }
        return aggregate_by_fund(
            parse_file_names(counts_df, rules_df).withColumns(month_columns)
        )

    def aggregate_by_day(summaries_df: DataFrame) -> DataFrame:
        return summaries_df.groupBy(*daily_key).agg(
            F.sum("files").alias("files"),
            count_distinct("fund_name").alias("funds"),
            F.sum("data_lines").alias("data_lines"),
        )

    schema_ddl = """arrival_date date, status string, files bigint, funds bigint, data_lines bigint,
                 arrival_year int, arrival_month int"""
    table = MaintainedTable(
        folder,
        schema_ddl,
        summarise_batch,
        aggregate_by_fund,
        aggregate_by_day,
        _ARRIVAL_MONTH_KEY,
    )
    return table.catch_up(file_stream).drop(*_ARRIVAL_MONTH_KEY)


def _aggregate_deliveries(copies: DataFrame) -> DataFrame:
    return copies.groupBy(*_REPORT_KEY, "digest").agg(
        F.min("first").alias("first"), F.sum("copies").alias("copies")
    )


def maintain_delivery_register(
    file_stream: DataFrame, rules_df: DataFrame, folder: str
) -> DataFrame:
    """Track deliveries per fund and report date, deduplicated by content regardless of file name.

    Each row holds the earliest file and the number of `copies`. `version_no` numbers a report's
    deliveries in arrival order. Contents are compared by SHA-256 hash.
    """

    def summarise_batch(files_df: DataFrame) -> DataFrame:
        hashed_df = files_df.select(
            "file_name", "arrived_at", sha2("csv_text", 256).alias("digest")
        )
        valid_df = filter_valid_files(hashed_df, rules_df)
        return _aggregate_deliveries(
            valid_df.selectExpr(
                "*", "struct(arrived_at, file_name) AS first", "1L AS copies"
            )
        )

    def assign_versions(summaries_df: DataFrame) -> DataFrame:
        deliveries_df = _aggregate_deliveries(summaries_df).selectExpr(
            *_REPORT_KEY, "struct(first.*, copies) AS delivery"
        )
        return compute_cumulative_counts(
            deliveries_df, _REPORT_KEY, "delivery"
        ).selectExpr(*_REPORT_KEY, "delivery.*", "int(below + 1) AS version_no")

    schema_ddl = """file_name string, fund_name string, report_date date, arrived_at timestamp,
                 copies bigint, version_no int, report_year int, report_month int"""
    return (
        MaintainedTable(
            folder, schema_ddl, summarise_batch, _aggregate_deliveries, assign_versions
        )
        .catch_up(file_stream)
        .drop(*MONTH_KEY)
    )
