"""Queries on the fund feed files archived in `feed_files`."""

from pyspark.sql import DataFrame, SparkSession

from fundtally.datasets import Datasets
from fundtally.operators import feed_checks, feeds, keys
from fundtally.sources.filesystem import replacing


def feed_file_names(spark: SparkSession, store: str) -> DataFrame:
    """Parse the fund and report date from each file name, or report why the name is invalid."""
    data = Datasets(spark, store)
    parsed_files = feeds.parse_file_names(data.files, data.rules)
    return parsed_files.select(
        "file_name", "status", "fund_name", "report_date", "report_ts"
    )


def feed_header_check(spark: SparkSession, store: str) -> DataFrame:
    """Check whether each file's header has the expected columns in the expected order."""
    return feed_checks.header_check(Datasets(spark, store).files)


def feed_line_quarantine(
    spark: SparkSession, store: str, destination: str | None = None
) -> DataFrame:
    """Write all malformed lines, with their location and error reason, to a quarantine table."""
    data = Datasets(spark, store)
    path = data.destination(destination, "malformed-lines")
    malformed = feed_checks.malformed_lines(data.files)
    with replacing(spark, path) as staging_path:
        malformed.hint("rebalance").write.parquet(staging_path)
    return spark.read.schema(malformed.schema).parquet(path)


def feed_delivery_calendar(spark: SparkSession, store: str) -> DataFrame:
    """Return the delivery status of each fund's monthly report: stored, on time, late or missing."""
    data = Datasets(spark, store)
    return feed_checks.delivery_calendar(data.positions, data.files, data.rules)


def feed_restatement_diff(spark: SparkSession, store: str) -> DataFrame:
    """Diff restated files against the positions already stored for the same months."""
    data = Datasets(spark, store)
    return keys.restatement_diff(data.offered_positions, data.positions)


def feed_date_format_inference(spark: SparkSession, store: str) -> DataFrame:
    """Infer the date format of each fund's file names and compare it with the fund's feed rule."""
    data = Datasets(spark, store)
    return feed_checks.infer_date_formats(data.files, data.rules)
