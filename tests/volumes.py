"""Helpers to measure shuffle volume and generate synthetic tables large enough for meaningful measurements."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fundtally.session import session_settings


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run `job` with automatic broadcast joins disabled and return the shuffle bytes written."""
    metrics = (
        spark._jsc.sc()
        .env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
        .metricRegistry()
    )
    shuffle_counter = metrics.counter("shuffleBytesWritten")
    bytes_before = shuffle_counter.getCount()
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        job()
    return shuffle_counter.getCount() - bytes_before


def make_year_of_positions(spark: SparkSession, funds: int = 100) -> DataFrame:
    """Generate 300 positions per fund: each fund holds its 25 of 2,000 equities in every month of 2024."""
    return spark.range(0, funds * 300, numPartitions=4).selectExpr(
        "'Equities' AS financial_type",
        f"concat('S', id % 25 * 80 + pmod(hash(id % {funds * 25}), 80)) AS symbol",
        "md5(string(id)) AS security_name",
        "string(NULL) AS security_identifier",
        "if(pmod(hash(id), 10) = 0, 12D, 10D) AS price",
        "double(pmod(hash(id, 1), 1000) + 1) AS quantity",
        "double(pmod(hash(id, 2), 1000)) AS realised_pl",
        "price * quantity AS market_value",
        f"concat('F', id div 25 % {funds}) AS fund_name",
        "0L AS report_ts",
        "2024 AS report_year",
        f"int(id div {funds * 25}) + 1 AS report_month",
    )
