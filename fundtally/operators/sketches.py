"""Approximate counts from fixed-size sketches that can be merged across tasks and months."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    spark_partition_id,
    xxhash64,
)

from fundtally.functions.dates import month_index
from fundtally.operators.positions import filter_identified_positions
from fundtally.schemas import MONTH_KEY

SUMMARY_SCHEMA = "positions bigint, instruments binary, holdings binary, report_year int, report_month int"

# 2^14 registers give a standard error of 0.8 % in 16 KB.
_HLL_PRECISION = 14

_MERGE_GROUPS = 256


def build_monthly_sketches(positions: DataFrame) -> DataFrame:
    """Count identified positions and build HyperLogLog sketches of instruments and holdings for each month."""
    return (
        filter_identified_positions(positions)
        .groupBy(*MONTH_KEY)
        .agg(
            count("*").alias("positions"),
            hll_sketch_agg(xxhash64("instrument_id"), _HLL_PRECISION).alias(
                "instruments"
            ),
            hll_sketch_agg(
                xxhash64("fund_name", "instrument_id"), _HLL_PRECISION
            ).alias("holdings"),
        )
    )


def estimate_distinct_to_date(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct instruments per month, and instruments and holdings to date, from `build_monthly_sketches`."""
    months = monthly_sketches.withColumn("month_no", month_index())
    cumulative_counts = (
        months.withColumn("calendar", months.agg(collect_set("month_no")).scalar())
        .selectExpr(
            "explode(filter(calendar, other -> other >= month_no)) AS month_no",
            "instruments",
            "holdings",
        )
        .groupBy("month_no")
        .agg(
            hll_sketch_estimate(hll_union_agg("instruments")).alias(
                "instruments_to_date"
            ),
            hll_sketch_estimate(hll_union_agg("holdings")).alias("holdings_to_date"),
        )
    )
    return months.join(cumulative_counts, "month_no").selectExpr(
        *MONTH_KEY,
        "positions",
        "hll_sketch_estimate(instruments) AS instruments",
        "instruments_to_date",
        "holdings_to_date",
    )


def estimate_most_held(
    positions: DataFrame, share: float = 0.001, tolerance: float = 0.0002
) -> DataFrame:
    """Find heavy hitters in one pass: instruments that account for at least `share` of identified positions.

    The count error is at most `tolerance` times the total, and instruments that far below `share` are
    never returned. Each task emits one frequent-items sketch regardless of instrument cardinality,
    and the sketches are merged in two stages so that no single task receives them all.
    """
    # A sketch never undercounts, and overcounts by less than 2.7 / max_tracked of the total.
    max_tracked = math.ceil(4 / tolerance)
    top_k = math.ceil(1 / (share - tolerance))
    top_k_sql = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
    )
    return (
        filter_identified_positions(positions)
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(instrument_id, {max_tracked}) AS sketch"),
            count("*").alias("positions"),
        )
        .groupBy(lit(True))
        .agg(
            expr(top_k_sql).alias("leaders"),
            F.sum("positions").alias("total_positions"),
        )
        .selectExpr(
            "inline(leaders) AS (instrument_id, estimated_positions)", "total_positions"
        )
        .filter(
            col("estimated_positions")
            >= (share - tolerance / 4) * col("total_positions")
        )
    )
