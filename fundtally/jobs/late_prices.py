"""Persist the reconciliation and refresh it incrementally, by month, for late-arriving reference prices."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from fundtally.operators.joins import salted_lookup_join
from fundtally.operators.prices import PRICE_MONTH, filter_dated_quotes, month_prices
from fundtally.operators.reconciliation import REPORT_COLUMNS, break_details
from fundtally.schemas import HOLDING_KEY
from fundtally.sources.partitions import (
    build_month_filter,
    collect_distinct_months,
    replace_months,
    write_table,
)
from fundtally.sources.scratch import cached

# `fund_price` is stored alongside the report columns because it distinguishes lots of the same holding.
_RECONCILIATION_SCHEMA = """fund_name string, financial_type string, instrument_id string, price_break double, fund_price double,
             report_year int, report_month int"""


def _build_report_rows(positions: DataFrame, prices: DataFrame) -> DataFrame:
    return break_details(positions, prices).select(*REPORT_COLUMNS, "fund_price")


def write_reconciliation(positions: DataFrame, quotes: DataFrame, path: str) -> None:
    """Write the full reconciliation as a table partitioned by report month."""
    write_table(_build_report_rows(positions, month_prices(quotes)), path)


def read_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_RECONCILIATION_SCHEMA).parquet(path)


def refresh_reconciliation(
    positions: DataFrame, quotes: DataFrame, late_quotes: DataFrame, path: str
) -> DataFrame:
    """Recompute the month partitions affected by `late_quotes`. `quotes` must hold all quotes, including late ones.

    Returns one row per position whose report row was `added` or whose break has `changed`. This diff
    cannot be reconstructed afterwards, so each refresh saves it in the table's `_changes` folder.
    """
    months = collect_distinct_months(filter_dated_quotes(late_quotes), PRICE_MONTH)
    # A plain date predicate is pushed down to the master store's files; a filter on the derived month is not.
    recent_quotes = quotes.filter(
        col("price_date") >= (date(*min(months), 1) if months else date.max)
    )
    prices = month_prices(recent_quotes).filter(build_month_filter(months, PRICE_MONTH))
    existing = read_reconciliation(positions.sparkSession, path).filter(
        build_month_filter(months)
    )
    with cached(
        _build_report_rows(positions.filter(build_month_filter(months)), prices)
    ) as refreshed:
        changes = _changes(existing, refreshed)
        changes_path = f"{path}/_changes/{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}"
        changes.write.parquet(changes_path)
        replace_months(refreshed, path, months)
    return positions.sparkSession.read.schema(changes.schema).parquet(changes_path)


def _changes(existing: DataFrame, refreshed: DataFrame) -> DataFrame:
    # Wrap the price in a struct to make it a null-safe join key.
    lot_key = struct("fund_price").alias("lot")
    old_breaks = existing.groupBy(*HOLDING_KEY, lot_key).agg(
        F.max("price_break").alias("old_break"), lit(True).alias("reported")
    )
    return (
        salted_lookup_join(
            refreshed.select("*", lot_key), old_breaks, [*HOLDING_KEY, "lot"], "left"
        )
        .filter("reported IS NULL OR NOT old_break <=> price_break")
        .withColumn("change_kind", expr("if(reported, 'changed', 'added')"))
        .selectExpr(
            *HOLDING_KEY, "change_kind", "old_break", "price_break AS new_break"
        )
    )
