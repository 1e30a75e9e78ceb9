"""Queries that reconcile fund prices against reference prices."""

from pyspark.sql import DataFrame, SparkSession

from fundtally.datasets import Datasets
from fundtally.operators import break_analysis, reconciliation


def pricing_reconciliation(spark: SparkSession, store: str) -> DataFrame:
    """Build the price reconciliation report without publishing it."""
    data = Datasets(spark, store)
    return reconciliation.compute_price_breaks(data.positions, data.month_prices)


def pricing_breaks_detail(spark: SparkSession, store: str) -> DataFrame:
    """Return each price break with its reference date, fund and reference prices, and value impact."""
    return Datasets(spark, store).break_details


def pricing_reconciliation_last_available(spark: SparkSession, store: str) -> DataFrame:
    """Reconcile each position against the latest price as of month end, falling back to earlier months."""
    data = Datasets(spark, store)
    return reconciliation.compute_as_of_breaks(data.positions, data.quotes)


def pricing_reconciliation_by_sedol(spark: SparkSession, store: str) -> DataFrame:
    """Compute price breaks for bonds reported by SEDOL."""
    data = Datasets(spark, store)
    return reconciliation.compute_breaks_by_sedol(
        data.positions, data.month_prices, data.bond_reference
    )


def market_value_reconciliation(spark: SparkSession, store: str) -> DataFrame:
    """Compare each fund's reported value with its value at its own prices and at reference prices."""
    data = Datasets(spark, store)
    return reconciliation.reconcile_market_values(data.positions, data.month_prices)


def unmatched_positions(spark: SparkSession, store: str) -> DataFrame:
    """Summarise the count and value of positions excluded from the reports, by reason."""
    data = Datasets(spark, store)
    return reconciliation.summarise_unmatched_positions(
        data.positions, data.month_prices
    )


def cross_fund_price_consensus(spark: SparkSession, store: str) -> DataFrame:
    """Compare the range and median of each instrument's fund-reported prices with its reference price."""
    data = Datasets(spark, store)
    return reconciliation.compute_price_consensus(data.positions, data.month_prices)


def price_break_rollup(spark: SparkSession, store: str) -> DataFrame:
    """Build a scorecard of breaks by fund and month, by fund, by month and overall."""
    return break_analysis.build_break_scorecard(Datasets(spark, store).break_details)


def largest_price_breaks(spark: SparkSession, store: str) -> DataFrame:
    """Return each month's top 20 breaks by value impact."""
    return break_analysis.find_largest_breaks(Datasets(spark, store).break_details)


def persistent_price_breaks(spark: SparkSession, store: str) -> DataFrame:
    """Find holdings with material price breaks in three or more consecutive months."""
    return break_analysis.find_persistent_breaks(Datasets(spark, store).break_details)


def price_break_causes(spark: SparkSession, store: str) -> DataFrame:
    """Classify each break by likely cause: wrong unit, stale price, rounding or unexplained."""
    data = Datasets(spark, store)
    return break_analysis.classify_break_causes(
        data.positions, data.month_prices, data.quotes
    )


def bond_yield_breaks(spark: SparkSession, store: str) -> DataFrame:
    """Express bond price breaks in terms of yield to maturity."""
    data = Datasets(spark, store)
    return break_analysis.compute_yield_breaks(
        data.positions, data.month_prices, data.bond_reference
    )


def approx_break_quantiles(spark: SparkSession, store: str) -> DataFrame:
    """Estimate percentiles of relative break sizes for use in setting thresholds."""
    return break_analysis.estimate_break_size_quantiles(
        Datasets(spark, store).break_details
    )
