"""Queries on fund values and returns."""

from pyspark.sql import DataFrame, SparkSession

from fundtally.datasets import Datasets
from fundtally.operators import (
    classification,
    performance,
    risk,
    track_record,
    valuation,
)


def fund_aggregated_market_value(spark: SparkSession, store: str) -> DataFrame:
    """Compute each fund's monthly start and end values at reference prices, and its realised profit."""
    data = Datasets(spark, store)
    return performance.compute_fund_values(data.positions, data.month_prices)


def fund_performance(spark: SparkSession, store: str) -> DataFrame:
    """Compute each fund's monthly rate of return at reference prices."""
    return Datasets(spark, store).returns


def top_performing_fund(spark: SparkSession, store: str) -> DataFrame:
    """Build the top performing fund report without publishing it."""
    return performance.build_top_fund_report(Datasets(spark, store).returns)


def fund_return_sources(spark: SparkSession, store: str) -> DataFrame:
    """Decompose each return into reference-priced and self-reported components."""
    data = Datasets(spark, store)
    return performance.decompose_returns(data.positions, data.month_prices)


def fund_performance_reported_mv(spark: SparkSession, store: str) -> DataFrame:
    """Compute monthly returns and identify the top fund using self-reported market values."""
    return performance.compute_reported_returns(Datasets(spark, store).positions)


def fund_performance_last_available(spark: SparkSession, store: str) -> DataFrame:
    """Compute monthly close-to-close returns at last available prices."""
    data = Datasets(spark, store)
    return performance.compute_close_to_close_returns(data.positions, data.quotes)


def top_fund_by_method(spark: SparkSession, store: str) -> DataFrame:
    """Check whether each month's top fund is unchanged at last available prices and at self-reported values."""
    methods = {
        "month_prices": fund_performance,
        "last_available": fund_performance_last_available,
        "reported_values": fund_performance_reported_mv,
    }
    return performance.find_top_funds_by_method(
        {method: query(spark, store) for method, query in methods.items()}
    )


def fund_league_table(spark: SparkSession, store: str) -> DataFrame:
    """Return each fund's monthly rank, quartile, previous-month rank and cumulative win count."""
    return track_record.build_league_table(Datasets(spark, store).returns)


def fund_growth_and_drawdown(spark: SparkSession, store: str) -> DataFrame:
    """Compute each fund's compounded returns and drawdown."""
    return track_record.compute_growth_and_drawdown(Datasets(spark, store).returns)


def fund_risk_against_peers(spark: SparkSession, store: str) -> DataFrame:
    """Compute each fund's volatility, and its beta, alpha and tracking error against the peer median."""
    return track_record.compute_peer_risk_metrics(Datasets(spark, store).returns)


def fund_money_weighted_return(spark: SparkSession, store: str) -> DataFrame:
    """Compute each fund's internal rate of return over its full history."""
    return track_record.compute_money_weighted_returns(
        fund_aggregated_market_value(spark, store)
    )


def return_attribution_by_sector(spark: SparkSession, store: str) -> DataFrame:
    """Compute each sector's contribution to a fund's monthly return."""
    data = Datasets(spark, store)
    sectors = classification.get_sectors(data.equity_reference, data.bond_reference)
    return track_record.compute_sector_attribution(
        data.positions, data.month_prices, sectors
    )


def fund_daily_valuation(spark: SparkSession, store: str) -> DataFrame:
    """Compute the value of each fund's reported holdings on every weekday of the month."""
    data = Datasets(spark, store)
    return valuation.compute_daily_values(data.positions, data.quotes)


def fund_value_at_risk(spark: SparkSession, store: str) -> DataFrame:
    """Compute one-day historical value at risk for each fund's month-end holdings, with a 60-weekday lookback."""
    data = Datasets(spark, store)
    return risk.compute_value_at_risk(data.positions, data.quotes)
