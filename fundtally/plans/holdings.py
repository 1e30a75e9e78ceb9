"""Queries on fund holdings and portfolio similarity."""

from pyspark.sql import DataFrame, SparkSession

from fundtally.datasets import Datasets
from fundtally.jobs.holding_summaries import update_summaries
from fundtally.operators import (
    classification,
    holdings,
    positions,
    securities,
    similarity,
    sketches,
    trading,
)
from fundtally.operators.name_matching import match_names


def instrument_identifier(spark: SparkSession, store: str) -> DataFrame:
    """Return positions with the instrument ID used as the join key for reference prices."""
    return positions.with_instrument_id(Datasets(spark, store).positions)


def duplicate_positions(spark: SparkSession, store: str) -> DataFrame:
    """Find duplicate holdings, which are double-counted in the reports."""
    return holdings.find_duplicate_holdings(Datasets(spark, store).positions)


def consolidated_holdings(spark: SparkSession, store: str) -> DataFrame:
    """Aggregate the firm's long and short positions in each instrument across all funds."""
    data = Datasets(spark, store)
    return holdings.consolidate_holdings(data.positions, data.month_prices)


def position_changes(spark: SparkSession, store: str) -> DataFrame:
    """Find the positions each fund opened, closed, reversed, increased or decreased month over month."""
    return trading.detect_holding_changes(Datasets(spark, store).positions)


def fund_turnover(spark: SparkSession, store: str) -> DataFrame:
    """Compute purchase value, sale value and portfolio turnover per fund and month."""
    data = Datasets(spark, store)
    return trading.compute_turnover(data.positions, data.month_prices)


def bond_maturity_ladder(spark: SparkSession, store: str) -> DataFrame:
    """Group each fund's bonds by time to maturity, including matured bonds that are still reported."""
    data = Datasets(spark, store)
    return holdings.build_maturity_ladder(data.positions, data.bond_reference)


def fund_concentration(spark: SparkSession, store: str) -> DataFrame:
    """Measure each fund's concentration in its largest holdings."""
    return holdings.compute_concentration(Datasets(spark, store).positions)


def firm_exposure_rollup(spark: SparkSession, store: str) -> DataFrame:
    """Roll up monthly exposure by asset class, country and sector, with subtotals."""
    data = Datasets(spark, store)
    asset_classes = classification.get_asset_classes(
        data.equity_reference, data.bond_reference
    )
    return holdings.roll_up_exposure(data.positions, asset_classes)


def position_audit_sample(spark: SparkSession, store: str) -> DataFrame:
    """Return a deterministic sample of five holdings from each fund report."""
    return holdings.draw_audit_sample(Datasets(spark, store).positions)


def similar_fund_pairs(spark: SparkSession, store: str) -> DataFrame:
    """Find pairs of funds that share at least 80% of their instruments in a month."""
    return similarity.find_similar_pairs(Datasets(spark, store).positions)


def fund_overlap_groups(spark: SparkSession, store: str) -> DataFrame:
    """Find connected components of funds linked by near-identical portfolios."""
    return similarity.find_overlap_groups(Datasets(spark, store).positions)


def approx_similar_funds(spark: SparkSession, store: str) -> DataFrame:
    """Run an approximate search for fund pairs that share at least 50% of the instruments they have ever held."""
    return similarity.find_approx_peers(Datasets(spark, store).positions)


def security_code_groups(spark: SparkSession, store: str) -> DataFrame:
    """Group the current and historical symbols, ISINs and SEDOLs that identify the same instrument."""
    data = Datasets(spark, store)
    return securities.group_security_codes(data.positions, data.bond_reference)


def security_name_matching(spark: SparkSession, store: str) -> DataFrame:
    """Suggest a symbol for each manually entered security name that has no identifier."""
    data = Datasets(spark, store)
    return match_names(data.positions, data.equity_reference)


def approx_distinct_holdings(
    spark: SparkSession, store: str, destination: str | None = None
) -> DataFrame:
    """Write monthly sketches and use them to estimate cumulative distinct instrument and holding counts."""
    data = Datasets(spark, store)
    return sketches.estimate_distinct_to_date(
        update_summaries(data.positions, data.destination(destination, "summaries"))
    )


def approx_most_held_instruments(spark: SparkSession, store: str) -> DataFrame:
    """Find the instruments that account for at least 0.1% of all positions, with estimated counts."""
    return sketches.estimate_most_held(Datasets(spark, store).positions)
