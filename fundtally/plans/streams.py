"""Streaming queries that read a file-based store's tables and incrementally update a stored result.

Each query processes the files added since its last checkpoint and returns the result. Rerunning
with the same `destination` resumes from that checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from fundtally.datasets import Datasets
from fundtally.operators.prices import combine_quotes
from fundtally.streaming import deliveries, leader_board, live_prices


def _read_quote_stream(data: Datasets) -> DataFrame:
    return combine_quotes(
        data.store.stream("bond_prices"), data.store.stream("equity_prices")
    )


def stream_month_prices(
    spark: SparkSession, store: str, destination: str | None = None
) -> DataFrame:
    """Update beginning- and end-of-month prices as quotes arrive."""
    data = Datasets(spark, store)
    return live_prices.maintain_month_prices(
        _read_quote_stream(data), data.destination(destination, "live-prices")
    )


def stream_price_break_alerts(
    spark: SparkSession, store: str, destination: str | None = None
) -> DataFrame:
    """Emit an alert for every materially mispriced line as its file arrives."""
    data = Datasets(spark, store)
    output_dir = data.destination(destination, "alerts")
    return live_prices.raise_break_alerts(
        data.store.stream("feed_files"), data.rules, data.quotes, output_dir
    )


def stream_top_funds(
    spark: SparkSession, store: str, destination: str | None = None
) -> DataFrame:
    """Update each month's top three funds as positions arrive."""
    data = Datasets(spark, store)
    output_dir = data.destination(destination, "leader-board")
    return leader_board.maintain_leader_board(
        data.store.stream("fund_positions"), data.quotes, output_dir
    )


def stream_reconcile_both_sides(
    spark: SparkSession, store: str, destination: str | None = None
) -> DataFrame:
    """Update the reconciliation as positions and quotes arrive, in either order."""
    data = Datasets(spark, store)
    output_dir = data.destination(destination, "live-reconciliation")
    return live_prices.maintain_reconciliation(
        data.store.stream("fund_positions"), _read_quote_stream(data), output_dir
    )


def stream_feed_arrivals(
    spark: SparkSession, store: str, destination: str | None = None
) -> DataFrame:
    """Update daily file, fund and line counts as feed files arrive."""
    data = Datasets(spark, store)
    output_dir = data.destination(destination, "arrivals")
    return deliveries.maintain_arrival_counts(
        data.store.stream("feed_files"), data.rules, output_dir
    )


def stream_distinct_deliveries(
    spark: SparkSession, store: str, destination: str | None = None
) -> DataFrame:
    """Track the distinct versions of each report, detecting duplicate file deliveries."""
    data = Datasets(spark, store)
    output_dir = data.destination(destination, "deliveries")
    return deliveries.maintain_delivery_register(
        data.store.stream("feed_files"), data.rules, output_dir
    )
