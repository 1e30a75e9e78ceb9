"""Queries on the reference price history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import month, year

from fundtally.datasets import Datasets
from fundtally.jobs.sql_reports import PRICING_VIEW, PRICING_VIEW_SQL, QUOTES_VIEW
from fundtally.operators import price_quality, prices
from fundtally.sources.partitions import write_table


def combined_instrument_pricing(spark: SparkSession, store: str) -> DataFrame:
    """Return the union of bond and equity quotes as a typed price history."""
    return Datasets(spark, store).quotes


def instrument_pricing_view(spark: SparkSession, store: str) -> DataFrame:
    """All quotes with Unix time, day, month and year, registered as the SQL view `instrument_pricing`."""
    Datasets(spark, store).quotes.createOrReplaceTempView(QUOTES_VIEW)
    spark.sql(PRICING_VIEW_SQL).createOrReplaceTempView(PRICING_VIEW)
    return spark.table(PRICING_VIEW)


def eom_and_bom_pricing(spark: SparkSession, store: str) -> DataFrame:
    """Return each instrument's last and first reference price of every month."""
    return Datasets(spark, store).month_prices.select(
        *prices.PRICE_MONTH, "instrument_id", "eom_price", "bom_price"
    )


def eom_and_bom_pricing_all_ties(spark: SparkSession, store: str) -> DataFrame:
    """Return monthly prices with one row per quote on the last date, exposing double counting in older reports."""
    return prices.get_month_prices_with_ties(Datasets(spark, store).quotes)


def price_history_coverage(spark: SparkSession, store: str) -> DataFrame:
    """Summarise the date range, gaps and dates with conflicting prices in each instrument's history."""
    return price_quality.compute_history_coverage(Datasets(spark, store).quotes)


def stale_price_runs(spark: SparkSession, store: str) -> DataFrame:
    """Find runs of five or more priced days with an unchanged reference price."""
    return price_quality.find_stale_runs(Datasets(spark, store).quotes)


def price_spikes(spark: SparkSession, store: str) -> DataFrame:
    """Detect reference prices that spike by at least 50% and then revert."""
    return price_quality.detect_spikes(Datasets(spark, store).quotes)


def daily_price_fill(
    spark: SparkSession, store: str, destination: str | None = None
) -> DataFrame:
    """Publish forward-filled prices for every instrument and weekday."""
    data = Datasets(spark, store)
    path = data.destination(destination, "daily-prices")
    filled_prices = prices.forward_fill_weekdays(data.quotes)
    partition_columns = {
        "value_year": year("value_date"),
        "value_month": month("value_date"),
    }
    write_table(
        filled_prices.withColumns(partition_columns), path, tuple(partition_columns)
    )
    return (
        spark.read.schema(filled_prices.schema).parquet(path).drop(*partition_columns)
    )
