"""Data quality checks on the reference price history: gaps, stale prices and spikes."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    greatest,
    lag,
    lead,
    least,
    struct,
    when,
)

from fundtally.operators.prices import get_daily_prices, filter_priced_quotes


def _price_history_window() -> WindowSpec:
    return Window.partitionBy("instrument_id").orderBy("price_date")


def compute_history_coverage(quotes: DataFrame) -> DataFrame:
    """Summarise each instrument's price history: date range, gaps and days with conflicting prices."""
    daily_stats = (
        filter_priced_quotes(quotes)
        .groupBy("instrument_id", "price_date")
        .agg(
            count("*").alias("quotes"),
            expr("min(price) <> max(price)").alias("conflicting"),
        )
        .withColumn("previous_date", lag("price_date").over(_price_history_window()))
    )
    months_apart = "(year(price_date) - year(previous_date)) * 12 + month(price_date) - month(previous_date)"
    return daily_stats.groupBy("instrument_id").agg(
        F.min("price_date").alias("first_date"),
        F.max("price_date").alias("last_date"),
        F.sum("quotes").alias("quotes"),
        count("*").alias("priced_days"),
        count_if("conflicting").alias("conflicting_days"),
        expr(f"int(sum(greatest({months_apart} - 1, 0)))").alias("missing_months"),
        F.max(datediff("price_date", "previous_date")).alias("longest_gap_days"),
    )


def find_stale_runs(quotes: DataFrame, min_days: int = 5) -> DataFrame:
    """Find runs of at least `min_days` consecutive identical daily prices. Unpriced dates do not end a run."""
    price_changed = ~col("price").eqNullSafe(lag("price").over(_price_history_window()))
    return (
        get_daily_prices(quotes)
        .withColumn("moved_on", when(price_changed, col("price_date")))
        .withColumn("start_date", F.max("moved_on").over(_price_history_window()))
        .groupBy("instrument_id", "start_date")
        .agg(
            F.max("price_date").alias("end_date"),
            count("*").alias("priced_days"),
            F.max("price").alias("price"),
        )
        .filter(col("priced_days") >= min_days)
    )


def detect_spikes(quotes: DataFrame, factor: float = 1.5) -> DataFrame:
    """Find positive daily prices more than `factor` times above or below both the previous and next price.

    `month_edge` flags spikes that are a month's first or last price and therefore affect the reports.
    """
    price = col("price")
    previous_price = col("previous.price")
    next_price = col("following.price")
    direction = when(price > factor * greatest(previous_price, next_price), "up").when(
        least(previous_price, next_price) > factor * price, "down"
    )
    quote = struct("price_date", "price")
    return (
        get_daily_prices(quotes.filter("price > 0"))
        .withColumns(
            {
                "previous": lag(quote).over(_price_history_window()),
                "following": lead(quote).over(_price_history_window()),
            }
        )
        .withColumn("direction", direction)
        .filter(
            "previous IS NOT NULL AND following IS NOT NULL AND direction IS NOT NULL"
        )
        .selectExpr(
            "instrument_id",
            "price_date",
            "price",
            "previous.price AS previous_price",
            "following.price AS next_price",
            "direction",
            "last_day(previous.price_date) <> last_day(following.price_date) AS month_edge",
        )
    )
