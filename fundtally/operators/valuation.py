"""Daily valuation of the holdings that funds report monthly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, posexplode

from fundtally.functions.dates import (
    month_start,
    weekday_index_to_date_sql,
    weekday_index_sql,
)
from fundtally.operators.joins import salted_lookup_join
from fundtally.operators.positions import with_instrument_id
from fundtally.operators.prices import get_last_available_prices, filter_priced_quotes
from fundtally.schemas import FUND_MONTH_KEY, INSTRUMENT_MONTH_KEY

# Zero-based weekday indices. A month has at most 23 weekdays.
_WEEKDAY_INDICES = range(23)


def _build_weekday_price_vectors(holdings: DataFrame, quotes: DataFrame) -> DataFrame:
    """Build a `prices` array of forward-filled weekday prices for each instrument and month in `holdings`."""
    slot_sql = f"{weekday_index_sql('price_date')} - {weekday_index_sql('date_sub(price_date, day(price_date) - 1)')}"
    pivoted_prices = (
        filter_priced_quotes(quotes)
        .selectExpr(
            "*",
            "year(price_date) AS report_year",
            "month(price_date) AS report_month",
            f"{slot_sql} AS slot",
        )
        .groupBy(*INSTRUMENT_MONTH_KEY)
        .pivot("slot", list(_WEEKDAY_INDICES))
        .agg(F.expr("max(struct(price_date, price)).price"))
    )
    lookback_columns = (
        ", ".join(f"`{slot}`" for slot in range(day, -1, -1))
        for day in _WEEKDAY_INDICES
    )
    forward_fill_sql = ", ".join(
        f"coalesce({columns}, opening_price)" for columns in lookback_columns
    )
    return (
        get_last_available_prices(holdings, quotes)
        .join(pivoted_prices, list(INSTRUMENT_MONTH_KEY), "left")
        .selectExpr(*INSTRUMENT_MONTH_KEY, f"array({forward_fill_sql}) AS prices")
    )


def compute_daily_values(positions: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute `fund_value` for every weekday of each reported month, using the latest prices as of that day.

    Positions are joined once to a monthly price vector and summed element-wise. Only the totals
    are exploded into days, which avoids multiplying position rows by the length of the month.
    """
    holdings = with_instrument_id(positions)
    value_exprs = [f"quantity * prices[{day}]" for day in _WEEKDAY_INDICES]
    totals_sql = ", ".join(
        f"struct(sum({expr}) AS value, count({expr}) AS valued)" for expr in value_exprs
    )
    return (
        salted_lookup_join(
            holdings,
            _build_weekday_price_vectors(holdings, quotes),
            INSTRUMENT_MONTH_KEY,
            "left",
        )
        .groupBy(*FUND_MONTH_KEY)
        .agg(
            count("*").alias("positions"), F.expr(f"array({totals_sql})").alias("days")
        )
        .select(
            "fund_name",
            "positions",
            month_start().alias("start"),
            posexplode("days").alias("slot", "day"),
        )
        .withColumn("weekday_no", F.expr(f"{weekday_index_sql('start')} + slot"))
        .withColumn("value_date", F.expr(weekday_index_to_date_sql("weekday_no")))
        .filter("value_date <= last_day(start)")
        .selectExpr(
            "fund_name",
            "value_date",
            "day.value AS fund_value",
            "day.valued AS valued_positions",
            "positions - day.valued AS unvalued_positions",
        )
    )
