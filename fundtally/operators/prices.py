"""Normalise reference prices into a typed quote history and derive daily and monthly prices."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    expr,
    last_day,
    lead,
    lit,
    max_by,
    min_by,
    month,
    struct,
    year,
)

from fundtally.functions.dates import (
    is_weekday,
    month_index,
    parse_iso_date,
    parse_month_first_date,
)
from fundtally.functions.evaluation import prevent_filter_pushdown
from fundtally.operators.copies import explode_copies
from fundtally.schemas import EQUITIES, GOVERNMENT_BONDS, INSTRUMENT_MONTH_KEY

PRICE_MONTH = ("price_year", "price_month")

DateParser = Callable[[Column], Column]


def parse_quote_date(source: DataFrame, read_date: DateParser) -> Column:
    """Return `price_date` as a date column for use in a `select`, parsing it unless it is already a date."""
    date = col("price_date")
    return (
        date
        if dict(source.dtypes)["price_date"] == "date"
        else prevent_filter_pushdown(read_date(date))
    )


def _normalise_quotes(
    source: DataFrame, id_column: str, read_date: DateParser, financial_type: str
) -> DataFrame:
    return source.select(
        parse_quote_date(source, read_date).alias("price_date"),
        col(id_column).alias("instrument_id"),
        "price",
        lit(financial_type).alias("financial_type"),
    )


def combine_quotes(bond_prices: DataFrame, equity_prices: DataFrame) -> DataFrame:
    """Union bond and equity prices into one schema: `price_date`, `instrument_id`, `price`, `financial_type`.

    Bond dates are parsed as `yyyy-MM-dd` and equity dates as `M/d/yyyy`. Unparseable dates become null and
    no rows are dropped. Dates that are already typed, as in a loaded reference store, are left unchanged.
    """
    bonds = _normalise_quotes(bond_prices, "isin", parse_iso_date, GOVERNMENT_BONDS)
    return bonds.unionByName(
        _normalise_quotes(equity_prices, "symbol", parse_month_first_date, EQUITIES)
    )


def filter_dated_quotes(quotes: DataFrame) -> DataFrame:
    """Keep quotes with a non-null ID and date, and add `price_year` and `price_month`."""
    return quotes.filter(
        "instrument_id IS NOT NULL AND price_date IS NOT NULL"
    ).withColumns(
        {"price_year": year("price_date"), "price_month": month("price_date")}
    )


def filter_priced_quotes(quotes: DataFrame) -> DataFrame:
    """Keep quotes with a non-null ID, date and price."""
    return quotes.filter(
        "instrument_id IS NOT NULL AND price_date IS NOT NULL AND price IS NOT NULL"
    )


def _aggregate_month_prices(
    df: DataFrame, bom_quote: Column, eom_quote: Column, quotes: Column
) -> DataFrame:
    return (
        df.groupBy("instrument_id", *PRICE_MONTH)
        .agg(
            F.min(bom_quote).alias("first"),
            F.max(eom_quote).alias("last"),
            quotes.alias("quotes"),
        )
        .select(*PRICE_MONTH, "instrument_id", "first.*", "last.*", "quotes")
    )


def month_prices(quotes: DataFrame) -> DataFrame:
    """Return the first (`bom_`) and last (`eom_`) date and price, and the quote count, per instrument and month.

    Ties on date are broken by price, nulls first, so there is exactly one row per instrument and
    month regardless of input order. Using an aggregate instead of a window means only one row per
    instrument, month and task is shuffled.
    """
    return _aggregate_month_prices(
        filter_dated_quotes(quotes),
        expr("struct(price_date AS bom_date, price AS bom_price)"),
        expr("struct(price_date AS eom_date, price AS eom_price)"),
        count("*"),
    )


def merge_month_prices(parts: DataFrame) -> DataFrame:
    """Merge partial `month_prices` results computed from separate batches of quotes."""
    return _aggregate_month_prices(
        parts,
        struct("bom_date", "bom_price"),
        struct("eom_date", "eom_price"),
        F.sum("quotes"),
    )


def get_month_prices_with_ties(quotes: DataFrame) -> DataFrame:
    """Return each month's `eom_price` and `bom_price`, with one row per quote on the last quoted date.

    This matches selecting the last date with a rank window. Joining the result to positions duplicates
    a holding for each tied quote, which shows where a rank-based report double-counted.
    """
    return explode_copies(
        filter_dated_quotes(quotes)
        .groupBy(*PRICE_MONTH, "instrument_id", "price_date")
        .agg(
            F.max("price").alias("highest"),
            expr("if(any(price IS NULL), NULL, min(price))").alias("lowest"),
            count("*").alias("quotes"),
        )
        .groupBy(*PRICE_MONTH, "instrument_id")
        .agg(
            max_by("highest", "price_date").alias("eom_price"),
            min_by("lowest", "price_date").alias("bom_price"),
            max_by("quotes", "price_date").alias("copies"),
        )
    )


def rename_to_report_month(prices: DataFrame) -> DataFrame:
    """Rename the price year and month columns to match those of positions."""
    return prices.withColumnsRenamed(
        {"price_year": "report_year", "price_month": "report_month"}
    )


def get_daily_prices(quotes: DataFrame) -> DataFrame:
    """Deduplicate quotes to the highest `price` per instrument and date.

    This limits each instrument to one row per day, which keeps downstream window partitions small.
    """
    return (
        filter_priced_quotes(quotes)
        .groupBy("instrument_id", "price_date")
        .agg(F.max("price").alias("price"))
    )


def get_last_available_prices(
    instrument_months: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Return as-of prices for each instrument and report month in `instrument_months`.

    `opening_price` is the latest daily price before the month; `closing_date` and `closing_price` are
    the latest as of month end. The lookback is unbounded, and values are null if no price exists. The
    requested months are unioned with each instrument's monthly closes to avoid a range join.
    """
    closes = rename_to_report_month(month_prices(filter_priced_quotes(quotes))).select(
        *INSTRUMENT_MONTH_KEY, struct("eom_date", "eom_price").alias("close")
    )
    lookup_keys = (
        instrument_months.filter("instrument_id IS NOT NULL")
        .select(*INSTRUMENT_MONTH_KEY)
        .distinct()
    )
    history_window = Window.partitionBy("instrument_id").orderBy("month_no")
    return (
        closes.unionByName(lookup_keys, allowMissingColumns=True)
        .withColumn("month_no", month_index())
        .withColumns(
            {
                "opening": F.max("close").over(
                    history_window.rangeBetween(Window.unboundedPreceding, -1)
                ),
                "closing": F.max("close").over(
                    history_window.rangeBetween(Window.unboundedPreceding, 0)
                ),
            }
        )
        .filter("close IS NULL")
        .selectExpr(
            *INSTRUMENT_MONTH_KEY,
            "opening.eom_price AS opening_price",
            "closing.eom_date AS closing_date",
            "closing.eom_price AS closing_price",
        )
    )


def forward_fill_weekdays(quotes: DataFrame) -> DataFrame:
    """Forward-fill prices for every weekday from an instrument's first price to the end of its last priced month.

    Each daily price is carried forward until the next one; `age_days` is the number of days since it was quoted.
    """
    next_date = lead("price_date").over(
        Window.partitionBy("instrument_id").orderBy("price_date")
    )
    return (
        get_daily_prices(quotes)
        .withColumn(
            "valid_until", coalesce(date_sub(next_date, 1), last_day("price_date"))
        )
        .withColumn(
            "age_days", expr("explode(sequence(0, datediff(valid_until, price_date)))")
        )
        .selectExpr(
            "instrument_id",
            "date_add(price_date, age_days) AS value_date",
            "price",
            "price_date AS source_date",
            "age_days",
        )
        .filter(is_weekday("value_date"))
    )
