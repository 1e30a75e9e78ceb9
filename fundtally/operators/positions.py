"""Derive instrument IDs for positions and join them to reference prices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fundtally.operators.joins import salted_lookup_join
from fundtally.operators.prices import rename_to_report_month, get_last_available_prices
from fundtally.schemas import EQUITIES, INSTRUMENT_MONTH_KEY


def with_instrument_id(positions: DataFrame) -> DataFrame:
    """Add `instrument_id`: the symbol for equities, or the security identifier for other and unknown types."""
    return positions.withColumn(
        "instrument_id",
        expr(f"if(financial_type = '{EQUITIES}', symbol, security_identifier)"),
    )


def filter_identified_positions(positions: DataFrame) -> DataFrame:
    """Add `instrument_id` and drop positions where it is null."""
    return with_instrument_id(positions).filter("instrument_id IS NOT NULL")


def with_month_prices(
    positions: DataFrame, month_prices: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join positions to reference prices on instrument and report month.

    IDs must match exactly. Financial type is not part of the join key because sources spell it differently.
    The default inner join drops positions with no quote in their month.
    """
    return salted_lookup_join(
        with_instrument_id(positions),
        rename_to_report_month(month_prices),
        INSTRUMENT_MONTH_KEY,
        how,
    )


def with_last_available_prices(positions: DataFrame, quotes: DataFrame) -> DataFrame:
    """Left join positions to the as-of prices from `get_last_available_prices`, null where unavailable."""
    positions = with_instrument_id(positions)
    return salted_lookup_join(
        positions,
        get_last_available_prices(positions, quotes),
        INSTRUMENT_MONTH_KEY,
        "left",
    )
