"""Impute missing month-end equity prices from the previous month's price and the returns of other equities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, expr, lit, log, when

from fundtally.functions.dates import split_month_index, month_index
from fundtally.operators.classification import UNKNOWN
from fundtally.operators.joins import lookup_join
from fundtally.operators.prices import PRICE_MONTH
from fundtally.sources.scratch import materialize

# An absolute log return above this is treated as a pricing error rather than a real market move.
_MAX_PLAUSIBLE_RETURN = 0.5

# Returns are summed as fixed-point integers, so subtracting an equity's own return leaves no rounding error.
_RETURN_SCALE = 1e9

# Sector means are smoothed with this many pseudo-observations at the market return.
_MARKET_WEIGHT = 4


def _leave_one_out_mean_return(level: str, prior: Column, prior_weight: int) -> Column:
    """Compute the mean log return of the other equities at `level`, shrunk towards `prior` for small samples."""
    total = expr(f"coalesce({level}_sum, 0) - coalesce(move, 0)") / _RETURN_SCALE
    count = expr(f"{level}_count - int(move IS NOT NULL)")
    return (total + prior_weight * prior) / (count + prior_weight)


def estimate_prices(month_prices: DataFrame, equity_classes: DataFrame) -> DataFrame:
    """Compute an `estimated_price` for each equity and month with a positive price in the previous month.

    The estimate never uses the equity's own quotes for that month, or any later quotes. It is also
    computed where an `actual_price` exists, so that its accuracy can be evaluated.
    """
    closes = month_prices.join(equity_classes, "instrument_id").select(
        "instrument_id",
        coalesce("sector", lit(UNKNOWN)).alias("sector"),
        month_index(*PRICE_MONTH).alias("quoted_in"),
        expr("if(eom_price > 0, eom_price, NULL)").alias("price"),
    )
    log_return = log(col("actual_price") / col("previous_price"))
    # Each close is the actual price of its own month and the previous price of the next.
    returns = materialize(
        closes.withColumn("month_no", expr("explode(array(quoted_in, quoted_in + 1))"))
        .groupBy("instrument_id", "sector", "month_no")
        .agg(
            expr("max(price) FILTER (WHERE quoted_in < month_no)").alias(
                "previous_price"
            ),
            expr("max(price) FILTER (WHERE quoted_in = month_no)").alias(
                "actual_price"
            ),
        )
        .withColumn(
            "move",
            when(
                F.abs(log_return) <= _MAX_PLAUSIBLE_RETURN,
                (log_return * _RETURN_SCALE).cast("long"),
            ),
        ),
        "price-moves",
    )

    def aggregate_returns(level: str, *keys: str) -> DataFrame:
        return returns.groupBy(*keys).agg(
            F.sum("move").alias(f"{level}_sum"), F.count("move").alias(f"{level}_count")
        )

    month_after_latest = returns.agg(F.max("month_no")).scalar()
    targets = returns.filter("previous_price IS NOT NULL").filter(
        col("month_no") < month_after_latest
    )
    with_market = lookup_join(
        targets, aggregate_returns("market", "month_no"), ["month_no"]
    )
    expected_return = _leave_one_out_mean_return(
        "sector", _leave_one_out_mean_return("market", lit(0.0), 1), _MARKET_WEIGHT
    )
    return (
        lookup_join(
            with_market,
            aggregate_returns("sector", "month_no", "sector"),
            ["month_no", "sector"],
        )
        .withColumns(split_month_index(col("month_no"), PRICE_MONTH))
        .withColumn("estimated_price", col("previous_price") * exp(expected_return))
        .select(
            "instrument_id",
            *PRICE_MONTH,
            "previous_price",
            "actual_price",
            "estimated_price",
        )
    )
