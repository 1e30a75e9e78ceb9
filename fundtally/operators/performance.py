"""Fund values and monthly rates of return.

A month's return is `(end value - start value + realised profit and loss) / start value`. Values
are order-independent sums, so funds with identical positions have identical returns and tie.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_last, lit, rank

from fundtally.functions.dates import month_index
from fundtally.functions.sums import (
    merge_subtotals,
    stable_sum,
    subtotal,
    sum_of_subtotals,
)
from fundtally.operators.joins import lookup_join
from fundtally.operators.positions import with_last_available_prices, with_month_prices
from fundtally.schemas import FUND_MONTH_KEY, MONTH_KEY

# SQL expressions for one position's contribution, at reference prices, to each monthly fund metric.
VALUE_EXPRESSIONS = {
    "mv_start": "bom_price * quantity",
    "mv_end": "eom_price * quantity",
    "realised_pl": "realised_pl",
}

_FUND_BY_MONTH = (*MONTH_KEY, "fund_name")


def compute_fund_values(positions: DataFrame, month_prices: DataFrame) -> DataFrame:
    """Compute `mv_start`, `mv_end` and `realised_pl` per month and fund, over the positions quoted in that month."""
    return _aggregate_fund_values(with_month_prices(positions, month_prices))


def _aggregate_fund_values(priced_positions: DataFrame) -> DataFrame:
    return priced_positions.groupBy(*_FUND_BY_MONTH).agg(
        *(stable_sum(expr).alias(name) for name, expr in VALUE_EXPRESSIONS.items())
    )


def compute_fund_subtotals(positions: DataFrame, month_prices: DataFrame) -> DataFrame:
    """Compute fund values for a subset of positions as partial aggregates that merge without rounding error."""
    return (
        with_month_prices(positions, month_prices)
        .groupBy(*_FUND_BY_MONTH)
        .agg(*(subtotal(expr).alias(name) for name, expr in VALUE_EXPRESSIONS.items()))
    )


def merge_fund_subtotals(subtotals: DataFrame) -> DataFrame:
    """Merge `compute_fund_subtotals` results for disjoint sets of positions into one row per month and fund."""
    return subtotals.groupBy(*_FUND_BY_MONTH).agg(
        *(merge_subtotals(name).alias(name) for name in VALUE_EXPRESSIONS)
    )


def values_from_subtotals(subtotals: DataFrame) -> DataFrame:
    """Sum subtotals into fund values that exactly match `compute_fund_values` on the underlying positions."""
    return subtotals.groupBy(*_FUND_BY_MONTH).agg(
        *(sum_of_subtotals(name).alias(name) for name in VALUE_EXPRESSIONS)
    )


def with_return(values: DataFrame) -> DataFrame:
    """Add `rate_of_return`, which is null when an input is null or the start value is zero."""
    return values.withColumn(
        "rate_of_return",
        F.expr("try_divide(mv_end - mv_start + realised_pl, mv_start)"),
    )


def compute_fund_returns(positions: DataFrame, month_prices: DataFrame) -> DataFrame:
    """Compute `rate_of_return` per month and fund, from the month's first to its last reference price."""
    return compute_returns_from_priced(with_month_prices(positions, month_prices))


def compute_returns_from_priced(priced_positions: DataFrame) -> DataFrame:
    """Compute the same returns as `compute_fund_returns` for positions already joined to their month prices."""
    return with_return(_aggregate_fund_values(priced_positions)).select(
        *_FUND_BY_MONTH, "rate_of_return"
    )


def rank_top_funds(returns: DataFrame, top_n: int) -> DataFrame:
    """Return each month's `top_n` funds with their `return_rank`. Ties are all kept and nulls rank last.

    Spark applies the rank limit in every task before the shuffle, so a month's task receives only
    the top-ranked rows from each upstream task.
    """
    return_window = Window.partitionBy(*MONTH_KEY).orderBy(
        desc_nulls_last("rate_of_return")
    )
    return returns.select(
        *_FUND_BY_MONTH,
        rank().over(return_window).alias("return_rank"),
        "rate_of_return",
    ).filter(col("return_rank") <= top_n)


def build_top_fund_report(returns: DataFrame) -> DataFrame:
    """Return the best-performing fund of each month, including ties."""
    return rank_top_funds(returns, 1).drop("return_rank")


def compute_reported_returns(positions: DataFrame) -> DataFrame:
    """Compute returns from fund-reported market values, flagging each month's best with `is_top`.

    The start value is the one reported for the previous calendar month. If that month is missing, the return is null.
    """
    previous_month_window = (
        Window.partitionBy("fund_name").orderBy(month_index()).rangeBetween(-1, -1)
    )
    returns = with_return(
        positions.groupBy(*FUND_MONTH_KEY)
        .agg(
            stable_sum("market_value").alias("mv_end"),
            stable_sum("realised_pl").alias("realised_pl"),
        )
        .withColumn("mv_start", F.max("mv_end").over(previous_month_window))
    )
    best_returns = returns.groupBy(*MONTH_KEY).agg(
        F.max("rate_of_return").alias("best_return")
    )
    return lookup_join(returns, best_returns, MONTH_KEY, "left").selectExpr(
        *FUND_MONTH_KEY,
        *VALUE_EXPRESSIONS,
        "rate_of_return",
        "coalesce(rate_of_return = best_return, false) AS is_top",
    )


def compute_close_to_close_returns(
    positions: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Compute returns from the last available price before each month to the last available price at month end.

    Unlike `compute_fund_returns`, this includes rarely quoted holdings and price changes between two months' quotes.
    """
    return with_return(
        with_last_available_prices(positions.filter("quantity IS NOT NULL"), quotes)
        .filter("opening_price IS NOT NULL")
        .groupBy(*FUND_MONTH_KEY)
        .agg(
            count("*").alias("positions"),
            stable_sum("opening_price * quantity").alias("mv_start"),
            stable_sum("closing_price * quantity").alias("mv_end"),
            stable_sum("coalesce(realised_pl, 0)").alias("realised_pl"),
        )
    )


def decompose_returns(positions: DataFrame, month_prices: DataFrame) -> DataFrame:
    """Decompose each non-null return from `compute_fund_returns` to show how reliable its ranking is.

    `price_return` comes from reference prices and `realised_return` from fund-reported figures alone;
    they sum to the return. `own_price_effect` is the additional return from closing at the fund's own prices.
    `covered_share` is the fraction of the fund's absolute market value included in the return.
    """
    metric_exprs = VALUE_EXPRESSIONS | {
        "mispricing": "(price - eom_price) * quantity",
        "covered": "abs(market_value)",
    }
    quoted_sums = (
        stable_sum(f"if(eom_date IS NULL, NULL, {expr})").alias(name)
        for name, expr in metric_exprs.items()
    )
    return (
        with_month_prices(positions, month_prices, "left")
        .groupBy(*FUND_MONTH_KEY)
        .agg(*quoted_sums, stable_sum("abs(market_value)").alias("gross_value"))
        .transform(with_return)
        .filter("rate_of_return IS NOT NULL")
        .selectExpr(
            *FUND_MONTH_KEY,
            "rate_of_return",
            "(mv_end - mv_start) / mv_start AS price_return",
            "realised_pl / mv_start AS realised_return",
            "coalesce(mispricing, 0) / mv_start AS own_price_effect",
            "try_divide(coalesce(covered, 0), gross_value) AS covered_share",
        )
    )


def find_top_funds_by_method(returns_by_method: Mapping[str, DataFrame]) -> DataFrame:
    """Find each month's top funds per return method. `methods_won` counts the methods that rank the fund first."""
    top_fund_reports = (
        build_top_fund_report(returns.filter("rate_of_return IS NOT NULL")).withColumn(
            "method", lit(method)
        )
        for method, returns in returns_by_method.items()
    )
    methods_won = count("*").over(Window.partitionBy(*FUND_MONTH_KEY)).cast("int")
    return reduce(DataFrame.unionByName, top_fund_reports).withColumn(
        "methods_won", methods_won
    )
