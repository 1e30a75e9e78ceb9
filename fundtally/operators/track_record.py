"""Track record metrics: rankings, growth, risk, attribution and money-weighted return.

`returns` is the output of `compute_fund_returns`. It has one row per fund and month, so per-fund
window partitions are small. Each month has a row for every fund, so monthly ranks and medians use
a distributed computation.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    lit,
    product,
    regr_intercept,
    regr_slope,
    sort_array,
    stddev_samp,
    struct,
    when,
)

from fundtally.functions.dates import month_index
from fundtally.functions.rates import internal_rate_of_return
from fundtally.functions.sums import subtotal, sum_of_subtotals
from fundtally.operators.classification import UNKNOWN
from fundtally.operators.joins import lookup_join
from fundtally.operators.performance import (
    VALUE_EXPRESSIONS,
    values_from_subtotals,
    with_return,
)
from fundtally.operators.positions import with_month_prices
from fundtally.operators.ranking import compute_medians, compute_cumulative_counts
from fundtally.schemas import FUND_MONTH_KEY, MONTH_KEY
from fundtally.sources.scratch import materialize


def _filter_non_null_returns(returns: DataFrame) -> DataFrame:
    return returns.filter("rate_of_return IS NOT NULL").withColumn(
        "month_no", month_index()
    )


def build_league_table(returns: DataFrame) -> DataFrame:
    """Return each fund's monthly rank, quartile, previous-month rank and cumulative win count."""
    valid_returns = materialize(_filter_non_null_returns(returns), "returns")
    ranks = compute_cumulative_counts(
        valid_returns, MONTH_KEY, "rate_of_return"
    ).selectExpr(
        *MONTH_KEY,
        "rate_of_return",
        "total AS funds",
        "int(total - below - ties + 1) AS return_rank",
    )
    fund_window = Window.partitionBy("fund_name").orderBy("month_no")
    return lookup_join(valid_returns, ranks, [*MONTH_KEY, "rate_of_return"]).select(
        *FUND_MONTH_KEY,
        "rate_of_return",
        "funds",
        "return_rank",
        F.expr("int(4L * (return_rank - 1) div funds + 1)").alias("quartile"),
        F.max("return_rank")
        .over(fund_window.rangeBetween(-1, -1))
        .alias("previous_rank"),
        count_if(col("return_rank") == 1)
        .over(fund_window)
        .cast("int")
        .alias("wins_so_far"),
    )


def compute_growth_and_drawdown(returns: DataFrame) -> DataFrame:
    """Compute each fund's growth factor since inception, year to date and over a rolling three months.

    `drawdown` is the relative decline of growth from its running `peak`, which starts at 1.
    """
    fund_window = Window.partitionBy("fund_name").orderBy("month_no")
    ytd_window = Window.partitionBy("fund_name", "report_year").orderBy("month_no")
    three_month_window = fund_window.rangeBetween(-2, 0)
    growth = product(col("rate_of_return") + 1)
    return (
        _filter_non_null_returns(returns)
        .withColumns(
            {
                "growth": growth.over(fund_window),
                "year_growth": growth.over(ytd_window),
                "growth_3m": when(
                    count("*").over(three_month_window) == 3,
                    growth.over(three_month_window),
                ),
            }
        )
        .withColumn("peak", greatest(F.max("growth").over(fund_window), lit(1.0)))
        .selectExpr(
            *FUND_MONTH_KEY,
            "growth",
            "year_growth",
            "growth_3m",
            "peak",
            "1 - growth / peak AS drawdown",
        )
    )


def compute_peer_risk_metrics(returns: DataFrame, min_months: int = 6) -> DataFrame:
    """Compute each fund's monthly volatility, and its beta, alpha and tracking error against the peer median."""
    valid_returns = materialize(_filter_non_null_returns(returns), "returns")
    medians = compute_medians(
        compute_cumulative_counts(valid_returns, MONTH_KEY, "rate_of_return"),
        MONTH_KEY,
        "rate_of_return",
    )
    median_varies = F.min("median") < F.max("median")
    return (
        lookup_join(valid_returns, medians, MONTH_KEY)
        .groupBy("fund_name")
        .agg(
            count("*").cast("int").alias("month_count"),
            avg("rate_of_return").alias("mean_return"),
            stddev_samp("rate_of_return").alias("volatility"),
            when(median_varies, regr_slope("rate_of_return", "median")).alias("beta"),
            when(median_varies, regr_intercept("rate_of_return", "median")).alias(
                "alpha"
            ),
            F.expr("stddev_samp(rate_of_return - median)").alias("tracking_error"),
        )
        .filter(col("month_count") >= min_months)
    )


def compute_sector_attribution(
    positions: DataFrame, month_prices: DataFrame, sectors: DataFrame
) -> DataFrame:
    """Decompose each fund's monthly return into an additive `contribution` per sector."""
    # Join sectors to prices, the smaller side, so positions are joined only once.
    prices_with_sector = month_prices.join(sectors, "instrument_id", "left").fillna(
        {"sector": UNKNOWN}
    )
    subtotals = (
        with_month_prices(positions, prices_with_sector)
        .groupBy(*FUND_MONTH_KEY, "sector")
        .agg(*(subtotal(expr).alias(name) for name, expr in VALUE_EXPRESSIONS.items()))
    )
    fund_start_values = (
        with_return(values_from_subtotals(subtotals))
        .filter("rate_of_return IS NOT NULL")
        .selectExpr(*FUND_MONTH_KEY, "mv_start AS fund_start")
    )
    sector_totals = subtotals.groupBy(*FUND_MONTH_KEY, "sector").agg(
        *(
            coalesce(sum_of_subtotals(name), lit(0.0)).alias(name)
            for name in VALUE_EXPRESSIONS
        )
    )
    return lookup_join(sector_totals, fund_start_values, FUND_MONTH_KEY).selectExpr(
        *FUND_MONTH_KEY,
        "sector",
        *VALUE_EXPRESSIONS,
        "mv_start / fund_start AS weight",
        "(mv_end - mv_start + realised_pl) / fund_start AS contribution",
    )


def compute_money_weighted_returns(fund_values: DataFrame) -> DataFrame:
    """Compute each fund's internal rate of return (`monthly_rate`), which weights months by invested capital.

    `fund_values` is the output of `compute_fund_values`. Each month's start value is an inflow, and
    its end value plus realised profit is an outflow one month later. Months in which either cash
    flow is null or non-positive are excluded.
    """
    return (
        fund_values.select(
            "fund_name",
            month_index().alias("time"),
            col("mv_start").alias("paid_in"),
            F.expr("mv_end + realised_pl").alias("paid_out"),
        )
        .filter("paid_in > 0 AND paid_out > 0")
        .groupBy("fund_name")
        .agg(
            count("*").cast("int").alias("month_count"),
            F.sum("paid_in").alias("paid_in"),
            F.sum("paid_out").alias("paid_out"),
            sort_array(collect_list(struct("time", "paid_in", "paid_out"))).alias(
                "months"
            ),
        )
        .withColumn("monthly_rate", internal_rate_of_return(col("months")))
        .drop("months")
    )
