"""Summaries and root cause analysis of price breaks. `details` is always the output of `break_details`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    expr,
    percentile_approx,
    struct,
    transform,
    try_divide,
    when,
)

from fundtally.functions.dates import month_index, month_start
from fundtally.functions.rates import yield_to_maturity
from fundtally.operators.joins import salted_lookup_join
from fundtally.operators.positions import filter_identified_positions, with_month_prices
from fundtally.operators.prices import filter_priced_quotes
from fundtally.operators.reconciliation import break_details, is_material
from fundtally.schemas import FUND_MONTH_KEY, HOLDING_KEY, MONTH_KEY
from fundtally.session import get_shuffle_partitions

# Maximum error from rounding to one decimal place, plus a margin for floating-point error.
ROUNDING_TOLERANCE = 0.051

DAYS_PER_YEAR = 365.25


def build_break_scorecard(details: DataFrame) -> DataFrame:
    """Aggregate break counts and value impact per fund and month, per fund, per month and overall."""
    group_level = expr(
        "element_at(array('fund_month', 'fund', 'month', 'total'), level_no)"
    )
    return (
        details.filter("price_break IS NOT NULL")
        .withColumn("material", is_material())
        .groupingSets(
            [list(FUND_MONTH_KEY), ["fund_name"], list(MONTH_KEY), []], *FUND_MONTH_KEY
        )
        .agg(
            expr("1 + 2 * grouping(fund_name) + grouping(report_month)").alias(
                "level_no"
            ),
            count("*").alias("compared"),
            count_distinct("instrument_id").alias("instruments"),
            expr("count_if(price_break <> 0)").alias("breaks"),
            count_if("material").alias("material_breaks"),
            expr("coalesce(sum(abs(value_impact)), 0)").alias("gross_impact"),
        )
        .select(group_level.alias("group_level"), "*")
        .drop("level_no")
    )


def find_largest_breaks(details: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each month's `top_n` breaks by absolute value impact. Ties share a rank and are all kept.

    Each task shuffles at most `top_n` impact values per month, however many of its rows tie. A
    broadcast join then selects the rows with the top values without shuffling them.
    """
    breaks = details.filter("value_impact <> 0").withColumn(
        "size", F.abs("value_impact")
    )
    impact_window = Window.partitionBy(*MONTH_KEY).orderBy(desc("size"))
    top_impacts = (
        breaks.select(
            *MONTH_KEY, "size", F.row_number().over(impact_window).alias("place")
        )
        .filter(col("place") <= top_n)
        .groupBy(*MONTH_KEY, "size")
        .agg(F.min("place").alias("impact_rank"))
    )
    # Safe to broadcast: there are at most `top_n` rows per calendar month.
    return breaks.join(broadcast(top_impacts), [*MONTH_KEY, "size"]).select(
        *MONTH_KEY,
        "impact_rank",
        "fund_name",
        "instrument_id",
        "fund_price",
        "ref_price",
        "quantity",
        "value_impact"
    )


def find_persistent_breaks(details: DataFrame, min_months: int = 3) -> DataFrame:
    """Find streaks of at least `min_months` consecutive months with a material break, per fund and instrument."""
    # Gaps and islands: month index minus row number is constant within a streak, so it serves as the streak ID.
    row_number = F.row_number().over(
        Window.partitionBy("fund_name", "instrument_id").orderBy(*MONTH_KEY)
    )
    return (
        details.filter(is_material())
        .groupBy(*HOLDING_KEY)
        .agg(F.max(F.abs("price_break")).alias("largest_break"))
        .withColumn("streak", month_index() - row_number)
        .groupBy("fund_name", "instrument_id", "streak")
        .agg(
            F.min(month_start()).alias("start_month"),
            F.max(month_start()).alias("end_month"),
            count("*").cast("int").alias("month_count"),
            F.max("largest_break").alias("largest_break"),
        )
        .filter(col("month_count") >= min_months)
        .drop("streak")
    )


def classify_break_causes(
    positions: DataFrame,
    month_prices: DataFrame,
    quotes: DataFrame,
    stale_days: int = 45,
) -> DataFrame:
    """Assign a likely `cause` to each non-zero break, using the first rule that matches.

    `unit`: the prices differ by a factor of about 100. `stale`: the fund's price was quoted up to
    `stale_days` before the reference date, most recently on `stale_date`. `rounding`: the break is
    within `ROUNDING_TOLERANCE`. Otherwise `unexplained`.
    """
    # collect_set deduplicates dates, so each array is bounded by the number of calendar days.
    quote_dates = (
        filter_priced_quotes(quotes)
        .groupBy("instrument_id", col("price").alias("fund_price"))
        .agg(collect_set("price_date").alias("quoted_on"))
    )
    recent_dates = F.filter(
        "quoted_on", lambda date: datediff("ref_date", date).between(1, stale_days)
    )
    ratio = try_divide("fund_price", "ref_price")
    cause = (
        when(ratio.between(90, 110) | ratio.between(0.009, 0.011), "unit")
        .when(col("last_quoted").isNotNull(), "stale")
        .when(F.abs("price_break") < ROUNDING_TOLERANCE, "rounding")
        .otherwise("unexplained")
    )
    breaks = break_details(positions, month_prices).filter("price_break <> 0")
    fund_prices = filter_identified_positions(positions).withColumnRenamed(
        "price", "fund_price"
    )
    return (
        salted_lookup_join(
            breaks,
            quote_dates,
            ["instrument_id", "fund_price"],
            "left",
            probe=fund_prices,
        )
        .withColumn("last_quoted", array_max(recent_dates))
        .withColumn("cause", cause)
        .selectExpr(
            *HOLDING_KEY,
            "fund_price",
            "ref_price",
            "cause",
            "if(cause = 'stale', last_quoted, NULL) AS stale_date"
        )
    )


def compute_yield_breaks(
    positions: DataFrame, month_prices: DataFrame, bond_reference: DataFrame
) -> DataFrame:
    """Express bond breaks as fund and reference yields to maturity, which are comparable across maturities.

    Bonds within a year of maturity are excluded. Conflicting reference rows are resolved by latest
    maturity, then highest coupon.
    """
    bond_terms = (
        bond_reference.filter("maturity_date IS NOT NULL AND coupon_rate >= 0")
        .groupBy(col("isin").alias("instrument_id"))
        .agg(F.max(struct("maturity_date", "coupon_rate")).alias("terms"))
        .select("instrument_id", "terms.*")
    )
    bond_month_prices = (
        month_prices.join(bond_terms, "instrument_id")
        .filter("eom_price > 0 AND datediff(maturity_date, eom_date) >= 365")
        .withColumn("years", datediff("maturity_date", "eom_date") / DAYS_PER_YEAR)
    )
    yields = transform(
        array("fund_price", "ref_price"),
        lambda price: yield_to_maturity(price, col("coupon_rate"), col("years")),
    )
    return (
        with_month_prices(positions.filter("price > 0"), bond_month_prices)
        .filter("price <> eom_price")
        .selectExpr(
            *HOLDING_KEY,
            "price AS fund_price",
            "eom_price AS ref_price",
            "coupon_rate",
            "years"
        )
        # Solving for the yield costs far more than shuffling a row, so distribute rows evenly across tasks.
        .repartition(get_shuffle_partitions(positions.sparkSession))
        .withColumn("yields", yields)
        .selectExpr(
            *HOLDING_KEY,
            "fund_price",
            "ref_price",
            "yields[0] AS fund_yield",
            "yields[1] AS ref_yield"
        )
    )


def estimate_break_size_quantiles(
    details: DataFrame, accuracy: int = 5000
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of relative break sizes per month and financial type.

    The percentiles come from a mergeable sketch with a rank error of about 1 / `accuracy`.
    """
    return (
        details.filter("price_break <> 0 AND ref_price <> 0")
        .withColumn("size", F.abs(try_divide("price_break", "ref_price")))
        .groupBy(*MONTH_KEY, "financial_type")
        .agg(
            count("*").alias("breaks"),
            percentile_approx("size", [0.5, 0.9, 0.99], accuracy).alias("at"),
            F.max("size").alias("max_size"),
        )
        .selectExpr(
            *MONTH_KEY,
            "financial_type",
            "breaks",
            "at[0] AS p50",
            "at[1] AS p90",
            "at[2] AS p99",
            "max_size"
        )
    )
