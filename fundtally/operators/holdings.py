"""Holdings analysis: duplicates, concentration, look-through totals, bond maturities and audit samples.

A holding is all of a fund's positions in one instrument and report month.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    expr,
    greatest,
    lit,
    min_by,
    row_number,
    sha2,
    when,
)

from fundtally.functions.dates import month_start
from fundtally.functions.sums import stable_sum
from fundtally.operators.classification import OTHER, UNKNOWN
from fundtally.operators.joins import salted_lookup_join
from fundtally.operators.positions import (
    filter_identified_positions,
    with_instrument_id,
)
from fundtally.operators.prices import rename_to_report_month
from fundtally.schemas import (
    FUND_MONTH_KEY,
    HOLDING_KEY,
    INSTRUMENT_MONTH_KEY,
    MONTH_KEY,
    POSITIONS_SCHEMA,
)

# Maturity ladder buckets, each mapped to its upper bound in years from month end.
MATURITY_BUCKETS = {
    "matured": 0,
    "up_to_1y": 1,
    "1_to_3y": 3,
    "3_to_5y": 5,
    "5_to_10y": 10,
}
LAST_MATURITY_BUCKET = "over_10y"


def find_duplicate_holdings(positions: DataFrame) -> DataFrame:
    """Find holdings stored in more than one row. `distinct_rows` is 1 if the rows are exact duplicates."""
    return (
        filter_identified_positions(positions)
        .groupBy("instrument_id", *POSITIONS_SCHEMA.names)
        .agg(count("*").alias("copies"))
        .groupBy(*HOLDING_KEY)
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("distinct_rows"),
            expr("sum(market_value * copies)").alias("market_value"),
            F.sum("market_value").alias("distinct_market_value"),
        )
        .filter("row_count > 1")
    )


def consolidate_holdings(positions: DataFrame, month_prices: DataFrame) -> DataFrame:
    """Aggregate long quantity, short quantity and `net_value` per instrument and month across all funds."""
    holdings = (
        filter_identified_positions(positions)
        .groupBy(*HOLDING_KEY)
        .agg(stable_sum("quantity").alias("held"))
        .filter("held <> 0")
    )
    totals = holdings.groupBy(*INSTRUMENT_MONTH_KEY).agg(
        count("*").alias("funds"),
        expr("sum(greatest(held, 0))").alias("long_quantity"),
        expr("sum(least(held, 0))").alias("short_quantity"),
        expr("min(struct(-abs(held), fund_name)).fund_name").alias("largest_holder"),
    )
    return totals.join(
        rename_to_report_month(month_prices), list(INSTRUMENT_MONTH_KEY), "left"
    ).selectExpr(
        *totals.columns, "(long_quantity + short_quantity) * eom_price AS net_value"
    )


def compute_concentration(positions: DataFrame) -> DataFrame:
    """Compute the largest holding's weight, the top-ten weight and the Herfindahl index per fund and month.

    Weights are shares of the absolute market value. Each task selects its own top ten before the
    shuffle, so a large fund is never sorted in a single task.
    """
    exposures = (
        filter_identified_positions(positions)
        .groupBy(*HOLDING_KEY)
        .agg(stable_sum("abs(market_value)").alias("exposure"))
        .filter("exposure > 0")
    )
    totals = exposures.groupBy(*FUND_MONTH_KEY).agg(
        count("*").alias("holdings"),
        F.sum("exposure").alias("gross_value"),
        expr("sum(exposure * exposure)").alias("squares"),
    )
    exposure_window = Window.partitionBy(*FUND_MONTH_KEY).orderBy(
        desc("exposure"), "instrument_id"
    )
    top_ten = (
        exposures.withColumn("place", row_number().over(exposure_window))
        .filter("place <= 10")
        .groupBy(*FUND_MONTH_KEY)
        .agg(
            min_by("instrument_id", "place").alias("largest_instrument"),
            F.max("exposure").alias("largest"),
            F.sum("exposure").alias("top_ten"),
        )
    )
    return totals.join(top_ten, list(FUND_MONTH_KEY)).selectExpr(
        *FUND_MONTH_KEY,
        "holdings",
        "gross_value",
        "largest_instrument",
        "largest / gross_value AS largest_weight",
        "top_ten / gross_value AS top_ten_weight",
        "squares / (gross_value * gross_value) AS herfindahl",
    )


def roll_up_exposure(positions: DataFrame, asset_classes: DataFrame) -> DataFrame:
    """Roll up monthly long and short value by asset class, country and sector. `depth` (0 to 3) is the rollup level."""
    dimensions = ("asset_class", "country", "sector")
    # Pre-aggregate per fund so that the four grouping sets expand these totals rather than every position.
    fund_totals = (
        salted_lookup_join(
            with_instrument_id(positions), asset_classes, ["instrument_id"], "left"
        )
        .fillna({"asset_class": OTHER, "country": UNKNOWN, "sector": UNKNOWN})
        .groupBy(*FUND_MONTH_KEY, *dimensions)
        .agg(
            count("*").alias("positions"),
            expr("sum(greatest(market_value, 0))").alias("long_value"),
            expr("sum(least(market_value, 0))").alias("short_value"),
        )
    )
    return (
        fund_totals.groupingSets(
            [[*MONTH_KEY, *dimensions[:depth]] for depth in range(4)],
            *MONTH_KEY,
            *dimensions,
        )
        .agg(
            expr(
                "3 - grouping(asset_class) - grouping(country) - grouping(sector)"
            ).alias("depth"),
            F.sum("positions").alias("positions"),
            count_distinct("fund_name").alias("funds"),
            F.sum("long_value").alias("long_value"),
            F.sum("short_value").alias("short_value"),
        )
        .select(
            *MONTH_KEY,
            "depth",
            *dimensions,
            "positions",
            "funds",
            "long_value",
            "short_value",
        )
    )


def build_maturity_ladder(positions: DataFrame, bond_reference: DataFrame) -> DataFrame:
    """Bucket each fund's bonds, matched by ISIN or SEDOL, by time to maturity from month end.

    The `matured` bucket holds positions that are still reported although the bond has been repaid.
    If the reference has several maturities for one identifier, the latest is used.
    """
    maturities = (
        bond_reference.filter("maturity_date IS NOT NULL")
        .selectExpr("explode(array(isin, sedol)) AS instrument_id", "maturity_date")
        .groupBy("instrument_id")
        .agg(F.max("maturity_date").alias("maturity_date"))
    )
    bucket_exprs = (
        when(col("maturity_date") < add_months(month_start(), 12 * years + 1), bucket)
        for bucket, years in MATURITY_BUCKETS.items()
    )
    return (
        salted_lookup_join(with_instrument_id(positions), maturities, ["instrument_id"])
        .groupBy(
            *FUND_MONTH_KEY,
            coalesce(*bucket_exprs, lit(LAST_MATURITY_BUCKET)).alias("rung"),
        )
        .agg(
            count("*").alias("positions"),
            F.sum("market_value").alias("market_value"),
            F.min("maturity_date").alias("first_maturity"),
        )
    )


def draw_audit_sample(positions: DataFrame, sample_size: int = 5) -> DataFrame:
    """Sample `sample_size` holdings per fund report. `sample_weight` is the number of holdings each one represents.

    The holdings with the smallest SHA-256 of `fund|year|month|instrument` are selected, so the
    sample is reproducible and does not depend on row order or partitioning.
    """
    holdings = (
        filter_identified_positions(positions)
        .groupBy(*HOLDING_KEY)
        .agg(F.sum("market_value").alias("market_value"))
    )
    weights = holdings.groupBy(*FUND_MONTH_KEY).agg(
        greatest(count("*") / sample_size, lit(1.0)).alias("sample_weight")
    )
    sampled_holdings = (
        holdings.withColumn("ticket", sha2(concat_ws("|", *HOLDING_KEY), 256))
        .withColumn(
            "draw_no",
            row_number().over(Window.partitionBy(*FUND_MONTH_KEY).orderBy("ticket")),
        )
        .filter(col("draw_no") <= sample_size)
    )
    return sampled_holdings.join(weights, list(FUND_MONTH_KEY)).select(
        *HOLDING_KEY, "draw_no", "market_value", "sample_weight"
    )
