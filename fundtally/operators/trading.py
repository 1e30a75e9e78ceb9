"""Fund purchases and sales inferred from consecutive monthly reports.

Two months are compared only if the fund reported both, so a missing report is not treated as a sale.
A holding with no rows has quantity 0. If all its quantities are null, its quantity is unknown and
no trade is inferred.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, lag, when

from fundtally.functions.dates import split_month_index, month_index
from fundtally.functions.sums import stable_sum
from fundtally.operators.joins import lookup_join
from fundtally.operators.positions import filter_identified_positions
from fundtally.operators.prices import rename_to_report_month
from fundtally.schemas import FUND_MONTH_KEY, HOLDING_KEY, INSTRUMENT_MONTH_KEY


def _lagged_quantity(lag_months: int) -> Column:
    total = stable_sum(f"if(age = {lag_months}, quantity, NULL)")
    return when(expr(f"any(age = {lag_months})"), total).otherwise(0.0)


def compare_consecutive_holdings(positions: DataFrame) -> DataFrame:
    """Return `previous_quantity` and `quantity` for each holding present in either of two consecutive months."""
    monthly_positions = positions.withColumn("month_no", month_index())
    comparable_months = (
        monthly_positions.select("fund_name", "month_no")
        .distinct()
        .withColumn(
            "reported_before",
            lag("month_no").over(Window.partitionBy("fund_name").orderBy("month_no")),
        )
        .filter("reported_before = month_no - 1")
    )
    # Explode each position into its own month and the next, where it supplies the previous quantity.
    quantity_pairs = (
        filter_identified_positions(monthly_positions)
        .withColumn("age", expr("explode(array(0, 1))"))
        .groupBy("fund_name", expr("month_no + age").alias("month_no"), "instrument_id")
        .agg(
            _lagged_quantity(1).alias("previous_quantity"),
            _lagged_quantity(0).alias("quantity"),
        )
    )
    return (
        lookup_join(quantity_pairs, comparable_months, ["fund_name", "month_no"])
        .withColumns(split_month_index(col("month_no")))
        .select(*HOLDING_KEY, "previous_quantity", "quantity")
    )


def detect_holding_changes(
    positions: DataFrame, tolerance: float = 0.0001
) -> DataFrame:
    """Return quantity changes above `tolerance` as `opened`, `closed`, `reversed`, `increased` or `decreased`."""
    change_kind_sql = """CASE WHEN previous_quantity = 0 THEN 'opened'
                   WHEN quantity = 0 THEN 'closed'
                   WHEN sign(quantity) <> sign(previous_quantity) THEN 'reversed'
                   WHEN abs(quantity) > abs(previous_quantity) THEN 'increased'
                   ELSE 'decreased' END"""
    changes = compare_consecutive_holdings(positions).filter(
        expr("abs(quantity - previous_quantity)") > tolerance
    )
    return changes.withColumn("change_kind", expr(change_kind_sql))


def compute_turnover(positions: DataFrame, month_prices: DataFrame) -> DataFrame:
    """Compute purchase value, sale value and portfolio turnover per fund and month.

    `turnover` is the lesser of purchases and sales, which excludes net inflows and outflows, divided
    by the mean of the opening and closing gross values. All values use the end-of-month reference
    price; holdings with no positive price or an unknown quantity are counted in `unvalued_holdings`.
    """
    eom_prices = rename_to_report_month(month_prices).filter("eom_price > 0")
    trade_sql = "(quantity - previous_quantity) * eom_price"
    gross_sql = "(abs(previous_quantity) + abs(quantity)) * eom_price"
    return (
        lookup_join(
            compare_consecutive_holdings(positions),
            eom_prices,
            INSTRUMENT_MONTH_KEY,
            "left",
        )
        .withColumn("trade", expr(trade_sql))
        .groupBy(*FUND_MONTH_KEY)
        .agg(
            expr("count_if(trade IS NULL)").alias("unvalued_holdings"),
            expr("sum(greatest(trade, 0))").alias("bought_value"),
            expr("sum(greatest(-trade, 0))").alias("sold_value"),
            expr(f"coalesce(sum({gross_sql}) / 2, 0)").alias("average_value"),
        )
        .withColumn(
            "turnover",
            expr("try_divide(least(bought_value, sold_value), average_value)"),
        )
    )
