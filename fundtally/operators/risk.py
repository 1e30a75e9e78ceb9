"""One-day value at risk (VaR) of month-end fund holdings, by historical simulation on reference prices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    lag,
    map_from_entries,
    sequence,
    struct,
)

from fundtally.functions.dates import (
    split_month_index,
    month_index,
    weekday_index_to_date_sql,
    weekday_index_sql,
)
from fundtally.operators.joins import salted_lookup_join
from fundtally.operators.positions import with_instrument_id
from fundtally.operators.prices import get_last_available_prices, filter_priced_quotes
from fundtally.schemas import FUND_MONTH_KEY, INSTRUMENT_MONTH_KEY
from fundtally.sources.scratch import materialize


def _get_weekday_closes(quotes: DataFrame) -> DataFrame:
    """Return the latest positive `price` and its return (`move`) per weekday, rolling weekend quotes forward."""
    previous_price = lag("price").over(
        Window.partitionBy("instrument_id").orderBy("day_no")
    )
    return (
        filter_priced_quotes(quotes)
        .filter("price > 0")
        .groupBy("instrument_id", expr(weekday_index_sql("price_date")).alias("day_no"))
        .agg(expr("max(struct(price_date, price)).price AS price"))
        .withColumns(
            {
                "price_date": expr(weekday_index_to_date_sql("day_no")),
                "move": col("price") / previous_price - 1,
            }
        )
    )


def _build_scenario_returns(closes: DataFrame, scenarios: int) -> DataFrame:
    """Build `moves` per instrument and month: non-zero returns keyed by weekday offset from the month's last weekday."""
    start_date = "price_date"
    end_date = weekday_index_to_date_sql(f"day_no + {scenarios - 1}")
    affected_months = sequence(
        *(
            month_index(f"year({day})", f"month({day})")
            for day in (start_date, end_date)
        )
    )
    last_weekday = f"{weekday_index_sql('add_months(make_date(report_year, report_month, 1), 1)')} - 1"
    return (
        closes.filter("move <> 0")
        .withColumn("month_no", explode(affected_months))
        .withColumns(split_month_index(col("month_no")))
        .withColumn("days_back", expr(f"int({last_weekday} - day_no)"))
        .filter(col("days_back") < scenarios)
        .groupBy(*INSTRUMENT_MONTH_KEY)
        .agg(map_from_entries(collect_list(struct("days_back", "move"))).alias("moves"))
    )


def compute_value_at_risk(
    positions: DataFrame, quotes: DataFrame, scenarios: int = 60, tail: int = 3
) -> DataFrame:
    """Compute historical VaR and expected shortfall per fund and month over the last `scenarios` weekdays.

    `value_at_risk` is the smallest of the `tail` largest losses, and `expected_shortfall` is their mean.
    Exposure is quantity times the latest positive price, of any age, as of the month's last weekday;
    positions missing either are excluded. Positions are joined once to an array of their instrument's
    returns, which avoids multiplying the row count by the number of scenarios.
    """
    if not 1 <= tail <= scenarios:
        raise ValueError("tail must be between 1 and the number of scenarios")
    holdings = with_instrument_id(positions).filter("quantity IS NOT NULL")
    closes = materialize(_get_weekday_closes(quotes), "weekday-closes")
    dense_returns = f"transform(sequence(0, {scenarios - 1}), days_back -> coalesce(moves[days_back], 0))"
    market_data = (
        get_last_available_prices(holdings, closes)
        .filter("closing_price IS NOT NULL")
        .join(
            _build_scenario_returns(closes, scenarios),
            list(INSTRUMENT_MONTH_KEY),
            "left",
        )
        .selectExpr(*INSTRUMENT_MONTH_KEY, "closing_price", f"{dense_returns} AS moves")
    )
    losses = ", ".join(f"0 - sum(exposure * moves[{day}])" for day in range(scenarios))
    return (
        salted_lookup_join(holdings, market_data, INSTRUMENT_MONTH_KEY)
        .withColumn("exposure", expr("quantity * closing_price"))
        .groupBy(*FUND_MONTH_KEY)
        .agg(
            count("*").alias("positions"),
            F.sum(F.abs("exposure")).alias("gross_exposure"),
            expr(
                f"slice(sort_array(array({losses}), false), 1, {tail}) AS greatest_losses"
            ),
        )
        .selectExpr(
            *FUND_MONTH_KEY,
            "positions",
            "gross_exposure",
            "array_min(greatest_losses) AS value_at_risk",
            f"aggregate(greatest_losses, 0D, (total, loss) -> total + loss) / {tail} AS expected_shortfall",
        )
    )
