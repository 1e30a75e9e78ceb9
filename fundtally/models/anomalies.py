"""Score positions for anomalies against fund history, peer funds and internal consistency.

Each signal is a deviation from a baseline in units of spread, so all signals share a scale on which
scores of about 5 or more warrant review. Baselines and spreads use medians and quartiles, which are
robust to the outliers being detected. A signal uses the same formula at any sample size, and is
damped when it is based on few holdings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    expr,
    greatest,
    lit,
    map_from_entries,
    percentile_approx,
    struct,
    when,
)

from fundtally.operators.joins import lookup_join, salted_lookup_join
from fundtally.operators.positions import with_instrument_id
from fundtally.operators.prices import rename_to_report_month
from fundtally.schemas import HOLDING_KEY, INSTRUMENT_MONTH_KEY
from fundtally.sources.scratch import materialize, materialize_with_metrics

_QUARTILE_ACCURACY = 1000

# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349

# Lower bounds on the spread, so that a low-variance history does not make every change an outlier.
_MIN_SPREADS = {
    "log_quantity": 0.4,
    "log_size": 0.5,
    "log_profit": 0.05,
    "log_price": 0.02,
}

# Fund-level baselines are broadcast when there are at most this many funds.
_BROADCAST_FUNDS = 500_000

_MONTH_KEY = "shiftleft(bigint(report_year), 32) + report_month"


def _baseline_aggregates(measure: str) -> list[Column]:
    """Return aggregates for a measure's median (`middle`), IQR-based `spread` and non-null count (`number`)."""
    quartiles = percentile_approx(measure, [0.25, 0.5, 0.75], _QUARTILE_ACCURACY)
    spread = greatest(
        (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV, lit(_MIN_SPREADS[measure])
    )
    stats = {"middle": quartiles[1], "spread": spread, "number": count(measure)}
    return [stat.alias(f"{measure}_{name}") for name, stat in stats.items()]


def _uncertainty_sql(measure: str) -> str:
    """Return SQL for the uncertainty of a measure's baseline: 1 for a single observation, decaying as 1/n^2."""
    return f"pow(greatest({measure}_number, 1), -2)"


def _robust_z_score_sql(measure: str) -> str:
    """Return SQL for a robust z-score, damped for small samples."""
    return f"({measure} - {measure}_middle) / {measure}_spread * (1 - {_uncertainty_sql(measure)})"


def _positive_part_sql(deviation: str) -> str:
    return f"if({deviation} < 0, 0, {deviation})"


# Amounts are compared on a log scale; asinh is log-like but also handles zero and negative values.
_MEASURES = {
    "log_quantity": "asinh(nullif(quantity, 0))",
    "log_price": "asinh(1000 * price)",
    "log_size": "log(abs(market_value))",
    "log_profit": "log1p(abs(try_divide(realised_pl, market_value)))",
}

SIGNALS = {
    "quantity_vs_history": f"abs({_robust_z_score_sql('log_quantity')})",
    "size_vs_fund": _positive_part_sql(_robust_z_score_sql("log_size")),
    "profit_vs_fund": _positive_part_sql(_robust_z_score_sql("log_profit")),
    "price_vs_peers": f"abs({_robust_z_score_sql('log_price')})",
    "price_vs_reference": f"abs(log_price - asinh(1000 * eom_price)) / 0.05 * {_uncertainty_sql('log_price')}",
    "value_vs_price": "abs(asinh(market_value) - asinh(price * quantity)) / 0.01",
}


def _compute_baselines(holdings: DataFrame, month_prices: DataFrame) -> DataFrame:
    """Compute the quantity baseline per fund and instrument, with peer and reference `prices` by month held."""
    ref_prices = (
        rename_to_report_month(month_prices)
        .filter("eom_price > 0")
        .select(*INSTRUMENT_MONTH_KEY, "eom_price")
    )
    peer_stats = (
        holdings.dropna(subset=INSTRUMENT_MONTH_KEY)
        .groupBy(*INSTRUMENT_MONTH_KEY)
        .agg(*_baseline_aggregates("log_price"))
        .join(ref_prices, list(INSTRUMENT_MONTH_KEY), "left")
    )
    month_entry = struct(
        expr(_MONTH_KEY), struct(*peer_stats.drop(*INSTRUMENT_MONTH_KEY).columns)
    )
    prices = peer_stats.groupBy("instrument_id").agg(
        map_from_entries(collect_list(month_entry)).alias("prices")
    )
    # Repartition first: a holding has one row per month, which is less data to shuffle than partial aggregates.
    histories = (
        holdings.selectExpr(
            *HOLDING_KEY,
            "if(instrument_id IS NULL, NULL, log_quantity) AS log_quantity",
        )
        .repartition("fund_name", "instrument_id")
        .groupBy("fund_name", "instrument_id")
        .agg(
            *_baseline_aggregates("log_quantity"),
            expr(f"collect_list({_MONTH_KEY}) AS months"),
        )
    )
    held_prices = expr(
        "map_filter(prices, (month, usual) -> array_contains(months, month))"
    )
    return (
        lookup_join(histories, prices, ["instrument_id"], "left")
        .withColumn("prices", held_prices)
        .drop("months")
    )


def _with_baselines(
    positions: DataFrame, holdings: DataFrame, month_prices: DataFrame
) -> DataFrame:
    """Join each position to its holding-level baselines from `_compute_baselines` and its fund-level baselines."""
    fund_stats = holdings.groupBy("fund_name").agg(
        *_baseline_aggregates("log_size"), *_baseline_aggregates("log_profit")
    )
    fund_stats, metrics = materialize_with_metrics(
        fund_stats, "usual-by-fund", number="count(*)"
    )
    # The struct makes the join null-safe, so positions with a null id are still compared with their fund.
    instrument_key = struct("instrument_id")
    join_keys = ["fund_name", "held"]
    month = expr(_MONTH_KEY)
    baselines = (
        _compute_baselines(holdings, month_prices)
        .withColumn("held", instrument_key)
        .drop("instrument_id")
    )
    positions = positions.withColumn("held", when(month.isNotNull(), instrument_key))
    if metrics.number > _BROADCAST_FUNDS:
        joined = salted_lookup_join(
            positions,
            lookup_join(baselines, fund_stats, ["fund_name"], "left"),
            join_keys,
            "left",
        )
    else:
        join_condition = expr("fund_name = fund AND held IS NOT NULL")
        fund_stats = broadcast(fund_stats.withColumnRenamed("fund_name", "fund"))
        joined = salted_lookup_join(positions, baselines, join_keys, "left").join(
            fund_stats, join_condition, "left"
        )
    return joined.withColumn("prices", col("prices")[month]).select("*", "prices.*")


def score_positions(positions: DataFrame, month_prices: DataFrame) -> DataFrame:
    """Compute `SIGNALS` for each position, with the maximum as `anomaly_score` and its name as `main_signal`.

    The quantity is compared with the same holding in other months, size and realised profit with the
    fund's other holdings, and the market value with price times quantity. The price is compared with
    peer funds' prices and with the reference price, whose weight decreases as the number of funds grows.

    Baselines are computed from holdings, so the positions are aggregated once and joined once.
    """
    positions = with_instrument_id(positions)
    measures = {name: expr(sql) for name, sql in _MEASURES.items()}
    max_measures = (F.max(measure).alias(name) for name, measure in measures.items())
    holdings = materialize(
        positions.groupBy(*HOLDING_KEY).agg(*max_measures), "holdings"
    )
    when_clauses = " ".join(f"WHEN {name} THEN '{name}'" for name in SIGNALS)
    return (
        _with_baselines(positions, holdings, month_prices)
        .withColumns(measures)
        .selectExpr(
            *HOLDING_KEY,
            "price",
            "quantity",
            "market_value",
            *(f"{sql} AS {name}" for name, sql in SIGNALS.items()),
        )
        .withColumn("anomaly_score", greatest(*SIGNALS, lit(0.0)))
        .withColumn(
            "main_signal",
            expr(f"CASE anomaly_score WHEN 0 THEN NULL {when_clauses} END"),
        )
    )
