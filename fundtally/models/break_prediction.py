"""Predict reconciliation breaks for the latest month's holdings with a model trained on prior months.

The baseline is each fund's historical break rate. A logistic regression adjusts it for the break
history of the instrument and the holding, and for staleness and jumps in the reference price.
To avoid label leakage, features use only labels from prior months, in both training and scoring.
"""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    expr,
    last,
    lit,
    log,
    log1p,
    map_from_entries,
    struct,
    try_divide,
    when,
)

from fundtally.functions.dates import month_index
from fundtally.operators.joins import lookup_join
from fundtally.operators.reconciliation import is_material
from fundtally.schemas import HOLDING_KEY, MONTH_KEY
from fundtally.sources.scratch import materialize

# Break rates are smoothed with this many pseudo-observations at the overall rate to downweight short histories.
_PRIOR_EXAMPLES = 10

# Base L2 regularisation for the correction. The total penalty adds 1 / (minority class count).
_L2_PENALTY = 0.003

_FEATURES = (
    "fund_record",
    "instrument_record",
    "holding_record",
    "broke_last",
    "price_jumped",
    "price_age",
)


def _prior_months_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy("month_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _log_odds(rate: Column) -> Column:
    return log(rate / (1 - rate))


def _example_counts() -> dict[str, Column]:
    """Return each row's contribution to the break and example counts."""
    return {"breaks": col("is_break").cast("int"), "examples": lit(1)}


def _historical_log_odds_ratio(keys: Sequence[str], overall_rate: float) -> Column:
    """Return the log odds ratio of the group's smoothed break rate in prior months to the overall rate."""
    breaks, examples = (
        coalesce(F.sum(name).over(_prior_months_window(keys)), lit(0))
        for name in ("breaks", "examples")
    )
    smoothed_rate = (breaks + _PRIOR_EXAMPLES * overall_rate) / (
        examples + _PRIOR_EXAMPLES
    )
    return _log_odds(smoothed_rate) - _log_odds(lit(overall_rate))


def _join_monthly_values(df: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    """Add the columns from `lookup` for each row's `join_key` and `month_no`.

    Joining on `join_key` alone keeps a holding's monthly rows adjacent, so they compress well.
    """
    values = struct(*lookup.drop(join_key, "month_no").columns)
    by_month = lookup.groupBy(join_key).agg(
        map_from_entries(collect_list(struct("month_no", values))).alias("months")
    )
    joined = lookup_join(df, by_month, [join_key]).withColumn(
        "monthly", expr("months[month_no]")
    )
    return joined.select(*df.columns, "monthly.*")


def _with_features(
    examples: DataFrame, overall_rate: float, scored: Column
) -> DataFrame:
    """Compute `features` and `fund_log_odds` per example. Fund and instrument are null unless `scored` is true."""
    counts = (F.sum("breaks").alias("breaks"), count("*").alias("examples"))
    fund_features = (
        examples.groupBy("fund_name", "month_no")
        .agg(*counts)
        .select(
            "fund_name",
            "month_no",
            _historical_log_odds_ratio(["fund_name"], overall_rate).alias(
                "fund_record"
            ),
        )
    )
    price_ratio = try_divide(
        "ref_price", last("ref_price").over(_prior_months_window(["instrument_id"]))
    )
    instrument_features = (
        examples.groupBy("instrument_id", "month_no")
        .agg(*counts, F.max("ref_price").alias("ref_price"))
        .select(
            "instrument_id",
            "month_no",
            _historical_log_odds_ratio(["instrument_id"], overall_rate).alias(
                "instrument_record"
            ),
            ((col("ref_price") <= 0) | ~price_ratio.between(1 / 2, 2)).alias(
                "price_jumped"
            ),
        )
    )
    holding_keys = ["fund_name", "instrument_id"]
    holding_features = (
        examples.selectExpr(
            *holding_keys,
            "month_no",
            "is_break",
            "datediff(last_day(ref_date), ref_date) AS days_old",
        )
        .repartition(*holding_keys)
        .withColumns(_example_counts())
        .withColumn(
            "holding_record", _historical_log_odds_ratio(holding_keys, overall_rate)
        )
        .withColumn(
            "broke_last", last("is_break").over(_prior_months_window(holding_keys))
        )
    )
    joined = holding_features
    for lookup, join_key in (
        (fund_features, "fund_name"),
        (instrument_features, "instrument_id"),
    ):
        joined = _join_monthly_values(joined, lookup, join_key).withColumn(
            join_key, when(scored, col(join_key))
        )
    joined = joined.withColumn("price_age", log1p("days_old")).select(
        *holding_keys, "month_no", "is_break", *_FEATURES
    )
    return materialize(joined, "break-features").select(
        *holding_keys,
        "month_no",
        "is_break",
        (col("fund_record") + _log_odds(lit(overall_rate))).alias("fund_log_odds"),
        array(
            *(expr(f"coalesce(double({feature}), 0)") for feature in _FEATURES)
        ).alias("features"),
    )


def _fit_correction(training_set: DataFrame, minority_count: int) -> Column:
    """Fit the correction to add to `fund_log_odds`. Regularisation is stronger when the minority class is small."""
    penalty = _L2_PENALTY + 1 / minority_count
    regression = GeneralizedLinearRegression(
        family="binomial", offsetCol="fund_log_odds", regParam=penalty, tol=1e-2
    )
    model = regression.fit(
        training_set.withColumns(
            {
                "features": array_to_vector("features"),
                "label": col("is_break").cast("double"),
            }
        )
    )
    terms = (
        col("features")[index] * float(weight)
        for index, weight in enumerate(model.coefficients)
    )
    return sum(terms, lit(model.intercept))


def predict_breaks(details: DataFrame) -> DataFrame:
    """Return `break_probability` and the actual `is_break` label for each holding reconciled in the latest month."""
    examples = materialize(
        details.filter("price_break IS NOT NULL")
        .groupBy(*HOLDING_KEY, "ref_date", "ref_price")
        .agg(F.max(is_material()).alias("is_break")),
        "break-examples",
    ).withColumns({"month_no": month_index(), **_example_counts()})

    monthly_counts = examples.groupBy("month_no", *MONTH_KEY).agg(
        F.sum("breaks").alias("breaks"), count("*").alias("n")
    )
    months = sorted(monthly_counts.collect())
    latest = months.pop() if months else dict.fromkeys(monthly_counts.columns, 0)
    in_latest_month = col("month_no") == latest["month_no"]
    breaks = sum(month.breaks for month in months)
    total = sum(month.n for month in months)

    features = _with_features(
        examples, (breaks + 0.5) / (total + 1), scored=in_latest_month
    )
    log_odds = col("fund_log_odds")
    if minority_count := min(breaks, total - breaks):
        log_odds += _fit_correction(features.filter(~in_latest_month), minority_count)
    scoring_set = features.filter(in_latest_month).withColumns(
        {name: lit(latest[name]) for name in MONTH_KEY}
    )
    return scoring_set.select(
        *HOLDING_KEY, "is_break", (1 / (1 + exp(-log_odds))).alias("break_probability")
    )
