"""Tests that models beat their baselines on held-out rows and are free of target leakage."""

from collections import Counter
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from fundtally.datasets import Datasets
from fundtally.models import style_clusters
from fundtally.models.anomalies import score_positions
from fundtally.models.break_prediction import predict_breaks
from fundtally.models.price_estimation import estimate_prices
from fundtally.operators.classification import get_equity_classes
from fundtally.operators.prices import month_prices
from fundtally.operators.reconciliation import break_details
from fundtally.plans import estimates
from fundtally.plans.definitions import build_sql_definition
from tests.builders import (
    make_bond_position,
    make_df,
    make_position,
    make_positions_df,
    make_quotes_df,
)
from tests.comparison import assert_rows_equal, collect_rows, run_sql

EXAMPLES_SQL = f"""
    SELECT fund_name, instrument_id, report_year * 12 + report_month AS month_no,
           bool_or(abs(price_break) > 0.01 * abs(ref_price)) AS label
    FROM ({build_sql_definition("pricing_breaks_detail")})
    WHERE price_break IS NOT NULL
    GROUP BY ALL"""

PRICE_CHANGES_SQL = f"""
    WITH closes AS (
        SELECT instrument_id, price_year * 12 + price_month - 1 AS month_no, if(eom_price > 0, eom_price, NULL) AS price
        FROM ({build_sql_definition("eom_and_bom_pricing")})
        WHERE instrument_id IN (SELECT symbol FROM equity_reference))
    SELECT last.instrument_id, (last.month_no + 1) // 12, (last.month_no + 1) % 12 + 1, last.price, this.price
    FROM closes AS last
    LEFT JOIN closes AS this ON this.instrument_id = last.instrument_id AND this.month_no = last.month_no + 1
    WHERE last.price IS NOT NULL AND last.month_no < (SELECT max(month_no) FROM closes)"""

CATEGORY_VALUES_SQL = """
    SELECT fund_name, abs(market_value) AS value,
           CASE WHEN financial_type IN ('Government Bond', 'Government Bonds') THEN 'Bonds'
                ELSE coalesce((SELECT min(sector) FROM equity_reference AS e
                               WHERE e.symbol = p.symbol AND financial_type = 'Equities'), 'Other') END AS category
    FROM fund_positions AS p
    WHERE market_value <> 0"""


def query_to_pandas(statement: str, store: str) -> pd.DataFrame:
    columns, rows = run_sql(statement, store)
    return pd.DataFrame(rows, columns=columns)


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


@pytest.fixture(scope="module")
def predictions(spark, medium_store):
    return estimates.price_break_prediction(spark, medium_store)


def test_break_predictions_beat_historical_break_rates(predictions, medium_store):
    examples = query_to_pandas(EXAMPLES_SQL, medium_store)
    is_latest = examples.month_no == examples.month_no.max()
    train = examples[~is_latest]
    scored = examples[is_latest].merge(
        predictions.toArrow().to_pandas(), how="outer", validate="one_to_one"
    )
    assert (scored.label == scored.is_break).all() and scored.break_probability.between(
        0, 1
    ).all()
    fund_break_rate = scored.fund_name.map(
        train.groupby("fund_name").label.mean()
    ).fillna(train.label.mean())
    assert area_under_curve(scored.label, scored.break_probability) > area_under_curve(
        scored.label, fund_break_rate
    )
    assert ((scored.break_probability - scored.label) ** 2).mean() < (
        (train.label.mean() - scored.label) ** 2
    ).mean()


def test_latest_prices_do_not_leak_into_break_predictions(
    spark, predictions, medium_store
):
    data = Datasets(spark, medium_store)
    latest = predictions.first()
    is_latest = (
        f"report_year = {latest.report_year} AND report_month = {latest.report_month}"
    )
    perturbed = data.positions.withColumns(
        {
            name: expr(f"if({is_latest}, 3 * {name}, {name})")
            for name in ("price", "market_value", "realised_pl")
        }
    )
    result = predict_breaks(break_details(perturbed, data.month_prices))
    assert_rows_equal(
        result.drop("is_break"), collect_rows(predictions.drop("is_break"))
    )


def test_first_month_is_scored_without_training_data(spark):
    prices = month_prices(make_quotes_df(spark, ("2024-03-28", "AAA", 0.0)))
    scored = predict_breaks(
        break_details(
            make_positions_df(spark, make_position(), make_position(price=0.0)), prices
        )
    )
    assert_rows_equal(scored, [("Alder", 2024, 3, "AAA", True, 0.5)])


@pytest.mark.parametrize("funds", [2, 24, 26])
def test_break_model_learns_from_small_and_large_training_sets(spark, funds):
    months = [(2024, month) for month in (1, 2, 3)]
    quotes = [
        (f"2024-0{month}-28", symbol, 10.0)
        for _, month in months
        for symbol in ("RIGHT", "WRONG")
    ]
    rows = [
        make_position(f"F{fund}", symbol, month, price=price)
        for fund in range(funds)
        for month in months
        for symbol, price in (("RIGHT", 10.0), ("WRONG", 12.0))
    ]
    scored = predict_breaks(
        break_details(
            make_positions_df(spark, *rows),
            month_prices(make_quotes_df(spark, *quotes)),
        )
    )
    probabilities = dict(
        collect_rows(scored.select("instrument_id", "break_probability"))
    )
    assert 0 < probabilities["RIGHT"] < 0.5 < probabilities["WRONG"] < 1


def test_all_latest_month_examples_are_scored_on_edge_case_data(spark, awkward_store):
    scored = estimates.price_break_prediction(spark, awkward_store)
    expected_sql = f"SELECT * EXCLUDE month_no, true FROM ({EXAMPLES_SQL}) QUALIFY month_no = max(month_no) OVER ()"
    result = scored.selectExpr(
        "fund_name", "instrument_id", "is_break", "break_probability BETWEEN 0 AND 1"
    )
    assert_rows_equal(result, run_sql(expected_sql, awkward_store)[1])


def test_price_estimates_beat_previous_month_baseline(spark, medium_store):
    result = (
        estimates.missing_price_estimation(spark, medium_store)
        .toArrow()
        .to_pandas()
        .dropna()
    )
    errors = (
        np.log(
            result[["estimated_price", "previous_price"]].div(
                result.actual_price, axis=0
            )
        )
        .abs()
        .median()
    )
    assert (
        len(result) >= 1000 and errors.estimated_price <= 0.95 * errors.previous_price
    )


def test_price_is_estimated_for_each_month_following_a_positive_price(
    spark, awkward_store
):
    result = estimates.missing_price_estimation(spark, awkward_store)
    expected = [(*row, True) for row in run_sql(PRICE_CHANGES_SQL, awkward_store)[1]]
    assert_rows_equal(
        result.withColumn("estimated_price", col("estimated_price") > 0), expected
    )


def test_price_estimate_ignores_target_and_future_prices(spark):
    classes = get_equity_classes(
        make_df(
            spark,
            "equity_reference",
            [(name, None, None, "Ore", None) for name in "ABC"],
        )
    )
    quotes = [("2024-02-28", name, 10.0) for name in "ABC"] + [
        ("2024-03-28", "B", 11.0),
        ("2024-03-28", "C", 12.0),
    ]

    def estimate(*extra_quotes: tuple) -> float:
        result = estimate_prices(
            month_prices(make_quotes_df(spark, *quotes, *extra_quotes)), classes
        )
        return (
            result.where("instrument_id = 'A' AND price_month = 3")
            .first()
            .estimated_price
        )

    assert (
        10
        < estimate()
        == estimate(("2024-03-28", "A", 8.0), ("2024-04-28", "B", 9.0))
        < 12
    )


@pytest.mark.parametrize("store", ["medium_store", "awkward_store"])
def test_style_cluster_inertia_does_not_exceed_main_category_baseline(
    spark, request, store
):
    store_path = request.getfixturevalue(store)
    values = query_to_pandas(CATEGORY_VALUES_SQL, store_path).pivot_table(
        "value", "fund_name", "category", "sum", fill_value=0
    )
    profiles = values.div(values.sum(axis=1), axis=0)
    result = (
        estimates.fund_style_clusters(spark, store_path)
        .toArrow()
        .to_pandas()
        .set_index("fund_name")
        .sort_index()
    )

    def compute_centroid_distances(labels: pd.Series) -> np.ndarray:
        return np.linalg.norm(
            profiles - profiles.groupby(labels).transform("mean"), axis=1
        )

    assert result.main_category.to_dict() == profiles.idxmax(axis=1).to_dict()
    assert result.cluster_no.between(0, 7).all()
    assert result.distance.to_numpy() == pytest.approx(
        compute_centroid_distances(result.cluster_no), abs=1e-9
    )
    top_categories = [
        name for name, _ in Counter(sorted(result.main_category)).most_common(7)
    ]
    baseline_labels = result.main_category.where(
        result.main_category.isin(top_categories), "pooled"
    )
    assert (result.distance**2).sum() <= (
        compute_centroid_distances(baseline_labels) ** 2
    ).sum() + 1e-12


def test_injected_errors_get_highest_anomaly_scores(spark):
    # These errors are synthetic; only the last one changes a price.
    injected = {
        ("F0", "S0", 3): (
            "quantity_vs_history",
            {"quantity": -100.0, "market_value": -1000.0},
        ),
        ("F1", "S1", 4): ("value_vs_price", {"market_value": 1500.0}),
        ("F2", "S2", 5): ("profit_vs_fund", {"realised_pl": 9000.0}),
        ("F3", "S3", 6): (
            "price_vs_peers",
            {"price": 20.0, "quantity": 100.0, "market_value": 2000.0},
        ),
    }
    rows = [
        make_position(
            "F0", None, price=None, quantity=None, market_value=None, realised_pl=None
        )
    ]
    for fund, symbol, month in (
        (f"F{f}", f"S{s}", m) for f in range(6) for s in range(6) for m in range(1, 9)
    ):
        defaults = {
            "quantity": 100.0 + month,
            "market_value": 1000.0 + 10 * month,
            "realised_pl": float(month),
        }
        rows.append(
            make_position(
                fund,
                symbol,
                (2024, month),
                **defaults | injected.get((fund, symbol, month), ("", {}))[1],
            )
        )
    scored = score_positions(
        make_positions_df(spark, *rows), month_prices(make_quotes_df(spark))
    ).collect()
    flagged = {
        (r.fund_name, r.instrument_id, r.report_month): r.main_signal
        for r in scored
        if r.anomaly_score >= 5
    }
    assert len(scored) == len(rows)
    assert flagged == {key: signal for key, (signal, _) in injected.items()}


def test_all_edge_case_positions_get_finite_anomaly_scores(spark, awkward_store):
    scores = (
        estimates.position_anomaly_scores(spark, awkward_store)
        .toArrow()["anomaly_score"]
        .to_numpy()
    )
    assert [(len(scores),)] == run_sql(
        "SELECT count(*) FROM fund_positions", awkward_store
    )[1]
    assert np.isfinite(scores).all() and (scores >= 0).all()


def test_reference_price_signal_decreases_as_more_funds_agree(spark):
    rows = [
        make_position(f"F{fund}", f"S{holders}")
        for holders in (1, 2, 3, 4)
        for fund in range(holders)
    ]
    quotes = make_quotes_df(
        spark, *(("2024-03-28", f"S{holders}", 20.0) for holders in (1, 2, 3, 4))
    )
    scored = score_positions(
        make_positions_df(spark, *rows), month_prices(quotes)
    ).where("fund_name = 'F0'")
    signals = [
        signal
        for _, signal in sorted(
            collect_rows(scored.select("instrument_id", "price_vs_reference"))
        )
    ]
    assert signals == pytest.approx(
        [np.log(2) / 0.05 / holders**2 for holders in (1, 2, 3, 4)]
    )


def test_style_clustering_converges_to_nearest_centroid_assignments(spark):
    # With evenly spaced, collinear profiles, cluster boundaries move slowly, so convergence takes dozens of iterations.
    weights = np.linspace(0.01, 0.45, 240)
    rows = [
        make_position(f"F{fund:03}", market_value=1 - weight)
        for fund, weight in enumerate(weights)
    ]
    rows += [
        make_bond_position(f"F{fund:03}", market_value=weight)
        for fund, weight in enumerate(weights)
    ]
    classes = get_equity_classes(make_df(spark, "equity_reference", []))
    with patch.object(
        style_clusters, "_means", wraps=style_clusters._means
    ) as means_spy:
        result = style_clusters.cluster_styles(
            make_positions_df(spark, *rows), classes, clusters=6, tolerance=0.0
        )
    labels = pd.Series(
        [
            label
            for _, label in sorted(
                collect_rows(result.select("fund_name", "cluster_no"))
            )
        ]
    )
    centroids = pd.Series(weights).groupby(labels).mean()
    assert means_spy.call_count > 21
    min_distances = abs(weights[:, None] - centroids.to_numpy()).min(axis=1)
    assert abs(weights - centroids[labels].to_numpy()) == pytest.approx(min_distances)
