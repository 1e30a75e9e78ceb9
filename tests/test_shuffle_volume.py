"""Tests that jobs shuffle only the data they need to compare, not the rest of a large table."""

from unittest.mock import patch

import pytest

from fundtally.jobs.corrections import append_new_holdings, merge_corrections
from fundtally.models import anomalies
from fundtally.models.break_prediction import predict_breaks
from fundtally.operators import joins
from fundtally.operators.prices import month_prices
from fundtally.operators.similarity import find_approx_peers
from fundtally.sources.position_table import ParquetPositions, copy_positions
from tests import builders
from tests.comparison import assert_rows_equal, collect_rows
from tests.volumes import measure_shuffle_bytes, make_year_of_positions


@pytest.mark.parametrize("words", [1, 2**19])
def test_bloom_filter_preserves_rows_and_matches_even_when_saturated(spark, words):
    df = spark.range(-1, 400).selectExpr("nullif(id, -1) div 2 AS key")
    with patch.object(joins, "_SIEVE_WORDS", words):
        candidates, unmatched = joins.sieve(
            df, df.filter("key < 20 OR key IS NULL"), ["key"]
        )
    assert_rows_equal(candidates.union(unmatched), collect_rows(df))
    assert candidates.filter("key < 20 OR key IS NULL").count() == 40
    assert (candidates.count() == 40) == (words > 1)


def test_approx_peers_shuffle_less_than_one_signature_per_band(spark):
    positions = make_year_of_positions(spark, funds=300)
    assert (
        measure_shuffle_bytes(spark, lambda: find_approx_peers(positions).collect())
        < 300 * 168 * 105
    )


@pytest.fixture
def table(spark, tmp_path):
    return copy_positions(make_year_of_positions(spark), str(tmp_path / "positions"))


@pytest.fixture
def restated(spark):
    """Return all positions of one fund, resubmitted at a different price."""
    positions = make_year_of_positions(spark).filter("fund_name = 'F0'").drop("price")
    metadata = (
        "timestamp_seconds(0) AS arrived_at",
        "'F0.csv' AS file_name",
        "monotonically_increasing_id() AS line_no",
    )
    return positions.selectExpr("*", "99D AS price", *metadata)


def test_keyed_append_does_not_shuffle_stored_reports_of_other_funds(
    spark, table, restated, tmp_path
):
    def append() -> None:
        assert_rows_equal(
            append_new_holdings(table, restated, str(tmp_path / "quarantine")),
            [("F0.csv", 0, 0, 300, 0)],
        )

    assert measure_shuffle_bytes(spark, append) < 300_000


def test_large_table_is_copied_into_month_partitions_without_shuffle(spark, tmp_path):
    path = str(tmp_path / "positions")
    assert (
        measure_shuffle_bytes(
            spark, lambda: copy_positions(make_year_of_positions(spark), path)
        )
        == 0
    )
    monthly_counts = (
        ParquetPositions(spark, path).read().groupBy("report_month").count()
    )
    assert_rows_equal(monthly_counts, [(month, 2500) for month in range(1, 13)])


def test_merge_does_not_shuffle_unaffected_reports(spark, table, restated, tmp_path):
    assert (
        measure_shuffle_bytes(
            spark,
            lambda: merge_corrections(table, restated, str(tmp_path / "quarantine")),
        )
        < 300_000
    )
    assert_rows_equal(
        table.read().selectExpr("count(*)", "count_if(price = 99)"), [(30_000, 300)]
    )


def test_anomaly_baselines_are_not_reshuffled_per_holding_month(spark):
    positions = make_year_of_positions(spark)
    prices = month_prices(builders.make_quotes_df(spark))
    assert (
        measure_shuffle_bytes(
            spark, lambda: anomalies.score_positions(positions, prices).toArrow()
        )
        < 30_000 * 200
    )


def test_anomaly_scores_are_unchanged_above_broadcast_threshold(spark):
    positions = make_year_of_positions(spark, funds=1)
    prices = month_prices(builders.make_quotes_df(spark))
    expected = collect_rows(anomalies.score_positions(positions, prices))
    with patch.object(anomalies, "_BROADCAST_FUNDS", 0):
        assert_rows_equal(anomalies.score_positions(positions, prices), expected)


def test_break_examples_are_shuffled_as_narrow_rows(spark):
    details = make_year_of_positions(spark).selectExpr(
        "*",
        "symbol AS instrument_id",
        "make_date(report_year, report_month, 28) AS ref_date",
        "10D AS ref_price",
        "price - 10 AS price_break",
    )
    assert (
        measure_shuffle_bytes(spark, lambda: predict_breaks(details).collect())
        < 30_000 * 80
    )
