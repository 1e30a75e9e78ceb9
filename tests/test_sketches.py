"""Tests for approximate counts and quantiles against exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from fundtally.jobs.holding_summaries import update_summaries
from fundtally.operators import break_analysis, sketches
from fundtally.plans.definitions import build_sql_definition
from fundtally.plans.holdings import approx_distinct_holdings
from tests.builders import make_bond_position, make_df, make_position, make_positions_df
from tests.comparison import assert_rows_equal, collect_rows, run_sql


def test_distinct_counts_are_within_five_percent(spark, medium_store):
    holdings_sql = f"SELECT report_year, report_month, fund_name, instrument_id FROM ({build_sql_definition('positions')})"
    _, rows = run_sql(f"{holdings_sql} WHERE instrument_id IS NOT NULL", medium_store)
    estimates = collect_rows(approx_distinct_holdings(spark, medium_store))
    assert sorted(row[:2] for row in estimates) == sorted({row[:2] for row in rows})
    for year, month, position_count, *estimated in estimates:
        in_month = [row[3] for row in rows if row[:2] == (year, month)]
        to_date = {row[2:] for row in rows if row[:2] <= (year, month)}
        assert position_count == len(in_month)
        assert estimated == pytest.approx(
            [len(set(in_month)), len({i for _, i in to_date}), len(to_date)], rel=0.05
        )


def test_summaries_are_updated_incrementally_for_new_month(spark, tmp_path):
    path = str(tmp_path / "summaries")
    initial_rows = [
        make_position(month=(2023, 12)),
        make_position(symbol="BBB", month=(2023, 12)),
        make_bond_position(code=None),
    ]
    update_summaries(make_positions_df(spark, *initial_rows), path)
    summaries = update_summaries(
        make_positions_df(
            spark, make_position(), make_position(), make_position("Birch")
        ),
        path,
        [(2024, 3)],
    )
    assert_rows_equal(
        sketches.estimate_distinct_to_date(summaries),
        [(2023, 12, 2, 2, 2, 2), (2024, 3, 3, 1, 2, 3)],
    )


def test_most_held_meets_error_bounds_beyond_sketch_capacity(spark):
    exact_counts = {
        "HOT": 30_000,
        "ABOVE": 150,
        "JUST": 100,
        "BETWEEN": 90,
        "BELOW": 79,
    }
    symbols = list(Counter(exact_counts).elements())
    symbols += [f"RARE{i}" for i in range(100_000 - len(symbols))]
    random.Random(8).shuffle(symbols)
    rows = [("Equities", symbol, None) for symbol in (*symbols, None)]
    positions = make_df(
        spark, "financial_type string, symbol string, security_identifier string", rows
    )
    result = collect_rows(sketches.estimate_most_held(positions))
    assert sorted(row[0] for row in result if row[0] != "BETWEEN") == [
        "ABOVE",
        "HOT",
        "JUST",
    ]
    assert all(
        abs(estimate - exact_counts[symbol]) <= 20 and total == 100_000
        for symbol, estimate, total in result
    )


def test_break_quantiles_are_within_rank_error_bound(spark):
    rng = random.Random(9)
    sizes = {
        "Equities": [rng.lognormvariate(-4, 2) for _ in range(40_000)],
        None: [0.5],
        "Cash": [0.25] * 99 + [8.0],
    }
    rows = [
        (2024, 3, asset_type, rng.choice([-2, 2]) * size, 2.0)
        for asset_type in sizes
        for size in sizes[asset_type]
    ]
    rows += [
        (2024, 3, "Cash", price_break, price)
        for price_break, price in ((None, 1.0), (0.0, 1.0), (1.0, 0.0))
    ]
    schema = "report_year int, report_month int, financial_type string, price_break double, ref_price double"
    result = collect_rows(
        break_analysis.estimate_break_size_quantiles(make_df(spark, schema, rows))
    )
    assert len(result) == len(sizes)
    for _, _, asset_type, break_count, *estimates, max_size in result:
        exact = sorted(sizes[asset_type])
        assert (break_count, max_size) == (len(exact), exact[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert bisect_left(exact, estimate) <= (quantile + 0.002) * break_count + 1
            assert bisect_right(exact, estimate) >= (quantile - 0.002) * break_count - 1
