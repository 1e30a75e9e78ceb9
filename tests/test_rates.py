"""Tests for yields and internal rates of return, verified by substitution into their defining equations."""

from datetime import date
from itertools import product

import pytest
from pyspark.sql.functions import col

from fundtally.functions.rates import yield_to_maturity
from fundtally.operators.break_analysis import compute_yield_breaks
from fundtally.operators.prices import month_prices
from fundtally.operators.track_record import compute_money_weighted_returns
from tests.builders import (
    make_bond_position,
    make_df,
    make_positions_df,
    make_quotes_df,
)
from tests.comparison import collect_rows


def bond_price(rate: float, coupon: float, years: float) -> float:
    annuity_factor = years if abs(rate) < 1e-12 else (1 - (1 + rate) ** -years) / rate
    return coupon * annuity_factor + 100 * (1 + rate) ** -years


def test_yield_to_maturity_round_trips_even_for_extreme_prices(spark):
    cases = list(
        product(
            [1e-6, 0.9, 55.5, 100.0, 150.0, 9800.0, 1e7],
            [0.0, 0.125, 5.0, 80.0],
            [0.9993, 10.0, 99.5],
        )
    )
    bonds = make_df(spark, "price double, coupon double, years double", cases)
    result = collect_rows(
        bonds.withColumn("rate", yield_to_maturity(*map(col, bonds.columns)))
    )
    assert len(result) == len(cases)
    for price, coupon, years, rate in result:
        assert rate > -1 and bond_price(rate, coupon, years) == pytest.approx(
            price, rel=1e-9
        )


def test_yield_breaks_use_latest_terms_and_skip_short_dated_bonds(spark):
    terms = [
        ("LONG", 9.0, date(2030, 1, 1)),
        ("LONG", 2.0, date(2034, 3, 1)),
        ("LONG", 4.0, date(2034, 3, 1)),
    ]
    terms += [("LONG", -1.0, date(2040, 1, 1)), ("SHORT", 4.0, date(2025, 2, 28))]
    bonds = make_df(
        spark,
        "bond_reference",
        [(isin, None, None, None, *rest) for isin, *rest in terms],
    )
    prices = month_prices(
        make_quotes_df(
            spark, ("2024-03-01", "LONG", 100.0), ("2024-03-01", "SHORT", 100.0)
        )
    )
    rows = [
        make_bond_position(code=code, price=price)
        for code in ("LONG", "SHORT")
        for price in (90.0, 100.0, 0.0, None)
    ]
    [result] = compute_yield_breaks(
        make_positions_df(spark, *rows), prices, bonds
    ).collect()
    assert result.ref_yield == pytest.approx(0.04)
    assert bond_price(result.fund_yield, 4.0, 3652 / 365.25) == pytest.approx(90.0)


def test_money_weighted_rate_equates_discounted_inflows_and_outflows(spark):
    cash_flows = {
        "One month": [(0, 100.0, 103.0)],
        "With gaps": [(0, 100.0, 150.0), (1, 9000.0, 8500.0), (14, 10.0, 10.5)],
        "Wild": [(0, 1e9, 1.0), (1, 1.0, 1e6), (300, 5.0, 5.0)],
    }
    rows = [
        (fund, 2000 + period // 12, period % 12 + 1, inflow, outflow - 1, 1.0)
        for fund, flows in cash_flows.items()
        for period, inflow, outflow in flows
    ]
    rows += [
        ("One month", 2001, 1, -5.0, 1.0, 0.0),
        ("Unusable", 2001, 1, 5.0, 1.0, None),
    ]
    schema = "fund_name string, report_year int, report_month int, mv_start double, mv_end double, realised_pl double"
    result = compute_money_weighted_returns(make_df(spark, schema, rows)).collect()
    assert {row.fund_name: row.month_count for row in result} == {
        fund: len(flows) for fund, flows in cash_flows.items()
    }
    for row in result:
        flows, growth = cash_flows[row.fund_name], 1 + row.monthly_rate
        inflow_pv = sum(inflow / growth**period for period, inflow, _ in flows)
        assert sum(
            outflow / growth ** (period + 1) for period, _, outflow in flows
        ) == pytest.approx(inflow_pv, rel=1e-8)
