"""Tests for quote date parsing and for monthly and daily prices."""

from datetime import date

from fundtally.operators import prices
from fundtally.plans.prices import instrument_pricing_view
from fundtally.session import session_settings
from tests.builders import make_df, make_quotes_df, write_store
from tests.comparison import assert_rows_equal


def test_each_price_table_accepts_only_its_own_date_format(spark):
    bonds = {
        "2024-02-29": date(2024, 2, 29),
        "2023-02-29": None,
        "2024-2-9": None,
        "2/9/2024": None,
        None: None,
    }
    equities = {
        "3/1/2024": date(2024, 3, 1),
        "03/01/2024": date(2024, 3, 1),
        "13/1/2024": None,
        "3/1/2024 ": None,
    }
    expected = [(day, "XB01", 99.5, "Government Bonds") for day in bonds.values()]
    expected += [(day, "AAA", 7.0, "Equities") for day in equities.values()]
    for settings in (
        {},
        {
            "spark.sql.ansi.enabled": "false",
            "spark.sql.legacy.timeParserPolicy": "LEGACY",
        },
    ):
        with session_settings(spark, settings):
            quotes = prices.combine_quotes(
                make_df(
                    spark,
                    "bond_prices",
                    [(date_str, "XB01", 99.5) for date_str in bonds],
                ),
                make_df(
                    spark,
                    "equity_prices",
                    [(date_str, "AAA", 7.0) for date_str in equities],
                ),
            )
            assert_rows_equal(quotes, expected)


def test_month_prices_break_ties_by_price_with_null_lowest(spark):
    quotes = make_quotes_df(
        spark,
        *(("2024-03-01", "AAA", price) for price in (5.0, 4.0)),
        ("2024-03-15", "AAA", 99.0),
        *(("2024-03-29", "AAA", price) for price in (6.0, None, 7.0)),
        *(("2024-04-02", "AAA", price) for price in (None, 8.0)),
        ("2024-03-04", "BBB", 3.0),
        ("2024-03-05", "BBB", None),
        ("2024-03-05", None, 1.0),
    )
    columns = ("instrument_id", "price_month", "bom_price", "eom_price")
    march = ("AAA", 3, 4.0, 7.0)
    april = ("AAA", 4, None, 8.0)
    null_close = ("BBB", 3, 3.0, None)
    assert_rows_equal(
        prices.month_prices(quotes).select(*columns), [march, april, null_close]
    )
    with_ties = prices.get_month_prices_with_ties(quotes).select(*columns)
    assert_rows_equal(with_ties, [march] * 3 + [april] * 2 + [null_close])


def test_last_available_prices_look_back_across_years_without_lookahead(spark):
    quotes = make_quotes_df(
        spark,
        ("2023-11-20", "AAA", 5.0),
        ("2024-02-01", "AAA", 6.0),
        ("2024-02-28", "AAA", None),
    )
    months = [("AAA", 2023, 10), ("AAA", 2024, 1), ("AAA", 2024, 2), ("AAA", 2024, 2)]
    lookup_keys = make_df(
        spark, "instrument_id string, report_year int, report_month int", months
    )
    assert_rows_equal(
        prices.get_last_available_prices(lookup_keys, quotes),
        [
            ("AAA", 2023, 10, None, None, None),
            ("AAA", 2024, 1, 5.0, date(2023, 11, 20), 5.0),
            ("AAA", 2024, 2, 5.0, date(2024, 2, 1), 6.0),
        ],
    )


def test_weekend_price_is_forward_filled_to_weekdays(spark):
    friday = date(2024, 4, 26)
    saturday = date(2024, 4, 27)
    filled = prices.forward_fill_weekdays(
        make_quotes_df(spark, (str(friday), "AAA", 5.0), (str(saturday), "AAA", 6.0))
    )
    assert_rows_equal(
        filled.drop("instrument_id"),
        [
            (friday, 5.0, friday, 0),
            (date(2024, 4, 29), 6.0, saturday, 2),
            (date(2024, 4, 30), 6.0, saturday, 3),
        ],
    )


def test_pricing_view_can_be_queried_in_sql(spark, tmp_path):
    instrument_pricing_view(
        spark, write_store(tmp_path, bond_prices=[("1970-01-02", "XB01", 99.5)])
    )
    assert_rows_equal(
        spark.sql("SELECT * FROM instrument_pricing"),
        [("Government Bond", "XB01", 99.5, 86_400, 2, 1, 1970)],
    )
