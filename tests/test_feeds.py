"""Tests for file name parsing, per-fund feed rules and the CSV dialect."""

import csv
import io
import random
from datetime import date

import pytest

from fundtally.errors import InvalidSettingsError
from fundtally.operators import feeds
from fundtally.sources.feed_rules import load_rules
from tests.builders import make_arrival_time, make_df
from tests.comparison import assert_rows_equal


def files_frame(spark, contents_by_name: dict[str, str]):
    return make_df(
        spark,
        "feed_files",
        [(name, make_arrival_time(0), text) for name, text in contents_by_name.items()],
    )


def identify_file_names(spark, names, rules):
    parsed_df = feeds.parse_file_names(
        files_frame(spark, dict.fromkeys(names, "")), rules
    )
    return parsed_df.select("file_name", "status", "fund_name", "report_date")


def test_every_standard_fund_is_recognised_with_its_own_date_format(spark):
    fund_by_file_name = {
        "Applebead.03-04-2024 breakdown.csv": "Applebead",
        "Belaware.03_04_2024.csv": "Belaware",
        "rpt-Catalysm.2024-04-03.csv": "Catalysm",
        "Report-of-Gohen.04-03-2024.csv": "Gohen",
        "Leeder.04_03_2024.csv": "Leeder",
        "Magnum.03-04-2024.csv": "Magnum",
        "TT_monthly_Trustmind.20240403.csv": "Trustmind",
        "Virtous.04-03-2024 - securities.csv": "Virtous",
        "mend-report Wallington.03_04_2024.csv": "Wallington",
        "Fund%20Whitestone.03-04-2024 - details.csv": "Whitestone",
    }
    expected = [
        (name, "ok", fund, date(2024, 4, 3)) for name, fund in fund_by_file_name.items()
    ]
    assert_rows_equal(
        identify_file_names(spark, fund_by_file_name, load_rules(spark)), expected
    )


def test_invalid_file_name_reports_first_validation_error(spark):
    rules = make_df(
        spark,
        "feed_rules",
        [("A+B 5%", "yyyyMMdd"), ("New", None), ("Odd", "dd.MM.yyyy")],
    )
    expected = [
        ("A+B%205%.20240229.csv", "ok", "A+B 5%", date(2024, 2, 29)),
        ("A+B%25205%.20240229.csv", "unknown_fund", None, None),
        ("a+b 5%.20240229.csv", "unknown_fund", None, None),
        ("New.20240229.csv", "no_rule", "New", None),
        ("Odd.29.02.2024.csv", "no_rule", "Odd", None),
        ("A+B 5%.2024-02-29.csv", "no_date", "A+B 5%", None),
        ("A+B 5%.2024022920240301.csv", "multiple_dates", "A+B 5%", None),
        ("A+B 5%.20230229.csv", "invalid_date", "A+B 5%", None),
    ]
    assert_rows_equal(
        identify_file_names(spark, [row[0] for row in expected], rules), expected
    )


def test_load_rules_reads_csv_and_rejects_duplicate_funds(spark, tmp_path):
    rules_path = tmp_path / "rules.csv"
    rules_path.write_text('fund_name,date_format\n"Elm, Ash",yyyyMMdd\nNew,\n')
    assert_rows_equal(
        load_rules(spark, str(rules_path)), [("Elm, Ash", "yyyyMMdd"), ("New", None)]
    )
    rules_path.write_text("fund_name,date_format\nElm,yyyyMMdd\nElm,dd-MM-yyyy\n")
    with pytest.raises(InvalidSettingsError, match="2 rules for Elm"):
        load_rules(spark, str(rules_path))
