"""Tests for published reports and statements, the persisted reconciliation and the master reference store."""

import csv
from unittest.mock import DEFAULT, patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from fundtally.errors import SchemaMismatch
from fundtally.jobs.late_prices import (
    read_reconciliation,
    refresh_reconciliation,
    write_reconciliation,
)
from fundtally.plans.reports import fund_break_statements, pricing_reconciliation_report
from fundtally.sources import filesystem
from fundtally.sources.position_table import copy_positions
from fundtally.sources.stores import FolderStore
from tests.builders import (
    list_data_files,
    make_position,
    make_positions_df,
    make_quotes_df,
    write_store,
)
from tests.comparison import assert_rows_equal
from tests.faults import Stopped

QUOTES = [("3/1/2024", "AAA", 8.0), ("3/28/2024", "AAA", 10.0)]


def read_csv_files(folder) -> list[list[list[str]]]:
    return [
        list(csv.reader(path.read_text(encoding="utf-8").splitlines()))
        for path in list_data_files(folder)
    ]


def test_writes_one_sorted_statement_per_fund_and_removes_stale_ones(spark, tmp_path):
    holdings = [
        (month, symbol)
        for month in ((2023, 12), (2024, 2), (2024, 10))
        for symbol in ("B", "a")
    ]
    quotes = [(f"{month}/1/{year}", symbol, 5.0) for (year, month), symbol in holdings]
    for folder, funds in (("old", ["Gone"]), ("new", ["A/B", "a/b"])):
        rows = [
            make_position(fund, symbol, month)
            for month, symbol in reversed(holdings)
            for fund in funds
        ]
        rows.append(make_position("Accurate", "B", (2024, 2), price=5.04))
        store = write_store(
            tmp_path / folder, fund_positions=rows, equity_prices=quotes
        )
        fund_break_statements(spark, store, str(tmp_path / "statements"))
    statements = sorted(
        [(row[0], *row[2:5]) for row in rows[1:]]
        for rows in read_csv_files(tmp_path / "statements")
    )
    assert statements == [
        [(fund, symbol, *map(str, month)) for month, symbol in holdings]
        for fund in funds
    ]


def test_late_prices_recompute_only_affected_months(spark, tmp_path):
    path = str(tmp_path / "reconciliation")
    march_rows = [make_position(), make_position(price=None), make_position(symbol="B")]
    positions = make_positions_df(spark, make_position(month=(2024, 2)), *march_rows)
    initial_quotes = make_quotes_df(
        spark, ("2024-02-05", "AAA", 7.0), ("2024-03-05", "AAA", 8.0)
    )
    late_quotes = make_quotes_df(
        spark, ("2024-03-28", "AAA", 9.0), ("2024-03-01", "B", 10.0)
    )
    write_reconciliation(positions, initial_quotes, path)
    february_files = list_data_files(f"{path}/report_year=2024/report_month=2")

    changes = refresh_reconciliation(
        positions, initial_quotes.union(late_quotes), late_quotes, path
    )
    assert_rows_equal(
        changes.select(changes.columns[3:]),
        [("AAA", "changed", 2.0, 1.0), ("B", "added", None, 0.0)],
    )
    assert_rows_equal(
        refresh_reconciliation(
            positions, initial_quotes.union(late_quotes), late_quotes, path
        ),
        [],
    )
    assert_rows_equal(
        read_reconciliation(spark, path).select("price_break"),
        [(3.0,), (1.0,), (None,), (0.0,)],
    )
    assert february_files and february_files <= list_data_files(path)


@pytest.mark.parametrize("table", ["equity_prices", "fund_positions"])
def test_schema_mismatch_fails_report_and_preserves_previous_output(
    spark, tmp_path, table
):
    store = write_store(
        tmp_path / "store", fund_positions=[make_position()], equity_prices=QUOTES
    )
    pricing_reconciliation_report(spark, store, str(tmp_path / "report"))
    previous_report = read_csv_files(tmp_path / "report")
    renamed = pq.read_table(f"{store}/{table}.parquet/part-0.parquet").rename_columns(
        {"symbol": "ticker"}
    )
    pq.write_table(renamed, f"{store}/{table}.parquet/part-1.parquet")
    with pytest.raises(SchemaMismatch, match="symbol is missing"):
        pricing_reconciliation_report(spark, store, str(tmp_path / "report"))
    assert read_csv_files(tmp_path / "report") == previous_report


def test_prepare_recovers_table_after_crash_between_renames(spark, tmp_path):
    table = FolderStore(
        spark, write_store(tmp_path / "store", fund_positions=[make_position()])
    ).position_table()
    fail_last_rename = {
        "wraps": filesystem._rename,
        "side_effect": [DEFAULT, DEFAULT, Stopped],
    }
    with patch.object(filesystem, "_rename", **fail_last_rename), pytest.raises(
        Stopped
    ):
        table.prepare()
    table.prepare()
    assert_rows_equal(table.read(), [make_position()])
