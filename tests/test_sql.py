"""Tests for user SQL statements and views persisted in a store."""

import pytest
from pyspark.errors import AnalysisException

from fundtally.cli import JOB_FAILED, main
from fundtally.errors import InvalidSettingsError
from fundtally.jobs.sql_reports import define_view, run_statement
from fundtally.sources.stores import FolderStore
from tests.builders import add_rows, list_data_files, make_position, write_store
from tests.comparison import assert_rows_equal


@pytest.fixture
def store(tmp_path) -> str:
    return write_store(
        tmp_path / "store",
        fund_positions=[make_position()],
        bond_prices=[("2024-03-01", "XB01", 99.0)],
    )


def test_view_persists_across_commands_and_reflects_new_quotes(spark, store, tmp_path):
    view_sql = "SELECT instrument_id, max_by(price, price_ts) AS close FROM instrument_pricing GROUP BY ALL;"
    assert (
        main(
            [
                "define-view",
                "--store",
                store,
                "--name",
                "closes",
                "--statement",
                view_sql,
            ]
        )
        == 0
    )
    add_rows(
        store, "equity_prices", [("3/1/2024", "AAA", 8.0), ("3/28/2024", "AAA", 9.0)]
    )
    join_sql = "SELECT fund_name, price - close AS gap FROM fund_positions JOIN closes ON symbol = instrument_id"
    assert (
        main(
            [
                "sql",
                "--store",
                store,
                "--statement",
                join_sql,
                "--output",
                f"{tmp_path}/out.parquet",
            ]
        )
        == 0
    )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/out.parquet"), [("Alder", 1.0)])


@pytest.mark.parametrize(
    "faulty",
    [
        "SELECT * FROM nowhere",
        "SELECT 1 / (price - 99) AS ratio FROM bond_prices",
        "DROP VIEW instrument_pricing",
    ],
)
def test_invalid_statement_fails_and_preserves_previous_output(
    spark, store, tmp_path, faulty
):
    command = ["sql", "--store", store, "--output", f"{tmp_path}/out", "--statement"]
    assert main([*command, "SELECT * FROM instrument_pricing"]) == 0
    previous_files = list_data_files(tmp_path)
    assert main([*command, faulty]) == JOB_FAILED
    assert list_data_files(tmp_path) == previous_files


def test_breaking_view_definitions_are_rejected(spark, store):
    folder_store = FolderStore(spark, store)
    define_view(folder_store, "first_view", "SELECT price FROM bond_prices")
    define_view(folder_store, "second_view", "SELECT price FROM first_view")
    for breaking_sql in (
        "SELECT isin FROM bond_prices",
        "SELECT price FROM second_view",
    ):
        with pytest.raises(AnalysisException):
            define_view(folder_store, "first_view", breaking_sql)
    with pytest.raises(InvalidSettingsError):
        define_view(folder_store, "bond_prices", "SELECT 1")
    define_view(
        folder_store, "first_view", "SELECT price + 1 AS price FROM bond_prices"
    )
    assert_rows_equal(
        run_statement(spark, store, "SELECT * FROM second_view"), [(100.0,)]
    )
