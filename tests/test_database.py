"""Tests for the JDBC-backed store, run against an embedded database."""

from datetime import date
from unittest.mock import patch

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import spark_partition_id

from fundtally.errors import SchemaMismatch
from fundtally.jobs.reference_load import load_reference_data
from fundtally.plans.definitions import build_sql_definition
from fundtally.plans.performance import top_performing_fund
from fundtally.plans.reconciliation import pricing_reconciliation_by_sedol
from fundtally.schemas import POSITIONS_SCHEMA
from fundtally.session import session_settings
from fundtally.sources.database import TRANSACTION_ROWS_SETTING, resolve_database_url
from fundtally.sources.stores import DatabaseStore, FolderStore
from tests.builders import make_df, make_position, make_positions_df, write_store
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
)
from tests.faults import Stopped

KEYED_TABLE_DDL = """
    CREATE TABLE fund_positions (
        "ID" INTEGER GENERATED ALWAYS AS IDENTITY, "FINANCIAL TYPE" VARCHAR(40), "SYMBOL" VARCHAR(40),
        "SECURITY NAME" VARCHAR(400), "SECURITY IDENTIFIER" VARCHAR(40), "PRICE" DOUBLE, "QUANTITY" DOUBLE,
        "REALISED P/L" DOUBLE, "MARKET VALUE" DOUBLE, "FUND NAME" VARCHAR(40), "TIMESTAMP" INTEGER, "YEAR" INTEGER,
        "MONTH" INTEGER, UNIQUE ("FUND NAME", "YEAR", "MONTH", "SYMBOL"))"""


@pytest.fixture
def store(spark):
    store = DatabaseStore(spark, resolve_database_url(spark))
    store.position_table().prepare()
    return store


def test_positions_round_trip_with_parallel_reads_and_predicate_pushdown(spark, store):
    names = [None, "", " padded ", "é𝔷 '\"", "long " * 10_000]
    rows = [
        make_position(security_name=name, price=price)
        for name in names
        for price in (None, -1 / 3, 0.0, 0.1, 1e300)
    ]
    store.position_table().append(make_positions_df(spark, *rows))
    stored_df = store.position_table().read()
    assert sorted(collect_rows(stored_df), key=repr) == sorted(rows, key=repr)
    assert stored_df.rdd.getNumPartitions() > 1
    assert "EqualTo(YEAR,2024)" in get_physical_plan(
        stored_df.filter("report_year = 2024")
    )


def test_task_retry_does_not_duplicate_rows(spark, store):
    original_write = store.database._write
    retried_tables = []

    def write_with_simulated_retry(df, table, mode):
        original_write(df, table, mode)
        if mode == "overwrite" and not retried_tables:
            retried_tables.append(table)
            original_write(df, table, "append")

    with patch.object(store.database, "_write", write_with_simulated_retry):
        store.position_table().append(make_positions_df(spark, make_position()))
    assert retried_tables
    assert_rows_equal(store.position_table().read(), [make_position()])


def test_multi_table_append_is_atomic(spark, store):
    positions_df = make_positions_df(spark, make_position())
    with pytest.raises(Py4JJavaError):
        store.database.append(
            {"fund_positions": positions_df, "no_such_table": positions_df}
        )
    assert store.position_table().read().isEmpty()


def test_query_results_match_between_database_and_folder_stores(
    spark, store, awkward_store
):
    for table in ("fund_positions", "bond_prices", "equity_prices", "bond_reference"):
        store.replace(table, FolderStore(spark, awkward_store).read(table))
    for query in (top_performing_fund, pricing_reconciliation_by_sedol):
        assert_matches_sql(
            query(spark, store.location),
            build_sql_definition(query.__name__),
            awkward_store,
        )


def test_reference_load_overwrites_database_tables(spark, store, tmp_path):
    typed_schema = "price_date date, symbol string, price double"
    store.replace(
        "equity_prices", make_df(spark, typed_schema, [(date(2024, 3, 31), "AAA", 1.0)])
    )
    store.position_table().append(make_positions_df(spark, make_position()))
    quotes = [
        ("3/1/2024", "AAA", 8.0),
        ("3/28/2024", "AAA", 10.0),
        ("3/29/2024", "AAA", None),
    ]
    source = FolderStore(spark, write_store(tmp_path / "raw", equity_prices=quotes))
    counts = load_reference_data(source, store, str(tmp_path / "quarantine"))
    assert_rows_equal(
        counts, [("equity_prices", "loaded", 2), ("equity_prices", "bad_price", 1)]
    )
    assert_rows_equal(
        top_performing_fund(spark, store.location), [(2024, 3, "Alder", 0.25)]
    )


def test_large_append_commits_in_batches_and_resumes_after_crash(spark, store):
    rows = [make_position(price=float(i)) for i in range(50)]
    with session_settings(spark, {TRANSACTION_ROWS_SETTING: "10"}):
        batched_store = DatabaseStore(spark, store.location)
    with patch.object(
        batched_store.database, "finish_appends", side_effect=[None, Stopped]
    ), pytest.raises(Stopped):
        batched_store.position_table().append(make_positions_df(spark, *rows))
    assert 0 < store.position_table().read().count() <= 10
    store.position_table().prepare()
    assert_rows_equal(store.position_table().read(), rows)


def test_reads_are_partitioned_by_index_ranges_covering_the_table(spark, store):
    hot_key_rows = [make_position("Alder", price=float(i)) for i in range(2400)]
    other_rows = [make_position(f"O'Fund {i % 60}", price=None) for i in range(2400)]
    store.position_table().append(
        make_positions_df(spark, *other_rows, *hot_key_rows).coalesce(1)
    )
    predicates = store.database._split(
        "fund_positions", POSITIONS_SCHEMA, ["fund_name", "price"]
    )
    partition_sizes = [
        row_count
        for _, row_count in collect_rows(
            store.position_table().read().groupBy(spark_partition_id()).count()
        )
    ]
    assert all('"FUND NAME"' in predicate for predicate in predicates)
    assert sum(partition_sizes) == 4800 and max(partition_sizes) < 4800 / 3


def test_sqlite_uses_single_connection(spark):
    database = DatabaseStore(spark, "jdbc:sqlite:unopened.db").database
    assert database.connections == 1
    assert database._ranges(
        "fund_positions", ["price"], database.connections, "1 = 1"
    ) == ["1 = 1"]


def test_missing_column_raises_schema_mismatch(spark, store):
    store.replace(
        "equity_prices",
        make_df(spark, "price_date string, ticker string, price double", []),
    )
    with pytest.raises(SchemaMismatch, match="symbol is missing"):
        store.read("equity_prices")
