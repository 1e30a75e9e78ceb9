"""Streaming results match the batch results regardless of batching, row order and restarts."""

import random
from collections.abc import Iterator
from pathlib import Path

import pytest

from fundtally.plans import streams
from fundtally.plans.definitions import build_sql_definition
from fundtally.sources.stores import FolderStore
from fundtally.streaming import maintained_table
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    add_rows,
    list_data_files,
    make_position,
    make_positions_df,
    write_store,
)
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.faults import Stopped, crash_after, crash_before

PRICE_TABLES = ("bond_prices", "equity_prices")


def populate_store_incrementally(
    store_dir: Path, streamed_tables: tuple[str, ...], parts: int
) -> Iterator[str]:
    """Write the edge-case store, yielding its path after each batch of randomly ordered `streamed_tables` rows."""
    tables = generate_edge_case_tables()
    shuffled_rows = {
        table: random.Random(4).sample(tables[table], len(tables[table]))
        for table in streamed_tables
    }
    store = write_store(
        store_dir,
        **{
            table: rows
            for table, rows in tables.items()
            if table not in streamed_tables
        },
    )
    for batch_index in range(parts):
        for table, rows in shuffled_rows.items():
            add_rows(store, table, rows[batch_index::parts])
        yield store


@pytest.mark.parametrize(
    ("query", "streamed"),
    [
        (streams.stream_month_prices, PRICE_TABLES),
        (streams.stream_top_funds, ("fund_positions",)),
        (streams.stream_reconcile_both_sides, ("fund_positions", *PRICE_TABLES)),
        (streams.stream_feed_arrivals, ("feed_files",)),
        (streams.stream_distinct_deliveries, ("feed_files",)),
    ],
)
def test_stream_matches_sql_after_mid_batch_crash_and_late_rows(
    spark, tmp_path, query, streamed
):
    stages = populate_store_incrementally(tmp_path / "store", streamed, parts=3)
    output_dir = str(tmp_path / "live")
    query(spark, next(stages), output_dir)
    with crash_after(maintained_table.MaintainedTable, "_take_in"), pytest.raises(
        Stopped
    ):
        query(spark, next(stages), output_dir)
    store = next(stages)
    assert_matches_sql(
        query(spark, store, output_dir), build_sql_definition(query.__name__), store
    )


def test_late_quote_recomputes_only_its_bucket_and_state_stays_bounded(spark, tmp_path):
    positions = [make_position(symbol=f"S{i}") for i in range(40)]
    store = write_store(tmp_path / "store", fund_positions=positions)
    output_dir = tmp_path / "live"
    streams.stream_reconcile_both_sides(spark, store, str(output_dir))
    initial_files = list_data_files(output_dir / "balances")
    for day in range(1, 5):
        add_rows(store, "equity_prices", [(f"3/{day}/2024", "S0", float(day))])
        reconciled_df = streams.stream_reconcile_both_sides(
            spark, store, str(output_dir)
        )
        assert_rows_equal(reconciled_df, [("Alder", 2024, 3, 1, 39, 1, 10 - day)])
        (updated_bucket,) = {
            path.parents[1]
            for path in list_data_files(output_dir / "balances") - initial_files
        }
        # Corrupt the other buckets so that any later read of them fails.
        for path in initial_files:
            if not path.is_relative_to(updated_bucket):
                path.write_bytes(b"made unreadable for this test")
    assert (
        len(initial_files) > 4
        and len(list(output_dir.rglob("slot=*"))) == len(initial_files) + 1
    )


def test_alerts_are_not_duplicated_after_restart(spark, tmp_path):
    for store in populate_store_incrementally(
        tmp_path / "store", ("feed_files",), parts=2
    ):
        alerts_df = streams.stream_price_break_alerts(
            spark, store, str(tmp_path / "live")
        )
    assert_matches_sql(
        alerts_df, build_sql_definition("stream_price_break_alerts"), store
    )


def test_top_funds_tracks_positions_table_and_rewrites_only_affected_months(
    spark, tmp_path
):
    store = str(tmp_path / "store")
    output_dir = str(tmp_path / "board")
    add_rows(store, "bond_prices", [])
    add_rows(
        store, "equity_prices", [("2/1/2024", "AAA", 8.0), ("3/1/2024", "AAA", 8.0)]
    )
    table = FolderStore(spark, store).position_table()
    table.prepare()
    table.append(
        make_positions_df(
            spark, make_position(month=(2024, 2)), make_position(realised_pl=4.0)
        )
    )
    february = (2024, 2, "Alder", 1, 0.0)
    march = (2024, 3, "Alder", 1, 0.5)
    assert_rows_equal(
        streams.stream_top_funds(spark, store, output_dir), [february, march]
    )
    february_files = list_data_files(
        f"{output_dir}/table/report_year=2024/report_month=2"
    )

    # This brings March's start value to zero, so its return is undefined.
    table.append(make_positions_df(spark, make_position(quantity=-1.0)))
    with crash_before(maintained_table, "replace_months"), pytest.raises(Stopped):
        streams.stream_top_funds(spark, store, output_dir)
    assert_rows_equal(streams.stream_top_funds(spark, store, output_dir), [february])
    assert february_files and february_files <= list_data_files(output_dir)
