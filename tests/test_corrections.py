"""Tests for appending new holdings by key and upserting corrected files."""

import pytest

from fundtally.errors import RejectedInputError
from fundtally.jobs.corrections import append_new_holdings, merge_corrections
from fundtally.schemas import LINEAGE_FIELDS, POSITIONS_SCHEMA
from fundtally.sources import position_table
from tests.builders import (
    make_arrival_time,
    make_bond_position,
    list_data_files,
    make_df,
    make_position,
    make_positions_df,
)
from tests.comparison import assert_rows_equal
from tests.faults import Stopped, crash_before

STORED_POSITIONS = [
    make_position(price=1.0),
    make_bond_position(price=2.0),
    make_bond_position(price=3.0),
    make_bond_position(code=None),
    make_position(month=(2024, 2)),
]


def incoming_positions_frame(spark, *files: tuple[str, int, list[tuple]]):
    """Build a positions DataFrame with lineage columns from (file name, arrival hour, rows) tuples."""
    records = [
        (*row, make_arrival_time(hour), file_name, line_number)
        for file_name, hour, rows in files
        for line_number, row in enumerate(rows, 2)
    ]
    return make_df(
        spark, f"{POSITIONS_SCHEMA.toDDL()}, {LINEAGE_FIELDS.toDDL()}", records
    )


@pytest.fixture
def table(spark, tmp_path):
    return position_table.copy_positions(
        make_positions_df(spark, *STORED_POSITIONS), str(tmp_path / "positions")
    )


@pytest.fixture
def quarantine(tmp_path):
    return str(tmp_path / "quarantine")


def test_strict_append_writes_nothing_on_conflict(spark, table, quarantine, tmp_path):
    files_before = list_data_files(tmp_path)
    with pytest.raises(RejectedInputError, match="line 3"):
        append_new_holdings(
            table,
            incoming_positions_frame(
                spark, ("one", 0, [make_position(symbol="NEW"), make_bond_position()])
            ),
            quarantine,
            strict=True,
        )
    assert list_data_files(tmp_path) == files_before


def test_merge_replaces_existing_lots_only_with_newer_records(spark, table, quarantine):
    lots = [
        make_bond_position(code=code, price=price)
        for code in ("KEPT", "NEWER", "FIXED")
        for price in (1.0, 2.0)
    ]
    table.append(incoming_positions_frame(spark, ("loaded", 5, lots)))
    corrections_df = incoming_positions_frame(
        spark,
        ("old", 0, [make_bond_position(code="NEWER")]),
        ("fix", 9, [make_bond_position(code="FIXED")]),
    )
    merge_corrections(table, corrections_df, quarantine)
    assert_rows_equal(
        table.read(), [*STORED_POSITIONS, *lots[:4], make_bond_position(code="FIXED")]
    )


def test_interrupted_merge_reads_consistently_and_is_recovered_by_next_job(
    spark, table, quarantine
):
    expected = [make_position(price=9.0), *STORED_POSITIONS[1:]]
    with crash_before(position_table, "replace_months"), pytest.raises(Stopped):
        merge_corrections(
            table, incoming_positions_frame(spark, ("fix", 0, expected[:1])), quarantine
        )
    assert_rows_equal(table.read(), expected)
    table.prepare()
    assert_rows_equal(
        spark.read.parquet(table.path).select(*POSITIONS_SCHEMA.names), expected
    )


def test_value_shifted_to_adjacent_column_is_a_conflict(spark, table, quarantine):
    rows = [
        make_bond_position(code="XB02", price=None, quantity=5.0),
        make_bond_position(code="XB02", price=5.0, quantity=None),
    ]
    rows += [
        make_bond_position(code="XB03", price=0.0),
        make_bond_position(code="XB03", price=-0.0),
    ]
    assert_rows_equal(
        append_new_holdings(
            table, incoming_positions_frame(spark, ("one", 0, rows)), quarantine
        ),
        [("one", 2, 1, 1, 0)],
    )
