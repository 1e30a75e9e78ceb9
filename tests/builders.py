"""Test builders for rows, DataFrames, stores and drop folders. All funds, instruments and prices are synthetic."""

import calendar
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundtally.operators.prices import combine_quotes
from fundtally.schemas import TABLE_SCHEMAS

HEADER = (
    "FINANCIAL TYPE,SYMBOL,SECURITY NAME,ISIN,PRICE,QUANTITY,REALISED P/L,MARKET VALUE"
)
FIRST_ARRIVAL = datetime(2024, 12, 2, 9, tzinfo=UTC)


def make_position(
    fund: str = "Alder",
    symbol: str | None = "AAA",
    month: tuple[int, int] = (2024, 3),
    **overrides,
) -> tuple:
    """Build a `fund_positions` row, defaulting to one unit of an equity priced at 10."""
    row = {
        "financial_type": "Equities",
        "symbol": symbol,
        "security_name": None,
        "security_identifier": None,
        "price": 10.0,
        "quantity": 1.0,
        "realised_pl": 0.0,
        "market_value": 10.0,
        "fund_name": fund,
        "report_ts": calendar.timegm((*month, 28, 0, 0, 0)),
        "report_year": month[0],
        "report_month": month[1],
    }
    assert overrides.keys() <= row.keys()
    return tuple((row | overrides).values())


def make_bond_position(
    fund: str = "Alder",
    code: str | None = "XB01",
    month: tuple[int, int] = (2024, 3),
    **overrides,
) -> tuple:
    return make_position(
        fund,
        None,
        month,
        financial_type="Government Bond",
        security_identifier=code,
        **overrides,
    )


def make_equity_line(symbol: str, price: float | str = 10) -> str:
    return f"Equities,{symbol},,,{price},1,0,10"


def make_bond_line(code: str, price: float = 10) -> str:
    return f"Government Bond,,,{code},{price},1,0,10"


def make_file_text(*lines: str) -> str:
    return "".join(f"{line}\n" for line in (HEADER, *lines))


def make_arrival_time(hours: float) -> datetime:
    return FIRST_ARRIVAL + timedelta(hours=hours)


def _make_arrow_table(table_or_ddl: str, rows: list[tuple]) -> pa.Table:
    schema = to_arrow_schema(
        TABLE_SCHEMAS.get(table_or_ddl) or StructType.fromDDL(table_or_ddl)
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, table_or_ddl: str, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame whose schema is given by a store table name or a DDL string."""
    return spark.createDataFrame(_make_arrow_table(table_or_ddl, rows))


def make_positions_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return make_df(spark, "fund_positions", list(rows))


def make_quotes_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build a typed price history from (`yyyy-MM-dd` string, instrument ID, price) tuples."""
    return combine_quotes(
        make_df(spark, "bond_prices", list(rows)), make_df(spark, "equity_prices", [])
    )


def add_rows(store_path: Path | str, table: str, rows: list[tuple]) -> None:
    """Append rows to a table as a single Parquet file."""
    folder = Path(store_path, f"{table}.parquet")
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _make_arrow_table(table, rows),
        folder / f"part-{len(os.listdir(folder))}.parquet",
    )


def write_store(folder: Path, **tables: list[tuple]) -> str:
    """Write a folder store with the given rows and return its path. Unspecified tables are empty."""
    for table in TABLE_SCHEMAS:
        add_rows(folder, table, tables.get(table, []))
    return str(folder)


def write_drop_file(folder: Path | str, name: str, text: str, hours: float = 0) -> None:
    """Write a file to a drop folder and set its modification time to `hours` after `FIRST_ARRIVAL`."""
    path = Path(folder, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    os.utime(path, (make_arrival_time(hours).timestamp(),) * 2)


def list_data_files(folder: Path | str) -> set[Path]:
    return set(Path(folder).rglob("part-*"))
