"""Table schemas, shared key columns and the column headers used in files and databases."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from fundtally.errors import SchemaMismatch


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_TEXT, _NUMBER = StringType(), DoubleType()

# Fields of a feed file record, in file order.
FEED_FIELDS = _build_schema(
    financial_type=_TEXT,
    symbol=_TEXT,
    security_name=_TEXT,
    security_identifier=_TEXT,
    price=_NUMBER,
    quantity=_NUMBER,
    realised_pl=_NUMBER,
    market_value=_NUMBER,
)

# Position fields derived from the source file name.
FILE_NAME_FIELDS = _build_schema(
    fund_name=_TEXT,
    report_ts=LongType(),
    report_year=IntegerType(),
    report_month=IntegerType(),
)

# Lineage of each record. Sorting by these columns gives delivery order.
LINEAGE_FIELDS = _build_schema(
    arrived_at=TimestampType(), file_name=_TEXT, line_no=LongType()
)

POSITIONS_SCHEMA = StructType(FEED_FIELDS.fields + FILE_NAME_FIELDS.fields)

TABLE_SCHEMAS = {
    "fund_positions": POSITIONS_SCHEMA,
    "feed_files": _build_schema(
        file_name=_TEXT, arrived_at=TimestampType(), csv_text=_TEXT
    ),
    "feed_rules": _build_schema(fund_name=_TEXT, date_format=_TEXT),
    "bond_prices": _build_schema(price_date=_TEXT, isin=_TEXT, price=_NUMBER),
    "equity_prices": _build_schema(price_date=_TEXT, symbol=_TEXT, price=_NUMBER),
    "bond_reference": _build_schema(
        isin=_TEXT,
        sedol=_TEXT,
        security_name=_TEXT,
        country=_TEXT,
        coupon_rate=_NUMBER,
        maturity_date=DateType(),
    ),
    "equity_reference": _build_schema(
        symbol=_TEXT, security_name=_TEXT, country=_TEXT, sector=_TEXT, industry=_TEXT
    ),
}

MONTH_KEY = ("report_year", "report_month")
FUND_MONTH_KEY = ("fund_name", *MONTH_KEY)
INSTRUMENT_MONTH_KEY = ("instrument_id", *MONTH_KEY)
HOLDING_KEY = (*FUND_MONTH_KEY, "instrument_id")
LINEAGE_COLUMNS = tuple(LINEAGE_FIELDS.names)

EQUITIES = "Equities"
GOVERNMENT_BONDS = "Government Bonds"
GOVERNMENT_BOND = "Government Bond"

# Maps column names to the headers used in CSV reports and database tables.
COLUMN_HEADERS = {
    "financial_type": "FINANCIAL TYPE",
    "symbol": "SYMBOL",
    "security_name": "SECURITY NAME",
    "security_identifier": "SECURITY IDENTIFIER",
    "price": "PRICE",
    "quantity": "QUANTITY",
    "realised_pl": "REALISED P/L",
    "market_value": "MARKET VALUE",
    "fund_name": "FUND NAME",
    "report_ts": "TIMESTAMP",
    "report_year": "YEAR",
    "report_month": "MONTH",
    "price_date": "DATETIME",
    "isin": "ISIN",
    "instrument_id": "INSTRUMENT IDENTIFIER",
    "price_break": "PRICE BREAK",
    "rate_of_return": "RATE OF RETURN",
}
_HEADER_TO_COLUMN = {header: name for name, header in COLUMN_HEADERS.items()}


def heading(name: str) -> str:
    """Return the header for a column name, falling back to uppercase with spaces."""
    return COLUMN_HEADERS.get(name, name.upper().replace("_", " "))


def column_name(text: str) -> str:
    """Return the column name for a header, falling back to snake_case."""
    return _HEADER_TO_COLUMN.get(text, text.lower().replace(" ", "_"))


def get_feed_fields(table_schema: StructType) -> StructType:
    """Return the fields of a positions table that come from feed records, in table order."""
    return StructType(
        [field for field in table_schema if field.name not in FILE_NAME_FIELDS.names]
    )


def require_columns(table_name: str, actual: StructType, expected: StructType) -> None:
    """Raise `SchemaMismatch` unless `actual` has every expected column with the expected type."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatch(f"{table_name}: {'; '.join(mismatches)}")
