"""Spark SQL access to a store's tables, combined quote history and saved views."""

import re

from pyspark.sql import DataFrame, SparkSession

from fundtally.datasets import Datasets
from fundtally.errors import InvalidSettingsError
from fundtally.functions.dates import SECONDS_PER_DAY
from fundtally.schemas import EQUITIES, GOVERNMENT_BOND, TABLE_SCHEMAS
from fundtally.sources.stores import FolderStore

QUOTES_VIEW = "instrument_quotes"
PRICING_VIEW = "instrument_pricing"

PRICING_VIEW_SQL = f"""
SELECT if(financial_type = '{EQUITIES}', '{EQUITIES}', '{GOVERNMENT_BOND}') AS financial_type, instrument_id, price,
       bigint(unix_date(price_date)) * {SECONDS_PER_DAY} AS price_ts,
       day(price_date) AS price_day, month(price_date) AS price_month, year(price_date) AS price_year
FROM {QUOTES_VIEW}
"""


def _execute_query(session: SparkSession, statement: str) -> DataFrame:
    # Only queries parse inside parentheses, so wrapping the statement rejects DDL and DML.
    return session.sql(f"(\n{statement.strip().removesuffix(';')}\n)")


def create_sql_session(spark: SparkSession, store: str) -> SparkSession:
    """Create a session with the store's current tables and views registered as temporary views."""
    datasets = Datasets(spark.newSession(), store)
    existing_tables = [table for table in TABLE_SCHEMAS if datasets.store.has(table)]
    for table in existing_tables:
        (
            datasets.positions
            if table == "fund_positions"
            else datasets.store.read(table)
        ).createTempView(table)
    views = datasets.store.views()
    if {"bond_prices", "equity_prices"} <= set(existing_tables):
        datasets.quotes.createTempView(QUOTES_VIEW)
        views = {PRICING_VIEW: PRICING_VIEW_SQL} | views
    for name, statement in views.items():
        _execute_query(datasets.store.spark, statement).createTempView(name)
    return datasets.store.spark


def define_view(store: FolderStore, name: str, statement: str) -> None:
    """Validate a view and save it in the store for later sessions. It may reference views first defined before it."""
    if not re.fullmatch("[a-z][a-z0-9_]*", name) or name in (
        *TABLE_SCHEMAS,
        QUOTES_VIEW,
    ):
        raise InvalidSettingsError(f"{name} cannot be the name of a view")
    session = create_sql_session(store.spark, store.location)
    view_names = [PRICING_VIEW, *store.views(), name]
    for view_to_drop in view_names[view_names.index(name) :]:
        session.catalog.dropTempView(view_to_drop)
    for view, definition in (store.views() | {name: statement}).items():
        _execute_query(session, definition).createOrReplaceTempView(view)
    store.keep_view(name, statement)


def run_statement(spark: SparkSession, store: str, statement: str) -> DataFrame:
    """Run a Spark SQL query against the views from `create_sql_session`. Non-query statements raise an error."""
    return _execute_query(create_sql_session(spark, store), statement)
