"""Build the master reference store from raw price and instrument tables. Every row is loaded or quarantined."""

from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from fundtally.errors import InvalidSettingsError
from fundtally.functions.dates import parse_iso_date, parse_month_first_date
from fundtally.operators.copies import explode_copies
from fundtally.operators.validation import (
    LOADED,
    assess_instruments,
    assess_quotes,
    flag_duplicates,
)
from fundtally.schemas import TABLE_SCHEMAS
from fundtally.sources.quarantine import Quarantine
from fundtally.sources.scratch import materialize
from fundtally.sources.stores import FolderStore, Store, check_destinations

_TABLE_VALIDATORS = {
    "bond_prices": partial(assess_quotes, id_column="isin", read_date=parse_iso_date),
    "equity_prices": partial(
        assess_quotes, id_column="symbol", read_date=parse_month_first_date
    ),
    "bond_reference": partial(assess_instruments, id_column="isin"),
    "equity_reference": partial(assess_instruments, id_column="symbol"),
}


def load_reference_data(source: Store, target: Store, quarantine: str) -> DataFrame:
    """Overwrite the four reference tables in `target` with the valid rows from `source`, with dates parsed.

    Rejected rows are written, with their `outcome`, to a table of the same name under `quarantine`. Returns
    the `row_count` per `source_table` and outcome, computed from the written data.
    """
    if source.location == target.location:
        raise InvalidSettingsError(
            "the reference data cannot be loaded into the store that it comes from"
        )
    is_folder_store = isinstance(target, FolderStore)
    check_destinations(
        source,
        quarantine,
        *(map(target.path, _TABLE_VALIDATORS) if is_folder_store else ())
    )
    with_session = inheritable_thread_target(source.spark)
    # Load small and large tables concurrently, except into a database, where their locks could conflict.
    with ThreadPoolExecutor(len(_TABLE_VALIDATORS) if is_folder_store else 1) as pool:
        for check_future in [
            pool.submit(with_session(source.check), table)
            for table in _TABLE_VALIDATORS
        ]:
            check_future.result()
        load_table = partial(_load_table, source, target, quarantine=quarantine)
        load_futures = [
            pool.submit(copy_context().run, with_session(load_table), table)
            for table in _TABLE_VALIDATORS
        ]
        outcomes = reduce(
            DataFrame.unionByName, (future.result() for future in load_futures)
        )
    return outcomes.groupBy("source_table", "outcome").agg(
        count("*").alias("row_count")
    )


def _load_table(source: Store, target: Store, table: str, quarantine: str) -> DataFrame:
    quarantine_store = Quarantine(target.spark, quarantine)
    classified = materialize(
        flag_duplicates(_TABLE_VALIDATORS[table](source.read(table))), "assessed"
    )
    valid_rows = classified.filter(col("outcome") == LOADED).select(
        *TABLE_SCHEMAS[table].names
    )
    # Sorting on the first column orders quotes by date, which enables data skipping when reading recent ones.
    target.replace(table, valid_rows.sortWithinPartitions(valid_rows.columns[0]))
    quarantine_store.replace(
        table, explode_copies(classified.filter(col("outcome") != LOADED))
    )
    return (
        target.read(table)
        .select(lit(LOADED).alias("outcome"))
        .unionByName(quarantine_store.read(table, classified.select("outcome").schema))
        .withColumn("source_table", lit(table))
    )
