"""Row-level validation of price and instrument sources before loading the master reference store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from fundtally.operators.joins import lookup_join
from fundtally.operators.prices import DateParser, parse_quote_date

LOADED = "loaded"


def _validate_rows(
    df: DataFrame, key_columns: Sequence[str], error_sql: str
) -> DataFrame:
    """Deduplicate rows, adding the occurrence count (`copies`) and the first occurrence's validation `outcome`."""
    distinct_rows = (
        df.groupBy(*df.columns)
        .agg(count("*").alias("copies"))
        .withColumn("fault", expr(error_sql))
    )
    conflicts = (
        distinct_rows.filter("fault IS NULL")
        .groupBy(*key_columns)
        .agg(count("*").alias("versions"))
        .filter("versions > 1")
    )
    return lookup_join(distinct_rows, conflicts, key_columns, "left").selectExpr(
        *df.columns,
        "copies",
        f"coalesce(fault, if(versions > 1, 'conflict', '{LOADED}')) AS outcome",
    )


def assess_instruments(source: DataFrame, id_column: str) -> DataFrame:
    """Validate instrument static data as `loaded`, `no_id` or `conflict` (different rows with the same ID)."""
    return _validate_rows(source, [id_column], f"if({id_column} <> '', NULL, 'no_id')")


def assess_quotes(
    source: DataFrame, id_column: str, read_date: DateParser
) -> DataFrame:
    """Validate quotes as `loaded`, `no_id`, `bad_date`, `bad_price` or `conflict` (prices differ for an ID and date).

    `price_date` is parsed to a date; unparseable values are preserved in `unreadable_date`.
    """
    quotes = source.withColumn("date", parse_quote_date(source, read_date)).selectExpr(
        "date AS price_date",
        id_column,
        "price",
        "if(date IS NULL, string(price_date), NULL) AS unreadable_date",
    )
    error_sql = f"""CASE WHEN coalesce({id_column}, '') = '' THEN 'no_id'
                     WHEN price_date IS NULL THEN 'bad_date'
                     WHEN coalesce(price, 0) <= 0 THEN 'bad_price' END"""
    return _validate_rows(quotes, [id_column, "price_date"], error_sql)


def flag_duplicates(assessed_rows: DataFrame) -> DataFrame:
    """Split the duplicates of each `loaded` or `conflict` row into a separate row with the outcome `repeat`."""
    split_sql = f"""inline(if(copies > 1 AND outcome IN ('{LOADED}', 'conflict'),
                          array(struct(outcome, 1L AS copies), struct('repeat' AS outcome, copies - 1 AS copies)),
                          array(struct(outcome, copies))))"""
    return assessed_rows.selectExpr(
        *assessed_rows.drop("outcome", "copies").columns, split_sql
    )
