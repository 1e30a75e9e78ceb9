"""Streaming jobs for monthly prices, price break alerts and reconciliation.

Each job resumes from the checkpoint in `folder`, processes all available data and returns the stored table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtally.operators.feeds import offered_positions
from fundtally.operators.joins import lookup_join
from fundtally.operators.positions import with_instrument_id, with_month_prices
from fundtally.operators.prices import (
    PRICE_MONTH,
    rename_to_report_month,
    filter_dated_quotes,
    merge_month_prices,
    month_prices,
)
from fundtally.operators.reconciliation import is_material
from fundtally.schemas import FUND_MONTH_KEY, HOLDING_KEY, INSTRUMENT_MONTH_KEY
from fundtally.session import get_shuffle_partitions
from fundtally.sources.filesystem import exists, read_text, write_new_text
from fundtally.sources.scratch import materialize
from fundtally.streaming.maintained_table import MaintainedTable
from fundtally.streaming.runner import append_until_drained

# Each position's contribution to its fund's metrics, weighted by its row count (`copies`).
_RECONCILIATION_EXPRESSIONS = {
    "matched_positions": "if(close IS NOT NULL, copies, 0)",
    "waiting_positions": "if(close IS NULL, copies, 0)",
    "breaks": "if(price_break <> 0, copies, 0)",
    "gross_break": "coalesce(abs(price_break) * copies, 0)",
}


def maintain_month_prices(quote_stream: DataFrame, folder: str) -> DataFrame:
    """Update `month_prices` incrementally, accepting arbitrarily late and out-of-order quotes."""
    schema_ddl = """price_year int, price_month int, instrument_id string,
                 bom_date date, bom_price double, eom_date date, eom_price double, quotes bigint"""
    table = MaintainedTable(
        folder,
        schema_ddl,
        month_prices,
        merge_month_prices,
        merge_month_prices,
        PRICE_MONTH,
    )
    return table.catch_up(quote_stream)


def raise_break_alerts(
    file_stream: DataFrame, rules_df: DataFrame, quotes_df: DataFrame, folder: str
) -> DataFrame:
    """Append an alert for each incoming line with a material price break, including lines in resent files."""
    closing_prices_df = materialize(
        month_prices(quotes_df).select(*PRICE_MONTH, "instrument_id", "eom_price"),
        "month-prices",
    )
    alerts_df = (
        with_month_prices(offered_positions(file_stream, rules_df), closing_prices_df)
        .selectExpr(
            "file_name",
            *HOLDING_KEY,
            "price AS fund_price",
            "eom_price AS ref_price",
            "price - eom_price AS price_break",
        )
        .filter(is_material())
    )
    table_path = f"{folder}/table"
    append_until_drained(alerts_df, table_path, f"{folder}/checkpoint")
    return alerts_df.sparkSession.read.schema(alerts_df.schema).parquet(table_path)


def _summarise_events(events: DataFrame) -> DataFrame:
    return events.groupBy("bucket", "is_quote", *HOLDING_KEY, "fund_price").agg(
        F.sum("copies").alias("copies"), F.max("close").alias("close")
    )


def _reconcile_summaries(summaries: DataFrame) -> DataFrame:
    closing_prices_df = (
        summaries.filter("is_quote")
        .groupBy(*INSTRUMENT_MONTH_KEY)
        .agg(F.max("close").alias("close"))
    )
    return (
        lookup_join(
            summaries.filter("NOT is_quote").drop("close"),
            closing_prices_df,
            INSTRUMENT_MONTH_KEY,
            "left",
        )
        .withColumn("price_break", F.expr("fund_price - close.price"))
        .groupBy("bucket", *FUND_MONTH_KEY)
        .agg(
            *(
                F.expr(f"sum({expr}) AS {name}")
                for name, expr in _RECONCILIATION_EXPRESSIONS.items()
            )
        )
    )


def _sum_bucket_subtotals(subtotals: DataFrame) -> DataFrame:
    return subtotals.groupBy(*FUND_MONTH_KEY).agg(
        *(F.sum(name).alias(name) for name in _RECONCILIATION_EXPRESSIONS)
    )


def _resolve_bucket_count(
    spark: SparkSession, folder: str, requested_count: int
) -> int:
    """Return the bucket count stored in `folder`, saving `requested_count` on the first run."""
    if not exists(spark, metadata_path := f"{folder}/buckets"):
        write_new_text(spark, metadata_path, str(requested_count))
    return int(read_text(spark, metadata_path))


def maintain_reconciliation(
    position_stream: DataFrame,
    quote_stream: DataFrame,
    folder: str,
    num_buckets: int | None = None,
) -> DataFrame:
    """Update matched and unmatched position counts and price breaks per fund and month.

    Either input may arrive first: a position is unmatched until it has a quote for its month, and a later
    quote updates its break. The streams are unioned, so they share one checkpoint and stay in sync.

    State is hash-partitioned by instrument, so a late quote recomputes only its own bucket and month.
    `num_buckets` is fixed on the first run and defaults to the shuffle partition count or 64, whichever is lower.
    """
    spark = position_stream.sparkSession
    num_buckets = _resolve_bucket_count(
        spark, folder, num_buckets or min(get_shuffle_partitions(spark), 64)
    )
    positions_df = with_instrument_id(position_stream).selectExpr(
        "false AS is_quote", *HOLDING_KEY, "price AS fund_price"
    )
    quotes_df = rename_to_report_month(filter_dated_quotes(quote_stream)).selectExpr(
        "true AS is_quote", *INSTRUMENT_MONTH_KEY, "struct(price_date, price) AS close"
    )
    schema_ddl = """fund_name string, report_year int, report_month int,
                 matched_positions bigint, waiting_positions bigint, breaks bigint, gross_break double"""
    events = positions_df.unionByName(quotes_df, allowMissingColumns=True).selectExpr(
        "*",
        "1 AS copies",
        f"int(pmod(xxhash64(instrument_id), {num_buckets})) AS bucket",
    )
    table = MaintainedTable(
        folder,
        schema_ddl,
        _summarise_events,
        _summarise_events,
        _sum_bucket_subtotals,
        subtotal=_reconcile_summaries,
    )
    return table.catch_up(events)
