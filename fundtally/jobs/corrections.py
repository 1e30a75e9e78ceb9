"""Stricter load modes for positions: insert-only and upsert, both keyed by fund, month and instrument."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from fundtally.errors import RejectedInputError
from fundtally.operators.joins import sieve
from fundtally.operators.keys import (
    classify_by_holding,
    contested_holdings,
    latest_delivery_wins,
    sieve_contested,
)
from fundtally.operators.positions import (
    filter_identified_positions,
    with_instrument_id,
)
from fundtally.schemas import FUND_MONTH_KEY, MONTH_KEY
from fundtally.settings import IngestSettings
from fundtally.sources.filesystem import make_folder
from fundtally.sources.partitions import (
    append_new_keys,
    build_month_filter,
    collect_distinct_months,
)
from fundtally.sources.position_table import ParquetPositions, PositionTable
from fundtally.sources.quarantine import NOT_APPENDED, NOT_MERGED, Quarantine
from fundtally.sources.scratch import (
    cached,
    materialize,
    materialize_with_metrics,
    new_scratch_path,
)
from fundtally.streaming.ingestion import Offer, process_offers

_OUTCOME_COUNTS = {
    "appended": "appended",
    "replays": "replay",
    "conflicts": "conflict",
    "keyless": "keyless",
}


def append_new_holdings(
    table: PositionTable, incoming: DataFrame, quarantine: str, strict: bool = False
) -> DataFrame:
    """Append the first row for each holding that is not yet in the table. Existing rows are never modified.

    Replayed rows are skipped. Conflicting and keyless rows are recorded in `quarantine`; with `strict`,
    a conflict raises `RejectedInputError` before anything is written. Returns the count of each outcome
    per file.
    """
    table.prepare()
    incoming, metrics = materialize_with_metrics(
        incoming, "offered", months=f"collect_set(array({', '.join(MONTH_KEY)}))"
    )
    existing = table.read().filter(
        build_month_filter({tuple(month) for month in metrics.months})
    )
    existing, _ = sieve(existing, incoming, FUND_MONTH_KEY)
    possible_duplicates, resolved = sieve_contested(incoming, existing)
    key_collisions = materialize(
        contested_holdings(possible_duplicates, existing), "contested"
    )
    classified = resolved.unionByName(
        materialize(
            classify_by_holding(possible_duplicates, key_collisions), "classified"
        )
    )
    if strict and (conflict := classified.filter("outcome = 'conflict'").first()):
        raise RejectedInputError(
            f"{conflict.file_name}, line {conflict.line_no} conflicts with the row holding its key"
        )
    Quarantine(table.spark, quarantine).add(
        NOT_APPENDED, classified.filter("outcome IN ('conflict', 'keyless')")
    )
    table.append(classified.filter("outcome = 'appended'"))
    return classified.groupBy("file_name").agg(
        *(
            count_if(col("outcome") == outcome).alias(name)
            for name, outcome in _OUTCOME_COUNTS.items()
        )
    )


def merge_corrections(
    table: ParquetPositions, incoming: DataFrame, quarantine: str
) -> None:
    """Upsert the latest delivery of each holding, replacing any existing rows for it.

    Only months with incoming rows are rewritten, and an interrupted merge is safe to rerun.
    Rows without an instrument id are recorded in `quarantine`.
    """
    table.prepare()
    with cached(incoming):
        months = collect_distinct_months(filter_identified_positions(incoming))
        Quarantine(table.spark, quarantine).add(
            NOT_MERGED, with_instrument_id(incoming).filter("instrument_id IS NULL")
        )
        if months:
            existing = table.read_with_origin().filter(build_month_filter(months))
            table.rewrite_months(latest_delivery_wins(incoming, existing), months)


def append_from_folder(
    table: PositionTable, rules: DataFrame, settings: IngestSettings
) -> DataFrame:
    """Run `append_new_holdings` on the drop folder's files that are not yet recorded in the checkpoint."""
    counts_path = new_scratch_path(table.spark, "outcomes")
    make_folder(table.spark, counts_path)

    def append_batch(batch: Offer) -> None:
        outcome_counts = append_new_holdings(
            table, batch.positions, settings.quarantine_folder, settings.strict
        )
        append_new_keys(outcome_counts, counts_path, ["file_name"])

    process_offers(table, rules, settings, append_batch)
    columns = ("file_name string", *(f"{name} bigint" for name in _OUTCOME_COUNTS))
    return table.spark.read.schema(", ".join(columns)).parquet(counts_path)


def merge_from_folder(
    table: ParquetPositions, rules: DataFrame, settings: IngestSettings
) -> None:
    """Run `merge_corrections` on the drop folder's files that are not yet recorded in the checkpoint."""

    def merge_batch(batch: Offer) -> None:
        merge_corrections(table, batch.positions, settings.quarantine_folder)

    process_offers(table, rules, settings, merge_batch)
