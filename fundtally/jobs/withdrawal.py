"""Roll back the ingestion of faulty files from the positions table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by, struct

from fundtally.operators.joins import salted_lookup_join, sieve
from fundtally.operators.keys import SYMBOL_KEY
from fundtally.schemas import LINEAGE_COLUMNS
from fundtally.sources.partitions import (
    append_new_keys,
    build_month_filter,
    collect_distinct_months,
)
from fundtally.sources.position_table import ParquetPositions
from fundtally.sources.quarantine import REJECTED_LINES, Quarantine
from fundtally.sources.scratch import materialize


def withdraw_files(
    table: ParquetPositions, files: DataFrame, quarantine: Quarantine
) -> DataFrame:
    """Delete rows loaded from the files in `file_name` and admit the lines rejected as their duplicates.

    Each deleted (fund, month, symbol) key is backfilled with the first rejected line in `quarantine`
    whose file is not withdrawn. Withdrawn files are recorded so that later loads skip them. Only
    affected months are rewritten, and an interrupted withdrawal is safe to rerun. This only rolls back
    ingestion; rows overwritten by a merge are not restored.

    Returns the change log of all lines `removed` or `admitted` (`change_kind`) by any withdrawal.
    """
    table.prepare()
    table.note_withdrawn(files)
    positions = table.read_with_origin()
    withdrawn = table.withdrawn_files()
    candidates, unaffected = sieve(positions, withdrawn, ["file_name"])
    removed = materialize(
        salted_lookup_join(candidates, withdrawn, ["file_name"], "left_semi"),
        "removed-rows",
    )
    months = collect_distinct_months(removed)
    rejected = quarantine.read(REJECTED_LINES, positions.schema).filter(
        build_month_filter(months)
    )
    admitted = materialize(
        _find_replacement_rows(
            rejected.join(withdrawn, "file_name", "left_anti"), removed
        ),
        "admitted-lines",
    )

    # Write the change log first, because the changes cannot be recomputed once they are applied.
    change_log_path = f"{table.path}/_withdrawals/changes"
    changes = removed.selectExpr("*", "'removed' AS change_kind")
    changes = changes.unionByName(admitted.selectExpr("*", "'admitted' AS change_kind"))
    append_new_keys(changes, change_log_path, ["file_name", "line_no", "change_kind"])
    if months:
        retained = unaffected.unionByName(
            salted_lookup_join(candidates, withdrawn, ["file_name"], "left_anti")
        )
        table.rewrite_months(
            retained.filter(build_month_filter(months)).unionByName(admitted), months
        )
    return table.spark.read.schema(changes.schema).parquet(change_log_path)


def _find_replacement_rows(rejected: DataFrame, removed: DataFrame) -> DataFrame:
    """Return the first rejected line, in lineage order, for each key in `removed`."""
    first_per_key = rejected.groupBy(*SYMBOL_KEY).agg(
        min_by(struct(*rejected.columns), struct(*LINEAGE_COLUMNS)).alias("line")
    )
    return first_per_key.join(removed, list(SYMBOL_KEY), "left_semi").select("line.*")
