"""Persist monthly sketches of holdings so that cumulative counts never rescan historical positions."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from fundtally.operators.sketches import SUMMARY_SCHEMA, build_monthly_sketches
from fundtally.sources.partitions import (
    Month,
    build_month_filter,
    replace_months,
    write_table,
)


def update_summaries(
    positions: DataFrame, path: str, months: Collection[Month] | None = None
) -> DataFrame:
    """Rebuild the summaries for `months` (default: all) in the table at `path` and return the full table."""
    if months is None:
        write_table(build_monthly_sketches(positions), path)
    else:
        replace_months(
            build_monthly_sketches(positions.filter(build_month_filter(months))),
            path,
            months,
        )
    return positions.sparkSession.read.schema(SUMMARY_SCHEMA).parquet(path)
