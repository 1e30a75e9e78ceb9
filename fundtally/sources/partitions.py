"""Helpers for Parquet tables partitioned by calendar month."""

import random
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation
from pyspark.sql.functions import array, collect_set, expr, lit

from fundtally.schemas import MONTH_KEY
from fundtally.session import (
    is_shuffle_free_file_scan,
    is_broadcastable,
    session_settings,
)
from fundtally.sources.filesystem import exists, replacing

Month = tuple[int, int]
MonthColumns = tuple[str, str]

_ATTEMPT_SETTING = "mapreduce.job.application.attempt.id"

# Each task keeps up to this many partition writers open before falling back to sorting its rows.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "24"}


def collect_distinct_months(
    df: DataFrame, partition_by: MonthColumns = MONTH_KEY
) -> set[Month]:
    """Collect the distinct (year, month) pairs. The result stays small regardless of row count."""
    return {
        tuple(month) for month in df.select(*partition_by).dropna().distinct().collect()
    }


def build_month_filter(
    months: Collection[Month], partition_by: MonthColumns = MONTH_KEY
) -> Column:
    """Build a partition pruning predicate for the given months."""
    year_column, month_column = partition_by
    months_by_year: dict[int, list[str]] = {}
    for year, month in sorted(months):
        months_by_year.setdefault(year, []).append(str(month))
    predicates = [
        f"{year_column} = {year} AND {month_column} IN ({', '.join(values)})"
        for year, values in months_by_year.items()
    ]
    return expr(" OR ".join(predicates) or "false")


def get_partition_path(
    path: str, month: Month, partition_by: MonthColumns = MONTH_KEY
) -> str:
    """Return the path of a table's partition for the given month."""
    return "/".join(
        [path, *(f"{name}={value}" for name, value in zip(partition_by, month))]
    )


def _rebalance(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance so that a small partition is written as one file and a large one is split across tasks."""
    return df.hint("rebalance", *partition_by)


def write_table(
    df: DataFrame, path: str, partition_by: MonthColumns = MONTH_KEY
) -> None:
    """Write a partitioned table, replacing any existing table only after the write completes."""
    with replacing(df.sparkSession, path) as staging_path:
        _rebalance(df, partition_by).write.parquet(
            staging_path, partitionBy=list(partition_by)
        )


def _create_append_writer(df: DataFrame) -> DataFrameWriter:
    """Create an append writer that commits under a random attempt ID.

    With the default ID, Hadoop would also commit completed task output left in the table's folder
    by an earlier append that was killed.
    """
    return df.write.mode("append").option(
        _ATTEMPT_SETTING, random.SystemRandom().randrange(1, 2**31)
    )


def append_rows(
    df: DataFrame, path: str, partition_by: MonthColumns = MONTH_KEY
) -> None:
    """Append rows to a partitioned table."""
    _create_append_writer(_rebalance(df, partition_by)).partitionBy(
        *partition_by
    ).parquet(path)


def copy_rows(df: DataFrame, path: str, partition_by: MonthColumns = MONTH_KEY) -> None:
    """Append an entire table's rows, using `append_rows` if it is small and skipping the shuffle otherwise."""
    if is_broadcastable(df):
        return append_rows(df, path, partition_by)
    with session_settings(df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
        _create_append_writer(df).partitionBy(*partition_by).parquet(path)


def append_new_keys(df: DataFrame, path: str, key_columns: Sequence[str]) -> None:
    """Append rows to an unpartitioned table, skipping keys that it already contains."""
    if exists(df.sparkSession, path):
        existing_df = df.sparkSession.read.schema(
            df.select(*key_columns).schema
        ).parquet(path, recursiveFileLookup=True)
        df = df.join(existing_df, list(key_columns), "left_anti").select(df.columns)
    _create_append_writer(df.hint("rebalance")).parquet(path)


def overwrite_partitions(
    df: DataFrame, path: str, partition_by: MonthColumns, *subpartition_by: str
) -> set[Month]:
    """Overwrite the partitions present in `df`, keyed by month and `subpartition_by`, and return their months."""
    return _overwrite(
        _rebalance(df, (*partition_by, *subpartition_by)),
        path,
        partition_by,
        *subpartition_by,
    )


def _overwrite(
    df: DataFrame, path: str, partition_by: MonthColumns, *subpartition_by: str
) -> set[Month]:
    observation = Observation()
    observed_df = df.observe(
        observation, collect_set(array(*partition_by)).alias("months")
    )
    observed_df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", [*partition_by, *subpartition_by]
    )
    return {tuple(month) for month in observation.get["months"]}


def replace_months(
    df: DataFrame,
    path: str,
    months: Collection[Month],
    partition_by: MonthColumns = MONTH_KEY,
) -> None:
    """Overwrite the given months with `df`, emptying any that have no rows and leaving other partitions untouched.

    Large inputs read directly from files are already evenly distributed, so they are written without a shuffle.
    """
    if is_broadcastable(df) or not is_shuffle_free_file_scan(df):
        written_months = overwrite_partitions(df, path, partition_by)
    else:
        with session_settings(df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
            written_months = _overwrite(df, path, partition_by)
    for empty_month in set(months) - written_months:
        partition_path = get_partition_path(path, empty_month, partition_by)
        if exists(df.sparkSession, partition_path):
            df.drop(*partition_by).filter(lit(False)).write.parquet(
                partition_path, mode="overwrite"
            )
