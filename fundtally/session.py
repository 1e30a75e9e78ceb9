"""Spark session management for the CLI, and configuration helpers for individual steps."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Applied unless already configured. If every price partition is below this threshold, Spark uses
# a shuffled hash join, which avoids sorting the positions.
DEFAULT_SETTINGS = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_OPEN_COST = "spark.sql.files.openCostInBytes"


@contextmanager
def job_session(app_name: str, settings: Mapping[str, str]) -> Iterator[SparkSession]:
    """Reuse the active Spark session, or create one and stop it on exit.

    Master and resource sizing are left to `spark-submit` unless specified in `settings`.
    """
    had_active_session = SparkSession.getActiveSession() is not None
    # Recording a Python call site for every column expression costs more than planning the query.
    builder = SparkSession.builder.appName(app_name).config(
        "spark.python.sql.dataFrameDebugging.enabled", "false"
    )
    spark = builder.config(map=dict(settings)).getOrCreate()
    defaults = {
        name: spark.conf.get(name, value) for name, value in DEFAULT_SETTINGS.items()
    }
    try:
        with session_settings(spark, defaults):
            yield spark
    finally:
        if not had_active_session:
            spark.stop()


def get_java_class(spark: SparkSession, class_name: str):
    """Look up a JVM class by its fully qualified name, avoiding a classpath search for each package level."""
    return getattr(spark._jvm, class_name)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM, as with `local[*]`."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions.

    Adaptive query execution coalesces small partitions, so compute-heavy steps with small inputs
    request this partition count explicitly.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_broadcastable(df: DataFrame, safety_factor: int = 1) -> bool:
    """Whether `margin` times Spark's estimate of their size is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        safety_factor
        * int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def is_shuffle_free_file_scan(df: DataFrame) -> bool:
    """Return whether the physical plan of `df` contains neither a shuffle nor a JDBC scan."""
    return not re.search(
        r"\bExchange |JDBCRelation", df._jdf.queryExecution().executedPlan().toString()
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for reading a directory of many small files, one per fund.

    By default, Spark launches one listing task per path and reads at most 32 files per task.
    """
    listing_tasks = min(
        int(spark.conf.get(_LISTING_TASKS)), spark.sparkContext.defaultParallelism
    )
    return {
        _LISTING_TASKS: str(listing_tasks),
        _OPEN_COST: spark.conf.get(_OPEN_COST, None) or "256k",
    }
