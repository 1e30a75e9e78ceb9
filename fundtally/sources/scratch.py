"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import expr

from fundtally.errors import InvalidSettingsError
from fundtally.session import is_local_mode
from fundtally.sources.filesystem import working_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_private_folder: ContextVar[str | None] = ContextVar("private_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    A single-process session without one gets a temporary folder. On a cluster that would be a
    different folder on each machine, so there the setting is required.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local_mode(spark):
        raise InvalidSettingsError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fundtally-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared folder."""
    parent = _private_folder.get() or f"{get_shared_folder(spark)}/fundtally"
    return f"{parent}/{label}-{uuid.uuid4().hex}"


@contextmanager
def private_scratch(spark: SparkSession) -> Iterator[None]:
    """Isolate the block's scratch files in a new folder that is deleted on success.

    DataFrames may depend on those files, so they must be consumed or written inside the block. Other
    threads that share the session are not affected.
    """
    with working_folder(spark, f"{get_shared_folder(spark)}/fundtally") as folder:
        token = _private_folder.set(folder)
        try:
            yield
        finally:
            _private_folder.reset(token)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to scratch storage as Parquet and read them back.

    Like a checkpoint, this truncates lineage and survives executor loss. It also provides accurate
    size statistics for join planning and allows column pruning.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, label: str, **aggregates: str
) -> tuple[DataFrame, Row]:
    """Materialize `rows` and compute the named SQL aggregates over all rows in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )
    return materialize(observed_df, label), Row(**observation.get)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
