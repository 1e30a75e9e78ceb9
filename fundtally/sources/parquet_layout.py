"""Inspect a Parquet table's files and partition layout without running a Spark job."""

from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from fundtally.errors import MixedLayoutError, SchemaMismatch
from fundtally.schemas import MONTH_KEY
from fundtally.session import get_java_class
from fundtally.sources.filesystem import count_children, exists

_FOOTER_SAMPLE_SIZE = 8


def is_stream_output(spark: SparkSession, path: str) -> bool:
    """Return whether `path` has a streaming file sink log. If so, Spark reads only the files listed in the log."""
    return exists(spark, f"{path}/_spark_metadata")


def require_consistent_layout(spark: SparkSession, path: str) -> None:
    """Raise if a table has data both inside and outside month partitions, as Spark would read only the partitions."""
    if (
        0
        < count_children(spark, path, f"{MONTH_KEY[0]}=*")
        < count_children(spark, path, "[!_.]*")
    ):
        raise MixedLayoutError(
            f"{path} has data beside its month folders; move that into a table of its own"
        )


def supports_month_partitions(spark: SparkSession, path: str) -> bool:
    """Return whether month partitions can be added at `path` without Spark ignoring the existing or new data."""
    require_consistent_layout(spark, path)
    if is_stream_output(spark, path):
        return False
    if not count_children(spark, path, "[!_.]*"):
        return True
    _, *partition_columns = spark.read.schema("any_column int").parquet(path).columns
    return tuple(partition_columns) == MONTH_KEY


def _read_column_names(spark: SparkSession, uri: str) -> set[str]:
    path = get_java_class(spark, "org.apache.hadoop.fs.Path")(unquote(uri))
    hadoop_conf = spark._jsc.hadoopConfiguration()
    footer = get_java_class(
        spark, "org.apache.parquet.hadoop.ParquetFileReader"
    ).readFooter(hadoop_conf, path)
    data_columns = [
        field.getName()
        for field in footer.getFileMetaData().getSchema().getFields().toArray()
    ]
    partition_columns = [
        segment.partition("=")[0] for segment in uri.split("/") if "=" in segment
    ]
    return {name.lower() for name in data_columns + partition_columns}


def require_stored_columns(
    table: str, df: DataFrame, columns: Iterable[str]
) -> DataFrame:
    """Return `df`, raising if its files lack any of `columns`, which an explicit schema would read as null.

    For tables with many files, only an evenly spaced sample from the first to the last is checked.
    """
    spark, files, columns = df.sparkSession, sorted(df.inputFiles()), list(columns)
    last_index = len(files) - 1
    for index in {
        last_index * i // (_FOOTER_SAMPLE_SIZE - 1)
        for i in range(_FOOTER_SAMPLE_SIZE)
        if last_index >= 0
    }:
        stored_columns = _read_column_names(spark, files[index])
        if missing := [name for name in columns if name not in stored_columns]:
            raise SchemaMismatch(
                f"{table}: {', '.join(missing)} is missing in {files[index]}"
            )
    return df
