"""Versioned Parquet table schemas, stored in each table's `_schema` folder.

A declared schema lets a table exist while empty, add columns without a rewrite, and be opened
without reading file footers. Spark ignores the folder, so the table remains plain Parquet.
"""

import json

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from fundtally.sources.filesystem import list_child_names, read_text, write_new_text


def read_declared_schema(spark: SparkSession, table_path: str) -> StructType | None:
    """Return the table's latest declared schema, or None if it has none."""
    versions = list_child_names(spark, f"{table_path}/_schema")
    if not versions:
        return None
    return StructType.fromJson(
        json.loads(read_text(spark, f"{table_path}/_schema/{versions[-1]}"))
    )


def declare_schema(spark: SparkSession, table_path: str, schema: StructType) -> None:
    """Write a new schema version if it differs from the latest, creating the table if it does not exist."""
    if read_declared_schema(spark, table_path) != schema:
        version = len(list_child_names(spark, f"{table_path}/_schema")) + 1
        write_new_text(spark, f"{table_path}/_schema/{version:06d}.json", schema.json())
