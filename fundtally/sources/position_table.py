"""Positions table interface and its partitioned Parquet implementation."""

import json
import logging
from abc import ABC, abstractmethod
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructField, StructType

from fundtally.errors import InvalidSettingsError, SchemaMismatch
from fundtally.schemas import (
    FUND_MONTH_KEY,
    LINEAGE_COLUMNS,
    LINEAGE_FIELDS,
    POSITIONS_SCHEMA,
    require_columns,
)
from fundtally.sources.declared_schema import declare_schema, read_declared_schema
from fundtally.sources.filesystem import (
    list_child_names,
    exists,
    finish_replacement,
    read_text,
    replacing,
    working_folder,
    write_new_text,
)
from fundtally.sources.parquet_layout import (
    require_consistent_layout,
    require_stored_columns,
    supports_month_partitions,
)
from fundtally.sources.partitions import (
    Month,
    append_rows,
    append_new_keys,
    copy_rows,
    build_month_filter,
    replace_months,
)

log = logging.getLogger(__name__)


class PositionTable(ABC):
    """Positions table interface for ingestion and reporting. Concurrent writers are not supported."""

    spark: SparkSession

    @abstractmethod
    def prepare(self) -> None:
        """Prepare the table for writing, creating it if it does not exist."""

    @abstractmethod
    def schema(self) -> StructType:
        """Return the current table schema."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all positions. Filters on the report month are pushed down to storage."""

    @abstractmethod
    def append(self, df: DataFrame) -> None:
        """Append positions and record their lineage, if present. Key uniqueness is not enforced."""

    @abstractmethod
    def loaded_origins(self, months: Collection[Month]) -> DataFrame:
        """Return lineage for the given months. A line is already loaded if it matches a row on all columns."""

    @abstractmethod
    def loaded_files(self) -> DataFrame:
        """Return the `positions` count for each loaded `file_name`, with its fund and month."""

    @abstractmethod
    def position_counts(self) -> DataFrame:
        """Count all rows (`positions`) and rows loaded from files (`new_positions`) per fund and month."""

    def withdrawn_files(self) -> DataFrame | None:
        """Return the `file_name` of each file excluded from future loads, if any."""
        return None


class ParquetPositions(PositionTable):
    """Positions table stored as plain Parquet, partitioned by report month.

    Lineage columns are stored alongside the declared columns and are null for rows not loaded from a
    file. They make reloads idempotent and allow a stale merge to be detected.

    A Parquet file or folder in any other layout can be read as is. It is repartitioned by month before
    the first write, and the original is kept alongside as a backup (see `filesystem.replacing`).
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._journal = f"{path}/_rewrites"
        self._withdrawn = f"{path}/_withdrawals/files"

    def prepare(self) -> None:
        finish_replacement(self.spark, self.path)
        has_compatible_layout = supports_month_partitions(self.spark, self.path)
        schema = read_declared_schema(self.spark, self.path) or self._schema_of_files()
        if has_compatible_layout:
            declare_schema(self.spark, self.path, schema)
        else:
            self._partition(schema)
        for rewrite_path in self._unfinished_rewrites():
            self._finish(rewrite_path)

    def schema(self) -> StructType:
        return read_declared_schema(self.spark, self.path) or POSITIONS_SCHEMA

    def add_column(self, field: StructField, after: str) -> None:
        """Add a column to the declared schema. Existing rows are not backfilled and read it as null."""
        self.prepare()
        schema = self.schema()
        if field.name in (*schema.names, *LINEAGE_COLUMNS) or after not in schema.names:
            raise SchemaMismatch(
                f"cannot add {field.name} after {after} to a table with {', '.join(schema.names)}"
            )
        index = schema.names.index(after) + 1
        declare_schema(
            self.spark,
            self.path,
            StructType([*schema.fields[:index], field, *schema.fields[index:]]),
        )

    def read(self) -> DataFrame:
        return self.read_with_origin().drop(*LINEAGE_COLUMNS)

    def read_with_origin(self) -> DataFrame:
        """Read all positions with `arrived_at`, `file_name` and `line_no`, even after an interrupted rewrite."""
        require_consistent_layout(self.spark, self.path)
        declared_schema = read_declared_schema(self.spark, self.path)
        df = self._scan(self.path, declared_schema or POSITIONS_SCHEMA)
        if declared_schema is None:
            require_stored_columns("fund_positions", df, POSITIONS_SCHEMA.names)
        for rewrite_path in self._unfinished_rewrites():
            df = df.filter(
                ~build_month_filter(self._months_of(rewrite_path))
            ).unionByName(self._scan(f"{rewrite_path}/rows"))
        return df

    def append(self, df: DataFrame) -> None:
        append_rows(_select_stored_columns(df, self.schema()), self.path)

    def loaded_origins(self, months: Collection[Month]) -> DataFrame:
        return (
            self.read_with_origin()
            .filter(build_month_filter(months))
            .select("file_name", "line_no")
        )

    def loaded_files(self) -> DataFrame:
        ingested_df = self.read_with_origin().filter("file_name IS NOT NULL")
        return ingested_df.groupBy("file_name", *FUND_MONTH_KEY).agg(
            count("*").alias("positions")
        )

    def position_counts(self) -> DataFrame:
        count_exprs = (
            count("*").alias("positions"),
            count("file_name").alias("new_positions"),
        )
        return self.read_with_origin().groupBy(*FUND_MONTH_KEY).agg(*count_exprs)

    def withdrawn_files(self) -> DataFrame | None:
        if not exists(self.spark, self._withdrawn):
            return None
        return self.spark.read.schema("file_name string").parquet(self._withdrawn)

    def note_withdrawn(self, files: DataFrame) -> None:
        append_new_keys(
            files.select("file_name").dropna().distinct(),
            self._withdrawn,
            ["file_name"],
        )

    def rewrite_months(self, df: DataFrame, months: Collection[Month]) -> None:
        """Overwrite the given month partitions with `df`, which may be derived from this table.

        Partition overwrites are not atomic, so the rows are staged and the rewrite is journaled first.
        If it is interrupted, readers use the staged rows and `prepare` completes it.
        """
        with working_folder(self.spark, self._journal) as rewrite_path:
            df.write.parquet(f"{rewrite_path}/rows")
            write_new_text(
                self.spark, f"{rewrite_path}.begun", json.dumps(sorted(months))
            )
            self._finish(rewrite_path)

    def _schema_of_files(self) -> StructType:
        """Infer an undeclared table's schema: the standard columns plus any extra columns in its files."""
        if not exists(self.spark, self.path) or self.read().isEmpty():
            return POSITIONS_SCHEMA
        merged_schema = self.spark.read.parquet(self.path, mergeSchema=True).schema
        known_columns = (*POSITIONS_SCHEMA.names, *LINEAGE_COLUMNS)
        return StructType(
            POSITIONS_SCHEMA.fields
            + [
                field
                for field in merged_schema
                if field.name.lower() not in known_columns
            ]
        )

    def _partition(self, schema: StructType) -> None:
        log.warning(
            "%s is not partitioned by month; rewriting it so, and keeping the original beside it",
            self.path,
        )
        with replacing(self.spark, self.path) as staging_path:
            append_rows(self._scan(self.path, schema), staging_path)
            declare_schema(self.spark, staging_path, schema)

    def _scan(self, path: str, schema: StructType | None = None) -> DataFrame:
        schema = StructType((schema or self.schema()).fields + LINEAGE_FIELDS.fields)
        return (
            self.spark.read.schema(schema)
            .parquet(path)
            .selectExpr(*(f"`{name}`" for name in schema.names))
        )

    def _unfinished_rewrites(self) -> list[str]:
        entries = list_child_names(self.spark, self._journal)
        started_rewrites = (
            name.removesuffix(".begun") for name in entries if name.endswith(".begun")
        )
        return [
            f"{self._journal}/{name}"
            for name in started_rewrites
            if f"{name}.done" not in entries
        ]

    def _months_of(self, rewrite_path: str) -> list[Month]:
        return [
            tuple(month)
            for month in json.loads(read_text(self.spark, f"{rewrite_path}.begun"))
        ]

    def _finish(self, rewrite_path: str) -> None:
        replace_months(
            self._scan(f"{rewrite_path}/rows"), self.path, self._months_of(rewrite_path)
        )
        write_new_text(self.spark, f"{rewrite_path}.done", "")


def _select_stored_columns(df: DataFrame, schema: StructType) -> DataFrame:
    require_columns("positions to append", df.schema, schema)
    return df.select(
        *schema.names, *(name for name in LINEAGE_COLUMNS if name in df.columns)
    )


def copy_positions(positions_df: DataFrame, path: str) -> ParquetPositions:
    """Return the Parquet positions table at `path`, seeding it from `positions_df` on first use."""
    table = ParquetPositions(positions_df.sparkSession, path)
    table.prepare()
    if not exists(table.spark, f"{path}/_copied"):
        if table.read().inputFiles():
            raise InvalidSettingsError(
                f"{path} holds an incomplete copy or other positions"
            )
        copy_rows(_select_stored_columns(positions_df, table.schema()), path)
        write_new_text(table.spark, f"{path}/_copied", "")
    return table
