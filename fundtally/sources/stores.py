"""Parquet folder and database storage backends for the tables in `schemas.TABLE_SCHEMAS`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fundtally.errors import InvalidSettingsError
from fundtally.schemas import TABLE_SCHEMAS, require_columns
from fundtally.sources.database import Database, DatabasePositions
from fundtally.sources.declared_schema import declare_schema, read_declared_schema
from fundtally.sources.drop_folder import get_file_stream_options
from fundtally.sources.filesystem import (
    list_child_names,
    exists,
    is_file,
    qualify_path,
    read_text,
    replacing,
    write_new_text,
)
from fundtally.sources.parquet_layout import (
    require_consistent_layout,
    require_stored_columns,
)
from fundtally.sources.position_table import ParquetPositions


class FolderStore:
    """Store backed by a folder, where each `<table>.parquet` is a Parquet file or a folder of Parquet files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.location = folder.rstrip("/")
        self._views = f"{self.location}/views"

    def path(self, table: str) -> str:
        return f"{self.location}/{table}.parquet"

    def position_table(self) -> ParquetPositions:
        return ParquetPositions(self.spark, self.path("fund_positions"))

    def has(self, table: str) -> bool:
        return exists(self.spark, self.path(table))

    def read(self, table: str) -> DataFrame:
        """Read a table without running a Spark job. Raise `SchemaMismatch` if an expected column is missing."""
        if table == "fund_positions":
            require_consistent_layout(self.spark, self.path(table))
        df = self.spark.read.schema(self._schema(table)).parquet(self.path(table))
        return require_stored_columns(table, df, TABLE_SCHEMAS[table].names)

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite the table once `df` is fully staged. `df` may be derived from the table itself."""
        with replacing(self.spark, self.path(table)) as staging_path:
            df.write.parquet(staging_path)
            declare_schema(self.spark, staging_path, df.schema)

    def views(self) -> dict[str, str]:
        """Return the latest SQL statement for each saved view, in the order the views were first defined."""
        file_names = list_child_names(self.spark, self._views)
        return {
            name.split(".")[1]: read_text(self.spark, f"{self._views}/{name}")
            for name in file_names
        }

    def keep_view(self, name: str, statement: str) -> None:
        version = len(list_child_names(self.spark, self._views)) + 1
        write_new_text(self.spark, f"{self._views}/{version:06d}.{name}.sql", statement)

    def check(self, table: str) -> None:
        """Raise `SchemaMismatch` for missing or mistyped columns in the files. Columns added later are ignored."""
        expected_schema = StructType(
            [
                field
                for field in self._schema(table)
                if field.name in TABLE_SCHEMAS[table].names
            ]
        )
        if self.read(table).inputFiles():
            require_columns(
                table, self.spark.read.parquet(self.path(table)).schema, expected_schema
            )

    def stream(self, table: str) -> DataFrame:
        """Read a table as a streaming file source."""
        reader = self.spark.readStream.schema(self.read(table).schema).options(
            **get_file_stream_options()
        )
        # The streaming file source rejects a path to a single file but accepts a glob that matches it.
        return reader.parquet(
            self.path(
                "{" + table + "}" if is_file(self.spark, self.path(table)) else table
            )
        )

    def _schema(self, table: str) -> StructType:
        return (
            read_declared_schema(self.spark, self.path(table)) or TABLE_SCHEMAS[table]
        )


class DatabaseStore:
    """Store backed by a JDBC database, with one database table per store table."""

    def __init__(self, spark: SparkSession, url: str):
        self.spark = spark
        self.location = url
        self.database = Database(spark, url)

    def position_table(self) -> DatabasePositions:
        return DatabasePositions(self.database)

    def has(self, table: str) -> bool:
        return self.database.endpoint.has_table(table)

    def read(self, table: str) -> DataFrame:
        partition_columns = [
            name
            for name in ("isin", "symbol", "price")
            if name in TABLE_SCHEMAS[table].names
        ]
        return self.database.read(table, TABLE_SCHEMAS[table], partition_columns)

    def views(self) -> dict[str, str]:
        return {}

    def replace(self, table: str, df: DataFrame) -> None:
        self.database.replace(table, df)

    def check(self, table: str) -> None:
        """Raise `SchemaMismatch` unless the table has the expected columns."""
        require_columns(
            table,
            self.database.read(table, TABLE_SCHEMAS[table]).schema,
            TABLE_SCHEMAS[table],
        )

    def stream(self, table: str) -> DataFrame:
        raise InvalidSettingsError(
            f"{table} can be read as a stream only from a store that is a folder"
        )


Store = FolderStore | DatabaseStore


def _is_jdbc_url(location: str) -> bool:
    return location.startswith("jdbc:")


def open_store(spark: SparkSession, location: str) -> Store:
    """Open the store at a JDBC URL or folder path."""
    location = str(location)
    return (
        DatabaseStore(spark, location)
        if _is_jdbc_url(location)
        else FolderStore(spark, location)
    )


def open_folder_store(spark: SparkSession, location: str) -> FolderStore:
    """Open a folder store for operations that database stores do not support."""
    if _is_jdbc_url(str(location)):
        raise InvalidSettingsError(
            "this needs a store that is a folder, not a database"
        )
    return FolderStore(spark, str(location))


def check_destinations(
    store: Store, *destinations: str, keep: tuple[str, ...] = ()
) -> None:
    """Prevent data loss by rejecting destinations that overlap each other, a store table or a path in `keep`."""

    def normalize_path(path: str) -> str:
        return f"{qualify_path(store.spark, path).rstrip('/')}/"

    table_paths = (
        map(store.path, TABLE_SCHEMAS) if isinstance(store, FolderStore) else ()
    )
    reserved_paths = [
        normalize_path(path) for path in (*table_paths, *keep) if not _is_jdbc_url(path)
    ]
    for destination in map(normalize_path, destinations):
        for reserved_path in reserved_paths:
            if reserved_path.startswith(destination) or destination.startswith(
                reserved_path
            ):
                raise InvalidSettingsError(
                    f"the destination {destination} overlaps {reserved_path}"
                )
        reserved_paths.append(destination)
