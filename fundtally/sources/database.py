"""Read and write relational database tables over JDBC. Database columns use the headings defined in `schemas`."""

import uuid
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from contextlib import ExitStack
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit
from pyspark.sql.types import DateType, NumericType, StringType, StructField, StructType

from fundtally.errors import FundtallyError, InvalidSettingsError, SchemaMismatch
from fundtally.schemas import (
    FUND_MONTH_KEY,
    POSITIONS_SCHEMA,
    column_name,
    heading,
    require_columns,
)
from fundtally.session import is_local_mode
from fundtally.sources.filesystem import qualify_path
from fundtally.sources.jdbc import JdbcEndpoint
from fundtally.sources.partitions import Month, build_month_filter
from fundtally.sources.position_table import PositionTable
from fundtally.sources.scratch import materialize_with_metrics, new_scratch_path

DATABASE_URL_SETTING = "spark.fundtally.database.url"
CONNECTIONS_SETTING = "spark.fundtally.database.connections"
TRANSACTION_ROWS_SETTING = "spark.fundtally.database.rowsPerTransaction"

_JDBC_BATCH_SIZE = "10000"
_STAGING_ATTEMPTS = 3

# Some databases cannot index unbounded text columns.
_INDEXED_TEXT_TYPE = "VARCHAR(500)"

_PENDING_STEPS_TABLE = "fundtally_pending_steps"
_LOADED_FILES_SCHEMA = "file_name string, fund_name string, report_year int, report_month int, positions bigint"


def resolve_database_url(spark: SparkSession) -> str:
    """Return the JDBC URL from `spark.fundtally.database.url`, defaulting to a new embedded Derby database.

    Only the driver process can open an embedded database, so the setting is required on a cluster.
    """
    if url := spark.conf.get(DATABASE_URL_SETTING, None):
        return url
    location = qualify_path(spark, new_scratch_path(spark, "database"))
    if not (is_local_mode(spark) and location.startswith("file:")):
        raise InvalidSettingsError(
            f"set {DATABASE_URL_SETTING} to a database that all executors can reach"
        )
    folder = Path(location.removeprefix("file:"))
    folder.mkdir(parents=True)
    # Derby would otherwise write its log to the working directory.
    spark._jvm.java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.file", str(folder / "derby.log")
    )
    return f"jdbc:derby:{folder / 'positions'};create=true"


def _to_spark_column(field: StructField, schema: StructType) -> Column:
    column = col(f"`{field.name}`")
    if field.dataType == StringType():
        # Prevent predicate pushdown on strings: many databases ignore case or padding in comparisons.
        column = concat(column, lit(""))
    if field.name in schema.names and field.dataType != DateType():
        return column.cast(schema[field.name].dataType)
    return column


class Database:
    """A database at `url`, reachable from the driver and all executors (see `JdbcEndpoint` for connection settings).

    `spark.fundtally.database.connections` limits the number of concurrent tasks using it (default 8).
    SQLite allows a single writer, so it is limited to one connection.
    """

    def __init__(self, spark: SparkSession, url: str):
        self.spark = spark
        self.url = url
        self.endpoint = JdbcEndpoint(spark, url)
        self.connections = (
            1
            if url.startswith("jdbc:sqlite:")
            else int(spark.conf.get(CONNECTIONS_SETTING, "8"))
        )
        self._step_rows = int(spark.conf.get(TRANSACTION_ROWS_SETTING, "100000"))

    def read(
        self, table: str, schema: StructType, split_by: Sequence[str] = ()
    ) -> DataFrame:
        """Read a table, mapping headings to column names and casting non-date columns to their type in `schema`.

        Database-generated columns are dropped. The read is partitioned across connections by the indexed
        columns in `split_by` first, then by the remaining numeric ones.
        """
        reader = self.spark.read.options(
            **self.endpoint.options, fetchsize=_JDBC_BATCH_SIZE
        )
        if missing := set(schema.names) - set(
            map(column_name, reader.jdbc(self.url, table).columns)
        ):
            raise SchemaMismatch(f"{table}: {', '.join(sorted(missing))} is missing")
        df = reader.jdbc(
            self.url, table, predicates=self._split(table, schema, split_by)
        ).coalesce(self.connections)
        df = df.drop(*self.endpoint.generated_columns(table))
        df = df.toDF(*map(column_name, df.columns))
        return df.select(
            *(_to_spark_column(field, schema).alias(field.name) for field in df.schema)
        )

    def create_if_missing(
        self, table: str, schema: StructType, index: Sequence[str] = ()
    ) -> None:
        if self.endpoint.has_table(table):
            return
        columns = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
        varchar_ddl = [
            f"`{heading(name)}` {_INDEXED_TEXT_TYPE}"
            for name in index
            if schema[name].dataType == StringType()
        ]
        options = (
            {"createTableColumnTypes": ", ".join(varchar_ddl)} if varchar_ddl else {}
        )
        self._write(self.spark.range(0).select(*columns), table, "ignore", **options)
        if index:
            self._create_index(table, index)

    def append(self, dfs_by_table: Mapping[str, DataFrame]) -> None:
        """Append to existing tables, writing either every row exactly once or no rows at all.

        Spark commits each task separately and retries tasks after executor loss, which can cause
        missing or duplicate rows. Tasks therefore write to staging tables, which are validated by row count and
        copied in batches of at most `spark.fundtally.database.rowsPerTransaction` rows. The first transaction
        also records the remaining steps, so `finish_appends` can resume after an interruption.
        """
        self.finish_appends()
        with ExitStack() as on_failure:
            initial_steps, pending_steps = [], []
            for table, df in dfs_by_table.items():
                staging_table = self._staging_table(table, df.schema)
                on_failure.callback(
                    self.endpoint.execute, f"DROP TABLE {staging_table}"
                )
                inserts = self._stage(df, staging_table, table)
                initial_steps, pending_steps = initial_steps + inserts[:1], [
                    *pending_steps,
                    *inserts[1:],
                    f"DROP TABLE {staging_table}",
                ]
            step_values = (
                f"({step_no}, {self.endpoint.literal(sql)})"
                for step_no, sql in enumerate(pending_steps)
            )
            self.endpoint.execute(
                *initial_steps,
                *(
                    f"INSERT INTO {_PENDING_STEPS_TABLE} VALUES {row}"
                    for row in step_values
                ),
            )
            on_failure.pop_all()
        self.finish_appends()

    def finish_appends(self) -> None:
        """Run pending append steps, executing each step and deleting its record in the same transaction."""
        if not self.endpoint.has_table(_PENDING_STEPS_TABLE):
            self.endpoint.execute(
                f"CREATE TABLE {_PENDING_STEPS_TABLE} (step_no INTEGER, step_sql VARCHAR(4000))"
            )
        for step_no, sql in self.endpoint.query(
            f"SELECT step_no, step_sql FROM {_PENDING_STEPS_TABLE} ORDER BY step_no"
        ):
            self.endpoint.execute(
                f"DELETE FROM {_PENDING_STEPS_TABLE} WHERE step_no = {step_no}", sql
            )

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite a table with `df` in a single transaction, creating the table if it does not exist."""
        self.create_if_missing(
            table, df.schema, index=["price"] if "price" in df.columns else []
        )
        require_columns(table, self.read(table, StructType()).schema, df.schema)
        staging_table = self._staging_table(table, df.schema)
        try:
            self.endpoint.execute(
                f"DELETE FROM {table}", *self._stage(df, staging_table, table)
            )
        finally:
            self.endpoint.execute(f"DROP TABLE {staging_table}")

    def _split(
        self, table: str, schema: StructType, candidates: Sequence[str]
    ) -> list[str]:
        indexed_columns = self.endpoint.indexed_columns(table) if candidates else set()
        partition_columns = [
            name for name in candidates if heading(name) in indexed_columns
        ]
        numeric_columns = (
            name
            for name in candidates
            if isinstance(schema[name].dataType, NumericType)
        )
        partition_columns += [
            name for name in numeric_columns if name not in partition_columns
        ]
        return self._ranges(table, partition_columns, self.connections, "1 = 1")

    def _ranges(
        self, table: str, columns: Sequence[str], num_partitions: int, base_filter: str
    ) -> list[str]:
        """Build disjoint range predicates that cover all rows matching `base_filter`, split at their quantiles.

        The database computes the boundaries, so they follow its collation. A value that spans several
        partitions is split further by the next column.
        """
        if not columns or num_partitions < 2:
            return [base_filter]
        column = self._quoted(columns[0])
        predicates = [f"{base_filter} AND {column} IS NULL"]
        remaining_filter = f"{base_filter} AND {column} IS NOT NULL"
        [(row_count,)] = self.endpoint.query(
            f"SELECT COUNT(*) FROM {table} WHERE {remaining_filter}"
        )
        sorted_query = (
            f"SELECT {column} FROM {table} WHERE {remaining_filter} ORDER BY {column}"
        )
        quantile_queries = (
            f"{sorted_query} {self.endpoint.row_after(row_count * i // num_partitions)}"
            for i in range(1, num_partitions)
        )
        boundaries = Counter(
            self.endpoint.literal(value)
            for query in quantile_queries
            for (value,) in self.endpoint.query(query)
        )
        for boundary, count in boundaries.items():
            predicates.append(
                f"{remaining_filter} AND {column} {'<' if count > 1 else '<='} {boundary}"
            )
            if count > 1:
                predicates += self._ranges(
                    table,
                    columns[1:],
                    count,
                    f"{remaining_filter} AND {column} = {boundary}",
                )
            remaining_filter = f"{base_filter} AND {column} > {boundary}"
        return [*predicates, remaining_filter]

    def _staging_table(self, table: str, schema: StructType) -> str:
        staging_table = f"{table}_{uuid.uuid4().hex[:12]}"
        self.create_if_missing(staging_table, schema)
        return staging_table

    def _stage(self, df: DataFrame, staging_table: str, table: str) -> list[str]:
        """Write `df` to a staging table and return INSERT statements that copy it to `table` in bounded batches."""
        sliced_df = df.withColumn(
            "slice", expr(f"monotonically_increasing_id() div {self._step_rows}")
        )
        sliced_df, metrics = materialize_with_metrics(
            sliced_df, "rows-to-stage", expected="count(*)"
        )
        columns = self._quoted(*df.columns)
        slice_column = self._quoted("slice")
        for _ in range(_STAGING_ATTEMPTS):
            self._write(sliced_df, staging_table, "overwrite")
            self._create_index(staging_table, ["slice"])
            slice_counts = self.endpoint.query(
                f"SELECT {slice_column}, COUNT(*) FROM {staging_table} GROUP BY {slice_column} ORDER BY {slice_column}"
            )
            if sum(count for _, count in slice_counts) == metrics.expected:
                insert_prefix = f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table} WHERE {slice_column} BETWEEN"
                return [
                    f"{insert_prefix} {first} AND {last}"
                    for first, last in _batch_key_ranges(slice_counts, self._step_rows)
                ]
        raise FundtallyError(
            f"could not stage exactly {metrics.expected} rows for {table}"
        )

    def _write(self, df: DataFrame, table: str, mode: str, **options: str) -> None:
        writer = df.toDF(*map(heading, df.columns)).write.options(
            **self.endpoint.options, **options
        )
        writer.options(batchsize=_JDBC_BATCH_SIZE, numPartitions=self.connections).jdbc(
            self.url, table, mode
        )

    def _create_index(self, table: str, columns: Sequence[str]) -> None:
        self.endpoint.execute(
            f"CREATE INDEX {table}_index ON {table} ({self._quoted(*columns)})"
        )

    def _quoted(self, *names: str) -> str:
        return ", ".join(self.endpoint.identifier(heading(name)) for name in names)


def _batch_key_ranges(
    key_counts: list[tuple[int, int]], max_rows: int
) -> list[tuple[int, int]]:
    """Group consecutive keys into inclusive (first, last) ranges whose counts total at most `max_rows`."""
    ranges, batch_rows = [], max_rows
    for key, count in key_counts:
        if batch_rows + count > max_rows:
            ranges, batch_rows = [*ranges, (key, key)], 0
        ranges[-1], batch_rows = (ranges[-1][0], key), batch_rows + count
    return ranges


class DatabasePositions(PositionTable):
    """Positions stored in a database table with no extra columns. An existing table keeps its key and indexes.

    A second table tracks loaded files. It is written in the same append as their rows, so a rerun
    can identify files that are already loaded.
    """

    def __init__(self, database: Database, table: str = "fund_positions"):
        self.spark = database.spark
        self._database = database
        self._table = table
        self._file_log = f"{table}_files"

    def prepare(self) -> None:
        self._database.finish_appends()
        self._database.create_if_missing(
            self._table, POSITIONS_SCHEMA, index=FUND_MONTH_KEY
        )
        self._database.create_if_missing(
            self._file_log, StructType.fromDDL(_LOADED_FILES_SCHEMA)
        )

    def schema(self) -> StructType:
        return self._database.read(self._table, POSITIONS_SCHEMA).schema

    def read(self) -> DataFrame:
        return self._database.read(
            self._table,
            POSITIONS_SCHEMA,
            split_by=("fund_name", "report_month", "price"),
        )

    def append(self, df: DataFrame) -> None:
        schema = self.schema()
        require_columns("positions to append", df.schema, schema)
        dfs_by_table = {self._table: df.select(*schema.names)}
        if "file_name" in df.columns:
            dfs_by_table[self._file_log] = df.groupBy("file_name", *FUND_MONTH_KEY).agg(
                F.count("*").alias("positions")
            )
        self._database.append(dfs_by_table)

    def loaded_origins(self, months: Collection[Month]) -> DataFrame:
        return (
            self.loaded_files().filter(build_month_filter(months)).select("file_name")
        )

    def loaded_files(self) -> DataFrame:
        return self._database.read(
            self._file_log, StructType.fromDDL(_LOADED_FILES_SCHEMA)
        )

    def position_counts(self) -> DataFrame:
        new_counts_df = (
            self.loaded_files()
            .groupBy(*FUND_MONTH_KEY)
            .agg(F.sum("positions").alias("new_positions"))
        )
        counts_df = (
            self.read().groupBy(*FUND_MONTH_KEY).agg(F.count("*").alias("positions"))
        )
        return counts_df.join(new_counts_df, list(FUND_MONTH_KEY), "left").fillna(
            {"new_positions": 0}
        )
