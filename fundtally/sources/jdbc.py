"""Driver-side JDBC statements and metadata lookups. Bulk data is read and written by Spark tasks."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property

from pyspark.sql import SparkSession

DRIVER_SETTING = "spark.fundtally.database.driver"
PROPERTY_SETTING_PREFIX = "spark.fundtally.database.property."

_NO_FETCH_FIRST_PREFIXES = ("jdbc:sqlite:", "jdbc:mysql:", "jdbc:mariadb:")


def _fetch_rows(result_set, *columns: str | int) -> list[tuple]:
    with closing(result_set):
        return [
            tuple(result_set.getObject(column) for column in columns)
            for _ in iter(result_set.next, False)
        ]


class JdbcEndpoint:
    """A JDBC client for the database at `url`.

    `spark.fundtally.database.driver` optionally sets the driver class, and each
    `spark.fundtally.database.property.<name>` sets a connection property, such as `user` or `password`.
    """

    def __init__(self, spark: SparkSession, url: str):
        self.spark = spark
        self.url = url
        self._driver = spark.conf.get(DRIVER_SETTING, None)
        self._properties = {
            name.removeprefix(PROPERTY_SETTING_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(PROPERTY_SETTING_PREFIX)
        }

    @property
    def options(self) -> dict[str, str]:
        """The equivalent connection options for Spark's JDBC data source, excluding the URL."""
        return self._properties | ({"driver": self._driver} if self._driver else {})

    def identifier(self, name: str) -> str:
        return self._dialect.quoteIdentifier(name)

    def literal(self, value: object) -> str:
        if isinstance(value, str):
            return self._dialect.compileValue(value)
        return f"{value:.16E}" if isinstance(value, float) else str(value)

    def row_after(self, offset: int) -> str:
        """Return the SQL clause that selects the single row at `offset` in an ordered result."""
        if self.url.startswith(_NO_FETCH_FIRST_PREFIXES):
            return f"LIMIT 1 OFFSET {offset}"
        return f"OFFSET {offset} ROWS FETCH FIRST 1 ROWS ONLY"

    def execute(self, *statements: str) -> None:
        """Run SQL statements in one transaction."""
        with self._transaction() as connection, closing(
            connection.createStatement()
        ) as statement:
            for sql in statements:
                statement.executeUpdate(sql)

    def query(self, sql: str) -> list[tuple]:
        """Run a query and return all rows. Intended for small result sets."""
        with self._transaction() as connection, closing(
            connection.createStatement()
        ) as statement:
            result_set = statement.executeQuery(sql)
            return _fetch_rows(
                result_set, *range(1, result_set.getMetaData().getColumnCount() + 1)
            )

    def has_table(self, table: str) -> bool:
        with self._catalogue(table) as (metadata, name):
            return (name,) in _fetch_rows(
                metadata.getTables(None, None, name, None), "TABLE_NAME"
            )

    def generated_columns(self, table: str) -> list[str]:
        """Return the table's generated and auto-increment columns."""
        with self._catalogue(table) as (metadata, name):
            result_set = metadata.getColumns(None, None, name, None)
            columns = _fetch_rows(
                result_set,
                "TABLE_NAME",
                "COLUMN_NAME",
                "IS_GENERATEDCOLUMN",
                "IS_AUTOINCREMENT",
            )
        return [
            column
            for column_table, column, *flags in columns
            if column_table == name and "YES" in flags
        ]

    def indexed_columns(self, table: str) -> set[str]:
        """Return the leading column of each index on the table."""
        with self._catalogue(table) as (metadata, name):
            index_info = _fetch_rows(
                metadata.getIndexInfo(None, None, name, False, True),
                "COLUMN_NAME",
                "ORDINAL_POSITION",
            )
        return {column for column, position in index_info if position == 1}

    @cached_property
    def _dialect(self):
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    @contextmanager
    def _catalogue(self, table: str) -> Iterator[tuple]:
        """Yield the database metadata and the table name, uppercased if the database stores identifiers that way."""
        with self._transaction() as connection:
            metadata = connection.getMetaData()
            yield metadata, (
                table.upper() if metadata.storesUpperCaseIdentifiers() else table
            )

    @contextmanager
    def _transaction(self) -> Iterator:
        jvm = self.spark._jvm
        if self._driver:
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                self._driver
            )
        properties = jvm.java.util.Properties()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
                connection.commit()
            except BaseException:
                connection.rollback()
                raise
