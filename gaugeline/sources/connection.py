"""Direct database access for operations that Spark's JDBC reader and writer do not support."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class JdbcConnection:
    """A JDBC connection in the Spark driver's JVM, used for control statements rather than data transfer."""

    def __init__(
        self, spark: SparkSession, url: str, table: str, properties: Mapping[str, str]
    ) -> None:
        # Resolving the table makes Spark load the JDBC classes and fails fast if the table does not exist.
        spark.read.jdbc(url, table, properties=dict(properties))
        java = spark._jvm.java
        java_properties = java.util.Properties()
        for name, value in properties.items():
            java_properties.setProperty(name, value)
        self._connection = java.sql.DriverManager.getConnection(url, java_properties)
        self._about = self._connection.getMetaData()
        self.speaks_mysql = url.startswith(("jdbc:mysql", "jdbc:mariadb"))

    def close(self) -> None:
        self._connection.close()

    def quote(self, identifier: str) -> str:
        quote_char = self._about.getIdentifierQuoteString()
        return quote_char + identifier.replace(quote_char, quote_char * 2) + quote_char

    def literal(self, text: str) -> str:
        escaped = text.replace("\\", "\\\\") if self.speaks_mysql else text
        return "'" + escaped.replace("'", "''") + "'"

    def has_table(self, name: str) -> bool:
        with closing(self._about.getTables(*self._locate(name), None)) as tables:
            return tables.next()

    def leading_key(self, table: str) -> str | None:
        """Return the quoted name of the first primary key column, or None if the table has no primary key."""
        with closing(self._about.getPrimaryKeys(*self._locate(table))) as key_columns:
            while key_columns.next():
                if key_columns.getInt("KEY_SEQ") == 1:
                    return self.quote(key_columns.getString("COLUMN_NAME"))
        return None

    def create_empty_table(self, name: str, query: str) -> None:
        suffix = (
            " WITH NO DATA"
            if self._about.getURL().startswith(("jdbc:derby", "jdbc:db2"))
            else ""
        )
        self.execute(f"CREATE TABLE {name} AS ({query}){suffix}")

    def execute(self, sql: str, *params: object) -> int:
        """Execute a statement and return the number of affected rows."""
        with closing(self._prepare(sql, params)) as statement:
            return statement.executeUpdate()

    def text(self, sql: str, *params: object) -> str | None:
        """Return the result of a scalar query as a string, or None if it returns no rows."""
        with closing(self._prepare(sql, params)) as statement:
            result = statement.executeQuery()
            return result.getString(1) if result.next() else None

    def number(self, sql: str, *params: object) -> int | None:
        value = self.text(sql, *params)
        return None if value is None else int(value)

    @contextmanager
    def transaction(self) -> Iterator[None]:
        self._connection.setAutoCommit(False)
        try:
            yield
            self._connection.commit()
        except BaseException:
            self._connection.rollback()
            raise
        finally:
            self._connection.setAutoCommit(True)

    def _locate(self, table: str) -> tuple[str | None, str | None, str]:
        normalized_name = (
            table.upper() if self._about.storesUpperCaseIdentifiers() else table
        )
        return (
            self._connection.getCatalog(),
            self._connection.getSchema(),
            normalized_name,
        )

    def _prepare(self, sql: str, params: Sequence[object]) -> JavaObject:
        statement = self._connection.prepareStatement(sql)
        for position, value in enumerate(params, start=1):
            statement.setObject(position, value)
        return statement
