"""Load tables into a relational database over JDBC."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from giftpanel.runtime.session import is_single_process

URL_CONF_KEY = "spark.giftpanel.warehouse.url"
_CREDENTIAL_CONF_KEYS = {
    "user": "spark.giftpanel.warehouse.user",
    "password": "spark.giftpanel.warehouse.password",
}
_EMBEDDED_URL = "jdbc:derby:memory:giftpanel;create=true"


class Warehouse:
    """A JDBC warehouse that loads into staging tables and swaps them in, so readers never see a partial load."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        login: Mapping[str, str] | None = None,
        max_connections: int = 16,
    ):
        self._spark = spark
        self._url = url
        self._login = dict(login or {})
        self._max_connections = max_connections
        self._dialect = getattr(
            spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects"
        ).get(url)
        # Serialises loads from multiple threads to stay within the connection limit.
        self.one_load = threading.Lock()

    @classmethod
    def from_session(cls, spark: SparkSession) -> Warehouse:
        """Create a warehouse from the session's ``spark.giftpanel.warehouse.*`` settings.

        If no URL is set, a single-process session falls back to an in-memory Derby database for trial runs.
        Other processes cannot access that database, so a cluster must configure an external one.
        """
        if url := spark.conf.get(URL_CONF_KEY, None):
            credentials = {
                key: spark.conf.get(conf_key, None)
                for key, conf_key in _CREDENTIAL_CONF_KEYS.items()
            }
            return cls(
                spark,
                url,
                {key: value for key, value in credentials.items() if value is not None},
            )
        if not is_single_process(spark):
            raise RuntimeError(
                f"set {URL_CONF_KEY} to a database that all executors can reach"
            )
        # Prevent Derby from writing a log file to the working directory.
        properties = spark._jvm.System.getProperties()
        properties.putIfAbsent("derby.stream.error.method", "java.io.Writer.nullWriter")
        return cls(spark, _EMBEDDED_URL)

    def quote(self, column: str) -> str:
        """Quote a column name for the database's SQL dialect."""
        return self._dialect.quoteIdentifier(column)

    def query(self, statement: str) -> DataFrame:
        """Push a query down to the database and return its result."""
        return (
            self._spark.read.format("jdbc")
            .options(url=self._url, query=statement, **self._login)
            .load()
        )

    def read(self, name: str, partition_column: str, low: int, high: int) -> DataFrame:
        """Read a whole table in parallel. ``low`` and ``high`` set the partition ranges and do not filter rows."""
        quoted_column = self.quote(partition_column)
        n_partitions = min(self._max_connections, high - low)
        return self._spark.read.jdbc(
            self._url,
            name,
            quoted_column,
            low,
            high,
            n_partitions,
            properties=self._login,
        )

    def stage(self, name: str, df: DataFrame) -> str:
        """Overwrite the staging table for ``name`` directly from the executors and return its name.

        A task lost just after its transaction commits is retried and inserts duplicate rows. The row
        count is therefore validated, and a mismatch raises so that the load can be retried. This evaluates
        ``df`` twice, so it should be persisted.
        """
        staging_table = f"{name}_incoming"
        expected_count = df.count()
        options = {
            "numPartitions": str(self._max_connections),
            "batchsize": "10000",
            **self._login,
        }
        df.write.jdbc(self._url, staging_table, "overwrite", options)
        (actual_count,) = self.query(
            f"SELECT COUNT(*) AS n FROM {staging_table}"
        ).first()
        if actual_count != expected_count:
            raise RuntimeError(
                f"{staging_table} holds {actual_count} rows, but {expected_count} were sent"
            )
        return staging_table

    def publish(self, staging_table: str, name: str) -> None:
        """Replace table ``name`` with the staging table in a single transaction."""
        with self._transaction() as connection:
            statement = connection.createStatement()
            if self._has_table(connection, name):
                statement.executeUpdate(self._dialect.dropTable(name))
            statement.executeUpdate(self._rename_statement(staging_table, name))

    def _rename_statement(self, old_name: str, new_name: str) -> str:
        if self._url.startswith("jdbc:derby:"):
            return f"RENAME TABLE {old_name} TO {new_name}"
        return f"ALTER TABLE {old_name} RENAME TO {new_name}"

    @staticmethod
    def _has_table(connection, name: str) -> bool:
        metadata = connection.getMetaData()
        stored_name = name.upper() if metadata.storesUpperCaseIdentifiers() else name
        tables = metadata.getTables(
            connection.getCatalog(), connection.getSchema(), stored_name, None
        )
        try:
            return tables.next()
        finally:
            tables.close()

    @contextmanager
    def _transaction(self) -> Iterator:
        java = self._spark._jvm.java
        properties = java.util.Properties()
        properties.update(self._login)
        connection = java.sql.DriverManager.getConnection(self._url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()
