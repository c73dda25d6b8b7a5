"""JDBC access to SQL database tables and named queries."""

import os
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject, JavaPackage
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, IntegralType

from tillvoice.session import is_local_mode
from tillvoice.sources.scratch import new_scratch_location

URL_SETTING = "spark.tillvoice.database.url"
USER_VARIABLE = "TILLVOICE_DB_USER"
PASSWORD_VARIABLE = "TILLVOICE_DB_PASSWORD"
ROWS_PER_ROUND_TRIP = 10_000


def credentials_from_environment() -> dict[str, str]:
    """Return the JDBC user and password options from environment variables, if set."""
    env_vars = {"user": USER_VARIABLE, "password": PASSWORD_VARIABLE}
    return {
        option: os.environ[name]
        for option, name in env_vars.items()
        if name in os.environ
    }


@dataclass(frozen=True)
class Database:
    """A JDBC database client. ``connections`` caps Spark's concurrent connections to limit load on the server.

    ``table_prefix``, such as a schema name and a dot, is prepended to the names of tables that the library creates.
    """

    spark: SparkSession
    url: str
    connections: int = 8
    options: Mapping[str, str] = field(
        default_factory=credentials_from_environment, repr=False
    )
    table_prefix: str = ""

    def append(self, df: DataFrame, table: str) -> None:
        """Insert rows in batches, creating the table if it does not exist.

        Each task commits independently, so rerunning a failed job can insert duplicates.
        ``DatabaseTable.append`` is safe to retry.
        """
        writer = df.write.format("jdbc").options(
            url=self.url, dbtable=table, **self.options
        )
        writer.options(
            batchsize=ROWS_PER_ROUND_TRIP, numPartitions=self.connections
        ).mode("append").save()

    def query(self, sql: str, split_by: str | None = None) -> DataFrame:
        """Run a query in the database, range-partitioning the read on the integer column ``split_by`` if given."""
        reader = self.spark.read.format("jdbc").options(
            url=self.url, fetchsize=ROWS_PER_ROUND_TRIP, **self.options
        )
        if split_by:
            bounds_sql = f'SELECT MIN("{split_by}") AS low, MAX("{split_by}") AS high FROM ({sql}) bounded'
            lower, upper = self.query(bounds_sql).first()
            if lower is not None:
                partition_options = {
                    "lowerBound": lower,
                    "upperBound": upper,
                    "numPartitions": self.connections,
                }
                reader = reader.options(partitionColumn=split_by, **partition_options)
        return reader.option("dbtable", f"({sql}) queried").load()

    def register_query(
        self, name: str, sql: str, split_by: str | None = None
    ) -> DataFrame:
        """Register a query as a temporary view for Spark SQL and data quality suites."""
        self.query(sql, split_by).createOrReplaceTempView(name)
        return self.spark.table(name)

    def read_whole(self, sql: str) -> DataFrame:
        """Return a query's result with lowercase column names, read in parallel if it has an integer ``id``."""
        schema = self.query(sql).schema
        id_columns = [
            col.name
            for col in schema
            if col.name.lower() == "id" and isinstance(col.dataType, IntegralType)
        ]
        return self.query(sql, next(iter(id_columns), None)).toDF(
            *map(str.lower, schema.names)
        )

    def execute(self, *statements: str) -> list[int]:
        """Run statements in a single transaction and return the affected row count of each."""
        with self._transaction() as jdbc_statement:
            return [jdbc_statement.executeUpdate(sql) for sql in statements]

    def number(self, sql: str) -> int:
        """Run a scalar query and return its integer result."""
        with self._transaction() as jdbc_statement:
            result_set = jdbc_statement.executeQuery(sql)
            result_set.next()
            return result_set.getLong(1)

    def create_if_absent(self, table: str, definitions: Sequence[str]) -> None:
        """Create a table, ignoring a failure only if the table already exists."""
        try:
            self.execute(f"CREATE TABLE {table} ({', '.join(definitions)})")
        except Py4JJavaError:
            self.number(f"SELECT COUNT(*) FROM {table} WHERE 1 = 0")

    def type_name(self, data_type: DataType) -> str:
        """Return this database's SQL type name for a Spark data type."""
        java_type = self.spark._jsparkSession.parseDataType(data_type.json())
        return (
            self._jdbc()
            .JdbcUtils.getJdbcType(java_type, self._dialect())
            .databaseTypeDefinition()
        )

    def _dialect(self) -> JavaObject:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _jdbc(self) -> JavaPackage:
        return self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        """Yield a JDBC statement in a transaction that commits on success and rolls back on error."""
        options = self.spark._jvm.PythonUtils.toScalaMap(
            {"url": self.url, "dbtable": "unused", **self.options}
        )
        connection = (
            self._dialect()
            .createConnectionFactory(self._jdbc().JDBCOptions(options))
            .apply(-1)
        )
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


def get_configured_database(spark: SparkSession) -> Database:
    """Return the database at the JDBC URL in ``URL_SETTING``, with a unique prefix to isolate one query's tables.

    If the setting is missing, fall back to a new embedded Derby database. Derby needs no server, but only this process
    can open it, so the fallback works only in local mode.
    """
    url = spark.conf.get(URL_SETTING, None)
    if url:
        return Database(spark, url, table_prefix=f"run_{uuid.uuid4().hex[:12]}_")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {URL_SETTING} to a database that every executor can reach"
        )
    scratch_uri = urlparse(new_scratch_location(spark, "database"))
    storage = "directory" if scratch_uri.scheme in ("", "file") else "memory"
    # Disable predicate pushdown because Derby stores strings as CLOBs, which it cannot compare.
    return Database(
        spark,
        f"jdbc:derby:{storage}:{scratch_uri.path};create=true",
        options={"pushDownPredicate": "false"},
    )
