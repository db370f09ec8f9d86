"""JDBC access to relational database tables using standard SQL."""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pulseweave import schemas

_SQL_TYPES = {
    schemas.INT: "INTEGER",
    schemas.BIGINT: "BIGINT",
    schemas.DOUBLE: "DOUBLE PRECISION",
    schemas.DATE: "DATE",
    schemas.TIMESTAMP: "TIMESTAMP",
}


def table_name(name: str) -> str:
    """Validate that a table name is safe to interpolate into SQL and return it."""
    if not re.fullmatch(r"([A-Za-z]\w*\.)?[A-Za-z]\w*", name, re.ASCII):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


def build_column_definitions(
    schema: StructType, max_lengths: Mapping[str, int], required: Sequence[str]
) -> list[str]:
    """Build CREATE TABLE column definitions from a schema. Every string column needs a ``max_lengths`` entry."""
    return [
        f'"{column.name}" '
        + (
            f"VARCHAR({max_lengths[column.name]})"
            if column.dataType == schemas.STRING
            else _SQL_TYPES[column.dataType]
        )
        + (" NOT NULL" if column.name in required else "")
        for column in schema
    ]


@dataclass(frozen=True)
class Database:
    """A database client configured with a JDBC URL and connection properties such as user and password.

    Timestamp columns have no time zone and store the JVM's local time, so all JVMs should run in UTC.
    """

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @contextmanager
    def _connected(self, table: str) -> Iterator[tuple[JavaObject, JavaObject]]:
        """Yield a connection from Spark's connection factory, along with the table's JDBC options."""
        jvm = self.spark._jvm
        settings = jvm.PythonUtils.toScalaMap(
            {"url": self.url, "dbtable": table, **self.properties}
        )
        options = (
            jvm.org.apache.spark.sql.execution.datasources.jdbc.JdbcOptionsInWrite(
                settings
            )
        )
        dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        connection = dialect.createConnectionFactory(options).apply(-1)
        try:
            yield connection, options
        finally:
            connection.close()

    def has_table(self, table: str) -> bool:
        """Return whether the table exists."""
        jdbc_utils = (
            self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.JdbcUtils
        )
        with self._connected(table) as (connection, options):
            return jdbc_utils.tableExists(connection, options)

    def execute(self, table: str, *statements: str) -> None:
        """Execute SQL statements against a table in a single transaction."""
        with self._connected(table) as (connection, _):
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                if not connection.isClosed():
                    connection.rollback()

    def read(self, table: str, split_by: str) -> DataFrame:
        """Read a table over parallel connections, range-partitioned on the numeric column ``split_by``."""
        reader = self.spark.read
        properties = dict(self.properties)
        bounds_query = f'(SELECT MIN("{split_by}") AS "lowest", MAX("{split_by}") AS "highest" FROM {table}) extent'
        min_value, max_value = reader.jdbc(
            self.url, bounds_query, properties=properties
        ).first()
        return self.spark.read.jdbc(
            self.url,
            table,
            split_by,
            min_value or 0,
            (max_value or 0) + 1,
            self.max_connections,
            properties=properties,
        )

    def read_first(self, table: str, order_by: str, limit: int) -> DataFrame:
        """Read the first ``limit`` rows by ``order_by``, pushing the sort and limit down to the database."""
        query = f"(SELECT * FROM {table} ORDER BY {order_by} FETCH FIRST {limit:d} ROWS ONLY) first_rows"
        return self.spark.read.jdbc(self.url, query, properties=dict(self.properties))

    def append(self, df: DataFrame, table: str) -> None:
        """Insert rows from the executors; omitted columns get their database defaults."""
        writer = df.write.option("numPartitions", self.max_connections)
        writer.jdbc(self.url, table, mode="append", properties=dict(self.properties))
