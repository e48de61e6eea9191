"""Bulk loads into, and parallel reads from, a relational database."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tabloom.schemas import to_ddl
from tabloom.session import map_concurrently, run_concurrently

# Prefix for the session's JDBC config keys: url, user, password and connections.
SETTINGS_PREFIX = "spark.tabloom.jdbc."
CONNECTIONS = 8
_DERBY_SHUTDOWN_SQLSTATE = "08006"


@dataclass(frozen=True)
class Database:
    """A database accessed over JDBC. Its URL and credentials are kept out of logs."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = CONNECTIONS
    insert_batch_rows: int = 10_000

    def boundaries(self, df: DataFrame, key: str) -> list[int]:
        """Compute partition boundaries that balance rows across connections, even when keys are skewed."""
        probabilities = [
            index / self.connections for index in range(1, self.connections)
        ]
        return [
            int(boundary)
            for boundary in df.approxQuantile(
                key, probabilities, 0.1 / self.connections
            )
        ]

    def replace_table(
        self,
        df: DataFrame,
        table: str,
        column_types: Mapping[str, str],
        key: str = "id",
    ) -> None:
        """Recreate a table and load rows with a unique integer ``key``, using one connection per key range.

        Columns without a declared type use the database default, which is unbounded for strings. Each range is
        written in one transaction, but a task lost just after committing is retried and inserts duplicates. A row
        count check detects this, and only the key ranges containing duplicates are deleted and reloaded.
        """
        spark = df.sparkSession
        partitioned_df = df.repartitionByRange(self.connections, key)
        expected_count, _ = run_concurrently(
            spark, df.count, lambda: self._load(partitioned_df, table, column_types)
        )
        if self._count(spark, table) == expected_count:
            return
        column = self._quoted(spark, key)

        def find_duplicate_range(predicate: str) -> tuple[int | None, int | None]:
            duplicates_query = f"SELECT {column} AS k FROM {table} WHERE {predicate} GROUP BY {column} HAVING COUNT(*) > 1"
            return tuple(
                self.scan_query(
                    spark,
                    f"SELECT MIN(k) AS low, MAX(k) AS high FROM ({duplicates_query}) r",
                ).first()
            )

        for low, high in map_concurrently(
            spark,
            find_duplicate_range,
            _build_partition_predicates(column, self.boundaries(df, key)),
        ):
            if low is not None:
                self._transact(
                    spark,
                    f"DELETE FROM {table} WHERE {column} BETWEEN {low:d} AND {high:d}",
                )
                self._write(df.filter(df[key].between(low, high)), table, "append")
        if (actual_count := self._count(spark, table)) != expected_count:
            raise RuntimeError(
                f"{table} holds {actual_count} rows after loading {expected_count}"
            )

    def scan_table(
        self,
        spark: SparkSession,
        table: str,
        key: str | None = None,
        boundaries: Sequence[int] = (),
    ) -> DataFrame:
        """Read a table using one connection per ``key`` range defined by ``boundaries``."""
        predicates = (
            _build_partition_predicates(self._quoted(spark, key), boundaries)
            if boundaries
            else None
        )
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._read_properties
        )

    def scan_query(self, spark: SparkSession, query: str) -> DataFrame:
        """Push a query down to the database and read its result."""
        return (
            spark.read.format("jdbc")
            .options(url=self.url, query=query, **self._read_properties)
            .load()
        )

    def _load(self, df: DataFrame, table: str, column_types: Mapping[str, str]) -> None:
        self._write(df, table, "overwrite", createTableColumnTypes=to_ddl(column_types))

    def _write(self, df: DataFrame, table: str, mode: str, **options: str) -> None:
        writer = df.write.options(
            batchsize=self.insert_batch_rows, numPartitions=self.connections, **options
        )
        writer.jdbc(self.url, table, mode, dict(self.properties))

    def _quoted(self, spark: SparkSession, column: str) -> str:
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(column)

    def _count(self, spark: SparkSession, table: str) -> int:
        return self.scan_query(
            spark, f"SELECT COUNT(*) AS row_total FROM {table}"
        ).first()[0]

    def _transact(self, spark: SparkSession, *statements: str) -> None:
        java = spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
            except Py4JJavaError:
                connection.rollback()
                raise
            connection.commit()

    @property
    def _read_properties(self) -> dict[str, str]:
        return {"fetchsize": str(self.insert_batch_rows), **self.properties}


def _build_partition_predicates(column: str, boundaries: Sequence[int]) -> list[str]:
    """Build non-overlapping range predicates that together cover every row."""
    if not (bounds := sorted(set(boundaries))):
        return ["1 = 1"]
    inner_predicates = (
        f"{column} > {low:d} AND {column} <= {high:d}" for low, high in pairwise(bounds)
    )
    return [
        f"{column} <= {bounds[0]:d} OR {column} IS NULL",
        *inner_predicates,
        f"{column} > {bounds[-1]:d}",
    ]


@contextmanager
def open_database(spark: SparkSession, embedded_folder: str) -> Iterator[Database]:
    """Yield the database configured in the session, falling back to an embedded Derby database.

    An embedded database is only accessible within its own process, so it requires a ``local`` session.
    """
    settings = {
        name: spark.conf.get(SETTINGS_PREFIX + name, None)
        for name in ("url", "user", "password")
    }
    connections = int(spark.conf.get(SETTINGS_PREFIX + "connections", str(CONNECTIONS)))
    if url := settings.pop("url"):
        yield Database(
            url,
            {name: value for name, value in settings.items() if value is not None},
            connections,
        )
        return
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SETTINGS_PREFIX}url to a database that all executors can reach"
        )

    java = spark._jvm.java
    database_dir = urlparse(embedded_folder).path
    java.io.File(database_dir).mkdirs()
    java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{database_dir}/derby.log"
    )
    yield Database(
        f"jdbc:derby:{database_dir}/data;create=true", connections=connections
    )
    try:
        java.sql.DriverManager.getConnection(
            f"jdbc:derby:{database_dir}/data;shutdown=true"
        )
    except Py4JJavaError as exc:
        # Derby reports a clean shutdown as an exception.
        if exc.java_exception.getSQLState() != _DERBY_SHUTDOWN_SQLSTATE:
            raise
