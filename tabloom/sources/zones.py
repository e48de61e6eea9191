"""Zones: named groups of tables, each backed by a database in the Spark catalog."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tabloom.functions.sql import literal, quote
from tabloom.sources import files


@dataclass(frozen=True)
class Zones:
    """The zones stored under one root directory.

    Database names have a prefix derived from the root, so a reset never affects unrelated databases in a
    shared catalog.
    """

    spark: SparkSession
    root: str

    @property
    def prefix(self) -> str:
        return f"tabloom_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}_"

    def names(self) -> list[str]:
        """List the names of existing zones."""
        databases = self.spark.sql(f"SHOW DATABASES LIKE '{self.prefix}*'").collect()
        return sorted(row[0].removeprefix(self.prefix) for row in databases)

    def folder(self, zone: str) -> str:
        return f"{self.root}/{_validate_name(zone)}"

    def create(self, zone: str) -> None:
        """Create a zone if it does not exist.

        A non-empty directory is rejected, because dropping the zone would delete its existing files.
        """
        if zone in self.names():
            return
        if files.matching(self.spark, self.folder(zone), "*"):
            raise FileExistsError(
                f"{self.folder(zone)} holds files that belong to no zone"
            )
        self.spark.sql(
            f"CREATE DATABASE {self._database(zone)} LOCATION {literal(self.folder(zone))}"
        )

    def store(self, df: DataFrame, zone: str, table: str) -> None:
        """Overwrite a table, creating its zone if needed."""
        self.create(zone)
        df.write.format("parquet").mode("overwrite").saveAsTable(
            self._table(zone, table)
        )

    def has_table(self, zone: str, table: str) -> bool:
        return self.spark.catalog.tableExists(self._table(zone, table))

    def read(self, zone: str, table: str) -> DataFrame:
        return self.spark.table(self._table(zone, table))

    def empty_table(self, zone: str, table: str) -> None:
        """Truncate a table if it exists, preserving its schema."""
        if self.has_table(zone, table):
            self.spark.sql(f"TRUNCATE TABLE {self._table(zone, table)}")

    def drop_table(self, zone: str, table: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self._table(zone, table)}")

    def drop(self, zones: Iterable[str]) -> list[str]:
        """Drop the given zones and their tables, skipping missing zones, and return the dropped zone names."""
        existing = sorted(set(zones) & set(self.names()))
        for zone in existing:
            self.spark.sql(f"DROP DATABASE {self._database(zone)} CASCADE")
        return existing

    def _database(self, zone: str) -> str:
        return quote(self.prefix + _validate_name(zone))

    def _table(self, zone: str, table: str) -> str:
        return f"{self._database(zone)}.{quote(_validate_name(table))}"


def _validate_name(name: str) -> str:
    if not (name.isascii() and name.isidentifier() and name.islower()):
        raise ValueError(
            f"Zone and table names are lower-case identifiers, not {name!r}"
        )
    return name
