"""Parquet tables partitioned by load ID, where each load can be overwritten or read independently."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tabloom.sources import files
from tabloom.sources.tables import enforce_schema, read_partitions

_TRUNCATE_MARKER = "_cleared.json"
_COMMITTED_LOAD_PATTERN = re.compile(r"load=(\d+)/_SUCCESS$")


@dataclass(frozen=True)
class LoadedTable:
    """A single-writer table partitioned by load ID, intended for a small number of snapshots or incremental loads.

    A load is only visible to readers once Spark has committed it, and reusing a load ID overwrites that load.
    For continuous ingestion, use :class:`~tabloom.sources.appends.AppendTable`.
    """

    spark: SparkSession
    path: str
    columns: Mapping[str, str]
    required: Sequence[str] = ()

    def loads(self) -> list[int]:
        """Return the committed load IDs in ascending order."""
        return sorted(self._written() - self._cleared())

    def clear(self) -> None:
        """Logically truncate the table in one step. No files are deleted; each load is hidden until rewritten."""
        if committed_loads := self._written():
            files.write_document(
                self.spark, f"{self.path}/{_TRUNCATE_MARKER}", sorted(committed_loads)
            )

    def write(self, df: DataFrame, load: int) -> None:
        """Write rows to the given load partition. A null in a required column fails the whole load."""
        enforce_schema(df, self.columns, self.required).write.mode("overwrite").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(f"{self.path}/load={load}")
        if load in (truncated_loads := self._cleared()):
            files.write_document(
                self.spark,
                f"{self.path}/{_TRUNCATE_MARKER}",
                sorted(truncated_loads - {load}),
            )

    def next_load(self) -> int:
        return max(self.loads(), default=-1) + 1

    def append(self, df: DataFrame) -> None:
        """Write rows as the next load, creating the table if it does not exist."""
        self.write(df, self.next_load())

    def read(self, load_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given loads, or all loads by default."""
        partition_dirs = [
            f"load={load}" for load in (self.loads() if load_ids is None else load_ids)
        ]
        return read_partitions(
            self.spark, self.path, partition_dirs, {**self.columns, "load": "bigint"}
        ).drop("load")

    def read_last(self) -> DataFrame:
        """Read only the latest load, for tables where each load is a full snapshot."""
        return self.read(self.loads()[-1:])

    def _written(self) -> set[int]:
        markers = files.matching(self.spark, self.path, "load=*/_SUCCESS")
        return {
            int(_COMMITTED_LOAD_PATTERN.search(marker).group(1)) for marker in markers
        }

    def _cleared(self) -> set[int]:
        path = f"{self.path}/{_TRUNCATE_MARKER}"
        return (
            set(files.read_json(self.spark, path))
            if files.exists(self.spark, path)
            else set()
        )
