"""Append-only Parquet tables that support concurrent writers."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tabloom.operators.ordering import NumberedRows, SortOrder, number_rows
from tabloom.sources import files
from tabloom.sources.journal import Journal
from tabloom.sources.tables import enforce_schema, read_partitions

# Once a tier has this many small folders, they are compacted into one folder in the next tier.
FOLDERS_PER_TIER = 8
# Folders at or above this size are sealed and excluded from compaction.
SEAL_THRESHOLD_BYTES = 1 << 30
TARGET_FILE_BYTES = 128 << 20


class IdempotencyKey(NamedTuple):
    """Identifies an append so that retrying it is a no-op. Each writer's sequence numbers must strictly increase."""

    writer: str
    number: int


@dataclass(frozen=True)
class TableManifest:
    """Tracks a table's committed folders and the folder numbers and ids allocated so far.

    ``small`` holds ``[folder, tier, bytes]`` entries, ``writers`` holds each writer's latest ``[number, folder]``,
    and ``brought_ids`` holds the ``[min_id, max_id]`` ranges reserved by loads with caller-supplied ids.
    """

    next_id: int
    next_folder: int = 0
    sealed: list[int] = field(default_factory=list)
    small: list[list[int]] = field(default_factory=list)
    writers: dict[str, list[int]] = field(default_factory=dict)
    brought_ids: list[list[int]] = field(default_factory=list)

    @property
    def folders(self) -> list[int]:
        return [*self.sealed, *(folder for folder, *_ in self.small)]

    def next_load(self, writer: str) -> IdempotencyKey:
        return IdempotencyKey(
            writer, self.writers[writer][0] + 1 if writer in self.writers else 0
        )

    def holds(self, load: IdempotencyKey | None) -> bool:
        return load is not None and load < self.next_load(load.writer)

    def claim(self, ids: int = 0) -> TableManifest:
        """Allocate one folder and a range of ids, immediately below the new ``next_folder`` and ``next_id``."""
        start_id = self.next_id
        for min_id, max_id in sorted(self.brought_ids):
            if min_id < start_id + ids and start_id <= max_id:
                start_id = max_id + 1
        return replace(self, next_folder=self.next_folder + 1, next_id=start_id + ids)

    def commit(
        self, folder: int, size: int, load: IdempotencyKey | None = None, tier: int = 0
    ) -> TableManifest:
        if self.holds(load):
            return self
        writers = self.writers | ({load.writer: [load.number, folder]} if load else {})
        if size >= SEAL_THRESHOLD_BYTES:
            return replace(self, sealed=[*self.sealed, folder], writers=writers)
        return replace(self, small=[*self.small, [folder, tier, size]], writers=writers)

    def due_for_compaction(self) -> list[list[int]]:
        full_tiers = [
            tier
            for tier, count in Counter(tier for _, tier, _ in self.small).items()
            if count >= FOLDERS_PER_TIER
        ]
        return [
            part for part in self.small if full_tiers and part[1] == min(full_tiers)
        ]

    def compact(self, parts: list[list[int]], folder: int, size: int) -> TableManifest:
        """Replace ``parts`` with the compacted folder, unless another writer has already compacted any of them."""
        remaining_parts = [part for part in self.small if part not in parts]
        if len(remaining_parts) + len(parts) != len(self.small):
            return self
        return replace(self, small=remaining_parts).commit(
            folder, size, tier=parts[0][1] + 1
        )


class AppendTable:
    """An append-only table. Concurrent writers may be threads or separate jobs that share only storage.

    An append allocates a folder and an id range in the manifest, writes the folder, and then commits it. Loads are
    therefore atomic for readers, and a failed writer leaves only an orphaned folder and a gap in the ids.
    Small loads use tiered compaction: an append itself reads no earlier loads, and both the folders scanned per read
    and the rewrites per row grow logarithmically with the number of loads. Generated ids start at ``first_id``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        required: Sequence[str] = (),
        first_id: int = 1,
    ) -> None:
        self.spark = spark
        self.path = path
        self.columns = columns
        self.required = required
        self.first_id = first_id
        self._journal = Journal(spark, f"{path}/_index", TableManifest(first_id))

    def index(self) -> TableManifest:
        return self._journal.read()

    def read(self, index: TableManifest | None = None) -> DataFrame:
        """Read a snapshot as of the current or given manifest. Later appends and compactions do not affect it."""
        return self._scan((index or self.index()).folders)

    def append(self, df: DataFrame, load: IdempotencyKey | None = None) -> DataFrame:
        """Append rows and return them as stored. A null in a required column fails the whole load.

        Retrying a committed load is a no-op. If it is the writer's latest load, the original rows are returned.
        """
        return self._store(df, load)

    def append_with_ids(
        self,
        df: DataFrame,
        load: IdempotencyKey | None = None,
        order_by: SortOrder = (),
    ) -> DataFrame:
        """Like :meth:`append`, but assign consecutive ``id`` values that are unique across all loads."""
        return self.append_numbered(number_rows(df, "id", order_by, first=0), load)

    def append_numbered(
        self, numbered: NumberedRows, load: IdempotencyKey | None = None
    ) -> DataFrame:
        """Like :meth:`append_with_ids`, for rows that already have a zero-based ``id``. Filtering may leave gaps."""
        return self._store(numbered.rows, load, numbered.count)

    def append_keeping_ids(self, df: DataFrame, load: IdempotencyKey) -> DataFrame:
        """Like :meth:`append`, but reserve the rows' existing ``id`` range so generated ids do not collide with it."""
        if not self.index().holds(load):
            min_id, max_id = (
                df.filter(col("id") >= self.first_id)
                .agg(F.min("id"), F.max("id"))
                .first()
            )

            def reserve_id_range(index: TableManifest) -> TableManifest:
                if min_id is None or [min_id, max_id] in index.brought_ids:
                    return index
                if min_id < index.next_id:
                    raise ValueError(
                        f"Rows with ids from {self.first_id} on must be loaded before any others"
                    )
                return replace(
                    index, brought_ids=[*index.brought_ids, [min_id, max_id]]
                )

            self._journal.update(reserve_id_range)
        return self._store(df, load)

    def clear(self) -> None:
        """Truncate atomically and reset ids and load numbers, without deleting files. Requires no active writers."""
        self._journal.update(
            lambda index: TableManifest(self.first_id, index.next_folder)
        )

    def unused_folders(self) -> list[str]:
        """List folders orphaned by compaction, truncation or failed writes. Safe to delete while the table is idle."""
        index = self.index()
        referenced_folders = {
            f"load={folder}"
            for folder in (
                *index.folders,
                *(last_folder for _, last_folder in index.writers.values()),
            )
        }
        return [
            path
            for path in files.matching(self.spark, self.path, "load=*")
            if path.rpartition("/")[2] not in referenced_folders
        ]

    def _store(
        self, df: DataFrame, load: IdempotencyKey | None, ids: int = 0
    ) -> DataFrame:
        index = self.index()
        if not index.holds(load):
            allocation = self._journal.update(lambda index: index.claim(ids))
            rows = (
                df.withColumn("id", col("id") + (allocation.next_id - ids))
                if ids
                else df
            )
            folder, size = self._write(
                enforce_schema(rows, self.columns, self.required), allocation
            )
            index = self._journal.update(lambda index: index.commit(folder, size, load))
            while parts := self.index().due_for_compaction():
                self._compact(parts)
            if load is None:
                return self._scan([folder])
        last_load_number, last_folder = index.writers[load.writer]
        return self._scan([last_folder] if last_load_number == load.number else [])

    def _compact(self, parts: list[list[int]]) -> None:
        rows = self._scan([folder for folder, *_ in parts])
        file_count = math.ceil(sum(size for *_, size in parts) / TARGET_FILE_BYTES)
        folder, size = self._write(
            rows.coalesce(max(file_count, 1)), self._journal.update(TableManifest.claim)
        )
        self._journal.update(lambda index: index.compact(parts, folder, size))

    def _write(self, rows: DataFrame, allocation: TableManifest) -> tuple[int, int]:
        folder = allocation.next_folder - 1
        rows.write.parquet(f"{self.path}/load={folder}")
        return folder, files.size(self.spark, f"{self.path}/load={folder}")

    def _scan(self, folders: Sequence[int]) -> DataFrame:
        paths = [f"load={folder}" for folder in folders]
        return read_partitions(
            self.spark, self.path, paths, {**self.columns, "load": "bigint"}
        ).drop("load")
