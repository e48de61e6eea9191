"""Small, versioned state in shared storage, updated atomically with optimistic concurrency control."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import asdict
from typing import Generic, TypeVar

from pyspark.sql import SparkSession

from tabloom.sources import files

State = TypeVar("State")


class Journal(Generic[State]):
    """A version log for a JSON-serializable dataclass, where the highest version is the current state.

    A version is committed by renaming a directory, so only one writer can succeed. Conflicting writers read the
    committed state and retry. No locks are held, so a failed writer cannot block others. As with Spark's streaming
    checkpoints, concurrent writers require a file system with atomic directory renames.
    """

    def __init__(self, spark: SparkSession, folder: str, initial: State) -> None:
        self.spark = spark
        self.folder = folder
        self.initial = initial
        self._seen = (0, initial)

    def read(self) -> State:
        return self._latest()[1]

    def update(self, update_fn: Callable[[State], State]) -> State:
        """Commit and return ``update_fn(state)``. ``update_fn`` is called again after a write conflict."""
        while True:
            version, state = self._latest()
            new_state = update_fn(state)
            if new_state == state:
                return state
            version_dir = f"{self.folder}/{version + 1}"
            writer_id = uuid.uuid4().hex
            with files.publishing(self.spark, version_dir) as staging_dir:
                files.write_document(
                    self.spark,
                    f"{staging_dir}/state.json",
                    {"author": writer_id, "state": asdict(new_state)},
                )
            if (
                files.read_json(self.spark, f"{version_dir}/state.json")["author"]
                == writer_id
            ):
                return new_state

    def _latest(self) -> tuple[int, State]:
        """Return the latest version and its state.

        Exponential search from the cached version avoids a directory listing, regardless of history length.
        """
        cached = self._seen
        version, step = cached[0], 1
        while self._has(version + step):
            version, step = version + step, 2 * step
        while step := step // 2:
            version += step * self._has(version + step)
        if version > cached[0]:
            state_dict = files.read_json(
                self.spark, f"{self.folder}/{version}/state.json"
            )["state"]
            self._seen = cached = (version, type(self.initial)(**state_dict))
        return cached

    def _has(self, version: int) -> bool:
        return files.exists(self.spark, f"{self.folder}/{version}/state.json")
