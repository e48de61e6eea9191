"""Record the inputs and outputs of workflow steps in the tables that the lineage jobs query."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tabloom.operators.lineage import INPUT_EVENT_TYPES, OUTPUT_EVENT_TYPES
from tabloom.schemas import TABLES, to_ddl
from tabloom.sources.tables import read_table, create_local_df, write_if_absent


class Artifact(NamedTuple):
    id: int
    type_name: str
    uri: str
    name: str


@dataclass(frozen=True)
class LineageLog:
    """Stores lineage in ``artifacts.parquet`` and ``lineage_events.parquet``. Writes are idempotent per execution."""

    spark: SparkSession
    folder: str

    def record(
        self,
        execution_id: int,
        step: str,
        inputs: Sequence[Artifact],
        outputs: Sequence[Artifact],
    ) -> None:
        """Write an execution's output artifacts before its events, so events never reference a missing artifact."""
        artifact_rows = [
            (
                artifact.id,
                artifact.type_name,
                artifact.uri,
                {"name": artifact.name},
                {"step": step},
            )
            for artifact in outputs
        ]
        artifacts_by_event_type = {
            INPUT_EVENT_TYPES[0]: inputs,
            OUTPUT_EVENT_TYPES[0]: outputs,
        }
        event_rows = [
            (artifact.id, execution_id, event_type)
            for event_type, artifacts in artifacts_by_event_type.items()
            for artifact in artifacts
        ]
        for table, rows in (
            ("artifacts", artifact_rows),
            ("lineage_events", event_rows),
        ):
            df = create_local_df(self.spark, rows, to_ddl(TABLES[table])).coalesce(1)
            write_if_absent(
                df, f"{self.folder}/{table}.parquet/recorded_by={execution_id}"
            )

    def artifacts(self) -> DataFrame:
        return read_table(self.spark, self.folder, "artifacts").drop("recorded_by")

    def events(self) -> DataFrame:
        return read_table(self.spark, self.folder, "lineage_events").drop("recorded_by")
