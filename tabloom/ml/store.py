"""Model persistence, run tracking and registry stages."""

from __future__ import annotations

import pkgutil
import uuid
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from tabloom.functions.sql import Scalar
from tabloom.ml.predictors import Predictor, get_model_class_path
from tabloom.operators.ordering import top_n_per_group
from tabloom.operators.selection import ARCHIVED, PRODUCTION, assign_stages
from tabloom.schemas import TABLES, to_ddl
from tabloom.session import map_concurrently
from tabloom.sources import files
from tabloom.sources.journal import Journal
from tabloom.sources.tables import enforce_schema, create_local_df

UNSTAGED = "None"
STAGING = "Staging"
STAGES = (UNSTAGED, STAGING, PRODUCTION, ARCHIVED)
RUN_COLUMNS = {**TABLES["model_runs"], "location": "string"}


@dataclass(frozen=True)
class Run:
    """A training run. If ``model`` is set, it is registered as a new version of ``model_name`` in the given stage."""

    model_name: str
    params: Mapping[str, Scalar] = field(default_factory=dict)
    metrics: Mapping[str, float | None] = field(default_factory=dict)
    model: Predictor | None = None
    stage: str = UNSTAGED


@dataclass(frozen=True)
class RunTableVersion:
    """A pointer to a snapshot of the runs table. ``folder`` is ``None`` until the first commit."""

    folder: str | None = None


class ModelStore:
    """Stores models and the runs table in an output directory, with support for concurrent writers.

    Models are saved first, each in a new directory. Runs, versions and stage changes are then committed atomically as
    a new snapshot of the table, so an interrupted write applies either all of them or none. On a commit conflict, the
    writer renumbers its runs and retries against the newer snapshot.
    """

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self.spark = spark
        self.root = f"{out_dir}/model_store"
        self._editions = Journal(spark, f"{self.root}/editions", RunTableVersion())

    def runs(self, experiment: str) -> DataFrame:
        return self._read(self._editions.read()).filter(col("experiment") == experiment)

    def round(self, experiment: str, round_id: int) -> DataFrame:
        """Return the runs that were recorded together under ``round_id``."""
        return self.runs(experiment).filter(col("round_id") == round_id)

    def has_runs(self, experiment: str) -> bool:
        return (
            bool(self._editions.read().folder) and not self.runs(experiment).isEmpty()
        )

    def record(
        self,
        experiment: str,
        runs: Sequence[Run],
        promote: str | None = None,
        archive_rivals: bool = True,
        round_id: int | None = None,
    ) -> None:
        """Log runs that were trained together, register their models and optionally promote one by name.

        Logging is idempotent per ``round_id``: runs submitted for an already recorded round are ignored.
        """
        locations = map_concurrently(self.spark, self._save, runs)

        def append_runs(df: DataFrame) -> DataFrame | None:
            experiment_df = df.filter(col("experiment") == experiment)
            if (
                round_id is not None
                and not experiment_df.filter(col("round_id") == round_id).isEmpty()
            ):
                return None
            entries = self._new_entries(df, experiment, runs, locations, round_id)
            rows = ([entry.get(name) for name in RUN_COLUMNS] for entry in entries)
            df = df.union(create_local_df(self.spark, rows, to_ddl(RUN_COLUMNS)))
            latest_ids = {
                entry["model_name"]: entry["run_id"]
                for entry in entries
                if "version" in entry
            }
            return (
                df
                if promote is None
                else _promote_run(
                    df, experiment, promote, latest_ids[promote], archive_rivals
                )
            )

        self._edit(append_runs)

    def set_stage(
        self, experiment: str, model_name: str, version: int, stage: str
    ) -> None:
        """Set a model version's stage. Promoting it to production archives the model's other production versions."""
        _validate_stage(stage)

        def update_stage(df: DataFrame) -> DataFrame:
            is_same_model = (col("experiment") == experiment) & (
                col("model_name") == model_name
            )
            run = df.filter(is_same_model & (col("version") == version)).first()
            if run is None:
                raise LookupError(
                    f"{experiment} has no version {version} of {model_name}"
                )
            if stage == PRODUCTION:
                return _promote_run(
                    df, experiment, model_name, run.run_id, archive_rivals=False
                )
            return df.withColumn(
                "stage",
                when(col("run_id") == run.run_id, stage).otherwise(col("stage")),
            )

        self._edit(update_stage)

    def in_production(self, experiment: str) -> DataFrame:
        return self.runs(experiment).filter(col("stage") == PRODUCTION)

    def production_run(self, experiment: str) -> Row:
        """Return the experiment's latest production run."""
        run = self.in_production(experiment).orderBy(desc("run_id")).first()
        if run is None:
            raise LookupError(f"No model of {experiment} is in production")
        return run

    def folder_of(self, run: Row) -> str:
        """Return the directory of a run's saved model."""
        return f"{self.root}/{run.location}"

    def load_production(self, experiment: str) -> Predictor:
        return self.load_run(self.production_run(experiment))

    def load_run(self, run: Row) -> Predictor:
        return self._load(run.location)

    def load(self, experiment: str, names: Sequence[str]) -> dict[str, Predictor]:
        """Load the latest production version of each named model, falling back to its latest version."""
        registered_df = self.runs(experiment).filter(
            col("model_name").isin(*names) & col("version").isNotNull()
        )
        sort_order = [desc(col("stage") == PRODUCTION), desc("version")]
        selected_df = top_n_per_group(registered_df, ["model_name"], sort_order, 1)
        locations = dict(selected_df.select("model_name", "location").collect())
        if missing_names := sorted(set(names) - set(locations)):
            raise LookupError(
                f"{experiment} has no model named {', '.join(missing_names)}"
            )
        return dict(
            zip(
                names,
                map_concurrently(
                    self.spark, self._load, (locations[name] for name in names)
                ),
            )
        )

    def _read(self, snapshot: RunTableVersion) -> DataFrame:
        if snapshot.folder is None:
            return create_local_df(self.spark, [], to_ddl(RUN_COLUMNS))
        return self.spark.read.schema(to_ddl(RUN_COLUMNS)).parquet(
            f"{self.root}/runs/{snapshot.folder}"
        )

    def _edit(self, transform: Callable[[DataFrame], DataFrame | None]) -> None:
        def write_snapshot(snapshot: RunTableVersion) -> RunTableVersion:
            if (df := transform(self._read(snapshot))) is None:
                return snapshot
            folder = uuid.uuid4().hex
            enforce_schema(df.hint("rebalance"), RUN_COLUMNS).write.parquet(
                f"{self.root}/runs/{folder}"
            )
            return RunTableVersion(folder)

        self._editions.update(write_snapshot)

    def _new_entries(
        self,
        df: DataFrame,
        experiment: str,
        runs: Sequence[Run],
        locations: Sequence[str],
        round_id: int | None,
    ) -> list[dict]:
        """Build entries for new runs, continuing from the table's highest run ID and model versions."""
        last_run_id = 0
        last_round_id = 0
        versions = Counter()
        if not df.isEmpty():
            last_run_id, last_round_id = df.agg(
                F.max("run_id"), F.max("round_id")
            ).first()
            name_filter = col("model_name").isin([run.model_name for run in runs])
            model_runs_df = df.filter((col("experiment") == experiment) & name_filter)
            versions.update(
                dict(
                    model_runs_df.groupBy("model_name")
                    .max("version")
                    .fillna(0)
                    .collect()
                )
            )

        entries = []
        for run_id, (run, location) in enumerate(
            zip(runs, locations), start=last_run_id + 1
        ):
            entry = {
                "run_id": run_id,
                "round_id": last_round_id + 1 if round_id is None else round_id,
                "experiment": experiment,
                "model_name": run.model_name,
                "started_at": datetime.now(UTC),
                "status": "FINISHED",
                "params": {name: str(value) for name, value in run.params.items()},
                "metrics": dict(run.metrics),
            }
            if location is not None:
                versions[run.model_name] += 1
                entry |= {
                    "version": versions[run.model_name],
                    "stage": run.stage,
                    "location": location,
                }
            entries.append(entry)
        return entries

    def _save(self, run: Run) -> str | None:
        _validate_stage(run.stage)
        if run.model is None:
            return None
        location = f"models/{uuid.uuid4().hex}"
        save_model(self.spark, run.model, f"{self.root}/{location}")
        return location

    def _load(self, location: str) -> Predictor:
        return load_model(self.spark, f"{self.root}/{location}")


def save_model(spark: SparkSession, model: Predictor, path: str) -> None:
    """Save a model of any type, and record its loader class in ``model.json`` unless the model writes that file."""
    model.save(path)
    if not files.exists(spark, f"{path}/model.json"):
        files.write_document(
            spark, f"{path}/model.json", {"kind": get_model_class_path(model)}
        )


def load_model(spark: SparkSession, path: str) -> Predictor:
    """Load a saved model with its fitted features. This runs code named in its metadata, so only use trusted paths."""
    return pkgutil.resolve_name(
        files.read_json(spark, f"{path}/model.json")["kind"]
    ).load(spark, path)


def _promote_run(
    df: DataFrame, experiment: str, model_name: str, run_id: int, archive_rivals: bool
) -> DataFrame:
    schema = "experiment string, model_name string, run_id bigint"
    promoted_df = create_local_df(
        df.sparkSession, [(experiment, model_name, run_id)], schema
    )
    return assign_stages(df, promoted_df, archive_rivals).withColumn(
        "stage", col("new_stage")
    )


def _validate_stage(stage: str) -> None:
    if stage not in STAGES:
        raise ValueError(f"A stage is one of {', '.join(STAGES)}, not {stage}")
