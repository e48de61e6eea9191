"""Reports on the training run log, and model registry promotion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, nvl2

from tabloom.operators import selection
from tabloom.operators.ordering import get_latest_n
from tabloom.operators.selection import (
    MODEL_KEYS,
    PRODUCTION,
    RankingCriterion,
    get_metric,
)
from tabloom.plans.jobs import job
from tabloom.schemas import TABLES
from tabloom.sources.loads import LoadedTable
from tabloom.sources.tables import read_table
from tabloom.workspace import resolve_output_folder

REGISTRY_COLUMNS = TABLES["model_runs"] | {"old_stage": "string"}
PROMOTION_COLUMNS = {
    name: REGISTRY_COLUMNS[name]
    for name in ("run_id", *MODEL_KEYS, "version", "old_stage")
}


@job
def latest_runs(spark: SparkSession, data_dir: str, rows: int = 100) -> DataFrame:
    """Return the latest runs in the training log."""
    report_columns = ("started_at", *MODEL_KEYS, "status", "rmse")
    runs = read_table(spark, data_dir, "model_runs").withColumn(
        "rmse", get_metric("rmse")
    )
    return get_latest_n(runs.select("run_id", *report_columns), "run_id", rows).select(
        "run_id", "position", *report_columns
    )


@job
def best_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best model of each training round under each ranking criterion."""
    criteria = {
        "test_accuracy": RankingCriterion(get_metric("test_accuracy")),
        "val_f1_score": RankingCriterion(get_metric("val_f1_score")),
        "accuracy_f1": RankingCriterion(
            (get_metric("accuracy") + get_metric("f1_score")) / 2
        ),
        "rmse": RankingCriterion(get_metric("rmse"), maximize=False),
    }
    return selection.select_best_candidates(
        read_table(spark, data_dir, "model_runs"), criteria
    )


@job
def challenger_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each classifier run against the minimum accuracy threshold and the previous run."""
    return selection.evaluate_against_previous_run(
        selection.get_accuracy_history(read_table(spark, data_dir, "model_runs"))
    )


@job
def champion_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the release gate over each model's runs. Only an accepted run becomes the new champion."""
    return selection.evaluate_against_champion(
        selection.get_accuracy_history(read_table(spark, data_dir, "model_runs"))
    )


@job
def production_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each model's production versions and resolve the one to serve."""
    return selection.production_versions(read_table(spark, data_dir, "model_runs"))


@job
def registry_promote(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert registered runs into the stored registry and promote each experiment's latest winner.

    Only a run's stage is preserved from the registry; its status and metrics are refreshed from the run log.
    The promotion log is written first, then a full registry snapshot with the same version number.
    If the job is interrupted, the previous snapshot stays current and a rerun overwrites that log entry.
    """
    output_path = resolve_output_folder(spark, out_dir)
    registry = LoadedTable(spark, f"{output_path}/registry", REGISTRY_COLUMNS)
    promotion_log = LoadedTable(
        spark,
        f"{output_path}/registry_promotions",
        PROMOTION_COLUMNS | {"promoted_at": "timestamp"},
    )

    entries = read_table(spark, data_dir, "model_runs").filter("version IS NOT NULL")
    if registry.loads():
        previous_snapshot = registry.read_last().drop("old_stage")
        stored_stages = previous_snapshot.selectExpr(
            "run_id", "struct(stage) AS stored"
        )
        refreshed_entries = entries.join(stored_stages, "run_id", "left").withColumn(
            "stage", nvl2("stored", "stored.stage", "stage")
        )
        entries = refreshed_entries.drop("stored").unionByName(
            previous_snapshot.join(entries, "run_id", "left_anti")
        )
    new_snapshot = selection.assign_stages(
        entries, selection.get_latest_winners(entries)
    ).selectExpr(
        "* EXCEPT (stage, new_stage)", "stage AS old_stage", "new_stage AS stage"
    )
    promoted_runs = new_snapshot.filter(
        (col("stage") == PRODUCTION) & ~col("old_stage").eqNullSafe(PRODUCTION)
    )
    version = registry.next_load()
    promotion_log.write(
        promoted_runs.withColumn("promoted_at", current_timestamp()), version
    )
    registry.write(new_snapshot, version)
    return registry.read_last().selectExpr(
        "run_id", *MODEL_KEYS, "version", "old_stage", "stage AS new_stage"
    )
