"""Reports on artifact locations, properties and lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabloom.operators import lineage
from tabloom.plans.jobs import job
from tabloom.sources.tables import read_table

ARTIFACT_ROOT = "/srv/mlstore/"


@job
def artifacts_by_type(
    spark: SparkSession,
    data_dir: str,
    type_name: str = "Schema",
    base_dir: str = ARTIFACT_ROOT,
) -> DataFrame:
    """List the artifacts of the given type, with their URIs shortened relative to ``base_dir``."""
    return lineage.list_artifacts(
        read_table(spark, data_dir, "artifacts"), type_name, base_dir
    )


@job
def artifact_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the declared and custom properties of all artifacts into rows."""
    return lineage.get_artifact_properties(read_table(spark, data_dir, "artifacts"))


@job
def lineage_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the direct inputs from which each artifact was produced."""
    events = read_table(spark, data_dir, "lineage_events")
    return lineage.get_parent_artifacts(
        events, read_table(spark, data_dir, "artifacts")
    )


@job
def lineage_source_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each model's lineage back to its source datasets, across any number of hops."""
    artifacts = read_table(spark, data_dir, "artifacts")
    datasets = artifacts.filter("type_name = 'DataSet'")
    descendants = lineage.find_descendants(
        read_table(spark, data_dir, "lineage_events"), datasets
    )
    models = artifacts.filter("type_name = 'Model'").selectExpr("id AS artifact_id")
    return descendants.join(models, "artifact_id", "left_semi").selectExpr(
        "artifact_id AS model_id", "source_id AS dataset_id", "hops"
    )
