"""Score each service's requests with the model registered under the service name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabloom.ml.registry import ModelRegistry
from tabloom.plans.jobs import job
from tabloom.sources.tables import read_table
from tabloom.workspace import resolve_output_folder


@job
def registry_serve_any_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each request with the production model version that callers registered under its service name."""
    registry = ModelRegistry(spark, resolve_output_folder(spark, out_dir))
    return registry.serve(
        read_table(spark, data_dir, "score_requests"), "request_id", "service"
    ).drop("errors")
