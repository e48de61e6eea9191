"""Listings feedback loop: nightly run, request scoring, feedback ingestion and a second retraining check."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tabloom.functions.sql import literal
from tabloom.plans.houses.nightly import FEEDBACK_LOOP_STAGES, ListingsNight
from tabloom.plans.houses.retraining import RetrainPolicy
from tabloom.plans.jobs import job
from tabloom.workspace import resolve_output_folder


class FeedbackLoop(ListingsNight):
    """A nightly run followed by the feedback stages. The second retraining check is logged under the next date."""

    STAGES = FEEDBACK_LOOP_STAGES

    def summary(self) -> DataFrame:
        """Return one row per request, with metrics from both retraining checks."""
        nightly_summary = super().summary().first()
        second_decision = self.decision(self.second_turn)
        raw_rows, clean_rows, teacher_percent, *_ = self.figures()
        ingested_ids = (
            self.raw.read()
            .filter("source = 'request'")
            .selectExpr("source_id AS request_id", "true AS stored")
        )
        return (
            self.answers()
            .join(ingested_ids, "request_id", "left")
            .selectExpr(
                "request_id",
                "outcome",
                "model_used",
                "prediction",
                "stored IS TRUE AS stored",
                f"{literal(nightly_summary.decision)} AS first_decision",
                f"double({literal(nightly_summary.teacher_percent)}) AS first_teacher_percent",
                f"{raw_rows}L AS raw_rows",
                f"{clean_rows}L AS clean_rows",
                f"double({literal(teacher_percent)}) AS teacher_percent",
                f"double({literal(second_decision.price_score)}) AS price_score",
                f"{literal(second_decision.reason)} AS reason",
            )
        )


@job
def house_feedback_loop(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    night: date | None = None,
    policy: RetrainPolicy = RetrainPolicy(),
) -> DataFrame:
    """Run the nightly pipeline, score requests with the promoted model, ingest feedback and recheck for retraining."""
    return FeedbackLoop.resume_or_start(
        spark, data_dir, resolve_output_folder(spark, out_dir), night, policy
    ).run()
