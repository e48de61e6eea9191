"""Nightly listings pipeline: reset, ingest, clean, check whether to retrain, train and promote."""

from __future__ import annotations

from datetime import UTC, date, datetime
from typing import Self

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from tabloom.ml.store import ModelStore
from tabloom.operators.statistics import compute_origin_share
from tabloom.plans.houses.feedback import append_feedback, to_feedback_listings
from tabloom.plans.houses.ingestion import (
    create_listing_feed,
    backfill_listings,
    raw_listings,
)
from tabloom.plans.houses.listings import TRUSTED_ORIGIN, clean_listings
from tabloom.plans.houses.retraining import RetrainTrigger, RetrainPolicy, Turn
from tabloom.plans.houses.serving import score_with_production_model
from tabloom.plans.houses.training import (
    PROMOTION_COLUMNS,
    log_promotion,
    train_and_promote,
)
from tabloom.plans.jobs import job
from tabloom.plans.reset import CLEAN_ZONE, LOG_ZONE, RAW_ZONE
from tabloom.plans.stages import Progress
from tabloom.session import run_concurrently
from tabloom.sources import files
from tabloom.sources.loads import LoadedTable
from tabloom.sources.requests import read_requests
from tabloom.sources.tables import read_table, create_local_df, write_if_absent
from tabloom.workspace import resolve_output_folder

NIGHTLY_STAGES = ("reset", "ingest", "clean", "decide", "train")
FEEDBACK_LOOP_STAGES = (
    *NIGHTLY_STAGES,
    "answer",
    "feed_back",
    "clean_again",
    "decide_again",
    "train_again",
)
SUMMARY_SCHEMA = "raw_rows bigint, clean_rows bigint, teacher_percent double, decision string, promoted_model string, rmse double"


class ListingsNight:
    """A nightly pipeline run. All runs share the raw, clean and log zones; snapshots and models persist across runs.

    Every stage is idempotent: rerunning it adds no duplicate rows, versions or log entries. A run can be extended
    with the next day's feedback stages. Once these are requested, any caller that resumes the run completes them too.
    """

    STAGES = NIGHTLY_STAGES

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str,
        night: date,
        policy: RetrainPolicy = RetrainPolicy(),
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.night = night
        self.turn = Turn(night)
        self.second_turn = Turn(night, days_later=1)
        self.progress = Progress(spark, f"{out_dir}/nights")
        self.folder = f"{out_dir}/nights/{night}"
        self.raw = raw_listings(spark, f"{out_dir}/night_zones/{RAW_ZONE}")
        clean_columns = dict(self._cleaned(self.raw.read([])).dtypes)
        self.listings = LoadedTable(
            spark, f"{out_dir}/night_zones/{CLEAN_ZONE}/clean_listings", clean_columns
        )
        self.log_zone = f"{out_dir}/night_zones/{LOG_ZONE}"
        self.promotions = LoadedTable(
            spark, f"{self.log_zone}/promotions", PROMOTION_COLUMNS
        )
        self.store = ModelStore(spark, out_dir)
        self.gate = RetrainTrigger(
            spark,
            f"{out_dir}/snapshots",
            f"{self.log_zone}/decisions",
            policy,
            self.store,
        )

    @classmethod
    def resume_or_start(
        cls,
        spark: SparkSession,
        data_dir: str,
        out_dir: str,
        night: date | None,
        policy: RetrainPolicy,
    ) -> Self:
        """Resume an incomplete run regardless of its date, or start one for ``night`` (default: today in UTC)."""
        new_run_date = night or datetime.now(UTC).date()
        run_name = Progress(spark, f"{out_dir}/nights").resume_or_start(
            cls.STAGES[-1], new_run_date.isoformat()
        )
        return cls(spark, data_dir, out_dir, date.fromisoformat(run_name), policy)

    def run(self) -> DataFrame:
        run_name = self.night.isoformat()
        last_stage_index = max(
            map(
                FEEDBACK_LOOP_STAGES.index,
                (self.STAGES[-1], *self.progress.goals(run_name)),
            )
        )
        self.progress.run(
            run_name,
            [
                getattr(self, stage)
                for stage in FEEDBACK_LOOP_STAGES[: last_stage_index + 1]
            ],
        )
        return self.summary()

    def reset(self) -> None:
        for table in (
            create_listing_feed(self.raw),
            self.listings,
            self.gate.log,
            self.promotions,
        ):
            table.clear()

    def ingest(self) -> None:
        backfill_listings(self.raw, read_table(self.spark, self.data_dir, "houses"))
        create_listing_feed(self.raw).ingest(
            read_table(self.spark, self.data_dir, "feed_batches"), delivery=0
        )

    def clean(self) -> None:
        self.listings.write(self._cleaned(self.raw.read()), load=0)

    def decide(self) -> None:
        self._decide(self.turn)

    def train(self) -> None:
        self._train(self.turn)

    def answer(self) -> None:
        """Persist the nightly metrics and scored requests before feedback or retraining can change them."""
        files.write_document(self.spark, f"{self.folder}/figures.json", self.figures())
        scored = score_with_production_model(
            read_requests(self.spark, self.data_dir, "houses"), self.store
        )
        write_if_absent(scored.drop("body", "fields"), f"{self.folder}/answers")

    def feed_back(self) -> None:
        append_feedback(self.raw, to_feedback_listings(self.answers()))

    def clean_again(self) -> None:
        self.clean()

    def decide_again(self) -> None:
        self._decide(self.second_turn)

    def train_again(self) -> None:
        self._train(self.second_turn)

    def answers(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/answers")

    def decision(self, gate_run: Turn) -> Row:
        return self.gate.log.read().filter(col("run_date") == gate_run.run_date).first()

    def figures(self) -> tuple:
        """Compute the ``SUMMARY_SCHEMA`` metrics from the current state of the tables."""
        raw_rows, clean_stats, decision_row, promotion = run_concurrently(
            self.spark,
            self.raw.read().count,
            compute_origin_share(
                self.listings.read(), "data_origin", TRUSTED_ORIGIN
            ).first,
            lambda: self.decision(self.turn),
            self.promotions.read_last().select("model_name", "rmse").first,
        )
        return (
            raw_rows,
            clean_stats.row_count,
            clean_stats.origin_percent,
            decision_row.decision,
            *(promotion or (None, None)),
        )

    def summary(self) -> DataFrame:
        """Return a single-row summary of the nightly run, before any feedback was ingested."""
        scoring_finished = self.progress.has_finished(
            self.night.isoformat(), self.answer.__name__
        )
        metrics = (
            files.read_json(self.spark, f"{self.folder}/figures.json")
            if scoring_finished
            else self.figures()
        )
        return create_local_df(self.spark, [metrics], SUMMARY_SCHEMA)

    def _decide(self, gate_run: Turn) -> None:
        self.gate.catch_up(
            self.listings.read().withColumn("run_date", lit(gate_run.run_date)),
            [gate_run],
        )

    def _train(self, gate_run: Turn) -> None:
        if self.gate.owed_training() == gate_run:
            train_and_promote(
                self.listings.read(), self.store, gate_run.number, gate_run.run_date
            )
        if self.decision(gate_run).decision == "train":
            log_promotion(self.store, self.promotions)

    @staticmethod
    def _cleaned(raw_df: DataFrame) -> DataFrame:
        return clean_listings(raw_df.drop("source", "source_id", "position"))


@job
def house_nightly_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    night: date | None = None,
    policy: RetrainPolicy = RetrainPolicy(),
) -> DataFrame:
    """Resume an interrupted nightly run or, if there is none, start one for ``night`` (default: today in UTC)."""
    return ListingsNight.resume_or_start(
        spark, data_dir, resolve_output_folder(spark, out_dir), night, policy
    ).run()
