"""Scoring of incoming price requests with the most recently promoted model."""

from __future__ import annotations

from datetime import date
from functools import lru_cache

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tabloom.functions.dates import utc_date
from tabloom.ml.predictors import Predictor
from tabloom.ml.store import ModelStore
from tabloom.plans.houses.pricing import PRICE_REQUEST_SCHEMA
from tabloom.plans.houses.retraining import (
    RetrainTrigger,
    RetrainPolicy,
    read_dated_listings,
)
from tabloom.plans.houses.training import EXPERIMENT, train_and_promote
from tabloom.plans.jobs import job
from tabloom.sources import files
from tabloom.sources.appends import AppendTable, IdempotencyKey
from tabloom.sources.requests import parse_records, with_typed_fields
from tabloom.sources.tables import stream_files, stream_table, write_if_absent
from tabloom.streaming.runner import run_stream
from tabloom.streaming.scoring import score_stream
from tabloom.workspace import resolve_output_folder, spread

PROVENANCE_COLUMNS = {
    "version": "int",
    "trained_on": "date",
    "train_rows": "bigint",
    "model_used": "string",
}
RESPONSE_COLUMNS = {
    "request_id": "bigint",
    "outcome": "string",
    **PROVENANCE_COLUMNS,
    "prediction": "double",
}


class RegistryPriceScorer:
    """Scores price requests with models from the registry. A version is the id of the run that registered the model."""

    def __init__(self, store: ModelStore) -> None:
        self.store = store
        self._loaded = lru_cache(maxsize=1)(self._load)

    def current_version(self) -> int | None:
        return self.store.in_production(EXPERIMENT).agg(F.max("run_id")).first()[0]

    def score(self, requests: DataFrame, version: int | None) -> DataFrame:
        """Add the typed fields and the ``outcome``: invalid, no_model or scored.

        Scored requests also get the ``prediction`` and the ``PROVENANCE_COLUMNS`` of the model that produced it.
        """
        records = with_typed_fields(
            parse_records(spread(requests, "request_id"), PRICE_REQUEST_SCHEMA),
            PRICE_REQUEST_SCHEMA,
        )
        if version is None:
            outcome, scored, provenance = (
                "no_model",
                records.withColumn("prediction", lit(None)),
                [None] * len(PROVENANCE_COLUMNS),
            )
        else:
            run, model = self._loaded(version)
            outcome, scored = "scored", model.predict(records)
            provenance = [
                run.version,
                run.params.get("trained_on"),
                run.params.get("train_rows"),
                run.model_name,
            ]
        response_exprs = {
            name: lit(value) for name, value in zip(PROVENANCE_COLUMNS, provenance)
        } | {"prediction": col("prediction")}
        is_valid = col("valid")
        return scored.withColumns(
            {
                name: when(is_valid, expr.cast(RESPONSE_COLUMNS[name]))
                for name, expr in response_exprs.items()
            }
            | {"outcome": when(is_valid, outcome).otherwise("invalid")}
        )

    def _load(self, run_id: int) -> tuple[Row, Predictor]:
        run = self.store.runs(EXPERIMENT).filter(col("run_id") == run_id).first()
        return run, self.store.load_run(run)


def score_with_production_model(requests: DataFrame, store: ModelStore) -> DataFrame:
    """Call :meth:`RegistryPriceScorer.score` with the current production model, if there is one."""
    scorer = RegistryPriceScorer(store)
    return scorer.score(requests, scorer.current_version())


class PriceService:
    """Alternates daily request scoring with nightly retraining. The two interact only through the model registry."""

    def __init__(
        self, spark: SparkSession, data_dir: str, out_dir: str, policy: RetrainPolicy
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.folder = f"{out_dir}/serving"
        self.store = ModelStore(spark, out_dir)
        self.prices = RegistryPriceScorer(self.store)
        self.gate = RetrainTrigger(
            spark,
            f"{self.folder}/snapshots",
            f"{self.folder}/decisions",
            policy,
            self.store,
        )
        self.answers = AppendTable(
            spark, f"{self.folder}/answers", RESPONSE_COLUMNS, ("request_id", "outcome")
        )

    def replay(self) -> DataFrame:
        """Process the dates in order and return all responses, skipping work completed by earlier calls."""
        request_dates = self.sort_arrivals()
        listings, gate_runs = read_dated_listings(self.spark, self.data_dir)
        gate_dates = {gate_run.night for gate_run in self.gate.undecided(gate_runs)}
        decision_steps = self.gate.decide_in_steps(listings, gate_runs)
        self.train_if_owed(listings)
        for day in sorted(request_dates | gate_dates):
            if day in request_dates:
                self.answer(day)
            if day in gate_dates:
                next(decision_steps)
                self.train_if_owed(listings)
        return self.answers.read()

    def sort_arrivals(self) -> set[date]:
        """Partition new requests by UTC date so each date can be read on its own, and return all partition dates."""

        def write_partitioned_batch(batch_df: DataFrame, batch_id: int) -> None:
            dated = batch_df.withColumn("day", utc_date(col("received_at")))
            write_if_absent(
                dated, f"{self.folder}/inbox/{batch_id}", partition_by=["day"]
            )

        requests = stream_table(self.spark, self.data_dir, "score_requests").filter(
            "service = 'houses'"
        )
        run_stream(requests, f"{self.folder}/checkpoint", write_partitioned_batch)
        partition_paths = files.matching(
            self.spark, f"{self.folder}/inbox", "[0-9]*/day=*"
        )
        return {date.fromisoformat(path.rpartition("=")[2]) for path in partition_paths}

    def answer(self, day: date) -> None:
        def append_responses(responses: DataFrame, batch_id: int) -> None:
            self.answers.append(responses, IdempotencyKey(day.isoformat(), batch_id))

        requests = stream_files(
            self.spark,
            f"{self.folder}/inbox/[0-9]*/day={day}/*.parquet",
            "score_requests",
        )
        score_stream(
            requests, self.prices, f"{self.folder}/days/{day}", append_responses
        )

    def train_if_owed(self, listings: DataFrame) -> None:
        if gate_run := self.gate.owed_training():
            train_and_promote(
                listings.filter(col("run_date") <= gate_run.night),
                self.store,
                gate_run.number,
                gate_run.night,
            )


@job
def house_serving_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: RetrainPolicy = RetrainPolicy(),
) -> DataFrame:
    """Score each date's price requests with the production model, and retrain overnight when the policy requires it."""
    return PriceService(
        spark, data_dir, resolve_output_folder(spark, out_dir), policy
    ).replay()
