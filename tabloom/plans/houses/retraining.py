"""Nightly retraining decisions for the house price models."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tabloom.functions.dates import utc_date
from tabloom.ml.store import ModelStore
from tabloom.operators.drift import detect_dataset_drift, compute_numeric_distances
from tabloom.operators.statistics import compute_origin_share, value_counts
from tabloom.plans.houses.drift import DRIFT_COLUMNS, TARGET
from tabloom.plans.houses.listings import TRUSTED_ORIGIN, clean_listings
from tabloom.plans.houses.training import EXPERIMENT
from tabloom.plans.jobs import job
from tabloom.schemas import to_ddl
from tabloom.session import run_concurrently
from tabloom.sources.appends import AppendTable, IdempotencyKey
from tabloom.sources.journal import Journal
from tabloom.sources.tables import read_table, create_local_df
from tabloom.workspace import materialize, resolve_output_folder

SNAPSHOT_COLUMNS = {"column_name": "string", "value": "double", "row_count": "bigint"}
DECISION_COLUMNS = {
    "run_date": "date",
    "row_count": "bigint",
    "snapshot_date": "date",
    "price_score": "double",
    "reason": "string",
    "decision": "string",
}
NIGHTS_PER_PASS = 16
_ENTRY_COLUMNS = DECISION_COLUMNS | {"run_date": "string", "snapshot_date": "string"}


@dataclass(frozen=True, order=True)
class Turn:
    """One run of the retraining gate: the nightly run, or a follow-up after ``days_later`` days of feedback."""

    night: date
    days_later: int = 0

    @property
    def run_date(self) -> date:
        return self.night + timedelta(self.days_later)

    @property
    def number(self) -> int:
        """Monotonically increasing run number, used as the round id of the models this run trains."""
        return 10 * self.night.toordinal() + self.days_later

    @classmethod
    def numbered(cls, number: int) -> Turn:
        return cls(date.fromordinal(number // 10), number % 10)


# Maps each (baseline run, current run) pair to its price drift score and dataset drift flag.
DriftResults = dict[tuple[Turn, Turn], tuple[float, bool]]


@dataclass(frozen=True)
class ListingCounts:
    """Cumulative clean listing counts as of a gate run, in total and from the trusted feed."""

    turn: Turn
    row_count: int
    trusted_rows: int


@dataclass(frozen=True)
class RetrainPolicy:
    """Retraining thresholds. Both must be strictly exceeded."""

    min_rows: int = 20_000
    min_trusted_percent: int = 80

    def decide(
        self, counts: ListingCounts, baseline: Turn | None, drift: bool
    ) -> tuple[str, str, Turn | None]:
        """Return the reason, the decision and the gate run to use as the next drift baseline."""
        if counts.row_count <= self.min_rows:
            return "too_few_rows", "skip", baseline
        if baseline and not drift:
            return "no_drift", "skip", counts.turn
        if 100 * counts.trusted_rows <= self.min_trusted_percent * counts.row_count:
            return "low_origin_share", "skip", baseline or counts.turn
        return "drift" if baseline else "first_run", "train", counts.turn


@dataclass(frozen=True)
class RetrainState:
    """The last evaluated gate run and the log entries committed with it. Snapshots are ``[run number, folder]``."""

    decided: int = 0
    entries: list[list] = field(default_factory=list)
    held: list | None = None
    prepared: list | None = None


class RetrainTrigger:
    """Applies the retraining policy to each gate run, persisting baseline snapshots and a decision log.

    Snapshots are stored as value counts, which are enough to compute drift exactly. With a ``store``, a decision to
    train uses a two-phase commit: the gate only prepares the new snapshot, which becomes active once the store records
    the run's promotion. Until then training is pending and drift is measured against the previous snapshot, so a
    crash cannot leave a snapshot that makes a stale model look current.
    """

    def __init__(
        self,
        spark: SparkSession,
        snapshot_path: str,
        log_path: str,
        policy: RetrainPolicy = RetrainPolicy(),
        store: ModelStore | None = None,
    ) -> None:
        self.spark = spark
        self.snapshot_path = snapshot_path
        self.policy = policy
        self.store = store
        self.log = AppendTable(spark, log_path, DECISION_COLUMNS)
        self._state = Journal(spark, f"{snapshot_path}/_state", RetrainState())

    def owed_training(self) -> Turn | None:
        """Return the gate run that triggered training, if its promotion has not been recorded yet."""
        prepared = self._state.read().prepared
        if prepared and self.store.round(EXPERIMENT, prepared[0]).isEmpty():
            return Turn.numbered(prepared[0])
        return None

    def undecided(self, runs: Sequence[Turn]) -> list[Turn]:
        last_decided = self._state.read().decided
        return sorted(run for run in runs if run.number > last_decided)

    def catch_up(self, listings: DataFrame, runs: Sequence[Turn]) -> DataFrame:
        """Evaluate all gate runs after the last evaluated one and return the decision log."""
        list(self.decide_in_steps(listings, runs))
        return self.log.read()

    def decide_in_steps(
        self, listings: DataFrame, runs: Sequence[Turn]
    ) -> Iterator[Turn]:
        """Lazily evaluate pending gate runs. With a store, each step covers one run so callers can train between steps.

        A clean listing is included from its ``run_date`` onward. Listings are aggregated once for all pending runs.
        """
        state = self._state.read()
        if any(run.number == state.decided for run in runs):
            self._enter_in_log(state)
        return self._steps(listings, self.undecided(runs))

    def _steps(
        self, listings: DataFrame, pending_runs: Sequence[Turn]
    ) -> Iterator[Turn]:
        if not pending_runs:
            return
        daily_totals, daily_counts = run_concurrently(
            self.spark,
            compute_origin_share(
                listings, "data_origin", TRUSTED_ORIGIN, by=["run_date"]
            ).collect,
            lambda: materialize(
                value_counts(listings, DRIFT_COLUMNS, by=["run_date"], as_type="double")
            ),
        )
        run_counts = [_count_listings_as_of(run, daily_totals) for run in pending_runs]
        step = 1 if self.store else NIGHTS_PER_PASS
        drift_results = {}
        for start in range(0, len(run_counts), step):
            state = self._state.read()
            lookahead = run_counts[start : start + NIGHTS_PER_PASS]
            snapshot = (
                state.prepared
                if state.prepared and not self.owed_training()
                else state.held
            )
            if not drift_results.keys() >= set(
                self._possible_comparisons(lookahead[:step], snapshot)
            ):
                drift_results = self._measure(
                    self._possible_comparisons(lookahead, snapshot),
                    snapshot,
                    daily_counts,
                )
            self._decide(lookahead[:step], snapshot, drift_results, daily_counts)
            yield lookahead[:step][-1].turn

    def _decide(
        self,
        run_counts: Sequence[ListingCounts],
        snapshot: list | None,
        drift_results: DriftResults,
        daily_counts: DataFrame,
    ) -> None:
        stored_baseline = baseline = snapshot and Turn.numbered(snapshot[0])
        entries, prepared = [], None
        for counts in run_counts:
            score, drift = drift_results.get((baseline, counts.turn), (None, False))
            reason, decision, next_baseline = self.policy.decide(
                counts, baseline, drift
            )
            snapshot_date = baseline and str(baseline.run_date)
            entries.append(
                [
                    str(counts.turn.run_date),
                    counts.row_count,
                    snapshot_date,
                    score,
                    reason,
                    decision,
                ]
            )
            baseline = next_baseline
        if self.store and decision == "train":
            prepared = self._write_snapshot(baseline, daily_counts)
        elif baseline != stored_baseline:
            snapshot = self._write_snapshot(baseline, daily_counts)
        self._enter_in_log(
            self._state.update(
                lambda _: RetrainState(
                    run_counts[-1].turn.number, entries, snapshot, prepared
                )
            )
        )

    def _write_snapshot(self, run: Turn, daily_counts: DataFrame) -> list:
        folder = f"{run.run_date}-{uuid.uuid4().hex}"
        counts = daily_counts.filter(col("run_date") <= run.run_date).groupBy(
            "column_name", "value"
        )
        counts.agg(F.sum("row_count").alias("row_count")).write.parquet(
            f"{self.snapshot_path}/{folder}"
        )
        return [run.number, folder]

    def _enter_in_log(self, state: RetrainState) -> None:
        entries = create_local_df(self.spark, state.entries, to_ddl(_ENTRY_COLUMNS))
        self.log.append(entries.coalesce(1), IdempotencyKey("gate", state.decided))

    def _possible_comparisons(
        self, run_counts: Sequence[ListingCounts], snapshot: list | None
    ) -> list[tuple[Turn, Turn]]:
        """Return every (baseline run, current run) pair that some sequence of drift results could require.

        Drift only affects the choice of baseline on runs with too few trusted rows, so there is usually
        one pair per run. Computing drift for all pairs together takes one Spark job instead of one per run.
        """
        pairs, baselines = [], {snapshot and Turn.numbered(snapshot[0])}
        for counts in run_counts:
            pairs += [
                (baseline, counts.turn) for baseline in sorted(baselines - {None})
            ]
            baselines = {
                self.policy.decide(counts, baseline, drift)[2]
                for baseline in baselines
                for drift in (False, True)
            }
        return pairs

    def _measure(
        self,
        pairs: Sequence[tuple[Turn, Turn]],
        snapshot: list | None,
        daily_counts: DataFrame,
    ) -> DriftResults:
        if snapshot:
            snapshot_counts = self.spark.read.schema(to_ddl(SNAPSHOT_COLUMNS)).parquet(
                f"{self.snapshot_path}/{snapshot[1]}"
            )
            daily_counts = daily_counts.unionByName(
                snapshot_counts, allowMissingColumns=True
            )

        def row_count_sql(run: Turn) -> str:
            predicate = (
                "run_date IS NULL"
                if snapshot and run.number == snapshot[0]
                else f"run_date <= DATE '{run.run_date}'"
            )
            return f"sum(if({predicate}, row_count, 0))"

        pair_structs = ", ".join(
            f"struct({index} AS pair, {row_count_sql(baseline)} AS baseline, {row_count_sql(current)} AS current)"
            for index, (baseline, current) in enumerate(pairs)
        )
        counts = (
            daily_counts.groupBy("column_name", "value")
            .agg(expr(f"array({pair_structs}) AS sides"))
            .selectExpr("column_name", "value", "inline(sides)")
            .filter("baseline + current > 0")
        )
        drift_df = detect_dataset_drift(
            compute_numeric_distances(counts, ["pair", "column_name"]), ["pair"], TARGET
        )
        return {
            pairs[row.pair]: (row.target_score, row.drift) for row in drift_df.collect()
        }


def _count_listings_as_of(run: Turn, daily_totals: Sequence[Row]) -> ListingCounts:
    rows_to_date = [row for row in daily_totals if row.run_date <= run.run_date]
    return ListingCounts(
        run,
        sum(row.row_count for row in rows_to_date),
        sum(row.origin_rows for row in rows_to_date),
    )


def read_dated_listings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[Turn]]:
    """Return the clean listings with their UTC load date as ``run_date``, and one gate run per raw load date."""
    houses = read_table(spark, data_dir, "houses").withColumn(
        "run_date", utc_date(col("loaded_at"))
    )
    return clean_listings(houses), [
        Turn(row.run_date) for row in houses.select("run_date").distinct().collect()
    ]


@job
def house_retrain_decision(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: RetrainPolicy = RetrainPolicy(),
) -> DataFrame:
    """Decide whether to retrain for each load date, based on data volume, drift and the share of trusted rows."""
    output_path = resolve_output_folder(spark, out_dir)
    trigger = RetrainTrigger(
        spark,
        f"{output_path}/retraining/snapshots",
        f"{output_path}/retraining/decisions",
        policy,
    )
    return trigger.catch_up(*read_dated_listings(spark, data_dir))
