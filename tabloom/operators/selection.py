"""Model selection from logged training runs: best candidates, release gates and registry stages.

Runs follow the ``model_runs`` schema. A model is identified by an exact (experiment, model_name) pair.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    count,
    element_at,
    expr,
    inline,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from tabloom.functions.numbers import round_for_comparison, finite
from tabloom.operators.joins import join_lookup
from tabloom.operators.ordering import top_n_per_group, with_previous_value
from tabloom.sources.tables import union_all
from tabloom.workspace import materialize

MODEL_KEYS = ("experiment", "model_name")
PRODUCTION = "Production"
ARCHIVED = "Archived"
# Maximum candidate runs replayed per model in one pass; the rest are deferred to the next pass.
RUNS_PER_REPLAY = 1_000


@dataclass(frozen=True)
class RankingCriterion:
    """A rule for ranking runs."""

    score: Column
    maximize: bool = True


@dataclass(frozen=True)
class ReleaseGate:
    """Release thresholds: a minimum accuracy and a minimum gain over the model being replaced."""

    floor: float = 0.85
    min_gain: float = 0.005

    def __post_init__(self) -> None:
        if self.min_gain <= 0:
            raise ValueError("A release must gain something over the model it replaces")

    def verdict(self, accuracy: Column, baseline: Column) -> Column:
        """Return ``below_floor``, ``worse``, ``insignificant`` or ``accepted``. ``baseline`` may be null."""
        gain = round_for_comparison(accuracy - baseline)
        return (
            when(accuracy < self.floor, "below_floor")
            .when(gain < 0, "worse")
            .when(gain < self.min_gain, "insignificant")
            .otherwise("accepted")
        )

    def accepts(self, accuracy: Column, baseline: Column) -> Column:
        return self.verdict(accuracy, baseline) == "accepted"


def get_metric(name: str) -> Column:
    """Return a run's metric, or null if it is missing or not finite."""
    return finite(try_element_at("metrics", lit(name)))


def filter_finished_runs(runs_df: DataFrame) -> DataFrame:
    return runs_df.filter("status = 'FINISHED'")


def get_accuracy_history(runs_df: DataFrame, name: str = "test_accuracy") -> DataFrame:
    """Return finished runs that report the given metric, aliased as ``accuracy``."""
    return (
        filter_finished_runs(runs_df)
        .select("run_id", *MODEL_KEYS, get_metric(name).alias("accuracy"))
        .filter("accuracy IS NOT NULL")
    )


def select_best_candidates(
    runs_df: DataFrame, criteria: Mapping[str, RankingCriterion]
) -> DataFrame:
    """Select the best run per training round and criterion, breaking ties by earliest run."""
    score_structs = (
        struct(
            lit(name).alias("criterion"),
            criterion.score.alias("score"),
            lit(-1 if criterion.maximize else 1).alias("sign"),
        )
        for name, criterion in criteria.items()
    )
    sort_key = struct(
        round_for_comparison(expr("sign * score")), "run_id", "model_name", "score"
    )
    group_keys = ("experiment", "round_id", "criterion")
    return (
        filter_finished_runs(runs_df)
        .select(
            "experiment",
            "round_id",
            "run_id",
            "model_name",
            inline(array(*score_structs)),
        )
        .filter("score IS NOT NULL")
        .groupBy(*group_keys)
        .agg(F.min(sort_key).alias("winner"), count("*").alias("candidates"))
        .select(
            *group_keys,
            "winner.run_id",
            "winner.model_name",
            "winner.score",
            "candidates",
        )
    )


def evaluate_against_previous_run(
    history_df: DataFrame, gate: ReleaseGate = ReleaseGate()
) -> DataFrame:
    """Evaluate each run from :func:`get_accuracy_history` against the model's previous run, accepted or not."""
    lagged_df = with_previous_value(
        history_df, MODEL_KEYS, "run_id", "accuracy", "previous_accuracy"
    )
    return lagged_df.withColumn(
        "verdict", gate.verdict(col("accuracy"), col("previous_accuracy"))
    )


def evaluate_against_champion(
    history_df: DataFrame, gate: ReleaseGate = ReleaseGate()
) -> DataFrame:
    """Evaluate each run from :func:`get_accuracy_history` against the model's last accepted run."""
    prior_champions = F.filter(
        "champions", lambda champion: champion["run_id"] < col("run_id")
    )
    return (
        join_lookup(history_df, _find_accepted_runs(history_df, gate), MODEL_KEYS)
        .withColumn("faced", try_element_at(prior_champions, lit(-1)))
        .selectExpr(
            *history_df.columns,
            "faced.run_id AS champion_run_id",
            "faced.accuracy AS champion_accuracy",
        )
        .withColumn("accepted", gate.accepts(col("accuracy"), col("champion_accuracy")))
    )


def _find_accepted_runs(history_df: DataFrame, gate: ReleaseGate) -> DataFrame:
    """Collect each model's accepted runs into an array, which the minimum gain keeps small.

    Replay is sequential, and runs may be skewed towards one model. Each pass therefore replays only
    a model's earliest candidates, then filters out in parallel all later runs that fail against the
    current champion. This is safe because they would also fail against any later champion.
    """

    def append_if_accepted(champions: Column, run: Column) -> Column:
        baseline = element_at(champions, -1)["accuracy"]
        return when(
            gate.accepts(run["accuracy"], baseline), array_append(champions, run)
        ).otherwise(champions)

    first_run = expr(
        "cast(slice(runs, 1, 1) AS array<struct<run_id:bigint, accuracy:double>>)"
    )
    candidates_df = history_df.filter(col("accuracy") >= gate.floor)
    batch_dfs = []
    while True:
        batch_df = materialize(
            top_n_per_group(candidates_df, MODEL_KEYS, ["run_id"], RUNS_PER_REPLAY)
            .groupBy(*MODEL_KEYS)
            .agg(expr("sort_array(collect_list(struct(run_id, accuracy))) AS runs"))
            .select(
                *MODEL_KEYS,
                aggregate("runs", first_run, append_if_accepted).alias("champions"),
                size("runs").alias("seen"),
            )
        )
        batch_dfs.append(batch_df)
        pending_df = batch_df.filter(col("seen") == RUNS_PER_REPLAY)
        if pending_df.isEmpty():
            break
        baselines_df = pending_df.selectExpr(
            *MODEL_KEYS, "element_at(champions, -1).accuracy AS to_beat"
        )
        candidates_df = materialize(
            join_lookup(candidates_df, baselines_df, MODEL_KEYS, "inner")
            .filter(gate.accepts(col("accuracy"), col("to_beat")))
            .drop("to_beat")
        )
    merged_champions = expr("sort_array(flatten(collect_list(champions))) AS champions")
    return union_all(batch_dfs).groupBy(*MODEL_KEYS).agg(merged_champions)


def promotion_score() -> Column:
    """Return the ranking score for registry rows: negative RMSE, falling back to the mean of accuracy and F1."""
    return coalesce(
        -get_metric("rmse"), (get_metric("accuracy") + get_metric("f1_score")) / 2
    )


def get_latest_winners(registry_df: DataFrame) -> DataFrame:
    """Return the latest ``version`` and ``run_id`` of the best model in each experiment's latest training round."""
    sort_key = struct("round_id", round_for_comparison(col("score")), -col("run_id"))
    models_df = (
        registry_df.withColumn("score", promotion_score())
        .groupBy(*MODEL_KEYS)
        .agg(
            F.max(
                when(expr("status = 'FINISHED' AND score IS NOT NULL"), sort_key)
            ).alias("best"),
            F.max(struct("version", "run_id", "model_name")).alias("newest"),
        )
    )
    return (
        models_df.filter("best IS NOT NULL")
        .groupBy("experiment")
        .agg(max_by("newest", "best").alias("winner"))
        .select("experiment", "winner.model_name", "winner.version", "winner.run_id")
    )


def assign_stages(
    registry_df: DataFrame, winners_df: DataFrame, archive_rivals: bool = True
) -> DataFrame:
    """Add ``new_stage``, promoting each winner to production and archiving the model's older production rows.

    If ``archive_rivals`` is set, also archive every version of the experiment's other models.
    """
    promoted_df = winners_df.selectExpr(
        "experiment", "model_name AS _winner", "run_id AS _winning_run"
    )
    is_same_model = col("model_name") == col("_winner")
    new_stage = (
        when(col("run_id") == col("_winning_run"), PRODUCTION)
        .when(is_same_model & (col("stage") == PRODUCTION), ARCHIVED)
        .when(
            ~is_same_model & col("version").isNotNull() & lit(archive_rivals), ARCHIVED
        )
        .otherwise(col("stage"))
    )
    updated_df = join_lookup(registry_df, promoted_df, ["experiment"]).withColumn(
        "new_stage", new_stage
    )
    return updated_df.select(*registry_df.columns, "new_stage")


def production_versions(runs_df: DataFrame) -> DataFrame:
    """Return each model's production versions and its serving version.

    The serving version is the highest production version, falling back to the latest version.
    """
    return (
        runs_df.filter("version IS NOT NULL")
        .groupBy(*MODEL_KEYS)
        .agg(
            sort_array(
                collect_set(when(col("stage") == PRODUCTION, col("version")))
            ).alias("live"),
            F.max("version").alias("newest"),
        )
        .selectExpr(
            *MODEL_KEYS,
            "live AS production_versions",
            "coalesce(array_max(live), newest) AS serving_version",
            "size(live) = 0 AS is_fallback",
        )
    )
