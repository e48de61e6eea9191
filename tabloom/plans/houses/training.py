"""Feature encoding and price model training for house listings."""

from __future__ import annotations

import random
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tabloom.functions.hashing import DEFAULT_SEED
from tabloom.functions.sql import literal, map_literal
from tabloom.ml.features import Features, OneHotFeatures, TargetMeanFeatures
from tabloom.ml.forests import to_ensemble
from tabloom.ml.holdout import score_holdout
from tabloom.ml.learners import (
    Learner,
    boosted_regressor,
    forest_regressor,
    tree_regressor,
)
from tabloom.ml.models import Model
from tabloom.ml.scaling import Scaling
from tabloom.ml.shapley import compute_feature_importance
from tabloom.ml.store import ModelStore, Run
from tabloom.ml.training import regression_set
from tabloom.ml.tuning import select_best
from tabloom.operators.evaluation import regression_metrics
from tabloom.operators.splits import Split, train_test_split
from tabloom.plans.houses.listings import read_clean_listings
from tabloom.plans.houses.pricing import FEATURE_LABELS
from tabloom.plans.jobs import job
from tabloom.schemas import LISTING_CATEGORIES, LISTING_NUMBERS, to_ddl
from tabloom.sources.loads import LoadedTable
from tabloom.sources.tables import create_local_df
from tabloom.workspace import resolve_output_folder, spread

EXPERIMENT = "house_prices"
FOREST_EXPERIMENT = "house_price_forest"
CANDIDATES = {"boosted": boosted_regressor(), "tree": tree_regressor()}
PROMOTION_COLUMNS = {
    "run_at": "timestamp",
    "model_name": "string",
    "version": "int",
    "rmse": "double",
}
_UNSCALED = dict.fromkeys(LISTING_NUMBERS, Scaling.NONE)


@job
def house_encode_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode the clean listings as standardised numeric and sparse one-hot features, fitted on the training split."""
    encoder_path = f"{resolve_output_folder(spark, out_dir)}/listing_features"
    split = train_test_split(read_clean_listings(spark, data_dir), "id")
    OneHotFeatures.fit(
        split.train,
        dict.fromkeys(LISTING_NUMBERS, Scaling.STANDARD),
        LISTING_CATEGORIES,
    ).save(encoder_path)
    encoder = Features.load(spark, encoder_path)
    return encoder.transform(split.rows).select(
        "id",
        "split",
        *encoder.scalers.outputs,
        encoder.active_slots().alias("slots"),
        lit(encoder.width).cast("bigint").alias("width"),
    )


def train_and_promote(
    listings: DataFrame,
    store: ModelStore,
    round_id: int | None = None,
    trained_on: date | None = None,
) -> DataFrame:
    """Fit and register the candidates, promote the one with the lowest test RMSE, and return their test predictions."""
    inputs = listings.select(
        "id", col("price").cast("double"), *LISTING_NUMBERS, *LISTING_CATEGORIES
    )
    split = train_test_split(inputs, "id")
    encoder = TargetMeanFeatures.fit(
        spread(split.train, "id"), "id", _UNSCALED, LISTING_CATEGORIES, [col("price")]
    )
    with regression_set(
        split.train, encoder, "id", "price", split.train_rows
    ) as training_set:
        models = training_set.fit_all(CANDIDATES)
    scored = score_holdout(split.test, models, "id", "price")
    rmse = {
        row.model: row.rmse for row in regression_metrics(scored, ["model"]).collect()
    }
    best_model_name = select_best({name: -rmse[name] for name in CANDIDATES})
    data_params = {"train_rows": split.train_rows} | (
        {"trained_on": trained_on.isoformat()} if trained_on else {}
    )
    runs = [
        Run(name, CANDIDATES[name].params | data_params, {"rmse": rmse[name]}, model)
        for name, model in models.items()
    ]
    store.record(EXPERIMENT, runs, promote=best_model_name, round_id=round_id)
    return scored.selectExpr(
        "model",
        "id",
        "actual AS price",
        "prediction",
        f"{map_literal(rmse)}[model] AS rmse",
        f"model = {literal(best_model_name)} AS promoted",
    )


def log_promotion(store: ModelStore, log: LoadedTable) -> None:
    """Record the current production price model in the training log. Repeated calls are idempotent."""
    run = store.production_run(EXPERIMENT)
    entry = (
        run.started_at.astimezone(),
        run.model_name,
        run.version,
        run.metrics["rmse"],
    )
    log.write(
        create_local_df(store.spark, [entry], to_ddl(PROMOTION_COLUMNS)), run.run_id
    )


@job
def house_train_promote(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train two price regressors, compare them on held-out listings and promote the better one to production."""
    output_path = resolve_output_folder(spark, out_dir)
    store = ModelStore(spark, output_path)
    predictions = train_and_promote(read_clean_listings(spark, data_dir), store)
    log_promotion(
        store, LoadedTable(spark, f"{output_path}/promotions", PROMOTION_COLUMNS)
    )
    return predictions


@job
def house_trained_importance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank the listing columns by feature importance in the production model, training one if none exists."""
    store = ModelStore(spark, resolve_output_folder(spark, out_dir))
    listings = read_clean_listings(spark, data_dir)
    if not store.has_runs(EXPERIMENT):
        train_and_promote(listings, store)
    model = store.load_production(EXPERIMENT)
    columns = (*LISTING_NUMBERS, *LISTING_CATEGORIES)
    encoded = (
        model.features.transform(listings).select(model.features.names).toDF(*columns)
    )
    importances = compute_feature_importance(
        encoded, to_ensemble(spark, model.stages[0], columns), labels=FEATURE_LABELS
    )
    return importances.selectExpr(
        "substring_index(feature, '__', -1) AS column_name", "* EXCEPT (feature)"
    )


def sample_forest_learner(seed: int = DEFAULT_SEED) -> Learner:
    """Return a random forest learner with hyperparameters sampled reproducibly from ``seed``."""
    rng = random.Random(seed)
    return forest_regressor(rng.randint(50, 200), rng.randint(3, 10), rng.randint(2, 4))


def fit_forest(listings: DataFrame, learner: Learner) -> tuple[Model, Split]:
    """Fit a random forest on the four numeric features of the clean listings, using a 75/25 train/test split."""
    split = train_test_split(
        listings.withColumn("price", col("price").cast("double")), "id", test_size=0.25
    )
    encoder = TargetMeanFeatures.fit(split.train, "id", _UNSCALED, (), [col("price")])
    with regression_set(
        split.train, encoder, "id", "price", split.train_rows
    ) as training_set:
        return training_set.fit(learner), split


@job
def house_forest_regress(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train, evaluate and register a random forest price regressor with randomly sampled hyperparameters."""
    output_path = resolve_output_folder(spark, out_dir)
    learner = sample_forest_learner(seed)
    model, split = fit_forest(read_clean_listings(spark, data_dir), learner)
    scored = score_holdout(split.test, {"forest": model}, "id", "price")
    metrics = regression_metrics(scored).first()
    run = Run("forest", learner.params, {"r2": metrics.r2, "rmse": metrics.rmse}, model)
    ModelStore(spark, output_path).record(FOREST_EXPERIMENT, [run])
    param_exprs = (f"{value} AS {name}" for name, value in learner.params.items())
    return scored.selectExpr(
        "id",
        "actual AS price",
        "prediction",
        f"double({literal(metrics.r2)}) AS r2",
        *param_exprs,
    )
