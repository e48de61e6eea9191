"""SHAP explanations for price requests, using both stored and trained tree models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from tabloom.functions.sql import literal
from tabloom.ml.explain import TreeNodeTable, explain
from tabloom.ml.learners import forest_regressor
from tabloom.ml.store import ModelStore, Run
from tabloom.plans.houses.listings import read_clean_listings
from tabloom.plans.houses.pricing import PRICE_REQUEST_SCHEMA
from tabloom.plans.houses.training import (
    FOREST_EXPERIMENT,
    sample_forest_learner,
    fit_forest,
)
from tabloom.plans.jobs import job
from tabloom.schemas import LISTING_CATEGORIES, LISTING_NUMBERS, to_ddl
from tabloom.session import map_concurrently
from tabloom.sources.requests import parse_records, read_requests, with_typed_fields
from tabloom.sources.tables import read_table, create_local_df, union_all
from tabloom.workspace import materialize, resolve_output_folder

TRAINED_FOREST = "trained_forest"
FEATURES = (*LISTING_NUMBERS, *LISTING_CATEGORIES)
EXPLANATION_COLUMNS = {
    "model_name": "string",
    "request_id": "bigint",
    "n_trees": "int",
    **dict.fromkeys(
        ("expected_price", "prediction", *(f"shap_{name}" for name in FEATURES)),
        "double",
    ),
}


def load_stored_models(spark: SparkSession, data_dir: str) -> dict[str, TreeNodeTable]:
    """Load every model in ``price_models``, regardless of stage. Only the names are collected to the driver."""
    models = read_table(spark, data_dir, "price_models")
    names = [row.model_name for row in models.select("model_name").collect()]
    return {
        name: TreeNodeTable.of_stored_row(models.filter(col("model_name") == name))
        for name in names
    }


def trained_forest(
    store: ModelStore, listings: DataFrame, n_trees: int, max_depth: int
) -> dict[str, TreeNodeTable]:
    """Load the forest with these hyperparameters, training it first if it is missing and there are enough rows."""
    forest = forest_regressor(
        n_trees, max_depth, sample_forest_learner().params["max_features"]
    )
    params_match = " AND ".join(
        f"params[{literal(name)}] = '{value}'" for name, value in forest.params.items()
    )
    if store.runs(FOREST_EXPERIMENT).filter(params_match).isEmpty():
        if listings.limit(2).count() < 2:
            return {}
        store.record(
            FOREST_EXPERIMENT,
            [Run(TRAINED_FOREST, forest.params, model=fit_forest(listings, forest)[0])],
        )
    folder = store.folder_of(
        store.runs(FOREST_EXPERIMENT)
        .filter(params_match)
        .orderBy(desc("run_id"))
        .first()
    )
    return {
        TRAINED_FOREST: TreeNodeTable.of_saved_regressor(
            store.spark, f"{folder}/stage_0", LISTING_NUMBERS
        )
    }


@job
def house_explain_any_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_trees: int = 200,
    max_depth: int = 10,
) -> DataFrame:
    """Compute exact SHAP values for each valid request, using every stored model and a deep forest."""
    store = ModelStore(spark, resolve_output_folder(spark, out_dir))
    models = trained_forest(
        store, read_clean_listings(spark, data_dir), n_trees, max_depth
    )
    models |= load_stored_models(spark, data_dir)
    records = with_typed_fields(
        parse_records(read_requests(spark, data_dir, "houses"), PRICE_REQUEST_SCHEMA),
        PRICE_REQUEST_SCHEMA,
    )
    valid_df = materialize(records.filter("valid").select("request_id", *FEATURES))
    # Colocate similar requests, since those with the same decision paths are explained only once per batch.
    sort_keys = (*LISTING_NUMBERS, "request_id")
    num_partitions = max(
        valid_df.rdd.getNumPartitions(), 2 * spark.sparkContext.defaultParallelism
    )
    requests = materialize(
        valid_df.repartitionByRange(num_partitions, *sort_keys).sortWithinPartitions(
            *sort_keys
        )
    )

    def explain_with_model(name: str) -> DataFrame:
        explained = explain(requests, models[name], FEATURES).withColumnRenamed(
            "expected_value", "expected_price"
        )
        model_metadata = {
            "model_name": lit(name),
            "n_trees": lit(models[name].tree_count()),
        }
        return explained.withColumns(model_metadata).select(*EXPLANATION_COLUMNS)

    empty_df = create_local_df(spark, [], to_ddl(EXPLANATION_COLUMNS))
    return union_all([empty_df, *map_concurrently(spark, explain_with_model, models)])
