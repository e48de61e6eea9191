"""Evaluate logged predictions against ground-truth labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabloom.functions.numbers import finite
from tabloom.operators import evaluation
from tabloom.operators.joins import (
    skewed_full_outer_join,
    join_lookup,
    estimate_size_bytes,
)
from tabloom.plans.jobs import job
from tabloom.sources.tables import read_table

RUN_AND_SPLIT = ("run_id", "split")
_LABEL_EXPRESSIONS = {"forest_cover": "cover_type", "houses": "double(price)"}


@job
def attach_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join logged forest cover predictions to their labels, keeping unmatched rows from both sides."""
    predictions, labels = _read_predictions_and_labels(spark, data_dir, "forest_cover")
    joined_df = skewed_full_outer_join(
        predictions,
        labels,
        "row_id",
        left_only="prediction_only",
        right_only="label_only",
    )
    return joined_df.select("row_id", *RUN_AND_SPLIT, "actual", "prediction", "matched")


@job
def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and support-weighted precision, recall and F1 for each classifier run and split."""
    return evaluation.classification_metrics(
        _join_predictions_with_labels(spark, data_dir, "forest_cover"), RUN_AND_SPLIT
    )


@job
def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each classifier run and split."""
    valid_predictions = _join_predictions_with_labels(
        spark, data_dir, "forest_cover"
    ).filter("try_cast(prediction AS int) = prediction")
    class_predictions = valid_predictions.withColumn(
        "prediction", col("prediction").try_cast("int")
    )
    return evaluation.confusion_matrix(class_predictions, RUN_AND_SPLIT)


@job
def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE and R-squared for each price model run and split."""
    return evaluation.regression_metrics(
        _join_predictions_with_labels(spark, data_dir, "houses"), RUN_AND_SPLIT
    )


def _read_predictions_and_labels(
    spark: SparkSession, data_dir: str, dataset: str
) -> tuple[DataFrame, DataFrame]:
    logged_predictions = read_table(spark, data_dir, "run_predictions").filter(
        col("dataset") == dataset
    )
    predictions = logged_predictions.select(
        "row_id", *RUN_AND_SPLIT, finite(col("prediction")).alias("prediction")
    )
    return predictions, read_table(spark, data_dir, dataset).selectExpr(
        "id AS row_id", f"{_LABEL_EXPRESSIONS[dataset]} AS actual"
    )


def _join_predictions_with_labels(
    spark: SparkSession, data_dir: str, dataset: str
) -> DataFrame:
    """Join finite predictions to their labels. Skewed keys (rows predicted by many runs) are spread across tasks."""
    predictions, labels = _read_predictions_and_labels(spark, data_dir, dataset)
    valid_predictions = predictions.filter("prediction IS NOT NULL")
    return join_lookup(
        valid_predictions,
        labels,
        ["row_id"],
        "inner",
        lookup_bytes=estimate_size_bytes(labels),
    )
