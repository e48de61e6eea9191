"""The predictor protocol required by the model store, and adapters for external models."""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Any, Protocol, Self, runtime_checkable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, expr, lit, pandas_udf, struct

from tabloom.functions.sql import Scalar, literals, quote
from tabloom.sources import files


@runtime_checkable
class Predictor(Protocol):
    """A model that scores raw rows and can be saved to the model store. Its class must be importable."""

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and, for a classifier, the ``probability`` of that class."""

    def save(self, path: str) -> None: ...

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self: ...


def get_model_class_path(model: Predictor) -> str:
    """Return the ``module:qualname`` path used to import a saved model's class."""
    return f"{type(model).__module__}:{type(model).__qualname__}"


@dataclass(frozen=True)
class TransformerModel:
    """Adapter for a fitted ``pyspark.ml`` transformer, usually a pipeline with its own preprocessing.

    If it predicts class indices, ``classes`` maps them to labels. Without a probability column the probability is
    null. Custom Python stages are saved too, provided that they are ``MLWritable``.
    """

    transformer: Transformer
    classes: Sequence[Scalar] = ()
    prediction_column: str = "prediction"
    probability_column: str = "probability"

    def predict(self, df: DataFrame) -> DataFrame:
        scored_df = self.transformer.transform(df)
        prediction = col(quote(self.prediction_column))
        probability = col(quote(self.probability_column))
        if self.classes:
            prediction = expr(f"array({literals(self.classes)})")[
                prediction.cast("int")
            ]
        if self.probability_column not in scored_df.columns:
            probability = lit(None)
        elif isinstance(scored_df.schema[self.probability_column].dataType, VectorUDT):
            probability = array_max(vector_to_array(probability))
        output_columns = (
            prediction.alias("prediction"),
            probability.cast("double").alias("probability"),
        )
        return scored_df.select(*map(quote, df.columns), *output_columns)

    def skipping_bad_rows(self) -> TransformerModel:
        """Return a copy whose stages, where supported, skip invalid rows (e.g. unseen categories) instead of failing."""

        def skip_invalid(stage: Transformer) -> Transformer:
            can_skip = (
                stage.hasParam("handleInvalid")
                and "skip" in stage.getParam("handleInvalid").doc
            )
            if can_skip and stage.getOrDefault("handleInvalid") == "error":
                return stage.copy({stage.getParam("handleInvalid"): "skip"})
            return stage

        pipeline = PipelineModel(
            [skip_invalid(stage) for stage in _flatten_stages(self.transformer)]
        )
        return TransformerModel(
            pipeline, self.classes, self.prediction_column, self.probability_column
        )

    def save(self, path: str) -> None:
        PipelineModel(list(_flatten_stages(self.transformer))).save(f"{path}/pipeline")
        settings = [self.classes, self.prediction_column, self.probability_column]
        files.write_document(
            SparkSession.active(),
            f"{path}/model.json",
            {"kind": get_model_class_path(self), "settings": settings},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TransformerModel:
        settings = files.read_json(spark, f"{path}/model.json")["settings"]
        return cls(PipelineModel.load(f"{path}/pipeline"), *settings)


@dataclass(frozen=True)
class PandasModel:
    """Adapter for a picklable estimator whose ``predict`` takes a pandas DataFrame of ``columns``.

    ``predict_proba`` is used if available. Arrow batches are scored on the executors, so the estimator's dependencies
    must be installed there. ``returns`` is the SQL type of a prediction. With ``isolate_failures``, a batch that raises
    is bisected until the failing rows are found, and only those rows get null predictions.
    """

    estimator: Any
    columns: Sequence[str]
    returns: str = "double"
    isolate_failures: bool = False

    def predict(self, df: DataFrame) -> DataFrame:
        estimator = self.estimator
        isolate_failures = self.isolate_failures

        def predict_rows(batch: pd.DataFrame) -> pd.DataFrame:
            try:
                probabilities = (
                    np.max(estimator.predict_proba(batch), axis=1)
                    if hasattr(estimator, "predict_proba")
                    else None
                )
                return pd.DataFrame(
                    {
                        "prediction": np.ravel(estimator.predict(batch)),
                        "probability": probabilities,
                    }
                )
            except (ArithmeticError, LookupError, ValueError):
                if not isolate_failures:
                    raise
                if len(batch) == 1:
                    return pd.DataFrame(index=[0])
                halves = (batch[: len(batch) // 2], batch[len(batch) // 2 :])
                return pd.concat(
                    [predict_rows(half.reset_index(drop=True)) for half in halves],
                    ignore_index=True,
                )

        def predict_batch(batch: pd.DataFrame) -> pd.DataFrame:
            return predict_rows(batch).reindex(columns=["prediction", "probability"])

        predict_udf = pandas_udf(
            predict_batch, f"prediction {self.returns}, probability double"
        ).asNondeterministic()
        scored_df = df.withColumn(
            "_answer", predict_udf(struct(*map(quote, self.columns)))
        )
        return scored_df.select("*", "_answer.*").drop("_answer")

    def skipping_bad_rows(self) -> PandasModel:
        return PandasModel(
            self.estimator, self.columns, self.returns, isolate_failures=True
        )

    def save(self, path: str) -> None:
        spark = SparkSession.active()
        settings = [self.columns, self.returns, self.isolate_failures]
        files.write_bytes(
            spark, f"{path}/estimator.pickle", cloudpickle.dumps(self.estimator)
        )
        files.write_document(
            spark,
            f"{path}/model.json",
            {"kind": get_model_class_path(self), "settings": settings},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PandasModel:
        estimator = pickle.loads(files.read_bytes(spark, f"{path}/estimator.pickle"))
        return cls(estimator, *files.read_json(spark, f"{path}/model.json")["settings"])


def _flatten_stages(transformer: Transformer) -> Iterator[Transformer]:
    if isinstance(transformer, PipelineModel):
        for stage in transformer.stages:
            yield from _flatten_stages(stage)
    else:
        yield transformer
