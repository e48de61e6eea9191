"""Trained models bundled with their fitted feature encoders, and batch scoring helpers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Transformer, classification, regression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, expr, lit, raise_error, when

from tabloom.functions.sql import Scalar, literal, literals, quote
from tabloom.ml.features import Features
from tabloom.ml.predictors import Predictor, TransformerModel, get_model_class_path
from tabloom.session import map_concurrently
from tabloom.sources import files
from tabloom.sources.tables import union_all

_MLLIB_OUTPUTS = ("rawPrediction", "probability", "prediction")
_STAGE_CLASSES = {
    stage_class.__name__: stage_class
    for stage_class in (
        classification.DecisionTreeClassificationModel,
        classification.GBTClassificationModel,
        classification.LogisticRegressionModel,
        classification.RandomForestClassificationModel,
        regression.DecisionTreeRegressionModel,
        regression.GBTRegressionModel,
        regression.RandomForestRegressionModel,
    )
}


@dataclass(frozen=True)
class Model:
    """A feature encoder with fitted MLlib stages: a single stage, or one per class for one-vs-rest.

    ``classes`` is empty for a regressor.
    """

    features: Features
    stages: Sequence[Transformer]
    classes: Sequence[Scalar] = ()

    def predict(self, df: DataFrame) -> DataFrame:
        return self.predict_vectors(self.features.vectorize(df)).drop("features")

    def predict_vectors(self, features_df: DataFrame) -> DataFrame:
        """Like :meth:`predict`, for rows that already have the ``features`` vector."""
        if not self.classes:
            return self.stages[0].transform(features_df)
        argmax_sql = "int(array_position(probabilities, array_max(probabilities)))"
        return self.class_probabilities(features_df).selectExpr(
            "* EXCEPT (probabilities)",
            f"element_at(array({literals(self.classes)}), {argmax_sql}) AS prediction",
            "array_max(probabilities) AS probability",
        )

    def class_probabilities(self, features_df: DataFrame) -> DataFrame:
        """Add ``probabilities``, an array in the order of ``classes`` that sums to 1."""
        if len(self.classes) == 1:
            return features_df.withColumn("probabilities", array(lit(1.0)))
        if len(self.stages) == 1:
            scored_df = self.stages[0].transform(features_df)
            return scored_df.withColumn(
                "probabilities", vector_to_array("probability")
            ).drop(*_MLLIB_OUTPUTS)
        # MLlib's OneVsRestModel scores row by row in Python and does not return probabilities.
        score_columns = [f"_class_{index}" for index in range(len(self.stages))]
        for name, stage in zip(score_columns, self.stages):
            features_df = (
                stage.transform(features_df)
                .withColumn(name, vector_to_array("probability")[1])
                .drop(*_MLLIB_OUTPUTS)
            )
        probability_exprs = (
            f"coalesce(try_divide({name}, {' + '.join(score_columns)}), 1 / {len(score_columns)})"
            for name in score_columns
        )
        return features_df.withColumn(
            "probabilities", expr(f"array({', '.join(probability_exprs)})")
        ).drop(*score_columns)

    def save(self, path: str) -> None:
        spark = self.features.vocabulary.table.sparkSession
        components = {"features": self.features} | {
            f"stage_{index}": stage for index, stage in enumerate(self.stages)
        }
        map_concurrently(
            spark, lambda name: components[name].save(f"{path}/{name}"), components
        )
        stage_names = [type(stage).__name__ for stage in self.stages]
        metadata = {
            "kind": get_model_class_path(self),
            "classes": self.classes,
            "stages": stage_names,
        }
        files.write_document(spark, f"{path}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Model:
        metadata = files.read_json(spark, f"{path}/model.json")
        stage_classes = {
            f"{path}/stage_{index}": _STAGE_CLASSES[name]
            for index, name in enumerate(metadata["stages"])
        }
        stages = map_concurrently(
            spark,
            lambda stage_path: stage_classes[stage_path].load(stage_path),
            stage_classes,
        )
        return cls(
            Features.load(spark, f"{path}/features"), stages, metadata["classes"]
        )


def predict_with_models(
    features_df: DataFrame, models: Mapping[Scalar, Model], keep_columns: Sequence[str]
) -> DataFrame:
    """Score several models that share the same features in one scan. Return one row per ``model`` and input row."""
    for index, model in enumerate(models.values()):
        features_df = (
            model.predict_vectors(features_df)
            .withColumnRenamed("prediction", f"_answer_{index}")
            .drop("probability")
        )
    stack_args = ", ".join(
        f"{literal(name)}, _answer_{index}" for index, name in enumerate(models)
    )
    return features_df.selectExpr(
        f"stack({len(models)}, {stack_args}) AS (model, prediction)",
        *map(quote, keep_columns),
    )


def batch_score(
    df: DataFrame, models: Mapping[str, Predictor | Transformer], model_column: str
) -> DataFrame:
    """Score each row with the model named in ``model_column``. Null names are left unscored; unknown names raise.

    The input is scanned once per model, so expensive inputs should be materialized first.
    """
    models = {
        key: TransformerModel(model) if isinstance(model, Transformer) else model
        for key, model in models.items()
    }
    name_col = col(model_column)
    unknown_error = raise_error(concat(lit("Unknown model: "), name_col))
    unscored_df = df.filter(
        when(name_col.isNull(), True)
        .when(name_col.isin(list(models)), False)
        .otherwise(unknown_error)
    )
    scored_dfs = (
        model.predict(df.filter(name_col == model_name))
        for model_name, model in models.items()
    )
    return union_all([unscored_df, *scored_dfs])
