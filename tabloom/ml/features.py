"""Feature encoders that are fitted once on training data and then applied unchanged to other data."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, from_json, lit
from pyspark.sql.types import StructType

from tabloom.functions.sql import literal, quote
from tabloom.ml.scaling import Scalers, Scaling
from tabloom.ml.vocabulary import Vocabulary, get_code_column_name
from tabloom.operators.ordering import number_rows
from tabloom.operators.statistics import cells, resolve_column_names
from tabloom.session import run_concurrently
from tabloom.sources import files
from tabloom.sources.tables import create_local_df
from tabloom.workspace import materialize

# Weight of the overall mean, in rows, when smoothing each category's target mean.
SMOOTHING_ROWS = 10
TARGET_ENCODING_FOLDS = 5


@dataclass(frozen=True)
class Features(ABC):
    """Base encoder: scaled numeric features, then encoded categorical ones. Nulls and unseen values never drop rows."""

    scalers: Scalers
    vocabulary: Vocabulary

    @property
    def categories(self) -> list[str]:
        return list(self.vocabulary.columns)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``num__<column>`` for each numeric column and ``code__<column>`` for each categorical column."""
        return self.scalers.transform(self.vocabulary.encode(df))

    def vectorize(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector column that MLlib models expect."""
        return self._assemble(self.transform(df)).selectExpr(
            *map(quote, df.columns), "features"
        )

    def on_training_rows(self) -> Features:
        """Return the encoder to use on the rows that it was fitted on."""
        return self

    def on_held_out_rows(self) -> Features:
        """Return the encoder for a holdout split of the same table, which shares the training set's frequent values."""
        return replace(self, vocabulary=self.vocabulary.with_known_counts)

    @property
    @abstractmethod
    def width(self) -> int:
        """The length of the feature vector."""

    @property
    def filled_slots(self) -> int:
        """The maximum number of active entries in one row's feature vector."""
        return self.width

    @abstractmethod
    def _assemble(self, encoded_df: DataFrame) -> DataFrame: ...

    def save(self, path: str) -> None:
        spark = self.vocabulary.table.sparkSession
        self.scalers.save(spark, f"{path}/scalers.json")
        self.vocabulary.save(f"{path}/vocabulary")
        settings = {
            name: value
            for name, value in vars(self).items()
            if name not in ("scalers", "vocabulary")
        }
        files.write_document(
            spark,
            f"{path}/features.json",
            {"kind": type(self).__name__, "settings": settings},
        )

    @staticmethod
    def load(spark: SparkSession, path: str) -> Features:
        metadata = files.read_json(spark, f"{path}/features.json")
        encoder_cls = {
            subclass.__name__: subclass for subclass in Features.__subclasses__()
        }[metadata["kind"]]
        scalers = Scalers.load(spark, f"{path}/scalers.json")
        return encoder_cls(
            scalers,
            Vocabulary.load(spark, f"{path}/vocabulary"),
            **metadata["settings"],
        )


@dataclass(frozen=True)
class OneHotFeatures(Features):
    """One-hot encoder with one slot per numeric column, then one 0/1 slot per category seen in training.

    Each column's categories are in code-point order, and a category's code is its slot index. No category is dropped,
    cardinality is not capped, and an unseen value sets no slot.
    """

    fill_with_mode: bool = False

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        scalings: Mapping[str, Scaling],
        categories: Sequence[str],
        fill_with_mode: bool = False,
    ) -> OneHotFeatures:
        def fit_vocabulary() -> Vocabulary:
            non_null_df = cells(train_df, categories).filter("value IS NOT NULL")
            counts_df = non_null_df.groupBy("column_index", "value").agg(
                count("*").alias("row_count")
            )
            slots_df, _ = number_rows(
                counts_df, "slot", ["column_index", "value"], first=len(scalings)
            )
            vocab_df = resolve_column_names(slots_df, categories).selectExpr(
                "* EXCEPT (slot)",
                "double(slot) AS code",
                "concat('cat__', column_name, '__', value) AS slot_name",
            )
            return Vocabulary.of(vocab_df, categories)

        fitted = run_concurrently(
            train_df.sparkSession,
            lambda: Scalers.fit(train_df, scalings),
            fit_vocabulary,
        )
        return cls(*fitted, fill_with_mode)

    @property
    def width(self) -> int:
        return len(self.scalers.outputs) + sum(
            column.size for column in self.vocabulary.columns.values()
        )

    @property
    def filled_slots(self) -> int:
        return len(self.scalers.outputs) + len(self.categories)

    def transform(self, df: DataFrame) -> DataFrame:
        return self.scalers.transform(self.vocabulary.encode(df, self.fill_with_mode))

    def active_slots(self) -> Column:
        """Return the indices of a transformed row's active one-hot slots, in ascending order."""
        slots_sql = ", ".join(
            f"coalesce(bigint({quote(get_code_column_name(name))}), -1L)"
            for name in self.categories
        )
        return expr(f"array_remove(array({slots_sql}), -1L)")

    def slot_names(self) -> DataFrame:
        """Return the ``feature`` name at each ``position`` of the vector."""
        vocab_df = self.vocabulary.table
        numeric_df = create_local_df(
            vocab_df.sparkSession,
            enumerate(self.scalers.outputs),
            "position int, feature string",
        )
        return numeric_df.union(vocab_df.selectExpr("int(code)", "slot_name"))

    def matrix(self, encoded_df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Expand transformed rows into a dense feature matrix with one numeric column per slot.

        Columns are named by position because feature names may differ only in case, and column names cannot.
        """
        numeric_cols = [quote(name) for name in self.scalers.outputs]
        indicators = [
            f"int(array_contains(_slots, {slot}))"
            for slot in range(len(numeric_cols), self.width)
        ]
        columns = (
            f"{value} AS `{position}`"
            for position, value in enumerate(numeric_cols + indicators)
        )
        return encoded_df.withColumn("_slots", self.active_slots()).selectExpr(
            *keep, *columns
        )

    def active_names(self) -> Column:
        """Return the ``cat__<column>__<value>`` names of a transformed row's active one-hot slots."""
        names_sql = ", ".join(
            f"nvl2({quote(get_code_column_name(name))},"
            f" concat({literal(f'cat__{name}__')}, {self.vocabulary.value_sql(name, self.fill_with_mode)}), '')"
            for name in self.categories
        )
        return expr(f"array_remove(array({names_sql}), '')")

    def _assemble(self, encoded_df: DataFrame) -> DataFrame:
        input_cols = self.scalers.outputs
        if size := self.width - len(input_cols):
            # Spark SQL can only build a sparse vector by parsing one. That is still cheaper than a vector per column.
            indices_sql = ", ".join(
                f"int({quote(get_code_column_name(name))}) - {len(input_cols)}"
                for name in self.categories
            )
            fields_sql = f"0 AS type, {size} AS size, _places AS indices, array_repeat(1, size(_places)) AS values"
            parsed = from_json(
                expr(f"to_json(struct(struct({fields_sql}) AS v))"),
                StructType().add("v", VectorUDT()),
            )
            indexed_df = encoded_df.withColumn(
                "_places", expr(f"array_compact(array({indices_sql}))")
            )
            encoded_df = indexed_df.select(
                "*",
                parsed["v"].alias(
                    "_indicators", metadata={"ml_attr": {"num_attrs": size}}
                ),
            )
            input_cols = [*input_cols, "_indicators"]
        assembled_df = VectorAssembler(
            inputCols=input_cols, outputCol="features"
        ).transform(encoded_df)
        return assembled_df.withMetadata(
            "features", {"ml_attr": {"num_attrs": self.width}}
        )


@dataclass(frozen=True)
class TargetMeanFeatures(Features):
    """Target encoder for tree models that replaces each category with its smoothed mean of each target.

    A threshold on such a mean splits the categories into the two sets that best separate that target, so a tree handles
    a column of any cardinality with one feature per target. Rare categories are not dropped. Training rows are encoded
    with out-of-fold means to prevent target leakage.
    """

    key: str
    overall_means: Sequence[float]
    out_of_fold: bool = False

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        key: str,
        scalings: Mapping[str, Scaling],
        categories: Sequence[str],
        targets: Sequence[Column],
    ) -> TargetMeanFeatures:
        """Fit the encoder. ``targets`` holds a numeric label or, for classification, one indicator per class."""
        target_cols = {
            f"_target_{index}": target.cast("double")
            for index, target in enumerate(targets)
        }
        labelled_df = train_df.withColumns(target_cols | {"_fold": _fold_id_expr(key)})
        # Each code lists the out-of-fold means per fold. The extra last fold is empty, so its means cover all rows.
        folds = range(TARGET_ENCODING_FOLDS + 1)
        terms = {"rows": "1", **{name: name for name in target_cols}}
        sum_exprs = (
            f"sum(if(_fold = {fold}, 0, {terms[name]})) AS {name}_{fold}"
            for name, fold in product(terms, folds)
        )
        sums_df = (
            cells(labelled_df, categories, by=["_fold", *target_cols])
            .filter("value IS NOT NULL")
            .groupBy("column_index", "value")
            .agg(*map(expr, sum_exprs))
        )
        fitted, sums_df = run_concurrently(
            train_df.sparkSession,
            lambda: Scalers.fit(
                labelled_df, {**scalings, **dict.fromkeys(target_cols, Scaling.NONE)}
            ),
            lambda: materialize(sums_df),
        )
        overall_means = [scaler.fill for scaler in fitted.scalers[len(scalings) :]]
        smoothed_means = (
            f"({name}_{fold} + {literal(SMOOTHING_ROWS * mean)}) / (rows_{fold} + {SMOOTHING_ROWS})"
            for fold, (name, mean) in product(folds, zip(target_cols, overall_means))
        )
        vocab_df = resolve_column_names(sums_df, categories).selectExpr(
            "column_name",
            "value",
            f"rows_{TARGET_ENCODING_FOLDS} AS row_count",
            f"array({', '.join(smoothed_means)}) AS code",
        )
        return cls(
            Scalers(fitted.scalers[: len(scalings)]),
            Vocabulary.of(vocab_df, categories),
            key,
            overall_means,
        )

    @property
    def names(self) -> list[str]:
        """The output columns of :meth:`transform` that make up the feature vector, in vector order."""
        return self.scalers.outputs + list(self._means())

    @property
    def width(self) -> int:
        return len(self.names)

    def on_training_rows(self) -> TargetMeanFeatures:
        return replace(
            self, vocabulary=self.vocabulary.with_known_counts, out_of_fold=True
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the base columns and ``mean_<target>__<column>``, using the overall mean for null or unseen values."""
        with_fold_df = df.withColumn(
            "_fold",
            _fold_id_expr(self.key) if self.out_of_fold else lit(TARGET_ENCODING_FOLDS),
        )
        encoded_df = self.scalers.transform(
            self.vocabulary.encode(with_fold_df, part=self._of_own_fold)
        )
        return encoded_df.selectExpr(
            "* EXCEPT (_fold)",
            *(f"{sql} AS {quote(name)}" for name, sql in self._means().items()),
        )

    def _of_own_fold(self, code: Column) -> Column:
        target_count = len(self.overall_means)
        return F.slice(code, col("_fold") * target_count + 1, target_count)

    def _means(self) -> dict[str, str]:
        return {
            f"mean_{target}__{name}": f"coalesce({quote(get_code_column_name(name))}[{target}], {literal(overall_mean)})"
            for name, (target, overall_mean) in product(
                self.categories, enumerate(self.overall_means)
            )
        }

    def _assemble(self, encoded_df: DataFrame) -> DataFrame:
        vector = array_to_vector(expr(f"array({', '.join(map(quote, self.names))})"))
        return encoded_df.select(
            "*",
            vector.alias("features", metadata={"ml_attr": {"num_attrs": self.width}}),
        )


def _fold_id_expr(key: str) -> Column:
    return expr(f"pmod(hash({quote(key)}, 'mean'), {TARGET_ENCODING_FOLDS})")


def scale_indicators(vocabulary: Vocabulary, train_row_count: int) -> Vocabulary:
    """Recode each category as 1 divided by the population standard deviation of its 0/1 indicator."""
    stddev_sql = f"sqrt(double(row_count) * ({train_row_count}L - row_count)) / {train_row_count}L"
    vocab_df = vocabulary.table.withColumn(
        "code", expr(f"coalesce(try_divide(1D, {stddev_sql}), 1D)")
    )
    return Vocabulary.of(vocab_df, list(vocabulary.columns))
