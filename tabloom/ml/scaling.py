"""Mean imputation and scaling of numeric features, fitted in a single aggregation.

MLlib's scalers use the sample standard deviation and map a constant column to 0.5. These scalers use the population
standard deviation and divide a constant column by 1.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from enum import StrEnum

from pyspark.sql import DataFrame, Row, SparkSession

from tabloom.functions.sql import literal, quote
from tabloom.operators.statistics import moments
from tabloom.sources import files


class Scaling(StrEnum):
    """``STANDARD`` is the z-score, ``UNCENTRED`` only divides by the standard deviation, ``MIN_MAX`` maps to [0, 1]."""

    NONE = "none"
    STANDARD = "standard"
    UNCENTRED = "uncentred"
    MIN_MAX = "min_max"


@dataclass(frozen=True)
class Scaler:
    """Writes ``(x - offset) / divisor`` to ``output``, replacing a null ``x`` with ``fill``."""

    column: str
    output: str
    fill: float = 0.0
    offset: float = 0.0
    divisor: float = 1.0

    @property
    def sql(self) -> str:
        imputed_sql = f"coalesce(double({quote(self.column)}), {literal(self.fill)})"
        return f"({imputed_sql} - {literal(self.offset)}) / {literal(self.divisor)} AS {quote(self.output)}"


@dataclass(frozen=True)
class Scalers:
    """Fitted scalers in feature order. They support batch and streaming DataFrames and never clip values."""

    scalers: tuple[Scaler, ...]

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        methods: Mapping[str, Scaling],
        outputs: Mapping[str, str] | None = None,
        impute: bool = True,
    ) -> Scalers:
        """Fit a scaler for each column. Output columns are named ``num__<column>`` unless overridden in ``outputs``.

        With ``impute``, nulls are replaced with the mean before scaling. Otherwise they become 0 after scaling.
        """
        stats = {
            row.column_name: row for row in moments(train, list(methods)).collect()
        }
        output_names = {column: f"num__{column}" for column in methods} | dict(
            outputs or {}
        )
        return cls(
            tuple(
                _fit(name, output_names[name], methods[name], stats.get(name), impute)
                for name in methods
            )
        )

    @property
    def outputs(self) -> list[str]:
        return [scaler.output for scaler in self.scalers]

    def transform(self, df: DataFrame) -> DataFrame:
        return df.selectExpr("*", *(scaler.sql for scaler in self.scalers))

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_document(spark, path, [asdict(scaler) for scaler in self.scalers])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scalers:
        return cls(tuple(Scaler(**fields) for fields in files.read_json(spark, path)))


def _fit(
    column: str, output: str, method: Scaling, stats: Row | None, impute: bool
) -> Scaler:
    if stats is None or stats.row_count == 0:
        return Scaler(column, output)
    mean = min(max(stats.mean, stats.min_value), stats.max_value)
    # Mean-imputed values increase the row count but not the sum of squared deviations.
    imputed_count = stats.null_count if impute else 0
    stddev = stats.stddev_pop * math.sqrt(
        stats.row_count / (stats.row_count + imputed_count)
    )
    offset, divisor = {
        Scaling.NONE: (0.0, 1.0),
        Scaling.STANDARD: (mean, stddev),
        Scaling.UNCENTRED: (0.0, stddev),
        Scaling.MIN_MAX: (stats.min_value, stats.max_value - stats.min_value),
    }[method]
    return Scaler(column, output, mean if impute else offset, offset, divisor or 1.0)
