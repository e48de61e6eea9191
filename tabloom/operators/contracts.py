"""Data contracts: the expected type and constraints for each feature in a table.

A contract is inferred from training data, manually curated and persisted, as in Breck et al., "Data
Validation for Machine Learning" (2019). Its size is bounded by the column count and the maximum domain size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import asdict, astuple, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, IntegralType, NumericType, StructType

from tabloom.functions.sql import quote
from tabloom.operators.ordering import top_n_per_group
from tabloom.operators.statistics import value_counts
from tabloom.sources import files
from tabloom.sources.tables import create_local_df

TRAINING = "TRAINING"
SERVING = "SERVING"
FEATURE_SCHEMA = (
    "feature string, feature_type string, required boolean, domain array<string>, min_domain_mass double,"
    " min_value double, max_value double, categorical boolean, not_in_environments array<string>"
)


@dataclass(frozen=True)
class Feature:
    """The expected type and constraints for one column."""

    name: str
    feature_type: str
    required: bool = False
    domain: tuple[str, ...] | None = None
    min_domain_mass: float = 1.0
    min_value: float | None = None
    max_value: float | None = None
    categorical: bool = False
    not_in_environments: tuple[str, ...] = ()

    @property
    def has_range(self) -> bool:
        return self.min_value is not None or self.max_value is not None


@dataclass(frozen=True)
class Contract:
    """An immutable set of features. Update methods return a new contract."""

    features: tuple[Feature, ...]

    def __iter__(self) -> Iterator[Feature]:
        return iter(self.features)

    def __getitem__(self, name: str) -> Feature:
        return {feature.name: feature for feature in self}[name]

    def amend(self, name: str, **changes) -> Contract:
        """Return a copy of the contract with ``changes`` applied to the named feature."""
        updated_feature = replace(self[name], **changes)
        return Contract(
            tuple(
                updated_feature if feature.name == name else feature for feature in self
            )
        )

    def allow(self, name: str, *values: str) -> Contract:
        """Add values to a feature's domain. No-op if it has no domain, since any value is already allowed."""
        domain = self[name].domain
        return (
            self
            if domain is None
            else self.amend(name, domain=tuple(sorted({*domain, *values})))
        )

    def for_environment(self, environment: str) -> Contract:
        """Filter the contract to the features expected in an environment, such as ``TRAINING`` or ``SERVING``."""
        return Contract(
            tuple(
                feature
                for feature in self
                if environment not in feature.not_in_environments
            )
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return create_local_df(spark, map(astuple, self), FEATURE_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_document(spark, path, [asdict(feature) for feature in self])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Contract:
        def deserialize_feature(fields: dict) -> Feature:
            return Feature(
                **{
                    key: tuple(v) if isinstance(v, list) else v
                    for key, v in fields.items()
                }
            )

        return cls(tuple(map(deserialize_feature, files.read_json(spark, path))))


def get_feature_type(data_type: DataType) -> str:
    """Map a Spark data type to ``INT``, ``FLOAT`` or, for any non-numeric type, ``STRING``."""
    if isinstance(data_type, IntegralType):
        return "INT"
    return "FLOAT" if isinstance(data_type, NumericType) else "STRING"


def count_observed_values(
    df: DataFrame, value_cols: set[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute value counts for ``value_cols`` cast to string, and null/non-null counts for the other features."""
    features = [name for name in df.columns if name not in group_by]
    string_sql = "string({0}) AS {0}"
    presence_sql = "nvl2({0}, '', NULL) AS {0}"
    projected_df = df.selectExpr(
        *group_by,
        *(
            (string_sql if name in value_cols else presence_sql).format(quote(name))
            for name in features
        ),
    )
    return value_counts(projected_df, features, group_by).withColumnRenamed(
        "column_name", "feature"
    )


def infer_contract(df: DataFrame, max_domain: int = 100) -> Contract:
    """Infer column types and nullability, plus domains for string features with up to ``max_domain`` distinct values."""
    feature_types = {
        field.name: get_feature_type(field.dataType) for field in df.schema
    }
    counts_df = count_observed_values(
        df, {name for name, dtype in feature_types.items() if dtype == "STRING"}
    )
    # Fetch two extra values: one for null, which sorts first, and one to detect that max_domain is exceeded.
    values = defaultdict(set)
    for row in top_n_per_group(
        counts_df, ["feature"], ["value"], max_domain + 2
    ).collect():
        values[row.feature].add(row.value)

    def infer_feature(name: str, dtype: str) -> Feature:
        non_null_values = sorted(values[name] - {None})
        has_domain = dtype == "STRING" and 0 < len(non_null_values) <= max_domain
        return Feature(
            name,
            dtype,
            None not in values[name],
            tuple(non_null_values) if has_domain else None,
        )

    return Contract(
        tuple(infer_feature(name, dtype) for name, dtype in feature_types.items())
    )


def contract_from_statistics(stats_df: DataFrame, schema: StructType) -> Contract:
    """Infer column types and nullability from a stored profile without scanning the data. Domains are not set."""
    null_counts = dict(stats_df.select("feature", "missing").collect())
    features = (
        Feature(
            field.name,
            get_feature_type(field.dataType),
            not null_counts.get(field.name),
        )
        for field in schema
    )
    return Contract(tuple(features))
