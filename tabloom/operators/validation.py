"""Validation of tables and live records against a data contract."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    expr,
    lit,
    try_divide,
    when,
)

from tabloom.functions.numbers import WHOLE_NUMBER, round_for_comparison, is_numeral
from tabloom.functions.sql import literal, literals, quote
from tabloom.operators.contracts import (
    FEATURE_SCHEMA,
    Contract,
    Feature,
    get_feature_type,
    count_observed_values,
)
from tabloom.operators.drift import compute_categorical_distances
from tabloom.operators.statistics import aggregate_per_column, value_counts
from tabloom.sources.tables import create_local_df

# Classifies the anomaly, if any, in the string column `value` using the joined contract columns.
_VALUE_ANOMALY_SQL = """
    CASE WHEN value IS NULL THEN if(required, 'missing_values', NULL)
         WHEN NOT array_contains(domain, value) THEN 'unexpected_values'
         WHEN try_cast(value AS double) NOT BETWEEN min_value AND max_value THEN 'out_of_range' END
"""


@dataclass(frozen=True)
class DistributionCheck:
    """The maximum allowed distance between a group's feature distributions and the baseline's."""

    group: str
    features: Sequence[str]
    threshold: float


def validate(df: DataFrame, contract: Contract, by: Sequence[str] = ()) -> DataFrame:
    """Report violations per group, ``feature`` and ``anomaly``, with ``bad_rows`` and any unexpected ``bad_values``.

    Anomalies are missing_column, new_column, wrong_type, missing_values, unexpected_values and out_of_range.
    Drop ``bad_values`` if a column may contain millions of unexpected values, so Spark prunes that aggregation.
    """
    return validate_contracts(df, {"": contract}, by).drop("contract")


def validate_environments(
    df: DataFrame, contract: Contract, *environments: str
) -> DataFrame:
    """Run :func:`validate` against the features expected in each ``environment``."""
    contracts = {
        environment: contract.for_environment(environment)
        for environment in environments
    }
    return validate_contracts(df, contracts).withColumnRenamed(
        "contract", "environment"
    )


def validate_contracts(
    df: DataFrame, contracts: Mapping[str, Contract], by: Sequence[str] = ()
) -> DataFrame:
    """Validate against multiple named contracts in a single table scan; see :func:`validate`."""
    spark = df.sparkSession
    rules = [
        (name, *rule)
        for name, contract in contracts.items()
        for rule in _check_schema(df.drop(*by), contract)
    ]
    features = [feature for _, _, feature in rules]
    missing_cols = {
        feature.name: lit(None).cast("string")
        for feature in features
        if feature.name not in df.columns
    }
    constrained_cols = {
        feature.name
        for feature in features
        if feature.domain is not None or feature.has_range
    }
    counts_df = count_observed_values(
        df.withColumns(missing_cols), constrained_cols, by
    )
    if not by:
        # Add a zero-count row for each column with a schema error, so it is reported even when the table is empty.
        placeholder_rows = {
            (feature.name, None, 0)
            for _, schema_error, feature in rules
            if schema_error
        }
        counts_df = counts_df.union(
            create_local_df(
                spark,
                placeholder_rows,
                "feature string, value string, row_count bigint",
            )
        )

    rules_df = create_local_df(
        spark,
        [
            (name, schema_error, *astuple(feature))
            for name, schema_error, feature in rules
        ],
        f"contract string, fault string, {FEATURE_SCHEMA}",
    )
    non_null_count = F.sum("present").over(
        Window.partitionBy(*by, "contract", "feature")
    )
    return (
        counts_df.join(broadcast(rules_df), "feature")
        .withColumn("anomaly", coalesce("fault", expr(_VALUE_ANOMALY_SQL)))
        .groupBy(*by, "contract", "feature", "anomaly", "min_domain_mass")
        .agg(
            expr("sum(row_count) AS bad_rows"),
            expr("sum(nvl2(value, row_count, 0)) AS present"),
            expr(
                "sort_array(collect_list(if(anomaly = 'unexpected_values', value, NULL))) AS bad_values"
            ),
        )
        .withColumn(
            "domain_mass", try_divide(non_null_count - col("bad_rows"), non_null_count)
        )
        .filter(
            "anomaly IS NOT NULL AND (anomaly != 'unexpected_values' OR domain_mass < min_domain_mass)"
        )
        .select(*by, "contract", "feature", "anomaly", "bad_rows", "bad_values")
    )


def validate_records(
    df: DataFrame, contract: Contract, key: str, entries_col: str = "entries"
) -> DataFrame:
    """Count distinct invalid records per feature and anomaly as ``bad_records``.

    ``entries_col`` holds an array of (key, value) string pairs. Keys may repeat, and null values count as missing.
    """
    required_sql = f"cast(array({literals(feature.name for feature in contract if feature.required)}) AS array<string>)"
    missing_sql = f"transform(array_except({required_sql}, sent.key), name -> struct(name AS key, string(NULL) AS value))"
    non_null_entries = F.filter(entries_col, lambda entry: entry["value"].isNotNull())
    anomaly = (
        when(col("feature_type").isNull(), "new_column")
        .when(_has_type_mismatch(), "wrong_type")
        .otherwise(expr(_VALUE_ANOMALY_SQL))
    )
    return (
        df.select(key, non_null_entries.alias("sent"))
        .selectExpr(key, f"inline(concat(sent, {missing_sql})) AS (feature, value)")
        .join(broadcast(contract.to_frame(df.sparkSession)), "feature", "left")
        .withColumn("anomaly", anomaly)
        .filter("anomaly IS NOT NULL")
        .groupBy("feature", "anomaly")
        .agg(count_distinct(key).alias("bad_records"))
    )


def compare_distributions(
    df: DataFrame, by: str, baseline: str, checks: Mapping[str, DistributionCheck]
) -> DataFrame:
    """Compute the L-infinity ``distance`` from the baseline distribution for each ``comparison`` and feature."""
    features = list(
        dict.fromkeys(
            feature for check in checks.values() for feature in check.features
        )
    )
    checks_df = create_local_df(
        df.sparkSession,
        [
            (name, feature, check.threshold, check.group)
            for name, check in checks.items()
            for feature in check.features
        ],
        "comparison string, column_name string, threshold double, compared string",
    )
    keys = ["comparison", "column_name"]
    counts_df = (
        value_counts(df, features, by=[by])
        .filter("value IS NOT NULL")
        .join(broadcast(checks_df), "column_name")
        .groupBy(*keys, "value")
        .agg(
            expr(
                f"sum(if({quote(by)} = {literal(baseline)}, row_count, 0)) AS baseline"
            ),
            expr(f"sum(if({quote(by)} = compared, row_count, 0)) AS current"),
        )
    )
    exceeds_threshold = coalesce(
        round_for_comparison(col("distance")) > col("threshold"), lit(False)
    )
    return (
        checks_df.join(compute_categorical_distances(counts_df, keys), keys, "left")
        .selectExpr(
            "comparison",
            "column_name AS feature",
            "l_infinity AS distance",
            "threshold",
        )
        .withColumn("exceeded", exceeds_threshold)
    )


def build_range_report(df: DataFrame, contract: Contract) -> DataFrame:
    """Report each feature's allowed and observed ranges and its row counts below and above the bounds.

    Includes every feature with a range constraint, even if it has no violations.
    """
    bounded_features = [feature for feature in contract if feature.has_range]
    lower_bound = f"array({literals(feature.min_value for feature in bounded_features)})[column_index]"
    upper_bound = f"array({literals(feature.max_value for feature in bounded_features)})[column_index]"
    agg_exprs = (
        "min(value) AS min_seen",
        "max(value) AS max_seen",
        f"count_if(value < {lower_bound}) AS rows_below",
        f"count_if(value > {upper_bound}) AS rows_above",
    )
    feature_names = [feature.name for feature in bounded_features]
    features_df = create_local_df(
        df.sparkSession,
        enumerate(feature_names),
        "column_index int, column_name string",
    )
    return (
        features_df.selectExpr(
            "column_name",
            f"{lower_bound} AS min_allowed",
            f"{upper_bound} AS max_allowed",
        )
        .join(
            aggregate_per_column(df, feature_names, *map(expr, agg_exprs)),
            "column_name",
            "left",
        )
        .fillna(0, ["rows_below", "rows_above"])
        .withColumnRenamed("column_name", "feature")
        .withColumn("anomaly", expr("rows_below + rows_above > 0"))
    )


def _check_schema(
    df: DataFrame, contract: Contract
) -> Iterator[tuple[str | None, Feature]]:
    """Yield a (schema error or None, feature) pair for each column in the contract or the DataFrame."""
    actual_types = {field.name: get_feature_type(field.dataType) for field in df.schema}
    for feature in contract:
        actual_type = actual_types.pop(feature.name, None)
        if actual_type is None:
            yield "missing_column", feature
        else:
            yield None if actual_type == feature.feature_type else "wrong_type", feature
    for name, actual_type in actual_types.items():
        yield "new_column", Feature(name, actual_type)


def _has_type_mismatch() -> Column:
    value = col("value")
    expected_type = col("feature_type")
    return ((expected_type == "INT") & ~value.rlike(WHOLE_NUMBER)) | (
        (expected_type == "FLOAT") & ~is_numeral(value)
    )
