"""Profiling of uncleaned encounters, and validation of other data against the training contract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    col,
    lit,
    map_keys,
    map_values,
    replace,
    transform,
    when,
)

from tabloom.functions.text import lowercase
from tabloom.operators.cleaning import project
from tabloom.operators.contracts import SERVING, TRAINING, Contract, infer_contract
from tabloom.operators.profiling import compare_profiles, profile
from tabloom.operators.splits import sample_holdout, in_cohort
from tabloom.operators.statistics import get_columns_by_type
from tabloom.operators.validation import (
    DistributionCheck,
    compare_distributions,
    validate_contracts,
    validate_environments,
    validate_records,
)
from tabloom.plans.diabetes.cleaning import LABEL
from tabloom.plans.jobs import job
from tabloom.sources.requests import parse_bodies, read_requests
from tabloom.sources.tables import read_table, replace_table
from tabloom.workspace import resolve_output_folder

SERVING_COHORT = "Asian"
# The prediction target for the serving cohort, and therefore absent from its data.
COHORT_LABEL = "diabetesmed"
SKEW_THRESHOLD = 0.01
DRIFT_THRESHOLD = 0.001
_METADATA_COLUMNS = ("id", "dataset")


def read_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the features and add a ``cohort`` column: one race is held out for serving, and the rest is split 75/25."""
    encounters = read_table(spark, data_dir, "encounters")
    is_serving = in_cohort("race", SERVING_COHORT)
    is_eval = sample_holdout(encounters.filter(~is_serving), "id", share=0.25).condition
    cohort = when(is_serving, "serving").when(is_eval, "eval").otherwise("train")
    return project(encounters.withColumn("cohort", cohort), drop=_METADATA_COLUMNS)


def only(cohorts: DataFrame, cohort: str) -> DataFrame:
    """Filter the output of :func:`read_cohorts` to one cohort and return its feature columns."""
    return cohorts.filter(col("cohort") == cohort).drop("cohort")


def curate_for_evaluation(contract: Contract) -> Contract:
    """Relax the contract to allow two known valid codes and a long tail of rare medical specialties."""
    extended = contract.allow("glimepiride_pioglitazone", "Steady").allow(
        "payer_code", "FR"
    )
    return extended.amend("medical_specialty", min_domain_mass=0.9)


def curate_for_serving(contract: Contract) -> Contract:
    """Allow the serving cohort's race value, which is unseen in training, and mark the label as absent in serving."""
    return contract.allow("race", SERVING_COHORT).amend(
        COHORT_LABEL, not_in_environments=(SERVING,)
    )


@job
def diabetes_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile every encounter column and store the statistics for reuse."""
    output_path = resolve_output_folder(spark, out_dir)
    features = project(
        read_table(spark, data_dir, "encounters"), drop=_METADATA_COLUMNS
    )
    return replace_table(profile(features), f"{output_path}/encounter_profile")


@job
def diabetes_compare_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the statistics of the training and evaluation sets."""
    return compare_profiles(read_cohorts(spark, data_dir), "cohort", ["train", "eval"])


@job
def diabetes_infer_contract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Infer each column's type, presence and allowed values from the training set, and save the contract."""
    path = f"{resolve_output_folder(spark, out_dir)}/encounter_contract.json"
    infer_contract(only(read_cohorts(spark, data_dir), "train")).save(spark, path)
    return (
        Contract.load(spark, path)
        .to_frame(spark)
        .select("feature", "feature_type", "required", "domain")
    )


@job
def diabetes_validate_eval(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the evaluation set against both the inferred and curated contracts, and write the anomalies."""
    output_path = resolve_output_folder(spark, out_dir)
    cohorts = read_cohorts(spark, data_dir)
    inferred = infer_contract(only(cohorts, "train"))
    curated = curate_for_evaluation(inferred)
    curated.save(spark, f"{output_path}/encounter_contract_curated.json")
    anomalies = validate_contracts(
        only(cohorts, "eval"), {"inferred": inferred, "curated": curated}
    )
    return replace_table(anomalies, f"{output_path}/encounter_anomalies")


@job
def diabetes_validate_serving(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the unlabelled serving cohort in both the training and serving environments."""
    output_path = resolve_output_folder(spark, out_dir)
    cohorts = read_cohorts(spark, data_dir)
    contract = curate_for_serving(infer_contract(only(cohorts, "train")))
    contract.save(spark, f"{output_path}/encounter_contract_serving.json")
    serving_df = only(cohorts, "serving").drop(COHORT_LABEL)
    return validate_environments(serving_df, contract, TRAINING, SERVING).drop(
        "bad_values"
    )


@job
def diabetes_skew_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew and training-evaluation drift in categorical feature distributions."""
    cohorts = read_cohorts(spark, data_dir)
    features = get_columns_by_type(cohorts.drop("cohort"), "text")
    checks = {
        "skew": DistributionCheck(
            "serving",
            [name for name in features if name != COHORT_LABEL],
            SKEW_THRESHOLD,
        ),
        "drift": DistributionCheck("eval", features, DRIFT_THRESHOLD),
    }
    return compare_distributions(cohorts, "cohort", "train", checks)


@job
def diabetes_request_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check requests against the training contract for new fields, missing values, wrong types and unseen values."""
    contract = infer_contract(only(read_cohorts(spark, data_dir), "train").drop(LABEL))
    requests = parse_bodies(read_requests(spark, data_dir, "diabetes"))
    normalized_keys = transform(
        map_keys("fields"), lambda name: replace(lowercase(name), lit("-"), lit("_"))
    )
    entries = arrays_zip(
        normalized_keys.alias("key"), map_values("fields").alias("value")
    )
    records = requests.filter("fields IS NOT NULL").select(
        "request_id", entries.alias("entries")
    )
    return validate_records(records, contract, "request_id").withColumnRenamed(
        "bad_records", "bad_requests"
    )
