import hashlib

import numpy as np

from tabloom.plans.cover import preparation
from tabloom.plans.cover.features import ALLOWED_RANGES, LABEL
from tabloom.plans.expected import load_expected_sql
from tabloom.plans.tracking.artifacts import lineage_parents
from tabloom.schemas import PLOT_NUMBERS
from tabloom.sources import files
from tests.support import (
    assert_same_rows,
    sort_by_hash,
    append_table_rows,
    run_sql,
    read_table_rows,
)


def reference_report(data_dir, plots):
    ranking = run_sql(data_dir, load_expected_sql("cover", "cover_select_features"))
    selected_features = sorted(
        (row["feature"] for row in ranking if row["selected"]), key=PLOT_NUMBERS.index
    )
    splits = {
        "train": [],
        "eval": [],
        "serving": sort_by_hash(plots)[: round(len(plots) / 5)],
    }
    for plot in plots:
        id_hash = int(hashlib.md5(f"42:{plot['id']}".encode()).hexdigest()[:8], 16)
        splits["eval" if id_hash % 3 == 2 else "train"].append(plot)
    for split, rows in splits.items():
        for name in (
            selected_features if split == "serving" else (*selected_features, LABEL)
        ):
            raw, train = (
                np.array([row[name] for row in split_rows], float)
                for split_rows in (rows, splits["train"])
            )
            offset, divisor = (
                (train.mean(), train.std())
                if name in selected_features[6:]
                else (train.min(), np.ptp(train))
            )
            scaled = raw if name == LABEL else (raw - offset) / (divisor or 1)
            low, high = ALLOWED_RANGES.get(name, (-np.inf, np.inf))
            yield {
                "split": split,
                "feature": name,
                "row_count": len(rows),
                "raw_mean": raw.mean(),
                "bad_rows": int(((raw < low) | (raw > high)).sum()),
                "scaled_min": scaled.min(),
                "scaled_mean": scaled.mean(),
                "scaled_max": scaled.max(),
                "upstream_types": [
                    "DataSet",
                    "Examples",
                    "Schema",
                    "Statistics",
                    "Transform",
                ],
            }


def test_run_interrupted_after_each_step_writes_artifacts_and_lineage_once(
    spark, small_dir, tmp_path, out, with_stops
):
    # A constant slope is never selected as a feature, even though the contract defines a range for it.
    plots = [row | {"slope": 5} for row in read_table_rows(small_dir, "forest_cover")]
    plots[:9] = [row | {LABEL: 8, "hillshade_noon": 300} for row in plots[:9]]
    data_dir = append_table_rows(tmp_path, "forest_cover", plots)
    rows = with_stops(
        lambda: preparation.cover_preparation_run(spark, data_dir, out),
        len(preparation.STEPS),
    )
    assert_same_rows(rows, list(reference_report(data_dir, plots)))

    artifacts = spark.read.parquet(f"{out}/lineage/artifacts.parquet").collect()
    artifacts_by_name = {
        artifact.properties["name"]: artifact for artifact in artifacts
    }
    assert len(artifacts) == len(artifacts_by_name) == len(preparation.ARTIFACT_TYPES)
    assert all(files.exists(spark, artifact.uri) for artifact in artifacts)
    parents = (
        lineage_parents(spark, f"{out}/lineage")
        .filter(f"artifact_id = {artifacts_by_name['transform'].id}")
        .collect()
    )
    assert {row.parent_id for row in parents} == {
        artifacts_by_name["examples"].id,
        artifacts_by_name["curated_contract"].id,
    }
    assert {
        row.anomaly
        for row in spark.read.parquet(artifacts_by_name["anomalies"].uri).collect()
    } == {"out_of_range"}


def test_empty_input_returns_empty_report(spark, tmp_path):
    assert preparation.cover_preparation_run(
        spark, append_table_rows(tmp_path, "forest_cover", [])
    ).isEmpty()
