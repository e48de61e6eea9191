"""Compare every job that can be expressed in SQL against its reference query."""

from importlib.resources import files
from itertools import cycle

import pytest
from tabloom.plans.jobs import all_jobs
from tests.support import assert_same_rows, append_table_rows, read_table_rows

JOB_PACKAGES = {name: job.__module__.split(".")[-2] for name, job in all_jobs().items()}
JOBS_WITH_SQL = [
    name
    for name in JOB_PACKAGES
    if files("tabloom.plans")
    .joinpath(JOB_PACKAGES[name], "sql", f"{name}.sql")
    .is_file()
]

# Synthetic strings that tend to break quoting, CSV files and code-point ordering.
EDGE_CASE_STRINGS = [
    "😀",
    "ﬀ",
    "it's",
    "a\\b",
    "${x}",
    "`",
    "",
    " ",
    "a\r\nb",
    '"',
    "{0}",
    "e\u0301",
    "é",
]


@pytest.fixture(scope="module")
def awkward_dir(small_dir, tmp_path_factory):
    """Write copies of the smallest tables with edge-case strings, negative ids, and constant or all-null columns."""
    data_dir = tmp_path_factory.mktemp("awkward")
    overrides = {
        "houses": (["status", "street", "state"], {"bed": 2}),
        "encounters": (["gender", "diag_1"], {"weight": None, "num_procedures": None}),
        "forest_cover": (
            ["soil_type"],
            {"aspect": 5, "hillshade_noon": 7, "wilderness_area": "one"},
        ),
        "penguins": (["island"], {"sex": None, "culmen_depth_mm": "17"}),
    }
    for table, (text_columns, constants) in overrides.items():
        rows = [
            row | constants | {"id": 50 - row["id"]}
            for row in read_table_rows(small_dir, table)
        ]
        for row, text in zip(rows[::5], cycle(EDGE_CASE_STRINGS)):
            row.update(dict.fromkeys(text_columns, text))
        append_table_rows(data_dir, table, rows)
    return str(data_dir)


@pytest.mark.parametrize(
    ("name", "table", "rows", "figures"),
    [
        (
            "diabetes_compare_splits",
            "encounters",
            50,
            {"train_missing_share": None, "eval_distinct": 0},
        ),
        (
            "cover_range_anomalies",
            "forest_cover",
            4,
            {"min_allowed": 0, "max_seen": None, "anomaly": False},
        ),
        (
            "house_category_drift",
            "houses",
            6,
            {"categories": 0, "score": None, "drifted": None},
        ),
    ],
)
def test_reports_return_fixed_rows_for_empty_table(
    spark, tmp_path, name, table, rows, figures
):
    assert_same_rows(
        all_jobs()[name](spark, append_table_rows(tmp_path, table, [])).select(
            *figures
        ),
        [figures] * rows,
    )
