"""Test helpers for building input tables and comparing results."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabloom.schemas import TABLES, to_ddl


def run_sql(data_dir: str, sql: str) -> list[dict]:
    """Run DuckDB SQL over the tables in a folder."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in TABLES:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {table_name} AS FROM '{source}'")
        return pa.table(connection.sql(sql)).to_pylist()


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def append_table_rows(
    data_dir: str | Path, table_name: str, rows: Iterable[Mapping]
) -> str:
    """Append rows to a table's folder as one Parquet file. Missing columns are filled with nulls."""
    folder = Path(data_dir, f"{table_name}.parquet")
    folder.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(to_ddl(TABLES[table_name])))
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        folder / f"part-{len(list(folder.iterdir()))}.parquet",
    )
    return str(data_dir)


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def column(df: DataFrame, name: str, order_by: str = "id") -> list:
    return [
        row[name] for row in sorted(collect_rows(df), key=lambda row: row[order_by])
    ]


def sort_by_hash(rows: Iterable[Mapping], seed: int = 42) -> list[Mapping]:
    return sorted(
        rows, key=lambda row: hashlib.md5(f"{seed}:{row['id']}".encode()).hexdigest()
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(
    actual: DataFrame | Sequence[Mapping],
    expected: DataFrame | Sequence[Mapping],
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows match by column name, ignoring order and comparing floats within a tolerance."""
    datasets = [
        collect_rows(dataset) if isinstance(dataset, DataFrame) else list(dataset)
        for dataset in (actual, expected)
    ]
    assert len(datasets[0]) == len(datasets[1])
    if not datasets[0]:
        return
    assert set(datasets[0][0]) == set(datasets[1][0])
    float_columns = {
        name
        for dataset in datasets
        for row in dataset
        for name, value in row.items()
        if isinstance(value, float)
    }
    columns = sorted(datasets[0][0], key=lambda name: (name in float_columns, name))
    sorted_datasets = (
        sorted(dataset, key=lambda row: [_sort_key(row[name]) for name in columns])
        for dataset in datasets
    )
    for actual_row, expected_row in zip(*sorted_datasets):
        mismatches = {
            key: (actual_row[key], expected_row[key])
            for key in columns
            if not _is_close(actual_row[key], expected_row[key], tolerance)
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def _sort_key(value) -> str:
    if isinstance(value, datetime):
        return str(value.astimezone(UTC))
    return f"{value:.6e}" if isinstance(value, float) else str(value)


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance)
    return actual == expected
