"""CSV ingestion, type casting and schema inference for the penguin dataset."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tabloom.functions.numbers import coerce_numeric
from tabloom.operators.cleaning import normalize_nulls
from tabloom.plans.jobs import job
from tabloom.schemas import PENGUIN_RAW_COLUMNS, PENGUIN_MEASUREMENTS, TABLES
from tabloom.sources.appends import AppendTable
from tabloom.sources.csv import infer_types, scan_csv
from tabloom.sources.files import write_report
from tabloom.sources.tables import read_table
from tabloom.workspace import resolve_output_folder, spread

# Strings that represent missing values in the source data.
NULL_TOKENS = ("", "NA", ".")
STORED_COLUMNS = {
    "source_id": "bigint",
    "id": "bigint",
    "species": "string",
    "island": "string",
    "culmen_length_mm": "double",
    "culmen_depth_mm": "double",
    "flipper_length_mm": "int",
    "body_mass_g": "int",
    "sex": "string",
    "loaded_at": "timestamp",
}


def typed_penguins(spark: SparkSession, base_path: str) -> AppendTable:
    return AppendTable(
        spark,
        f"{base_path}/typed_penguins",
        STORED_COLUMNS,
        required=("source_id", "id", "loaded_at"),
    )


@job
def penguin_csv_load(
    spark: SparkSession,
    csv_path: str,
    out_dir: str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Append penguin CSV files to the typed table, adding sequential ids and a load timestamp.

    Disable ``multiline`` if no field contains a line break, which saves one pass over large files.
    """
    output_path = resolve_output_folder(spark, out_dir)
    raw_df = spread(
        scan_csv(spark, csv_path, TABLES["penguins"], NULL_TOKENS, multiline), "id"
    )
    cast_exprs = {
        name: coerce_numeric(col(name), STORED_COLUMNS[name])
        for name in PENGUIN_MEASUREMENTS
    }
    typed_df = raw_df.withColumnRenamed("id", "source_id").withColumns(
        cast_exprs | {"loaded_at": lit(datetime.now(UTC))}
    )
    table = typed_penguins(spark, output_path)
    table.append_with_ids(typed_df, order_by=["source_id"])
    stored_df = table.read()
    write_report(spark, output_path, "penguin_csv_load", table_rows=stored_df.count())
    return stored_df


@job
def penguin_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type and nullability, so that features can be selected automatically."""
    return infer_types(
        normalize_nulls(
            read_table(spark, data_dir, "penguins").select(*PENGUIN_RAW_COLUMNS),
            NULL_TOKENS,
        )
    )
