"""Helpers for reading and writing Parquet tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabloom.functions.sql import literal, quote
from tabloom.schemas import TABLES, to_ddl
from tabloom.sources import files


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or directory, using its declared schema."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's incoming files as a stream."""
    path = f"{data_dir}/{name}.parquet"
    # The file stream source requires a directory or glob pattern, not a plain file path.
    return stream_files(
        spark,
        f"{data_dir}/{{{name}.parquet}}" if files.is_file(spark, path) else path,
        name,
    )


def stream_files(
    spark: SparkSession, pattern: str, name: str, max_bytes_per_trigger: int = 64 << 30
) -> DataFrame:
    """Stream files using a table's declared schema, splitting any backlog into size-limited micro-batches."""
    return (
        spark.readStream.schema(to_ddl(TABLES[name]))
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .parquet(pattern)
    )


def read_partitions(
    spark: SparkSession,
    path: str,
    partition_dirs: Sequence[str],
    columns: Mapping[str, str],
) -> DataFrame:
    """Read zero or more partition directories of a table. ``columns`` must list the partition columns last."""
    if not partition_dirs:
        return create_local_df(spark, [], to_ddl(columns))
    return (
        spark.read.schema(to_ddl(columns))
        .option("basePath", path)
        .parquet(*(f"{path}/{name}" for name in partition_dirs))
    )


def enforce_schema(
    df: DataFrame, columns: Mapping[str, str], required: Sequence[str] = ()
) -> DataFrame:
    """Select the given columns and cast them to their types. A null in a required column fails on evaluation."""

    def build_cast_expr(name: str) -> str:
        expr = f"cast({quote(name)} AS {columns[name]})"
        if name in required:
            expr = f"coalesce({expr}, raise_error({literal(f'Required column {name} is null')}))"
        return f"{expr} AS {quote(name)}"

    return df.selectExpr(*map(build_cast_expr, columns))


def write_if_absent(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Atomically write a table if it does not exist, and return the stored table."""
    spark = df.sparkSession
    if not files.exists(spark, path):
        with files.publishing(spark, path) as staging_dir:
            df.write.parquet(staging_dir, partitionBy=list(partition_by))
    return spark.read.schema(df.schema).parquet(path).select(*map(quote, df.columns))


def replace_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a table's data and schema, and return the stored table."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "STATIC").parquet(
        path, partitionBy=list(partition_by)
    )
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(df.columns) if partition_by else stored_df


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which has size statistics and needs no Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def require_non_empty(df: DataFrame, description: str) -> DataFrame:
    """Fail fast on empty input that would otherwise produce a meaningless result."""
    if df.isEmpty():
        raise ValueError(f"No rows in {description}")
    return df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
