"""Map categorical values to scalar or vector codes, for cardinalities from a few values to billions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, struct, when

from tabloom.functions.sql import literal, map_literal, quote
from tabloom.operators.joins import should_broadcast, join_lookup, estimate_size_bytes
from tabloom.sources import files
from tabloom.sources.tables import replace_table
from tabloom.workspace import materialize

# Spark scans map literals linearly, so larger vocabularies use a join instead.
MAX_INLINE_VALUES = 100
_BYTES_PER_ENTRY = 32


@dataclass(frozen=True)
class ColumnVocabulary:
    """Per-column metadata available without scanning the table. ``codes`` is set only for small vocabularies."""

    size: int = 0
    size_bytes: int = 0
    commonest: str | None = None
    codes: dict[str, float | list[float]] | None = field(default_factory=dict)

    def inline_code(self, value_sql: str, code_type: str) -> Column:
        return expr(
            f"{map_literal(self.codes)}[{value_sql}]"
            if self.codes
            else f"cast(NULL AS {code_type})"
        )


@dataclass(frozen=True)
class Vocabulary:
    """A distributed lookup table of ``column_name``, ``value``, ``row_count`` and ``code``.

    When ``on_counted_rows`` is set, hot keys are identified from ``row_count`` instead of recounting the input.
    """

    table: DataFrame
    columns: Mapping[str, ColumnVocabulary]
    on_counted_rows: bool = False

    @classmethod
    def of(cls, table: DataFrame, columns: Sequence[str]) -> Vocabulary:
        """Build from a materialized table, computing per-column statistics and collecting only small vocabularies."""
        code_bytes_sql = (
            "0" if dict(table.dtypes)["code"] == "double" else "8 * (size(code) + 2)"
        )
        agg_exprs = (
            "count(*) AS size",
            f"sum(octet_length(value) + {code_bytes_sql} + {_BYTES_PER_ENTRY}) AS size_bytes",
            "max(row_count) AS most_rows",
        )
        stats = table.groupBy("column_name").agg(*map(expr, agg_exprs)).collect()
        codes = {row.column_name: {} for row in stats if row.size <= MAX_INLINE_VALUES}
        modes = {}
        for entry in _collect_top_entries(
            table, list(codes), {row.column_name: row.most_rows for row in stats}
        ):
            modes.setdefault(entry.column_name, entry.value)
            if entry.column_name in codes:
                codes[entry.column_name][entry.value] = entry.code
        vocabularies = {
            name: ColumnVocabulary(*sizes, modes[name], codes.get(name))
            for name, *sizes, _ in stats
        }
        return cls(
            table,
            {name: vocabularies.get(name, ColumnVocabulary()) for name in columns},
        )

    @cached_property
    def with_known_counts(self) -> Vocabulary:
        """A copy that reuses the stored counts, for encoding the fitted rows or other rows from the same table."""
        return replace(self, on_counted_rows=True)

    def encode(
        self,
        df: DataFrame,
        fill_with_mode: bool = False,
        part: Callable[[Column], Column] = lambda code: code,
    ) -> DataFrame:
        """Add ``code__<column>`` for every column, with null for out-of-vocabulary values.

        ``part`` selects the portion of each code to keep, so unused data is not carried through later joins.
        """
        code_type = dict(self.table.dtypes)["code"]
        encoded_df = df
        # Join the largest vocabulary first, so any shuffle it needs happens before the other codes are added.
        for name, vocab in sorted(
            self.columns.items(), key=lambda item: -item[1].size_bytes
        ):
            if vocab.codes is None:
                value = expr(self.value_sql(name, fill_with_mode)).alias("_value")
                joined_df = self._look_up(
                    encoded_df.select("*", value), name, df.select(value)
                )
                encoded_df = joined_df.withColumn(
                    get_code_column_name(name), part(col("_code"))
                ).drop("_value", "_code")
        inline_codes = {
            get_code_column_name(name): part(
                vocab.inline_code(self.value_sql(name, fill_with_mode), code_type)
            )
            for name, vocab in self.columns.items()
            if vocab.codes is not None
        }
        return encoded_df.withColumns(inline_codes)

    def _look_up(self, rows: DataFrame, name: str, values_df: DataFrame) -> DataFrame:
        """Join on ``_value`` to add ``_code``. ``values_df`` holds the same join keys without the upstream joins."""
        size_bytes = self.columns[name].size_bytes
        table = self._broadcast_entries if should_broadcast(size_bytes) else self.table
        entries_df = table.filter(col("column_name") == name).withColumnRenamed(
            "value", "_value"
        )
        codes_df = entries_df.selectExpr("_value", "code AS _code")
        if should_broadcast(size_bytes) or self.on_counted_rows or rows.isStreaming:
            return join_lookup(
                rows,
                codes_df,
                ["_value"],
                lookup_bytes=size_bytes,
                key_counts=entries_df,
            )
        counts_df = materialize(
            values_df.groupBy("_value").agg(count("*").alias("row_count"))
        )
        if should_broadcast(estimate_size_bytes(counts_df)):
            # For small inputs, such as a day's requests, semi-join first to avoid shuffling the whole vocabulary.
            codes_df = codes_df.join(broadcast(counts_df), "_value", "left_semi")
            size_bytes = None
        return join_lookup(
            rows, codes_df, ["_value"], lookup_bytes=size_bytes, key_counts=counts_df
        )

    @cached_property
    def _broadcast_entries(self) -> DataFrame:
        """The table filtered to broadcastable vocabularies, so each broadcast avoids scanning the large ones."""
        large_cols = [
            name
            for name, vocab in self.columns.items()
            if not should_broadcast(vocab.size_bytes)
        ]
        return (
            materialize(self.table.filter(~col("column_name").isin(large_cols)))
            if large_cols
            else self.table
        )

    def value_sql(self, name: str, fill_with_mode: bool) -> str:
        """Return the SQL expression for a column's lookup key, optionally filling nulls with the mode."""
        return (
            f"coalesce({quote(name)}, {literal(self.columns[name].commonest)})"
            if fill_with_mode
            else quote(name)
        )

    def save(self, path: str) -> None:
        replace_table(self.table, f"{path}/values")
        metadata = {name: asdict(vocab) for name, vocab in self.columns.items()}
        files.write_document(self.table.sparkSession, f"{path}/columns.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vocabulary:
        metadata = files.read_json(spark, f"{path}/columns.json")
        table = spark.read.parquet(f"{path}/values")
        return cls(
            table,
            {name: ColumnVocabulary(**fields) for name, fields in metadata.items()},
        )


def get_code_column_name(name: str) -> str:
    return f"code__{name}"


def _collect_top_entries(
    table: DataFrame, short: list[str], max_counts: Mapping[str, int]
) -> list[Row]:
    """Collect all entries for ``short`` columns and the mode for the rest, sorted by descending count, then value."""
    if not max_counts:
        return []
    is_inline = col("column_name").isin(short)
    top_entries_df = (
        table.filter(
            is_inline | expr(f"row_count = {map_literal(max_counts)}[column_name]")
        )
        .groupBy("column_name", when(is_inline, col("value")))
        .agg(F.min(struct("value", "column_name", "row_count", "code")).alias("entry"))
    )
    return sorted(
        (row.entry for row in top_entries_df.collect()),
        key=lambda entry: (-entry.row_count, entry.value),
    )
