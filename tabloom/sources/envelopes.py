"""Parse ingested feed envelopes, ``{"data": [record, ...]}``, into typed rows.

Both readers return valid and rejected records together so that each body is parsed only once. ``reason`` is
null for valid records; otherwise it explains why ``payload`` was rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    expr,
    regexp_replace,
    transform,
    when,
)

from tabloom.functions.dates import coerce_date
from tabloom.functions.json import evaluate_once, parse_json_strict
from tabloom.functions.numbers import WHOLE_NUMBER, coerce_numeric
from tabloom.functions.sql import literal, quote
from tabloom.operators.ordering import NumberedRows, number_rows
from tabloom.sources.appends import AppendTable, IdempotencyKey
from tabloom.workspace import spread

QUARANTINE_COLUMNS = {
    "envelope_id": "bigint",
    "position": "int",
    "reason": "string",
    "payload": "string",
}

_ENVELOPE_COLUMNS = ("envelope_id", "received_at")
_ENVELOPE_ERROR_EXPR = (
    "CASE WHEN body IS NULL THEN 'no_body' WHEN data IS NULL THEN 'malformed' END"
)
# Matches the opening quote of a JSON string whose content looks like an object or array.
_STRING_LIKE_CONTAINER = r'"(?=[\[{]|\\u00[57][bB])'


@dataclass(frozen=True)
class Feed:
    """A feed's target table and the reader that extracts records from its envelopes."""

    name: str
    read_records: Callable[[DataFrame], DataFrame]
    table: AppendTable

    @property
    def quarantine(self) -> AppendTable:
        return AppendTable(
            self.table.spark, f"{self.table.path}_quarantine", QUARANTINE_COLUMNS
        )

    def clear(self) -> None:
        self.table.clear()
        self.quarantine.clear()

    def records(self, envelopes: DataFrame) -> DataFrame:
        """Return both the valid and the rejected records from this feed's envelopes."""
        return self.read_records(
            spread(envelopes.filter(col("feed") == self.name), "envelope_id")
        )

    def ingest(self, envelopes: DataFrame, delivery: int | None = None) -> DataFrame:
        """Append this feed's valid records with new IDs, quarantine the rest, and return the appended rows.

        The write is idempotent when a batch ID is passed as ``delivery``.
        """
        idempotency_key = (
            None if delivery is None else IdempotencyKey(self.name, delivery)
        )
        records, count = number_rows(self.records(envelopes), "id", first=0)
        self.quarantine.append(records.filter("reason IS NOT NULL"), idempotency_key)
        return self.table.append_numbered(
            NumberedRows(records.filter("reason IS NULL"), count), idempotency_key
        )


def read_strict_records(envelopes: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Parse records that are arrays of strings and integers. One invalid record rejects the whole envelope."""
    checks = [f"size(record) = {len(fields)}"]
    for index, data_type in enumerate(fields.values()):
        checks.append(f"try_cast(get(record, {index}) AS {data_type}) IS NOT NULL")
        if data_type != "string":
            checks.append(f"get(record, {index}) RLIKE {literal(WHOLE_NUMBER)}")
    record_error_expr = f"if(forall(data, record -> ({' AND '.join(checks)}) IS TRUE), NULL, 'bad_record')"
    cast_exprs = (
        f"cast(record[{index}] AS {data_type}) AS {quote(name)}"
        for index, (name, data_type) in enumerate(fields.items())
    )
    return (
        envelopes.select(
            *_ENVELOPE_COLUMNS,
            "body",
            evaluate_once(_parse_data_array(col("body"), "array<string>")).alias(
                "data"
            ),
        )
        .withColumn(
            "reason", expr(f"coalesce({_ENVELOPE_ERROR_EXPR}, {record_error_expr})")
        )
        .selectExpr(
            *_ENVELOPE_COLUMNS,
            "reason",
            "nvl2(reason, body, NULL) AS payload",
            "nvl2(reason, NULL, data) AS data",
        )
        .selectExpr(
            *_ENVELOPE_COLUMNS,
            "reason",
            "payload",
            "posexplode_outer(data) AS (position, record)",
        )
        .filter("position IS NOT NULL OR reason IS NOT NULL")
        .selectExpr(*_ENVELOPE_COLUMNS, "position", *cast_exprs, "reason", "payload")
    )


def read_lenient_records(envelopes: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Parse records that are objects or arrays, coercing values and rejecting invalid records individually.

    Missing integers default to 0 and invalid dates become null. A record is rejected if it has any other shape,
    is missing a string or decimal field, or overflows a type.
    """
    string_schema = ", ".join(f"{quote(name)} string" for name in fields)
    parsed_df = _explode_elements(envelopes).selectExpr(
        "*",
        f"if(shape = '{{', from_json(payload, {literal(string_schema)}), NULL) AS named",
        "if(shape = '[', from_json(payload, 'array<string>'), NULL) AS listed",
    )
    extracted_df = parsed_df.selectExpr(
        *_ENVELOPE_COLUMNS,
        "position",
        *(
            f"coalesce(named.{quote(name)}, get(listed, {index})) AS {quote(name)}"
            for index, name in enumerate(fields)
        ),
        f"coalesce(reason, if(named IS NOT NULL OR size(listed) = {len(fields)}, NULL, 'bad_shape')) AS reason",
        "payload",
    )
    typed_df = extracted_df.withColumns(
        {
            name: _coerce(col(name), data_type)
            for name, data_type in fields.items()
            if data_type != "string"
        }
    )
    field_error_exprs = (
        f"nvl2({quote(name)}, NULL, {literal(f'unusable:{name}')})"
        for name, data_type in fields.items()
        if data_type != "date"
    )
    validated_df = typed_df.withColumn(
        "reason", expr(f"coalesce(reason, {', '.join(field_error_exprs)})")
    )
    return validated_df.withColumn("payload", expr("nvl2(reason, payload, NULL)"))


def _parse_data_array(body: Column, element_type: str) -> Column:
    return parse_json_strict(body, f"struct<data: array<{element_type}>>")["data"]


def _explode_elements(envelopes: DataFrame) -> DataFrame:
    """Return one row per ``data`` element, with its text and first character, plus one per invalid envelope."""
    # Spark returns both nested values and strings as text. In the rare case where a string could be mistaken
    # for a record, detect shapes from a copy of the body in which such strings are prefixed with an underscore.
    escaped_elements = _parse_data_array(
        regexp_replace("body", _STRING_LIKE_CONTAINER, '"_'), "string"
    )
    escaped_shapes = when(
        col("body").rlike(_STRING_LIKE_CONTAINER),
        transform(escaped_elements, lambda element: element.substr(1, 1)),
    )
    return (
        envelopes.select(
            *_ENVELOPE_COLUMNS,
            "body",
            evaluate_once(_parse_data_array(col("body"), "string")).alias("data"),
        )
        .select(
            *_ENVELOPE_COLUMNS,
            expr(f"{_ENVELOPE_ERROR_EXPR} AS reason"),
            expr("nvl2(data, NULL, body) AS refused_body"),
            arrays_zip("data", coalesce(escaped_shapes, array()).alias("shape")).alias(
                "elements"
            ),
        )
        .selectExpr(
            *_ENVELOPE_COLUMNS,
            "reason",
            "refused_body",
            "posexplode_outer(elements) AS (position, element)",
        )
        .filter("position IS NOT NULL OR reason IS NOT NULL")
        .selectExpr(
            *_ENVELOPE_COLUMNS,
            "position",
            "reason",
            "coalesce(element.data, refused_body) AS payload",
            "coalesce(element.shape, left(element.data, 1)) AS shape",
        )
    )


def _coerce(column: Column, data_type: str) -> Column:
    if data_type == "date":
        return coerce_date(column)
    return coerce_numeric(
        column, data_type, default=0 if data_type in ("int", "bigint") else None
    )
