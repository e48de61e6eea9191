"""Validate prediction requests and conform them to a model's training schema."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tabloom.functions.json import evaluate_once, parse_object
from tabloom.functions.numbers import DECIMAL_NUMERAL, WHOLE_NUMBER
from tabloom.functions.sql import literal, literals, quote
from tabloom.sources.tables import read_table
from tabloom.workspace import spread

UNKNOWN = "Unknown"


@dataclass(frozen=True)
class RequestSchema:
    """The required fields of a request, matched by exact name. Extra fields are allowed."""

    text: Sequence[str] = ()
    whole_numbers: Sequence[str] = ()
    numerals: Sequence[str] = ()

    @property
    def names(self) -> tuple[str, ...]:
        return (*self.text, *self.whole_numbers, *self.numerals)


def read_requests(spark: SparkSession, data_dir: str, service: str) -> DataFrame:
    """Read the stored requests for a service."""
    return spread(
        read_table(spark, data_dir, "score_requests").filter(col("service") == service),
        "request_id",
    )


def parse_bodies(requests: DataFrame) -> DataFrame:
    """Parse the body into a ``fields`` string map, which is null if the body is not a valid JSON object."""
    return requests.withColumn("fields", evaluate_once(parse_object(col("body"))))


def parse_records(requests: DataFrame, schema: RequestSchema) -> DataFrame:
    """Validate requests, adding ``fields``, sorted ``errors``, a ``valid`` flag and an ``extra_fields`` count.

    Error codes are ``malformed``, ``missing:<field>`` and ``type:<field>``. An invalid request never fails the job.
    """

    def build_error_expr(name: str) -> str:
        value = _field_expr(name)
        missing_error = literal(f"missing:{name}")
        if name in schema.text:
            return f"nvl2({value}, '', {missing_error})"
        type_check = (
            f"{value} RLIKE {literal(WHOLE_NUMBER)}"
            if name in schema.whole_numbers
            else _is_numeric_expr(value)
        )
        return f"coalesce(map(true, '', false, {literal(f'type:{name}')})[({type_check})], {missing_error})"

    errors_expr = f"sort_array(array_remove(array({', '.join(map(build_error_expr, schema.names))}), ''))"
    extra_count_expr = (
        f"array_size(array_except(map_keys(fields), array({literals(schema.names)})))"
    )
    return (
        parse_bodies(requests)
        .withColumn(
            "errors",
            evaluate_once(expr(f"nvl2(fields, {errors_expr}, array('malformed'))")),
        )
        .selectExpr(
            "*", "size(errors) = 0 AS valid", f"{extra_count_expr} AS extra_fields"
        )
    )


def with_typed_fields(records: DataFrame, schema: RequestSchema) -> DataFrame:
    """Add each required field from :func:`parse_records` as a lowercase column, casting numbers to double."""
    types = {
        name: "string" if name in schema.text else "double" for name in schema.names
    }
    return records.selectExpr(
        "*",
        *(
            f"try_cast({_field_expr(name)} AS {data_type}) AS {quote(name.lower())}"
            for name, data_type in types.items()
        ),
    )


def conform_schema(
    records: DataFrame,
    columns: Mapping[str, str],
    passthrough_columns: Sequence[str],
    aliases: Mapping[str, str],
    sentinels: Sequence[str],
    missing_defaults: Mapping[str, str],
) -> DataFrame:
    """Project ``fields`` onto exactly the training columns, filling all nulls.

    An alias takes precedence over the column's own name. Invalid or missing numbers become 0, null or sentinel
    strings become ``Unknown``, and missing string fields use their configured default or ``Unknown``.
    """

    def build_column_expr(name: str, data_type: str) -> str:
        source_exprs = [
            _field_expr(field_name)
            for field_name in (aliases.get(name), name)
            if field_name
        ]
        if data_type == "string":
            return f"coalesce({', '.join(source_exprs)}, {literal(missing_defaults.get(name, UNKNOWN))})"
        # The lambda looks the field up once and stops this wide projection from generating one oversized method.
        return f"transform(array(coalesce({', '.join(source_exprs)})), text -> if({_is_numeric_expr('text')}, double(text), 0D))[0]"

    is_unknown_expr = f"value IS NULL OR value IN ({literals([None, *sentinels])})"
    return records.selectExpr(
        *passthrough_columns,
        f"transform_values(fields, (name, value) -> if({is_unknown_expr}, {literal(UNKNOWN)}, value)) AS fields",
    ).selectExpr(
        *passthrough_columns,
        *(
            f"{build_column_expr(name, data_type)} AS {quote(name)}"
            for name, data_type in columns.items()
        ),
    )


def resolve_model(
    records: DataFrame, available_models: Iterable[str], default_model: str
) -> DataFrame:
    """Add ``model_used`` and ``outcome`` (invalid, unknown_model or scored).

    Requests without a model name use ``default_model``.
    """
    requested_model = f"coalesce(nullif(model_name, ''), {literal(default_model)})"
    return records.selectExpr(
        "*",
        f"if(valid AND {requested_model} IN ({literals([None, *available_models])}), {requested_model}, NULL) AS model_used",
    ).selectExpr(
        "*",
        "if(valid, nvl2(model_used, 'scored', 'unknown_model'), 'invalid') AS outcome",
    )


def _field_expr(name: str) -> str:
    return f"fields[{literal(name)}]"


def _is_numeric_expr(value: str) -> str:
    return f"({value} RLIKE {literal(DECIMAL_NUMERAL)} AND abs(try_cast({value} AS double)) < double('inf'))"
