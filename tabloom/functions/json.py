"""Strict parsing of JSON payloads with Spark's built-in parser.

By default, ``from_json`` accepts single quotes and trailing text, converts numbers through a double
(``1.10`` becomes ``1.1``) and resolves duplicate keys to the first value. Payloads come from external
systems, so these helpers override those behaviours.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    concat,
    exists,
    explode,
    from_json,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    map_values,
    regexp_replace,
    reverse,
    size,
    transform,
    when,
    zip_with,
)

_STRICT = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}
_SENTINEL_KEY = secrets.token_hex(8)
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_TEXT_THEN_NUMBER = rf'\G((?:[^"0-9-]++|{_STRING})*+)({_NUMBER})(?=\s*+[,\]}}])'


def quote_numbers(payload: Column) -> Column:
    """Quote numeric literals so that Spark preserves their original digits."""
    return regexp_replace(payload, _TEXT_THEN_NUMBER, '$1"$2"')


def parse_json_strict(payload: Column, data_type: str) -> Column:
    """Parse a payload as exactly one well-formed value of ``data_type``, returning null otherwise.

    The payload is wrapped between two sentinel keys that a producer cannot guess. Trailing text, or injected text
    that closes the wrapper and opens another, changes the parsed keys and is rejected.
    """
    return _parse_with_sentinels(quote_numbers(payload), data_type)


def parse_object(payload: Column) -> Column:
    """Parse a JSON object into a string map. Duplicate keys keep the last value; nested values remain JSON strings."""

    def restore_nested_values(fields: Column) -> Column:
        raw_values = map_values(_parse_with_sentinels(payload, "map<string,string>"))
        entries = zip_with(
            map_entries(fields),
            raw_values,
            lambda entry, raw: when(
                _is_nested(raw), entry.withField("value", raw)
            ).otherwise(entry),
        )
        return when(exists(map_values(fields), _is_nested), entries).otherwise(
            map_entries(fields)
        )

    return _bind(
        _bind(parse_json_strict(payload, "map<string,string>"), restore_nested_values),
        _deduplicate_map_keys,
    )


def _parse_with_sentinels(payload: Column, data_type: str) -> Column:
    wrapped = concat(
        lit(f'{{"items":{{"{_SENTINEL_KEY}":'),
        payload,
        lit(f',"{_SENTINEL_KEY}":null}}}}'),
    )
    parsed = from_json(
        wrapped, f"items map<string, {data_type}>, unparsed string", _STRICT
    )

    def unwrap(wrapper: Column) -> Column:
        sentinels_intact = map_keys(wrapper["items"]) == array(
            lit(_SENTINEL_KEY), lit(_SENTINEL_KEY)
        )
        return when(
            wrapper["unparsed"].isNull() & sentinels_intact,
            map_values(wrapper["items"])[0],
        )

    return _bind(parsed, unwrap)


def _is_nested(value: Column) -> Column:
    return value.startswith("{") | value.startswith("[")


def _deduplicate_map_keys(entries: Column) -> Column:
    keys = reverse(entries["key"])
    last_entries = F.filter(
        reverse(entries),
        lambda entry, index: array_position(keys, entry["key"]) == index + 1,
    )
    has_duplicates = size(array_distinct(keys)) < size(entries)
    return map_from_entries(when(has_duplicates, last_entries).otherwise(entries))


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once regardless of how often it is referenced."""
    return transform(array(value), func)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression to block predicate pushdown, so that downstream filters reuse its result.

    Catalyst would otherwise repeat the parse for every field that a filter references.
    """
    return explode(array(value))
