from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tabloom.functions import dates, numbers, text
from tabloom.functions.hashing import key_hash
from tabloom.functions.sql import literal, quote


@pytest.fixture
def apply(frame):
    def run(function, values, data_type="string"):
        return [
            row[0]
            for row in frame(f"x {data_type}", zip(values))
            .select(function(col("x")))
            .collect()
        ]

    return run


def test_coerce_numeric_accepts_only_finite_ascii_numbers(apply):
    assert apply(numbers.coerce_numeric, ["3.7", "-2", "+1e2", ".5"]) == [
        3.7,
        -2.0,
        100.0,
        0.5,
    ]
    invalid_inputs = [
        "inf",
        "NaN",
        "17,4",
        "4.1 kg",
        " 1",
        "1\n",
        "1d",
        "0x10",
        "１",
        "1e999",
        "",
        ".",
        None,
    ]
    assert apply(numbers.coerce_numeric, invalid_inputs) == [None] * len(invalid_inputs)


def test_integer_coercion_truncates_and_ignores_default_on_overflow(apply):
    actual = apply(
        lambda x: numbers.coerce_numeric(x, "int", default=0),
        ["3.7", "-3.7", "x", None, "3e9"],
    )
    assert actual == [3, -3, 0, 0, None]


def test_integer_coercion_truncates_without_floating_point_error(apply):
    inputs = [
        "2." + "9" * 45,
        "-.99999999999999999",
        "29999999999999999999e-19",
        "9007199254740993",
        "1234567891e9",
    ]
    actual = apply(
        lambda x: numbers.coerce_numeric(x, "bigint"),
        [*inputs, "0.0000000000e999999999", "9" * 19],
    )
    assert actual == [2, 0, 2, 2**53 + 1, 1234567891 * 10**9, 0, None]


def test_decimal_coercion_rounds_without_floating_point_error(apply):
    inputs = [
        "1.005",
        "-1.005",
        "0.004999999999999999999999",
        "1e-999999999",
        "9999999999.995",
    ]
    expected = [Decimal("1.01"), Decimal("-1.01"), 0, 0, None]
    assert (
        apply(lambda x: numbers.coerce_numeric(x, "decimal(12,2)"), inputs) == expected
    )


def test_strict_coercion_fails_on_text_but_not_on_null(apply):
    assert apply(lambda x: numbers.coerce_numeric(x, strict=True), ["1", None]) == [
        1.0,
        None,
    ]
    with pytest.raises(Exception, match="Not a number: many"):
        apply(lambda x: numbers.coerce_numeric(x, strict=True), ["many"])


def test_rounding_modes(apply):
    assert apply(numbers.round_to_int, [0.5, 1.5, 2.5, None], "double") == [
        0,
        2,
        2,
        None,
    ]
    assert apply(
        lambda x: numbers.round_to_type(x, "int"), [2.5, -2.5, 1e12], "double"
    ) == [3, -3, None]


def test_safe_ratio_and_format_currency(apply):
    assert apply(lambda x: numbers.safe_ratio(lit(1), x), [3, 0, None], "int") == [
        1 / 3,
        None,
        None,
    ]
    assert apply(numbers.format_currency, [1234.5, -1e6], "double") == [
        "1,234.50",
        "-1,000,000.00",
    ]


def test_date_parsing_accepts_only_valid_iso_dates(apply):
    inputs = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        "2024-02-29 ",
        "0000-01-01",
        "",
        None,
    ]
    assert apply(dates.coerce_date, inputs) == [date(2024, 2, 29), *[None] * 6]
    assert apply(dates.year_category, inputs) == ["2024", *["0"] * 6]


def test_utc_date_uses_utc_day_boundaries(apply):
    timestamps = [
        datetime(2025, 3, 3, 23, 59, 59, 999999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500000, UTC),
    ]
    assert apply(dates.utc_date, timestamps, "timestamp") == [
        date(2025, 3, 3),
        date(1969, 12, 31),
    ]


def test_lowercase_handles_accents_and_does_not_trim(apply):
    assert apply(text.lowercase, ["EN_CONSTRUCCIÓN ", None]) == [
        "en_construcción ",
        None,
    ]


def test_unknown_class_codes_use_fallback_label(apply):
    assert apply(
        lambda x: text.decode_labels(x, {1: "Aspen"}), [1, 0, None], "int"
    ) == ["Aspen", "Tipo 0", None]


def test_key_hash_changes_with_the_seed(apply):
    assert apply(lambda _: key_hash("x", 1), [7], "bigint") != apply(
        lambda _: key_hash("x", 2), [7], "bigint"
    )


@settings(max_examples=25, deadline=None, derandomize=True)
@given(
    st.lists(
        st.text() | st.floats(allow_nan=False) | st.integers(-(2**63), 2**63 - 1),
        min_size=1,
    )
)
def test_sql_literals_round_trip(spark, values):
    values = [*values, "it's \\ ${env:HOME} \\u0041 %_"]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_quoted_identifiers_support_special_characters(spark):
    name = "sepal.length (cm) `x`"
    assert spark.range(1).toDF(name).selectExpr(quote(name)).columns == [name]
