"""Expressions for parsing, rounding and formatting numbers."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_number,
    length,
    lit,
    raise_error,
    regexp_extract,
    rint,
    rpad,
    try_divide,
    when,
)

# Spark's casts also accept spaces, "NaN", "1d" and hexadecimal, so validate strings before casting.
WHOLE_NUMBER = r"\A[+-]?[0-9]++\z"
LONG_INTEGER = r"\A[+-]?[0-9]{1,18}\z"
DECIMAL_NUMERAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Values below this magnitude round to zero in every decimal type.
_SMALLEST_DECIMAL = 1e-40
# Number of significant decimal digits that a double is guaranteed to preserve.
_EXACT_DIGITS = 15


def is_finite(number: Column) -> Column:
    """Check that a number is neither NaN nor infinite. Null input returns null."""
    return F.abs(number) < math.inf


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(number), number)


def is_numeral(text: Column) -> Column:
    """Check whether a string is a finite number in ASCII digits, with optional sign, fraction and exponent."""
    return text.rlike(DECIMAL_NUMERAL) & is_finite(text.try_cast("double"))


def coerce_numeric(
    text: Column, to: str = "double", default: float | None = None, strict: bool = False
) -> Column:
    """Parse a string as the numeric type ``to``.

    Integers are truncated toward zero and decimals are rounded half away from zero, based on the original
    digits. Values that overflow the type become null. Non-numeric strings return ``default``, or fail the
    job when ``strict`` is set.
    """
    number = text.try_cast("double")
    if to.startswith("decimal"):
        value = (
            when(F.abs(number) < _SMALLEST_DECIMAL, "0").otherwise(text).try_cast(to)
        )
    elif to in ("float", "double"):
        value = number.try_cast(to)
    else:
        inexact = (length(text) > _EXACT_DIGITS) | (
            F.abs(number) >= 10.0**_EXACT_DIGITS
        )
        in_range = F.abs(number).between(0.5, 1e19)
        value = when(inexact & in_range, _integer_part(text).try_cast(to)).otherwise(
            number.try_cast(to)
        )
    parsed = when(is_numeral(text), value)
    if strict:
        parsed = parsed.when(
            text.isNotNull(), raise_error(concat(lit("Not a number: "), text))
        )
    return parsed if default is None else parsed.otherwise(lit(default).cast(to))


def _integer_part(text: Column) -> Column:
    """Extract the sign and integer digits of a numeric string after applying its exponent."""
    pattern = r"([+-]?)([0-9]*)\.?([0-9]*)[eE]?(.*)"
    sign, integer, fraction, exponent = (
        regexp_extract(text, pattern, group) for group in (1, 2, 3, 4)
    )
    decimal_position = length(integer) + coalesce(exponent.try_cast("int"), lit(0))
    return concat(
        sign, lit("0"), rpad(concat(integer, fraction), decimal_position, "0")
    )


def round_to_int(number: Column, to: str = "int") -> Column:
    """Round half to even and cast to an integer type."""
    return rint(number).cast(to)


def round_to_type(number: Column, to: str) -> Column:
    """Round half away from zero and cast to an integer or decimal type, returning null on overflow."""
    return (number if to.startswith("decimal") else F.round(number)).try_cast(to)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide without rounding, returning null if the denominator is zero or null."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def format_currency(amount: Column) -> Column:
    """Format an amount with thousands separators and two decimal places, e.g. ``1,234.50``."""
    return format_number(amount, 2)


def round_for_comparison(score: Column) -> Column:
    """Round a score to nine decimal places so that floating-point error does not affect comparisons."""
    return F.round(score, 9)
