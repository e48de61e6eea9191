"""Format-preserving pseudonymization of personal data (PII) in pure Spark SQL.

Each validated value is parsed into a short mixed-radix vector of symbols. A keyed Feistel network permutes the vector,
and the result is rendered in the original layout with recomputed check digits. The pseudonym is therefore a valid
value of the same kind, equal values get equal pseudonyms across documents and layouts, distinct values never collide,
and the mapping is reversible with the key. No lookup table or shuffle is needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, expr, flatten

from tabloom.functions.sql import literal, literals
from tabloom.llm.corpus import unnest_input_columns, nest_input_columns

FEISTEL_ROUNDS = 10
MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
# Dates are permuted among the 17 * 4297 days of the years 1900 to 2099.
FIRST_DAY = "DATE'1900-01-01'"
DAY_RADICES = (17, 4297)
# Country codes by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
# Country calling codes, keyed by the (min, max) number of digits that follow the code.
CALLING_CODES = {
    (8, 8): "45 47 65 370 371 852 965 974",
    (8, 9): "32 60 64 353 385 972",
    (9, 9): "27 31 33 34 36 40 41 46 48 51 56 61 66 84 351 380 420 421 966 971",
    (9, 10): "20 39 44 81 82 358",
    (10, 10): "7 30 52 57 58 63 90 91 92 98 234 880",
    (10, 11): "49 54 55 86",
}
# Four or more four-digit groups, excluding any group that starts a date or a hyphenated number.
_FOUR_DIGIT_GROUPS = r"\d{4}(?: \d{4}){3}(?!-\d\d-?\d\d)(?: \d{4}(?![-.]?\d))*+"


@dataclass(frozen=True)
class PiiFormat:
    """A text format for one kind of PII, defined by SQL expressions over the matched text ``v``.

    ``write`` can also reference ``p``, the permuted symbols. Formats of the same ``kind`` share a permutation.
    """

    kind: str
    pattern: str
    symbols: str
    radices: str
    write: str
    valid: str = "true"


def _bind(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _extract_all(pattern: str, text: str = "v") -> str:
    return f"regexp_extract_all({text}, {literal(pattern)}, 0)"


def _extract_digits(text: str = "v") -> str:
    return f"cast({_extract_all('[0-9]', text)} AS array<int>)"


def _replace_matches(pattern: str, replacements: str, text: str = "v") -> str:
    """Build SQL that replaces each match of ``pattern`` with the corresponding element of ``replacements``."""
    gaps = f"split({text}, {literal(pattern)}, -1)"
    return f"array_join(zip_with({gaps}, {replacements}, (gap, item) -> concat(gap, nvl(string(item), ''))), '')"


def _replace_digits(digits: str) -> str:
    return _replace_matches("[0-9]", _extract_all("[0-9]", digits))


_DIGITS_ONLY_SQL = "regexp_replace(v, '[^0-9]', '')"


def _luhn_sum(number: str) -> str:
    terms = f"transform(reverse({_extract_digits(number)}), (d, i) -> if(i % 2 = 0, d, 2 * d - if(d > 4, 9, 0)))"
    return f"aggregate({terms}, 0, (total, term) -> total + term)"


def _payment_card() -> PiiFormat:
    """Build the card format, which preserves the first digit (the network) and recomputes the Luhn check digit."""
    check_digit = f"""pmod(-{_luhn_sum("concat(body, '0')")}, 10)"""
    return PiiFormat(
        "card",
        rf"\d{{4}}(?:\d{{9,15}}|(?:-\d{{4}}){{3}}|[ -]\d{{6}}[ -]\d{{4,5}})|{_FOUR_DIGIT_GROUPS}",
        valid=f"length(v) <= 19 AND {_luhn_sum('v')} % 10 = 0",
        symbols=f"slice({_extract_digits()}, 2, length({_DIGITS_ONLY_SQL}) - 2)",
        radices=f"array_repeat(10, length({_DIGITS_ONLY_SQL}) - 2)",
        write=_bind(
            "body",
            "concat(left(v, 1), array_join(p, ''))",
            _replace_digits(f"concat(body, {check_digit})"),
        ),
    )


def _split_card_numbers() -> str:
    """Build SQL that splits ``v`` into card numbers and leftover groups if it has more than four four-digit groups.

    Each window of four groups is tested from left to right. A number with a card network prefix takes precedence over
    an overlapping one without, so a year before a card is left intact even if the Luhn check passes by chance.
    """
    luhn = _luhn_sum("array_join(slice(groups, k + 1, 4), '')")
    ranks = f"transform(groups, (g, k) -> if(k + 4 > size(groups) OR {luhn} % 10 > 0, 0, 1 + int(g RLIKE '^[3-6]')))"
    is_card_start = "ranks[k] > 0 AND ranks[k] = array_max(slice(ranks, k + 1, 4))"
    flagged = f"array_join(transform(groups, (g, k) -> if({is_card_start}, concat('*', g), g)), ' ')"
    parts = _extract_all(
        r"\*\d{4}(?: \*?\d{4}){3}|\d{4}| ",
        _bind("groups", "split(v, ' ')", _bind("ranks", ranks, flagged)),
    )
    run_pattern = literal(r"^(?:\d{4} ){4}")
    return f"if(v RLIKE {run_pattern}, transform({parts}, part -> replace(part, '*')), array(v))"


def _bank_account() -> PiiFormat:
    """Build the IBAN format, which checks length by country, preserves letters and recomputes the mod-97 checksum."""

    def build_pattern(length: int, countries: str) -> str:
        n_groups, remainder = divmod(length - 4, 4)
        spaced = f"(?: [A-Z0-9]{{4}}){{{n_groups}}}" + (
            f" [A-Z0-9]{{{remainder}}}" if remainder else ""
        )
        return rf"(?:{'|'.join(countries.split())})\d\d(?:[A-Z0-9]{{{length - 4}}}|{spaced})"

    def mod97_sql(account: str) -> str:
        characters = _extract_all(
            "[A-Z0-9]", f"concat(substr({account}, 5), left({account}, 4))"
        )
        return f"aggregate({characters}, 0, (r, c) -> (r * if(c > '9', 100, 10) + int(conv(c, 36, 10))) % 97)"

    with_check_digits = (
        f"overlay(draft PLACING lpad(string(98 - {mod97_sql('draft')}), 2, '0') FROM 3)"
    )
    return PiiFormat(
        "iban",
        rf"(?=[A-Z]{{2}}\d\d)(?:{'|'.join(build_pattern(*entry) for entry in IBAN_COUNTRIES.items())})(?![A-Z])",
        valid=f"{mod97_sql('v')} = 1 AND length({_DIGITS_ONLY_SQL}) > 2",
        symbols=_extract_digits("substr(v, 5)"),
        radices=f"array_repeat(10, length({_DIGITS_ONLY_SQL}) - 2)",
        write=_bind(
            "draft",
            _replace_digits("concat('00', array_join(p, ''))"),
            with_check_digits,
        ),
    )


def _social_security_number() -> PiiFormat:
    """Build the SSN format. Areas range from 001 to 899, excluding 666; group and serial are never all zeros."""
    area = "int(left(v, 3))"
    return PiiFormat(
        "ssn",
        r"(?!000|666)[0-8]\d\d-(?!00)\d\d-(?!0000)\d{4}",
        symbols=f"array({area} - if({area} > 666, 2, 1), int(substr(v, 5, 2)) - 1, int(right(v, 4)) - 1)",
        radices="array(898, 99, 9999)",
        write="format_string('%03d-%02d-%04d', p[0] + if(p[0] >= 665, 2, 1), p[1] + 1, p[2] + 1)",
    )


def _north_american_phone() -> PiiFormat:
    """Build the North American phone format. Area code and exchange range from 200 to 999."""
    area, exchange, line = (
        f"int(substr({_DIGITS_ONLY_SQL}, {pos}, {size}))"
        for pos, size in ((-10, 3), (-7, 3), (-4, 4))
    )
    return PiiFormat(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4}|\+1[2-9]\d\d[2-9]\d{6}",
        symbols=f"array({area} - 200, {exchange} - 200, {line})",
        radices="array(800, 800, 10000)",
        write=_replace_digits(
            f"right(format_string('1%d%d%04d', p[0] + 200, p[1] + 200, p[2]), length({_DIGITS_ONLY_SQL}))"
        ),
    )


def _international_phone() -> PiiFormat:
    """Build the international phone format: a plus sign followed by 8 to 15 digits.

    The first three digits are preserved because they contain the country code. Known country-specific lengths are
    tried first, so that the match does not consume an unrelated number that follows.
    """
    digit = r"(?:(?:[ .-]| ?\(|\)[ -]?)?\d)"
    patterns = (
        f"(?:{'|'.join(codes.split())}){digit}{{{low},{high}}}"
        for (low, high), codes in CALLING_CODES.items()
    )
    return PiiFormat(
        "phone",
        rf"\+(?:{'|'.join(patterns)}|[1-9]{digit}{{7,14}})",
        symbols=_extract_digits(f"substr({_DIGITS_ONLY_SQL}, 4)"),
        radices=f"array_repeat(10, length({_DIGITS_ONLY_SQL}) - 3)",
        write=_replace_digits(
            f"concat(left({_DIGITS_ONLY_SQL}, 3), array_join(p, ''))"
        ),
    )


def _ip_address() -> PiiFormat:
    """Build the IPv4 format, which preserves the number of digits in each octet."""
    octet = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
    octets = _extract_all("[0-9]+")
    octet_min = "array(0, 10, 100)[length(o) - 1]"
    return PiiFormat(
        "ipv4",
        rf"{octet}(?:\.{octet}){{3}}",
        symbols=f"transform({octets}, o -> int(o) - {octet_min})",
        radices=f"transform({octets}, o -> array(10, 90, 156)[length(o) - 1])",
        write=f"array_join(zip_with({octets}, p, (o, symbol) -> {octet_min} + symbol), '.')",
    )


def _email_address() -> PiiFormat:
    """Build the email format, which permutes local-part alphanumerics and preserves case, punctuation and domain."""
    local_part = "substring_index(v, '@', 1)"
    characters = _extract_all("[A-Za-z0-9]", local_part)
    ascii_base = (
        "ascii(CASE WHEN c >= 'a' THEN 'a' WHEN c >= 'A' THEN 'A' ELSE '0' END)"
    )
    permuted = f"zip_with({characters}, p, (c, symbol) -> chr({ascii_base} + symbol))"
    return PiiFormat(
        "email",
        r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}\.){1,16}[A-Za-z][A-Za-z0-9]{1,62}",
        symbols=f"transform({characters}, c -> ascii(c) - {ascii_base})",
        radices=f"transform({characters}, c -> if(c > '9', 26, 10))",
        write=f"concat({_replace_matches('[A-Za-z0-9]', permuted, local_part)}, '@', substring_index(v, '@', -1))",
    )


def _date_format(pattern: str, spark_format: str, field_order: str) -> PiiFormat:
    """Build a date format from a regex, the equivalent Spark date pattern and a field order such as ``"ymd"``."""
    year, month, day = (
        f"{_extract_all('[A-Za-z0-9]+')}[{field_order.index(field)}]" for field in "ymd"
    )
    if "MMMM" in spark_format:
        month = f"string(array_position(array({literals(MONTHS)}), {month}))"
    days = f"datediff(try_cast(concat_ws('-', {year}, {month}, {day}) AS date), {FIRST_DAY})"
    high, low = DAY_RADICES
    return PiiFormat(
        "date",
        pattern,
        valid=f"{days} IS NOT NULL",
        symbols=_bind("days", days, f"array(int(days div {low}), days % {low})"),
        radices=f"array({high}, {low})",
        write=f"date_format(date_add({FIRST_DAY}, p[0] * {low} + p[1]), {literal(spark_format)})",
    )


def standard_formats(day_first: bool = False) -> tuple[PiiFormat, ...]:
    """Return formats for emails, IPv4 addresses, cards, IBANs, SSNs, phone numbers and dates from 1900 to 2099.

    ``day_first`` controls whether slash-separated dates are parsed as day/month or month/day.
    """
    year = r"(?:19|20)\d\d"
    month = f"(?:{'|'.join(MONTHS)})"
    return (
        _email_address(),
        _bank_account(),
        _payment_card(),
        _social_security_number(),
        _north_american_phone(),
        _international_phone(),
        _ip_address(),
        _date_format(rf"{year}-\d\d-\d\d", "yyyy-MM-dd", "ymd"),
        _date_format(rf"\d\d\.\d\d\.{year}", "dd.MM.yyyy", "dmy"),
        _date_format(
            rf"\d\d/\d\d/{year}",
            *(("dd/MM/yyyy", "dmy") if day_first else ("MM/dd/yyyy", "mdy")),
        ),
        _date_format(rf"\d\d?\.\d\d?\.{year}", "d.M.yyyy", "dmy"),
        _date_format(
            rf"\d\d?/\d\d?/{year}",
            *(("d/M/yyyy", "dmy") if day_first else ("M/d/yyyy", "mdy")),
        ),
        _date_format(rf"{month} 0\d, {year}", "MMMM dd, yyyy", "mdy"),
        _date_format(rf"0\d {month} {year}", "dd MMMM yyyy", "dmy"),
        _date_format(rf"{month} [1-9]\d?, {year}", "MMMM d, yyyy", "mdy"),
        _date_format(rf"[1-9]\d? {month} {year}", "d MMMM yyyy", "dmy"),
    )


def pseudonymize(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = standard_formats()
) -> DataFrame:
    """Pseudonymize the PII throughout ``text`` and add or overwrite ``n_pseudonyms``, the number of values replaced.

    Values that fail validation and all other text are left unchanged. A null text stays null and has no pseudonyms.
    All rows are preserved, including duplicates, and empty input gives empty output. Runtime is linear in text length.
    A digest of the key appears in the query plan, so plans and event logs must be protected like the key itself.
    """
    return _replace_pii(docs, key, formats, undo=False)


def restore(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = standard_formats()
) -> DataFrame:
    """Undo :func:`pseudonymize`, given the same key and formats.

    Dates are restored to the same day, but leading zeros may differ if the pseudonym's zero-padding was ambiguous.
    """
    return _replace_pii(docs, key, formats, undo=True)


def derive_corpus_key(docs: DataFrame) -> str:
    """Derive a key from all of the original texts, independent of row order and partitioning.

    An attacker with only the pseudonymized texts must guess every original value at once. This protects a corpus with
    many PII values, but not one with just a date or two. Null texts are treated as empty, and an empty DataFrame still
    produces a key.
    """
    digests = docs.selectExpr("sha2(coalesce(text, ''), 256) AS digest")
    chunks = (
        f"cast(conv(substr(digest, {start}, 16), 16, 10) AS decimal(28))"
        for start in (1, 17, 33, 49)
    )
    return ":".join(
        map(str, digests.selectExpr(*(f"sum({chunk})" for chunk in chunks)).first())
    )


def _feistel(key: str, undo: bool) -> str:
    """Build SQL that permutes ``x.symbols``, alternately shifting even and odd indices by a keyed hash of the rest."""
    rounds, sign = (
        (f"sequence({FEISTEL_ROUNDS}, 1)", "-")
        if undo
        else (f"sequence(1, {FEISTEL_ROUNDS})", "+")
    )
    is_active = "(i + step) % 2 = 0"
    fixed_half = f"array_join(transform(state, (s, i) -> if({is_active}, 0, s)), ',')"
    secret = hashlib.sha256(key.encode()).hexdigest()
    digest = f"sha2(concat_ws('|', '{secret}', x.kind, array_join(x.radices, ','), step, i, {fixed_half}), 256)"
    shifted = (
        f"int(pmod(s {sign} bigint(conv(left({digest}, 15), 16, 10)), x.radices[i]))"
    )
    return f"aggregate({rounds}, x.symbols, (state, step) -> transform(state, (s, i) -> if({is_active}, {shifted}, s)))"


def _pseudonym_sql(key: str, formats: Sequence[PiiFormat], undo: bool) -> str:
    """Build SQL for the pseudonym of ``v`` under the first format that accepts it, or null if none does."""
    parse_cases = " ".join(
        f"WHEN if(v RLIKE {literal(f'^(?:{fmt.pattern})$')}, {fmt.valid}, false) THEN named_struct("
        f"'format', {index}, 'kind', {literal(fmt.kind)}, 'symbols', {fmt.symbols}, 'radices', {fmt.radices})"
        for index, fmt in enumerate(formats)
    )
    write_cases = " ".join(
        f"WHEN {index} THEN {fmt.write}" for index, fmt in enumerate(formats)
    )
    return _bind(
        "x",
        f"CASE {parse_cases} END",
        _bind("p", _feistel(key, undo), f"CASE x.format {write_cases} END"),
    )


def _replace_pii(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat], undo: bool
) -> DataFrame:
    if not key:
        raise ValueError("Pseudonyms need a key")
    # A match must not start inside a word or be part of a longer dotted number.
    pattern = rf"(?<![A-Za-z0-9])(?!(?<=\d\.)\d)(?:{'|'.join(fmt.pattern for fmt in formats)})(?!\.?\d)"
    pseudonyms = f"transform(candidates, parts -> transform(parts, v -> {_pseudonym_sql(key, formats, undo)}))"
    rejoined = (
        "array_join(zip_with(new, old, (pseudonym, part) -> nvl(pseudonym, part)), '')"
    )
    replacements = f"zip_with(pseudonyms, candidates, (new, old) -> {rejoined})"
    rewritten_df = (
        nest_input_columns(docs, text=col("text").cast("string"))
        .withColumn("candidates", _find_candidates(pattern))
        .withColumn("pseudonyms", expr(pseudonyms))
        .withColumn(
            "n_pseudonyms", F.size(array_compact(flatten("pseudonyms"))).cast("bigint")
        )
        .withColumn(
            "text",
            expr(
                f"if(n_pseudonyms = 0, text, {_replace_matches(pattern, replacements, 'text')})"
            ),
        )
    )
    return unnest_input_columns(rewritten_df, "text", "n_pseudonyms")


def _find_candidates(pattern: str) -> Column:
    """Extract all matches of ``pattern``, each split into an array of candidate values.

    Every format contains a digit or an at sign, and prefiltering on those is much cheaper than the full regex.
    """
    matches = f"if(text RLIKE '[0-9@]', {_extract_all(pattern, 'text')}, array())"
    return expr(f"transform({matches}, v -> {_split_card_numbers()})")
