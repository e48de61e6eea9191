"""Tests for pseudonymization. All personal data and keys are synthetic."""

import hashlib
import ipaddress
import re
from datetime import date, datetime, timedelta

import pytest

from tabloom.llm import queries
from tabloom.llm.pseudonyms import pseudonymize, restore
from tabloom.session import scoped_settings
from tests.llm.samples import DOCS_SCHEMA, EDGE_CASE_DOCS
from tests.support import (
    assert_same_rows,
    column,
    get_physical_plan,
    collect_rows,
    read_table_rows,
)

KEY = "a key for the tests"


def passes_luhn(number):
    digits = [int(digit) for digit in re.findall(r"\d", number)][::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_modulo_97(account):
    return (
        int("".join(str(int(c, 36)) for c in account[4:] + account[:4] if c != " "))
        % 97
        == 1
    )


VALUES = {
    "4111111111111111": passes_luhn,
    "3782-822463-10005": passes_luhn,
    "GB82 WEST 1234 5698 7654 32": passes_modulo_97,
    "DE89370400440532013000": passes_modulo_97,
    "667-01-0001": re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}").fullmatch,
    "+1 (212) 555-0100": re.compile(r"\+1 \([2-9]\d\d\) [2-9]\d\d-\d{4}").fullmatch,
    "+44 20 7946 0958": re.compile(r"\+44 2").match,
    "203.0.113.25": ipaddress.IPv4Address,
    "Jo.Doe+7@mail.example.com": re.compile(r".*@mail\.example\.com").fullmatch,
    "2024-02-29": date.fromisoformat,
    "31.12.2099": lambda text: datetime.strptime(text, "%d.%m.%Y"),
}


def shape(text):
    return re.sub("[0-9]", "9", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", text)))


@pytest.fixture
def hidden(frame):
    return lambda texts, key=KEY: column(
        pseudonymize(frame(DOCS_SCHEMA, enumerate(texts)), key), "text", "doc_id"
    )


def test_pseudonyms_are_valid_format_preserving_and_key_dependent(hidden):
    *standalone, combined = hidden([*VALUES, f"😀 ({' '.join(VALUES)})."])
    for (value, is_valid), pseudonym, other_key_pseudonym in zip(
        VALUES.items(), standalone, hidden(VALUES, "other")
    ):
        assert len({value, pseudonym, other_key_pseudonym}) == 3
        assert is_valid(pseudonym) and shape(pseudonym) == shape(value)
    assert combined == f"😀 ({' '.join(standalone)})."


def test_pseudonyms_are_consistent_across_formats(hidden):
    formats = ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%B %d, %Y", "%d %B %Y"]
    numbers = [
        "4111 1111 1111 1111",
        "4111111111111111",
        "212.555.0100",
        "+12125550100",
    ]
    card, same_card, phone, same_phone, *dates = hidden(
        numbers + [f"{date(1984, 7, 23):{fmt}}" for fmt in formats]
    )
    assert (card.replace(" ", ""), f"+1{phone.replace('.', '')}") == (
        same_card,
        same_phone,
    )
    assert (
        len(
            {datetime.strptime(text, fmt) for text, fmt in zip(dates, formats)}
            - {datetime(1984, 7, 23)}
        )
        == 1
    )


def test_adjacent_numbers_do_not_change_pseudonym(hidden):
    card = "4111 1111 1111 1111"
    cases = [(f"in {year} {{}}", card) for year in range(2020, 2030)]
    cases += [("{} 2031 1234", card), ("1999 {0} {0} 2000", card), ("AB12 {}", card)]
    cases += [
        ("{} 12 euros", "BE68 5390 0754 7034"),
        ("{} 24 hours", "+44 20 7946 0958"),
    ]
    cases += [("{} 7 days a week", "+33 1 99 00 12 34")]
    standalone = hidden([value for _, value in cases])
    embedded = hidden([template.format(value) for template, value in cases])
    assert embedded == [
        template.format(pseudonym)
        for (template, _), pseudonym in zip(cases, standalone)
    ]
    assert not any(value in text for (_, value), text in zip(cases, embedded))


def test_detects_dates_with_and_without_leading_zeros(hidden):
    formats = {
        "1990-03-05": "%Y-%m-%d",
        "March 05, 1990": "%B %d, %Y",
        "05 March 1990": "%d %B %Y",
    }
    formats |= {"3/5/1990": "%m/%d/%Y", "5.3.1990": "%d.%m.%Y"}
    (parsed_date,) = {
        datetime.strptime(text, fmt)
        for text, fmt in zip(hidden(formats), formats.values())
    }
    assert parsed_date != datetime(1990, 3, 5)


def test_phone_pseudonyms_match_reference_feistel_network(hidden):
    def encrypt_phone(symbols, radices=(800, 800, 10_000)):
        for round_num in range(1, 11):
            fixed_half = ",".join(
                str(symbol * ((i + round_num) % 2)) for i, symbol in enumerate(symbols)
            )
            for i in range(round_num % 2, len(symbols), 2):
                message = f"{hashlib.sha256(KEY.encode()).hexdigest()}|phone|800,800,10000|{round_num}|{i}|{fixed_half}"
                shift = int(hashlib.sha256(message.encode()).hexdigest()[:15], 16)
                symbols[i] = (symbols[i] + shift) % radices[i]
        return f"{symbols[0] + 200}-{symbols[1] + 200}-{symbols[2]:04d}"

    assert hidden([f"212-555-01{n:02d}" for n in range(50)]) == [
        encrypt_phone([12, 355, 100 + n]) for n in range(50)
    ]


def test_pseudonymization_permutes_domain_without_collisions(hidden):
    addresses = [
        f"{digit}{letter}@a.example"
        for digit in "0123456789"
        for letter in "abcdefghijklmnopqrstuvwxyz"
    ]
    dates = [str(date(2000, 1, 1) + timedelta(n)) for n in range(1_500)]
    pseudonyms = hidden(addresses + dates)
    assert sorted(pseudonyms[:260]) == addresses != pseudonyms[:260]
    assert len(set(map(date.fromisoformat, pseudonyms[260:]))) == len(dates)


def test_values_failing_validation_are_unchanged(hidden):
    invalid = [
        "4111111111111112",
        "DE88370400440532013000",
        "666-12-3456",
        "256.1.1.1",
        "1.2.3.4.5",
        "2023-02-29",
    ]
    invalid += [
        "Version 2.0 of 1999",
        "ab4111111111111111",
        "9" * 5_000,
        "@" * 50,
        "13/13/2020",
        "+1 23",
    ]
    assert hidden(invalid) == invalid


def test_edge_case_rows_are_unchanged(odd_docs, no_docs):
    result = pseudonymize(odd_docs, KEY)
    assert collect_rows(result) == [
        row | {"n_pseudonyms": 0} for row in collect_rows(odd_docs)
    ]
    assert result.columns == [
        *odd_docs.columns,
        "n_pseudonyms",
    ] and result.count() == len(EDGE_CASE_DOCS)
    assert not collect_rows(pseudonymize(no_docs, KEY))
    with pytest.raises(ValueError, match="need a key"):
        pseudonymize(odd_docs, "")


def test_restore_round_trips_every_format(frame):
    docs = frame(
        DOCS_SCHEMA,
        enumerate([*VALUES, "born March 3, 1901 or 9 May 2001 or 01/02/2003"]),
    )
    assert_same_rows(restore(pseudonymize(docs, KEY), KEY).drop("n_pseudonyms"), docs)


def test_default_key_depends_on_all_texts_but_not_row_order(
    spark, frame, odd_docs, no_docs
):
    texts = [*VALUES, None]
    docs = frame(DOCS_SCHEMA, enumerate(texts))
    key = queries.pseudonym_key(docs)
    assert (
        queries.pseudonym_key(frame(DOCS_SCHEMA, enumerate(texts[::-1])).repartition(3))
        == key
    )
    other_dfs = [
        frame(DOCS_SCHEMA, enumerate(texts[1:])),
        docs.union(docs),
        pseudonymize(docs, key),
        odd_docs,
        no_docs,
    ]
    assert len({key, *map(queries.pseudonym_key, other_dfs)} - {""}) == 6
    assert_same_rows(restore(pseudonymize(docs, key), key).drop("n_pseudonyms"), docs)
    with scoped_settings(spark, {queries.PSEUDONYM_KEY_SETTING: KEY}):
        assert queries.pseudonym_key(docs) == KEY


def test_query_pseudonymizes_all_pii_with_session_key_without_udfs_or_shuffles(
    spark, data_dir
):
    with scoped_settings(spark, {queries.PSEUDONYM_KEY_SETTING: KEY}):
        result = queries.pseudonymous_documents(spark, data_dir)
    assert not any(
        node in get_physical_plan(result)
        for node in ("Python", "Arrow", "Pandas", "Exchange")
    )
    originals = [
        doc["text"]
        for doc in sorted(
            read_table_rows(data_dir, "documents"), key=lambda doc: doc["doc_id"]
        )
    ]
    for original, text in zip(originals, column(result, "text", "doc_id"), strict=True):
        pii_values = re.findall(
            r"\S+@\S+|\(\d{3}\) \d{3}-\d{4}|\d+(?:\.\d+){3}", original
        )
        pii_values += filter(passes_luhn, re.findall(r"\b\d{16}\b", original))
        assert not any(value in text for value in pii_values) and (
            text == original
        ) == (not pii_values)
    assert column(restore(result, KEY), "text", "doc_id") == originals
