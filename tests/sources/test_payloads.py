"""Test payload parsing. All payloads, including the malformed ones, are synthetic."""

import json
from datetime import UTC, datetime

import pytest
from tabloom.plans.houses.ingestion import (
    house_feed_ingest,
    create_listing_feed,
    raw_listings,
)
from tabloom.schemas import LISTING_FIELDS
from tabloom.sources.files import read_json
from tabloom.sources.requests import (
    RequestSchema,
    conform_schema,
    parse_bodies,
    parse_records,
)
from tests.brute_force import parse_listings, parse_plots
from tests.support import assert_same_rows, column, append_table_rows, collect_rows

PLOT = [
    "2600",
    25,
    "+18",
    "60",
    "-46",
    "1305",
    "232",
    "219",
    "120",
    "317",
    "Peña ",
    "",
    "4",
]
LISTING = [
    "742.0",
    "",
    1000.005,
    3.9,
    "2.5",
    0.1,
    88926.50,
    "Town",
    "State",
    "1200.0",
    900,
    "2020-02-29",
]


def make_envelopes(feed, bodies):
    received_at = datetime(2025, 3, 3, tzinfo=UTC)
    payloads = [
        json.dumps({"data": body}) if isinstance(body, list) else body
        for body in bodies
    ]
    return [
        {"envelope_id": n, "feed": feed, "received_at": received_at, "body": payload}
        for n, payload in enumerate(payloads)
    ]


def test_listing_records_are_coerced_or_quarantined_individually(spark, tmp_path, out):
    listing = dict(zip(LISTING_FIELDS, LISTING))
    valid_records = [
        LISTING,
        listing
        | {
            "Price": "x",
            "bed": "many",
            "house_size": None,
            "prev_sold_date": "2021-02-29",
        },
    ]
    invalid_by_reason = {
        "bad_shape": [LISTING[1:], None, 7, json.dumps(listing), json.dumps(LISTING)],
        "unusable:price": [
            listing | {"price": "on request"},
            listing | {"price": 1e10},
        ],
        "unusable:bed": [listing | {"bed": 2**31}],
        "unusable:city": [listing | {"city": None}],
    }
    envelopes = make_envelopes(
        "houses",
        [
            valid_records
            + [record for records in invalid_by_reason.values() for record in records],
            None,
            "{}",
        ],
    )
    ingested_df = house_feed_ingest(
        spark, append_table_rows(tmp_path, "feed_batches", envelopes), out
    )
    assert column(ingested_df, "position") == [0, 1]
    assert_same_rows(ingested_df.drop("id"), parse_listings(envelopes))
    quarantined = collect_rows(
        create_listing_feed(raw_listings(spark, out))
        .quarantine.read()
        .orderBy("envelope_id", "position")
    )
    reasons = [reason for reason, records in invalid_by_reason.items() for _ in records]
    assert [row["reason"] for row in quarantined] == [*reasons, "no_body", "malformed"]


@pytest.mark.parametrize(
    ("body", "errors", "extra"),
    [
        ('{"Word": "", "n": "+7", "x": 1e3, "other": null, "other": 1}', [], 1),
        (
            '{"word": "a", "n": 7.0, "x": "inf"}',
            ["missing:Word", "type:n", "type:x"],
            1,
        ),
        ('{"Word": 5, "n": 1, "n": null}', ["missing:n", "missing:x"], 0),
        ("[]", ["malformed"], None),
    ],
)
def test_request_errors_are_listed_in_order(frame, body, errors, extra):
    record = parse_records(
        frame("body string", [(body,)]), RequestSchema(["Word"], ["n"], ["x"])
    ).first()
    assert (record.errors, record.valid, record.extra_fields) == (
        errors,
        not errors,
        extra,
    )


def test_conform_schema_distinguishes_missing_from_null_and_prefers_alias(frame):
    bodies = [
        '{"a-b": null, "a_b": "Up", "x": "2.5"}',
        '{"a_b": " ? ", "c": "nan", "x": "?"}',
        '{"C": "x"}',
    ]
    parsed_df = parse_bodies(frame("id int, body string", enumerate(bodies)))
    columns = {"a_b": "string", "c": "string", "x": "int"}
    conformed_df = conform_schema(
        parsed_df, columns, ["id"], {"a_b": "a-b"}, ["?", "nan"], {"a_b": "No"}
    )
    expected = [
        (0, "Unknown", "Unknown", 2.5),
        (1, " ? ", "Unknown", 0),
        (2, "No", "Unknown", 0),
    ]
    assert [tuple(row) for row in conformed_df.collect()] == expected
