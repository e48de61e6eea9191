"""Tests for secret scanning. All keys and passwords are synthetic."""

import base64
import hashlib
import math
import random
import re
import string
from collections import Counter

import pyarrow as pa
import pyspark.sql
import pytest

from tabloom.llm import queries
from tabloom.llm.secret_scan import (
    MIN_LOG_RATIO,
    RandomnessModel,
    generate_training_samples,
    scan_secrets,
)
from tabloom.sources.tables import create_local_df
from tests.llm.samples import DOCS_SCHEMA, EDGE_CASE_DOCS, prose, run_reference_sql
from tests.support import assert_same_rows, column, collect_rows, read_table_rows


@pytest.fixture(scope="module")
def model(spark):
    return RandomnessModel.fit(
        generate_training_samples(
            create_local_df(spark, [(n, prose(n)) for n in range(500)], DOCS_SCHEMA)
        )
    )


@pytest.fixture
def found(frame, model):
    def scan(*texts):
        spans_by_doc = column(
            scan_secrets(frame(DOCS_SCHEMA, enumerate(texts)), model),
            "secrets",
            "doc_id",
        )
        return [
            [(s["kind"], text[s["start"] : s["end"]]) for s in spans]
            for text, spans in zip(texts, spans_by_doc)
        ]

    return scan


def test_rules_report_secret_value_spans_as_code_point_offsets(found):
    assert found(
        "😀 \"API_KEY\" : 'just.twelve+' and Passwd=only-eleven",
        "token=0123456789abcdef",
        "AKIA" + "A" * 14 + " AKIA" + "A" * 11,
        'token=secret: "swallowed.by.the.short.match"',
        "ſecret=not.an.ascii.keyword",
    ) == [
        [("assign", "just.twelve+")],
        [("assign", "0123456789abcdef"), ("hex", "0123456789abcdef")],
        [("access", "AKIA" + "A" * 14)],
        [],
        [],
    ]


def test_model_detects_keys_missed_by_rules(found):
    key = "q7Zx0LrV2mKp9TnWb4YsJd8H"
    text = f"use {key}== with getUserAccountSettings in tabloom/operators/validation or token={key}"
    assert found(text) == [[("random", f"{key}=="), ("assign", key)]]


def test_model_distinguishes_unseen_keys_from_real_identifiers(model):
    rng = random.Random(1)
    keys = [base64.b64encode(rng.randbytes(24)).decode() for _ in range(200)]
    keys += [rng.randbytes(16).hex().upper() for _ in range(200)]
    keys += [
        "".join(rng.choices(string.ascii_lowercase + string.digits, k=24))
        for _ in range(200)
    ]
    modules = (pyspark.sql.functions, pyspark.sql.DataFrame, pyspark.errors, pa, pytest)
    identifiers = [
        name for module in modules for name in dir(module) if len(name) >= 16
    ]
    assert (model.score(pa.array(keys)) > MIN_LOG_RATIO).mean() >= 0.98
    assert (
        len(identifiers) > 200
        and (model.score(pa.array(identifiers)) > MIN_LOG_RATIO).mean() <= 0.03
    )


def test_preserves_edge_case_rows_and_flags_only_long_hex_string(
    odd_docs, no_docs, model
):
    rows = collect_rows(scan_secrets(odd_docs, model))
    assert [(row["doc_id"], row["text"]) for row in rows] == EDGE_CASE_DOCS
    assert [span for row in rows for span in row["secrets"]] == [
        {"kind": "hex", "start": 0, "end": 50_000}
    ]
    assert not collect_rows(scan_secrets(no_docs, model))


def test_training_handles_edge_case_corpora_and_null_samples(frame, odd_docs, no_docs):
    for docs in (odd_docs, no_docs):
        assert (
            RandomnessModel.fit(generate_training_samples(docs, 20)).score(
                pa.array(["q7Zx0LrV2mKp9TnWb4Ys"])
            )
            > MIN_LOG_RATIO
        )
    invalid_samples = frame(
        "value string, is_random boolean", [(None, True), ("abc", None), ("", False)]
    )
    assert not RandomnessModel.fit(invalid_samples).log_ratios.any()


def test_query_counts_match_reference_sql(spark, data_dir):
    result = queries.secret_spans(spark, data_dir)
    assert_same_rows(
        result.drop("base_sha256", "spans"),
        run_reference_sql("secret_rule_counts", data_dir),
    )
    for row in collect_rows(result):
        rule_spans = ",".join(
            span for span in row["spans"].split(",") if not span.startswith("random")
        )
        assert row["base_sha256"] == hashlib.sha256(rule_spans.encode()).hexdigest()


def test_base_digest_matches_reference_regex_scan(spark, data_dir):
    def find_spans(text):
        assignment = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
        rules = (
            ("assign", assignment, 12),
            ("access", "(AKIA[A-Z0-9]+)", 18),
            ("hex", "([0-9a-f]+)", 16),
        )
        for rule_index, (kind, pattern, min_length) in enumerate(rules):
            matches = (
                match
                for match in re.finditer(pattern, text)
                if len(match[1]) >= min_length
            )
            yield from (
                (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
                for match in matches
            )

    docs = read_table_rows(data_dir, "documents")
    expected_spans = {
        doc["doc_id"]: ",".join(span[2] for span in sorted(find_spans(doc["text"])))
        for doc in docs
    }
    digests = dict(
        queries.secret_spans(spark, data_dir).select("doc_id", "base_sha256").collect()
    )
    assert any(expected_spans.values())
    assert digests == {
        doc_id: hashlib.sha256(spans.encode()).hexdigest()
        for doc_id, spans in expected_spans.items()
    }


def test_query_assignment_spans_start_at_keyword(spark, frame, out):
    expected = {
        "😀 token=0123456789abcdef": "assign:2:24,hex:8:24",
        '"Api_Key" : "AKIA' + "A" * 14 + '"': "assign:1:31,access:13:31",
        "passwd=only-eleven": "",
        None: "",
    }
    frame(DOCS_SCHEMA, enumerate(expected)).write.parquet(f"{out}/documents.parquet")
    digests = column(queries.secret_spans(spark, out), "base_sha256", "doc_id")
    assert digests == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in expected.values()
    ]


def test_scores_match_reference_markov_models(frame):
    samples = {True: ["q7Zx0LrV", "Zx9q7"], False: ["user_name", "rename", "use"]}

    def get_trigrams(value):
        return [(f"^^{value}"[i : i + 2], char) for i, char in enumerate(value)]

    def log_likelihood(value, corpus):
        counts = Counter(
            (prefix[i:], char)
            for text in corpus
            for prefix, char in get_trigrams(text)
            for i in range(3)
        )
        total = 0
        for prefix, char in get_trigrams(value):
            prob = 1 / 67
            for context in ("", prefix[1:], prefix):
                context_count = sum(
                    count
                    for (ngram_context, _), count in counts.items()
                    if ngram_context == context
                )
                prob = 0.3 * prob + 0.7 * (counts[context, char] + 20 * prob) / (
                    context_count + 20
                )
            total += math.log(prob)
        return total

    rows = [
        (value, is_random) for is_random, values in samples.items() for value in values
    ]
    values = ["username", "x0Lq7Z", "-"]
    expected = [
        (log_likelihood(v, samples[True]) - log_likelihood(v, samples[False])) / len(v)
        for v in values
    ]
    scores = RandomnessModel.fit(frame("value string, is_random boolean", rows)).score(
        pa.array(values)
    )
    assert list(scores) == pytest.approx(expected, abs=1e-5)
