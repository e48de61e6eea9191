"""Brute-force reference implementations of the library's distributed computations."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Mapping, Sequence
from datetime import date
from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal
from itertools import combinations

import numpy as np

from tabloom.schemas import LISTING_FIELDS, PLOT_FIELDS


def parse_object(body: str | None) -> dict | None:
    """Parse a JSON object, preserving numbers as their original strings."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(
            body, parse_int=str, parse_float=str, parse_constant=reject_constant
        )
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def is_integer(text) -> bool:
    return isinstance(text, str) and re.fullmatch(r"[+-]?[0-9]+", text) is not None


def is_numeric(text) -> bool:
    matches_format = isinstance(text, str) and re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text
    )
    return bool(matches_format) and math.isfinite(float(text))


def to_date(text) -> date | None:
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text)
            else None
        )
    except (TypeError, ValueError):
        return None


def cast_numeric(
    text: str, data_type: str, integer_rounding: str = ROUND_HALF_UP
) -> int | Decimal | None:
    """Cast a numeric string to an int or decimal column type, returning None on overflow."""
    number = Decimal(text)
    if abs(number) > 10**15:
        return None
    if data_type == "int":
        int_value = int(number.quantize(1, integer_rounding))
        return int_value if -(2**31) <= int_value < 2**31 else None
    precision, scale = map(int, re.findall(r"\d+", data_type))
    rounded = number.quantize(Decimal(10) ** -scale, ROUND_HALF_UP)
    return rounded + 0 if abs(rounded) < 10 ** (precision - scale) else None


def iter_feed_records(envelopes: Sequence[Mapping], feed: str):
    for envelope in envelopes:
        data = (parse_object(envelope["body"]) or {}).get("data")
        if envelope["feed"] == feed and isinstance(data, list):
            yield envelope["envelope_id"], data


def parse_plots(envelopes: Sequence[Mapping]) -> list[dict]:
    def parse_record(record) -> dict | None:
        if not isinstance(record, list) or len(record) != len(PLOT_FIELDS):
            return None
        plot = {
            name: (
                value
                if data_type == "string"
                else cast_numeric(value, data_type) if is_integer(value) else None
            )
            for (name, data_type), value in zip(PLOT_FIELDS.items(), record)
        }
        return None if None in plot.values() else plot

    return [
        {"envelope_id": envelope_id, "position": position, **parse_record(record)}
        for envelope_id, data in iter_feed_records(envelopes, "cover")
        if all(map(parse_record, data))
        for position, record in enumerate(data)
    ]


def parse_listings(envelopes: Sequence[Mapping]) -> list[dict]:
    def cast_value(value, data_type: str):
        if data_type == "string":
            return value
        if data_type == "date":
            return to_date(value)
        return (
            cast_numeric(value, data_type, ROUND_DOWN)
            if is_numeric(value)
            else 0 if data_type == "int" else None
        )

    listings = []
    for envelope_id, data in iter_feed_records(envelopes, "houses"):
        for position, record in enumerate(data):
            if isinstance(record, list) and len(record) == len(LISTING_FIELDS):
                record = dict(zip(LISTING_FIELDS, record))
            if isinstance(record, dict):
                listing = {
                    name: cast_value(record.get(name), data_type)
                    for name, data_type in LISTING_FIELDS.items()
                }
                if all(
                    value is not None
                    for name, value in listing.items()
                    if name != "prev_sold_date"
                ):
                    listings.append(
                        {"envelope_id": envelope_id, "position": position, **listing}
                    )
    return [listing | {"data_origin": "teacher"} for listing in listings]


def expected_prediction(
    model: Mapping, row: Mapping, known: set | None = None
) -> float:
    """Return a stored model's expected prediction given only the row's ``known`` features (all by default)."""
    nodes = {(node["tree"], node["node"]): node for node in model["nodes"]}

    def evaluate_node(tree_id: int, node_id: int) -> float:
        node = nodes[tree_id, node_id]
        if node["feature"] is None:
            return node["leaf_value"]
        if known is None or (node["feature"], node["category"]) in known:
            value = row[node["feature"]]
            go_right = (
                float(value) > node["threshold"]
                if node["category"] is None
                else value == node["category"]
            )
            return evaluate_node(tree_id, 2 * node_id + go_right)
        children = (2 * node_id, 2 * node_id + 1)
        return (
            sum(
                nodes[tree_id, child]["row_count"] * evaluate_node(tree_id, child)
                for child in children
            )
            / node["row_count"]
        )

    return model["base_value"] + sum(
        evaluate_node(tree_id, 1) for tree_id, node_id in nodes if node_id == 1
    )


def shapley_values(model: Mapping, row: Mapping) -> dict[tuple, float]:
    """Compute each feature's exact Shapley value by enumerating coalitions, summed over all trees."""
    values = {}
    for tree_id in {node["tree"] for node in model["nodes"]}:
        tree_model = {
            "base_value": 0,
            "nodes": [node for node in model["nodes"] if node["tree"] == tree_id],
        }
        features = {
            (node["feature"], node["category"])
            for node in tree_model["nodes"]
            if node["feature"]
        }
        predictions = {
            frozenset(coalition): expected_prediction(tree_model, row, set(coalition))
            for size in range(len(features) + 1)
            for coalition in combinations(features, size)
        }
        for feature in features:
            values[feature] = values.get(feature, 0) + sum(
                (predictions[coalition | {feature}] - predictions[coalition])
                / (len(features) * math.comb(len(features) - 1, len(coalition)))
                for coalition in predictions
                if feature not in coalition
            )
    return values


def wasserstein_score(baseline: Sequence[float], current: Sequence[float]) -> float:
    samples = [np.sort(np.array(sample, dtype=float)) for sample in (baseline, current)]
    grid = np.union1d(*samples)
    baseline_cdf, current_cdf = (
        np.searchsorted(sample, grid[:-1], side="right") / len(sample)
        for sample in samples
    )
    return float(
        (np.abs(baseline_cdf - current_cdf) * np.diff(grid)).sum()
        / max(samples[0].std(), 0.001)
    )
