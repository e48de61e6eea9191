import math
from collections import Counter
from datetime import UTC, datetime
from decimal import Decimal
from statistics import fmean

import numpy as np
import pytest

from tabloom.ml.store import ModelStore
from tabloom.plans.expected import load_expected_sql
from tabloom.plans.houses import feedback, ingestion, listings, pricing, training
from tabloom.schemas import LISTING_CATEGORIES, LISTING_FIELDS, LISTING_NUMBERS
from tests import brute_force
from tests.support import (
    assert_same_rows,
    column,
    sort_by_hash,
    append_table_rows,
    get_physical_plan,
    collect_rows,
    run_sql,
    read_table_rows,
)


def reference_price_responses(data_dir):
    """Yield each price request with its parsed fields and expected outcome, model name and price."""
    models = {
        row["model_name"]: row
        for row in read_table_rows(data_dir, "price_models")
        if row["stage"] == "Production"
    }
    for request in read_table_rows(data_dir, "score_requests"):
        if request["service"] != "houses":
            continue
        fields = brute_force.parse_object(request["body"]) or {}
        name = request["model_name"] or "price_boosted"
        complete = all(
            fields.get(field) is not None
            for field in (*LISTING_CATEGORIES, "prev_sold_date")
        )
        if not (
            complete
            and all(
                brute_force.is_numeric(fields.get(field)) for field in LISTING_NUMBERS
            )
        ):
            yield request, fields, "invalid", None, None
        elif name not in models:
            yield request, fields, "unknown_model", None, None
        else:
            yield request, fields, "scored", name, brute_force.expected_prediction(
                models[name], fields
            )


def reference_feedback_rows(data_dir):
    for request, fields, outcome, model, price in reference_price_responses(data_dir):
        if outcome == "scored":
            numeric_fields = {name: fields[name] for name in LISTING_NUMBERS} | {
                "price": repr(price)
            }
            listing = {
                name: brute_force.cast_numeric(text, LISTING_FIELDS[name])
                for name, text in numeric_fields.items()
            }
            if None not in listing.values():
                listing |= {name: fields[name] for name in LISTING_CATEGORIES}
                listing |= {
                    "prev_sold_date": brute_force.to_date(fields["prev_sold_date"]),
                    "data_origin": "user",
                }
                yield request, model, listing


def split_holdout_prices(data_dir, test_fraction):
    clean = sort_by_hash(run_sql(data_dir, load_expected_sql("houses", "house_clean")))
    test_size = math.ceil(len(clean) * test_fraction)
    return {row["id"]: float(row["price"]) for row in clean[:test_size]}, [
        float(row["price"]) for row in clean[test_size:]
    ]


def test_valid_row_filter_is_pushed_down_to_scan(spark, data_dir):
    plan = get_physical_plan(listings.read_clean_listings(spark, data_dir).select("id"))
    assert (
        "GreaterThan(price,0" in plan
        and "struct<id:bigint,price:decimal(12,2),house_size:int>" in plan
    )


def test_feed_ingest(spark, data_dir):
    ingested_df = ingestion.house_feed_ingest(spark, data_dir)
    assert_same_rows(
        ingested_df.drop("id"),
        brute_force.parse_listings(read_table_rows(data_dir, "feed_batches")),
    )
    assert (
        ingested_df.filter("id > 0").select("id").distinct().count()
        == ingested_df.count()
    )


def test_batch_manifest(spark, data_dir):
    manifest = listings.house_batch_manifest(spark, data_dir)
    assert_same_rows(
        manifest.drop("creation_date"),
        run_sql(data_dir, load_expected_sql("houses", "listing_batch_bounds")),
    )
    assert all(column(manifest, "creation_date", "batch_id"))


def test_approximate_distinct_counts_are_within_tolerance(spark, data_dir):
    houses = read_table_rows(data_dir, "houses")
    estimates = collect_rows(listings.house_distinct_approx(spark, data_dir))
    assert len(estimates) == 6 * (
        1 + len({house["loaded_at"].date() for house in houses})
    )
    days = [str(house["loaded_at"].date()) for house in houses]
    for row in estimates:
        values = [
            house[row["column_name"]]
            for house, day in zip(houses, days)
            if row["period"] in ("all", day)
        ]
        assert (row["row_count"], row["mean_length"]) == (
            len(values),
            pytest.approx(fmean(map(len, values))),
        )
        assert row["distinct_estimate"] == pytest.approx(
            len(set(values)), rel=0.05, abs=2
        )


def test_approximate_deciles_are_observed_values_within_rank_error(spark, data_dir):
    clean = run_sql(data_dir, load_expected_sql("houses", "house_clean"))
    deciles = listings.house_quantiles_approx(spark, data_dir).collect()
    for name in listings.MEASURES:
        values = np.sort([float(row[name]) for row in clean])
        boundaries = [
            row.boundary for row in sorted(deciles) if row.column_name == name
        ]
        assert boundaries == sorted(boundaries) and (boundaries[0], boundaries[10]) == (
            values[0],
            values[-1],
        )
        for decile, boundary in enumerate(boundaries):
            ranks = np.flatnonzero(values == boundary) + 1
            assert (
                np.abs(ranks - decile * len(values) / 10).min()
                <= 0.001 * len(values) + 1
            )


def test_price_requests(spark, data_dir):
    expected = []
    for request, fields, outcome, model, price in reference_price_responses(data_dir):
        response = dict.fromkeys(["price_per_sqft", "price_text", "prev_sold_year"])
        if model:
            size = float(fields["house_size"])
            sold_date = brute_force.to_date(fields["prev_sold_date"])
            response = dict(
                zip(
                    response,
                    [
                        price / size if size else None,
                        f"{price:,.2f}",
                        str(sold_date.year if sold_date else 0),
                    ],
                )
            )
        expected.append(
            {
                "request_id": request["request_id"],
                "outcome": outcome,
                "model_used": model,
                "prediction": price,
            }
            | response
        )
    assert_same_rows(pricing.house_score_requests(spark, data_dir), expected)


def test_feedback_append_is_idempotent(spark, data_dir, out):
    houses = read_table_rows(data_dir, "houses")
    feedback.house_feedback_append(spark, data_dir, out)
    table = feedback.house_feedback_append(spark, data_dir, out)
    assert_same_rows(
        table.filter("source = 'existing' AND id = source_id").drop(
            "source", "source_id"
        ),
        houses,
    )
    appended_rows = [
        listing
        | {"source_id": request["request_id"], "loaded_at": request["received_at"]}
        for request, _, listing in reference_feedback_rows(data_dir)
    ]
    assert_same_rows(
        table.filter("source = 'request'").drop("source", "id"), appended_rows
    )
    assert table.select("id").distinct().count() == len(houses) + len(appended_rows)


@pytest.mark.parametrize("step", [1, -1])
def test_ingest_and_feedback_preserve_all_rows_in_either_order(
    spark, small_dir, out, step
):
    for job in (ingestion.house_feed_ingest, feedback.house_feedback_append)[::step]:
        job(spark, small_dir, out)
    table = collect_rows(ingestion.raw_listings(spark, out).read())
    assert len({row["id"] for row in table}) == len(table)
    assert Counter(row["source"] for row in table) == {
        "existing": len(read_table_rows(small_dir, "houses")),
        "feed": len(
            brute_force.parse_listings(read_table_rows(small_dir, "feed_batches"))
        ),
        "request": len(list(reference_feedback_rows(small_dir))),
    }


def test_street_with_five_listings_affects_predicted_price(spark, small_dir, tmp_path):
    base_house = read_table_rows(small_dir, "houses")[0] | {"house_size": 100}
    houses = [
        base_house
        | {"id": n, "street": f"s{n // 5}", "price": Decimal(100 + n // 5 % 2 * 100)}
        for n in range(500)
    ]
    predictions = collect_rows(
        training.house_train_promote(
            spark, append_table_rows(tmp_path, "houses", houses)
        ).filter("promoted")
    )
    low_mean, high_mean = (
        fmean(row["prediction"] for row in predictions if row["price"] == price)
        for price in (100, 200)
    )
    assert high_mean - low_mean > 80


def test_feedback_stream_resumes_after_restart_and_quarantines_overflow(
    spark, data_dir, tmp_path, out
):
    requests = read_table_rows(data_dir, "score_requests")
    scored_request = next(request for request, *_ in reference_feedback_rows(data_dir))
    # Synthetic request whose bathroom count overflows the column type.
    overflow_request = scored_request | {
        "request_id": -1,
        "body": scored_request["body"][:-1] + ', "bath": 1e9}',
    }
    landing_dir = append_table_rows(
        tmp_path, "price_models", read_table_rows(data_dir, "price_models")
    )
    for batch in (requests[1::2], [*requests[::2], overflow_request]):
        table = feedback.house_feedback_stream(
            spark, append_table_rows(landing_dir, "score_requests", batch), out
        )
    expected = [
        listing | {"request_id": request["request_id"], "model_used": model}
        for request, model, listing in reference_feedback_rows(data_dir)
    ]
    assert_same_rows(table, expected)
    quarantined_df = spark.read.parquet(f"{out}/feedback_stream/requests_set_aside")
    assert column(
        quarantined_df.filter("reason = 'overflow'"), "request_id", "request_id"
    ) == [-1]


def test_shapley_values_and_importance(spark, data_dir, tmp_path):
    houses = read_table_rows(data_dir, "houses")[:40]
    models = read_table_rows(data_dir, "price_models")
    sample_dir = append_table_rows(
        append_table_rows(tmp_path, "houses", houses), "price_models", models
    )
    model = next(model for model in models if model["model_name"] == "price_boosted")
    shap_values = [brute_force.shapley_values(model, house) for house in houses]
    expected = [
        {
            "id": house["id"],
            "expected_price": brute_force.expected_prediction(
                model, house, known=set()
            ),
            "prediction": brute_force.expected_prediction(model, house),
            **{
                f"shap_{name}": sum(
                    value for feature, value in house_shap.items() if feature[0] == name
                )
                for name in (*LISTING_NUMBERS, *LISTING_CATEGORIES)
            },
        }
        for house, house_shap in zip(houses, shap_values)
    ]
    assert_same_rows(
        pricing.house_shap_values(spark, sample_dir), expected, tolerance=1e-6
    )

    importance = {
        f"cat__{name}__{category}" if category else f"num__{name}": fmean(
            abs(house_shap[name, category]) for house_shap in shap_values
        )
        for name, category in shap_values[0]
    }
    ranking = pricing.house_feature_importance(spark, sample_dir)
    assert (
        column(ranking, "feature", "rank")
        == sorted(importance, key=importance.get, reverse=True)[:15]
    )
    assert column(ranking, "importance", "rank") == pytest.approx(
        sorted(importance.values(), reverse=True)[:15]
    )
    assert ranking.filter("feature = 'num__bath'").first().display_name == "Baños"


def test_best_regressor_is_promoted_and_can_be_reloaded(spark, data_dir, out):
    holdout_prices, train_prices = split_holdout_prices(data_dir, 1 / 5)
    baseline_rmse = math.dist(
        holdout_prices.values(), [fmean(train_prices)] * len(holdout_prices)
    ) / math.sqrt(len(holdout_prices))
    predictions_df = training.house_train_promote(spark, data_dir, out)
    rmse_by_model = {}
    for name in training.CANDIDATES:
        rows = collect_rows(predictions_df.filter(f"model = '{name}'"))
        assert {row["id"]: row["price"] for row in rows} == holdout_prices
        rmse_by_model[name] = math.sqrt(
            fmean((row["price"] - row["prediction"]) ** 2 for row in rows)
        )
        assert (
            rows[0]["rmse"] == pytest.approx(rmse_by_model[name])
            and rmse_by_model[name] < baseline_rmse
        )
    promoted_df = predictions_df.filter("promoted")
    assert set(column(promoted_df, "model")) == {
        min(rmse_by_model, key=rmse_by_model.get)
    }

    store = ModelStore(spark, out)
    assert sorted(column(store.runs(training.EXPERIMENT), "stage", "run_id")) == [
        "Archived",
        "Production",
    ]
    rescored_df = store.load_production(training.EXPERIMENT).predict(
        listings.read_clean_listings(spark, data_dir)
    )
    rescored_holdout_df = rescored_df.join(promoted_df, "id", "left_semi")
    assert_same_rows(
        rescored_holdout_df.select("id", "prediction"),
        promoted_df.select("id", "prediction"),
    )
    (promotion,) = collect_rows(spark.read.parquet(f"{out}/promotions"))
    assert promotion["rmse"] == pytest.approx(min(rmse_by_model.values()))
    assert abs(promotion["run_at"] - datetime.now(UTC)).total_seconds() < 600
    assert (
        column(
            training.house_trained_importance(spark, data_dir, out),
            "column_name",
            "rank",
        )[0]
        == "house_size"
    )


def test_forest_with_sampled_params_explains_holdout_price_variance(spark, data_dir):
    holdout_prices, train_prices = split_holdout_prices(data_dir, 1 / 4)
    rows = collect_rows(training.house_forest_regress(spark, data_dir))
    assert {row["id"]: row["price"] for row in rows} == holdout_prices
    min_price = min(train_prices)
    max_price = max(train_prices)
    assert all(min_price <= row["prediction"] <= max_price for row in rows)
    r2 = 1 - fmean((row["price"] - row["prediction"]) ** 2 for row in rows) / np.var(
        list(holdout_prices.values())
    )
    assert rows[0]["r2"] == pytest.approx(r2) and r2 > 0.1
    assert training.sample_forest_learner().params.items() <= rows[0].items()


def test_training_caches_the_encoded_rows_but_not_the_listings(
    spark, small_dir, out, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    persist = dataframe_cls.persist
    persisted_columns = []
    monkeypatch.setattr(
        dataframe_cls,
        "persist",
        lambda df: persisted_columns.append(df.columns) or persist(df),
    )
    training.house_train_promote(spark, small_dir, out)
    assert persisted_columns == [["id", "actual", "features", "label"]]
