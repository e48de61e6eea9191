import pytest
from pyspark.sql.functions import col, expr

from tabloom.ml import vocabulary
from tabloom.ml.feature_selection import select_k_best
from tabloom.ml.features import Features, OneHotFeatures, TargetMeanFeatures
from tabloom.ml.scaling import Scalers, Scaling
from tabloom.operators import joins
from tests.support import assert_same_rows, column, get_physical_plan


def collect_vectors(encoder, df):
    return [
        row.features.toArray().tolist()
        for row in encoder.vectorize(df).orderBy("id").collect()
    ]


@pytest.mark.parametrize(
    ("scaling", "fitted_on", "applied_to", "expected"),
    [
        (Scaling.STANDARD, [1, 2, 3], [1, None, 3], [-1.2247, 0, 1.2247]),
        (Scaling.STANDARD, [1, None, 3], [3], [1.2247]),
        (Scaling.UNCENTRED, [0, 4], [0, 4], [0, 2]),
        (Scaling.MIN_MAX, [0, 10], [15, None], [1.5, 0.5]),
        (Scaling.MIN_MAX, [7, 7], [7, 9], [0, 2]),
        (Scaling.STANDARD, [None], [None, 4], [0, 4]),
    ],
)
def test_scaling_methods(frame, scaling, fitted_on, applied_to, expected):
    scalers = Scalers.fit(frame("x int", zip(fitted_on)), {"x": scaling})
    scaled = scalers.transform(frame("id int, x int", enumerate(applied_to)))
    assert column(scaled, "num__x") == pytest.approx(expected, abs=1e-4)


@pytest.mark.parametrize("strategy", ["inline", "broadcast", "salted"])
def test_one_hot_encoder_round_trips_with_each_lookup_strategy(
    spark, frame, out, monkeypatch, strategy
):
    if strategy != "inline":
        monkeypatch.setattr(vocabulary, "MAX_INLINE_VALUES", 0)
    if strategy == "salted":
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(joins, "ROWS_PER_SALT", 1)
    schema = "id int, x double, c string, blank string"
    train_df = frame(
        schema,
        [
            (n, 1.0, c, None)
            for n, c in enumerate(["b", "it's", "b", "it's", "Z", None])
        ],
    )
    encoder = OneHotFeatures.fit(
        train_df, {"x": Scaling.NONE}, ["c", "blank"], fill_with_mode=True
    )
    encoder.save(out)
    test_df = frame(
        schema, [(0, 2.0, "Z", "x"), (1, None, None, None), (2, 0.0, "unseen", None)]
    )
    expected = [[2, 1, 0, 0], [1, 0, 1, 0], [0, 0, 0, 0]]
    assert (
        collect_vectors(encoder, test_df)
        == collect_vectors(Features.load(spark, out), test_df)
        == expected
    )
    encoded = encoder.transform(test_df).withColumn("names", encoder.active_names())
    assert column(encoded, "names") == [["cat__c__Z"], ["cat__c__b"], []]
    assert_same_rows(encoded.select(test_df.columns), test_df)


@pytest.mark.parametrize("inline_values", [0, 100])
def test_target_encoding_computes_per_target_means_including_rare_values(
    spark, frame, out, monkeypatch, inline_values
):
    monkeypatch.setattr(vocabulary, "MAX_INLINE_VALUES", inline_values)
    rows = [("low", 0.0)] * 20 + [("high", 10.0)] * 19 + [("rare", 10.0)]
    train_df = frame(
        "id int, c string, y double", [(id_, *row) for id_, row in enumerate(rows)]
    )
    TargetMeanFeatures.fit(train_df, "id", {}, ["c"], [col("y"), col("y") == 0]).save(
        out
    )
    test_df = frame(
        "id int, c string", enumerate(["low", "high", "rare", "unseen", None])
    )
    means, proportions = zip(*collect_vectors(Features.load(spark, out), test_df))
    assert means == pytest.approx([5 / 3, 240 / 29, 60 / 11, 5, 5])
    assert proportions == pytest.approx([25 / 30, 5 / 29, 5 / 11, 0.5, 0.5])


def test_target_encoding_does_not_leak_training_labels(frame):
    train_df = frame(
        "id int, c string, y double",
        [(id_, f"only row {id_}", float(id_ % 2)) for id_ in range(20)],
    )
    encoder = TargetMeanFeatures.fit(train_df, "id", {}, ["c"], [col("y")])
    assert collect_vectors(encoder.on_training_rows(), train_df) == [[0.5]] * 20


def test_select_k_best_is_shift_invariant_and_ranks_constants_last(frame):
    df = frame(
        "y boolean, flat int, x int, moved double",
        [(x > 3, 1, x, 1024 + 2.0 * x) for x in range(1, 7)],
    )
    ranking = select_k_best(df, ["flat", "x", "moved"], "y", k=2)
    assert column(ranking, "f_score", "position") == [
        None,
        pytest.approx(13.5),
        pytest.approx(13.5),
    ]
    assert column(ranking.filter("selected"), "feature", "rank") == ["x", "moved"]


@pytest.fixture
def addresses(spark, monkeypatch):
    """Return a DataFrame and its fitted encoder, where only the ``street`` vocabulary is too large to broadcast."""
    monkeypatch.setattr(vocabulary, "MAX_INLINE_VALUES", 2)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 2_000)
    cardinalities = {"kind": 2, "town": 7, "street": 150}
    df = spark.range(400).selectExpr(
        "id",
        *(f"string(id % {size}) AS {name}" for name, size in cardinalities.items()),
    )
    return df, TargetMeanFeatures.fit(
        df, "id", {}, list(cardinalities), [col("id") % 11]
    )


def test_salted_join_precedes_other_lookups_and_rows_keep_only_their_fold_encoding(
    addresses,
):
    df, encoder = addresses
    encoded = encoder.on_training_rows().transform(df)
    plan = encoded._jdf.queryExecution().sparkPlan().toString()
    assert (
        "code__town" not in plan[plan.index("_salt") :]
        and "code__kind" not in plan[plan.index("_salt") :]
    )
    for row in encoded.collect():
        assert [row[f"code__{name}"] for name in encoder.categories] == [
            [row[name]] for name in encoder.names
        ]


def test_encoding_training_data_does_not_recount_rows_or_rescan_large_vocabulary(
    addresses,
):
    df, encoder = addresses
    unreadable_df = df.filter("id < 0 OR raise_error('The rows were read')")
    plan = (
        encoder.on_training_rows()
        .transform(unreadable_df)
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    leaves = (
        plan.collectLeaves().apply(index)
        for index in range(plan.collectLeaves().size())
    )
    scan_row_counts = [
        leaf.rdd().count() for leaf in leaves if leaf.nodeName() == "LogicalRDD"
    ]
    assert scan_row_counts.count(2 + 7 + 150) == 1
    assert [column.commonest for column in encoder.vocabulary.columns.values()] == [
        "0"
    ] * 3


def test_small_input_gets_same_encoding_without_shuffling_large_vocabulary(addresses):
    df, encoder = addresses
    test_df = df.withColumn(
        "street", expr("CASE id WHEN 0 THEN NULL WHEN 1 THEN 'unseen' ELSE street END")
    )
    small_df = test_df.filter("id < 9")
    assert "_salt" in get_physical_plan(
        encoder.transform(test_df)
    ) and "_salt" not in get_physical_plan(encoder.transform(small_df))
    assert collect_vectors(encoder, small_df) == collect_vectors(encoder, test_df)[:9]


def test_assembles_many_categorical_columns_without_per_column_vectors(frame):
    names = list("abcdef")
    df = frame(
        "id int, x double, " + ", ".join(f"{name} string" for name in names),
        [(0, 2.0, *"uvuvu", None)],
    )
    train_df = df.union(df.selectExpr("1", "0D", *["'v'"] * 6))
    encoder = OneHotFeatures.fit(train_df, {"x": Scaling.NONE}, names)
    assert collect_vectors(encoder, train_df) == [
        [2, 1, 0, 1, 1, 0, 1, 1, 0, 0],
        [0, 0, 1, 1, 0, 1, 1, 0, 1, 1],
    ]
    assert [
        dtype for _, dtype in encoder._assemble(encoder.transform(train_df)).dtypes
    ].count("vector") == 2
