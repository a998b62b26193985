"""Test the model frame, train/test splits, encoding, classifier edge cases and metrics."""

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.exact_model import auc, log_loss
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_same_rows,
    rows_of,
    count_shuffled_rows,
)
from tunelens.errors import MalformedInputError
from tunelens.ml import evaluation, selection
from tunelens.ml.classifier import Classifier, TrainingSet
from tunelens.ml.encoding import build_category_index, feature_vectors, fit_encoder
from tunelens.ml.experiments import Trial, run_trials
from tunelens.ml.frame import model_frame, materialize_model_frame
from tunelens.ml.splits import split_by_key, split_by_row, get_train_test_sets
from tunelens.plans.datasets import Datasets
from tunelens.schemas import ENRICHED_SCHEMA
from tunelens.session import settings
from tunelens.sources.exports import export_csv, read_export
from tunelens.sources.literals import create_local_dataframe
from tunelens.sources.workspace import materialize

ROWS = "label double, kind string, size int"
FEATURES = ("kind", "size")


@pytest.fixture(scope="module")
def enriched(spark, awkward_dir):
    return materialize(Datasets(spark, awkward_dir).enriched())


def vectors(encoder, df):
    return [list(row.features) for row in encoder.transform(df).collect()]


def make_scored_df(spark, label_score_pairs):
    rows = [
        (float(label), score, float(score > 0.5)) for label, score in label_score_pairs
    ]
    return create_local_dataframe(
        spark, rows, "label double, probability double, prediction double"
    )


def test_invalid_rows_are_quarantined_or_raise_in_strict_mode(
    spark, enriched, tmp_path
):
    model_df = materialize_model_frame(enriched, str(tmp_path / "frame"))
    n_quarantined = spark.read.parquet(str(tmp_path / "frame/usable=false")).count()
    assert 0 < n_quarantined == enriched.count() - model_df.count()

    with pytest.raises(MalformedInputError):
        materialize_model_frame(enriched, strict=True)
    valid_df = enriched.filter("latency IS NOT NULL AND test_flag = '0'")
    assert materialize_model_frame(valid_df, strict=True).count() == valid_df.count()


@pytest.mark.parametrize(
    "schema", [ENRICHED_SCHEMA, None], ids=["declared", "inferred"]
)
def test_export_round_trip_preserves_model_frame(spark, enriched, tmp_path, schema):
    export_csv(enriched, str(tmp_path / "export"))
    reloaded_df = read_export(spark, str(tmp_path / "export"), schema)
    expected_df = model_frame(enriched)
    if schema is None:
        expected_df = expected_df.replace("", None, "receiver_id")
    assert_same_rows(model_frame(reloaded_df), expected_df)


@pytest.mark.parametrize("split", [split_by_row, split_by_key])
def test_splits_are_disjoint_complete_and_independent_of_partitioning(enriched, split):
    train, test = map(rows_of, get_train_test_sets(split(enriched)))
    assert train and test and not set(train) & set(test)
    assert_same_rows(train + test, enriched)
    assert_same_rows(get_train_test_sets(split(enriched.repartition(5)))[0], train)


def test_encoder_orders_levels_by_frequency_and_encodes_unknowns_as_zeros(spark):
    train_df = create_local_dataframe(
        spark, [(0.0, kind, 7) for kind in ("b", "b", "c", "a", None)], ROWS
    )
    test_df = create_local_dataframe(
        spark, [(0.0, kind, 9) for kind in ("b", "a", "c", "new", None)], ROWS
    )
    assert vectors(fit_encoder(train_df, FEATURES), test_df) == [
        [1, 0, 0, 9],
        [0, 1, 0, 9],
        [0, 0, 1, 9],
        [0, 0, 0, 9],
        [0, 0, 0, 9],
    ]


def test_all_null_category_uses_no_vector_slots(spark):
    train_df = create_local_dataframe(spark, [(0.0, None, 7)], ROWS)
    assert vectors(
        fit_encoder(train_df, FEATURES),
        create_local_dataframe(spark, [(0.0, "a", 9)], ROWS),
    ) == [[9]]


def test_high_cardinality_category_is_encoded_exactly(spark, monkeypatch):
    input_df = spark.range(310_010).selectExpr(
        "'R1' AS receiver_id",
        "0D AS label",
        "if(id < 310000, 'train', 'test') AS split",
        "id AS size",
        "'message ' || if(id < 310005, id % 300000, id) AS kind",
    )
    collected_rows = []
    original_collect = type(input_df).collect

    def collect_spy(df):
        collected_rows.extend(rows := original_collect(df))
        return rows

    with monkeypatch.context() as patch:
        patch.setattr(type(input_df), "collect", collect_spy)
        encoded_df = materialize(feature_vectors(input_df, ["size", "kind"]))
    assert len(collected_rows) < 100 and "message" not in repr(collected_rows)

    index_df = build_category_index(input_df, ["kind"]).selectExpr(
        "level AS kind", "level_index + 1 AS wanted"
    )
    joined_df = encoded_df.join(input_df.select("size", "kind"), "size").join(
        index_df, "kind", "left"
    )
    summary_df = joined_df.select("*", F.unwrap_udt("features").alias("v")).selectExpr(
        "count_if(vector_size = 300001 AND v.size = 300001)",
        "count_if(kind_slot <=> wanted AND get(v.indices, 1) <=> wanted)",
        "count(DISTINCT kind_slot)",
        "count_if(kind_slot IS NULL)",
    )
    assert rows_of(summary_df) == [(310_010, 310_010, 300_000, 5)]


def test_large_vocabulary_lookup_shuffles_only_rows_with_rare_levels(spark):
    kinds = ["usual"] * 3000 + ["long" * 99] * 2 + [f"rare {n:03}" for n in range(300)]
    indices = {kind: index for index, kind in enumerate(dict.fromkeys(kinds))}
    rows = [(0.0, kind, 1) for kind in [*kinds, "unseen", *[None] * 1000]]
    encoder = fit_encoder(
        create_local_dataframe(spark, rows[: len(kinds)], ROWS), FEATURES
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "512"}):
        result_df = encoder.look_up(create_local_dataframe(spark, rows, ROWS)).select(
            "kind", "kind_level_index"
        )
        assert_same_rows(result_df, [(kind, indices.get(kind)) for _, kind, _ in rows])
    # Upper bound: rows with a rare or unseen level, the vocabulary, and its salted
    # replicas across 8 partitions.
    assert 303 <= count_shuffled_rows(result_df) <= 303 + len(indices) + 8 * 32


def test_encoding_raises_on_null_numeric_feature(spark):
    df = create_local_dataframe(spark, [(0.0, "a", None)], ROWS)
    with pytest.raises(PySparkException, match="size is null"):
        vectors(fit_encoder(df, FEATURES), df)


def test_model_outputs_match_for_broadcast_and_shuffle_joins(spark):
    rows = [
        (float(n % 3 == 0), None if n % 11 == 0 else "aabc"[n % 4], n % 7)
        for n in range(90)
    ]
    train_df = create_local_dataframe(spark, rows, ROWS)

    def fit_and_score():
        model = TrainingSet(train_df, FEATURES).fit(0.1)
        return rows_of(model.weights(train_df)), rows_of(model.score(train_df))

    broadcast_outputs = fit_and_score()
    with settings(spark, CLUSTER_LIKE_CONF):
        for actual, expected in zip(fit_and_score(), broadcast_outputs, strict=True):
            assert_same_rows(actual, expected, 1e-6)


@pytest.mark.parametrize("label", [0.0, 1.0, None], ids=["only 0", "only 1", "no rows"])
def test_model_trained_without_both_classes_is_constant_and_has_no_weights(
    spark, tmp_path, label
):
    train_df = create_local_dataframe(
        spark, [] if label is None else [(label, "a", 1), (label, "b", 2)], ROWS
    )
    TrainingSet(train_df, FEATURES).fit(0.01).save(spark, str(tmp_path / "model"))
    model = Classifier.load(spark, str(tmp_path / "model"))
    assert rows_of(
        model.score(create_local_dataframe(spark, [(1.0, "c", 3)], ROWS))
    ) == [(1.0, "c", 3, label, label)]
    assert model.weights(train_df).count() == 0


def test_scoring_works_in_session_with_observed_metrics(spark):
    spark.range(1).observe(Observation(), F.count("*")).count()
    train_df = create_local_dataframe(spark, [(0.0, "a", 1), (1.0, "b", 2)] * 2, ROWS)
    scored_df = TrainingSet(train_df, FEATURES).fit(0.1).score(train_df)
    assert scored_df.filter("label = prediction").count() == 4


def test_trials_without_both_classes_have_null_metrics(spark):
    def make_trial(train_labels, test_labels):
        rows = [(float(label), "a", int(label), "train") for label in train_labels]
        rows += [(float(label), "a", 1, "test") for label in test_labels]
        return Trial(
            create_local_dataframe(spark, rows, f"{ROWS}, split string"), FEATURES
        )

    single_class_train, single_class_test, empty_test = run_trials(
        [make_trial("00", "01"), make_trial("01", "11"), make_trial("01", "")]
    )
    assert single_class_train.log_loss is None and empty_test.log_loss is None
    assert single_class_test.log_loss is not None and single_class_test.quality == (
        None,
        None,
    )
    assert (empty_test.n_train, empty_test.n_test) == (2, 0)


def test_confusion_matrix_has_all_four_cells(spark):
    scored_df = make_scored_df(spark, [(0, 0.1), (0, 0.9), (0, 0.9), (1, 0.9)])
    cells = [(0.0, 0.0, 1), (0.0, 1.0, 2), (1.0, 0.0, 0), (1.0, 1.0, 1)]
    assert_same_rows(
        evaluation.confusion_matrix(scored_df), [(*cell, 4, 0.5) for cell in cells]
    )
    zero_matrix_df = evaluation.confusion_matrix(scored_df.limit(0))
    assert_same_rows(zero_matrix_df, [(*cell[:2], 0, 0, None) for cell in cells])


def test_score_equal_to_threshold_is_predicted_negative(spark):
    pairs = [(n % 3 == 0, n / 200) for n in range(201)]
    expected = []
    for threshold_pct in range(1, 100):
        labels_above_threshold = [
            label for label, score in pairs if score > threshold_pct / 100
        ]
        tp = labels_above_threshold.count(True)
        fp = labels_above_threshold.count(False)
        expected.append(
            (threshold_pct, 67, 134, tp, fp, tp / (tp + fp), tp / 67, fp / 134)
        )
    assert_same_rows(evaluation.threshold_curve(make_scored_df(spark, pairs)), expected)


def test_calibration_bins_include_scores_of_zero_and_one(spark):
    scored_df = make_scored_df(spark, [(0, 0.0), (1, 0.4), (1, 0.5), (1, 1.0)])
    bins_df = evaluation.calibration_curve(
        scored_df.withColumn("receiver_id", F.lit("R1")), bands=2
    )
    assert_same_rows(bins_df, [(0, 2, 1, 0.2, 0.5), (1, 2, 1, 0.75, 1.0)])


def test_error_rates_are_null_when_class_is_absent(spark):
    scored_df = make_scored_df(spark, [(0, 0.2), (0, 0.6), (0, 0.7), (1, 0.5)])
    rates_df = evaluation.error_rates(
        scored_df.selectExpr("*", "if(label = 0, 'a', NULL) AS g"), ["g"]
    )
    assert_same_rows(
        rates_df,
        [("g", "a", 3, 0, 0.5, 2 / 3, None), ("g", None, 1, 1, 0.5, None, 1.0)],
    )


def test_log_loss_and_auc_handle_ties_and_row_weights(spark, like_a_cluster):
    rng = random.Random(5)
    rows = [
        (rng.choice([0.0, 1.0]), rng.randrange(41) / 40, rng.randint(1, 3))
        for _ in range(200)
    ]
    scored_df = create_local_dataframe(
        spark, rows, "label double, probability double, n int"
    )
    labels, scores = zip(
        *((label, score) for label, score, n in rows for _ in range(n))
    )
    metrics_df = evaluation.loss_and_auc(
        scored_df.withColumn("model", F.lit("m")), "model", "n"
    )
    assert_same_rows(metrics_df, [("m", log_loss(labels, scores), auc(labels, scores))])


def test_constant_columns_have_null_correlation_and_association(spark):
    df = create_local_dataframe(spark, [(0.0, "a", 3), (1.0, "a", 3)], ROWS)
    assert rows_of(selection.compute_correlations(df, ["label", "size"])) == [
        ("label", "size", 2, None)
    ]
    assert rows_of(selection.compute_label_association(df, ["kind"])) == [
        ("kind", 1, 2, None, None)
    ]
