"""Test the ML jobs against a reference model fitted outside Spark."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from tests.exact_model import ReferenceModel, auc, hash_values, is_train_key, log_loss
from tests.support import assert_same_rows, run_sql_definition, rows_of
from tunelens.ml import classifier, queries
from tunelens.ml.classifier import Classifier
from tunelens.ml.experiments import FEATURE_GROUPS
from tunelens.ml.frame import FEATURES
from tunelens.plans.queries import combine_telemetry, enrich_tunes, study_from_export
from tunelens.schemas import EXCLUSIONS, TELEMETRY
from tunelens.sources import delimited

TOLERANCE = 2e-3


@pytest.fixture(scope="module")
def frame(tiny_dir):
    return run_sql_definition(tiny_dir, "model_frame")


@pytest.fixture(scope="module")
def exact(frame):
    return ReferenceModel(split_train_test(frame)[0])


def split_train_test(table, train_mask=None):
    train_mask = (
        is_train_key(table["receiver_id"].to_pylist())
        if train_mask is None
        else train_mask
    )
    return table.filter(train_mask), table.filter(~train_mask)


def compute_reference_metrics(train, test, **options):
    model = ReferenceModel(train, **options)
    return len(model.positions), train.num_rows, test.num_rows, *model.quality(test)


def test_unregularised_fit_converges_to_minimum_loss(spark, sample_dir):
    scored = queries.train_device_classifier(spark, sample_dir).toArrow()
    expected = run_sql_definition(sample_dir, "model_frame")
    assert_same_rows(scored.select(expected.column_names), expected)

    train, test = split_train_test(scored, scored["split"].to_numpy() == "train")
    assert (
        abs(train.num_rows - 0.7 * expected.num_rows)
        < 4 * (0.21 * expected.num_rows) ** 0.5
    )
    min_loss, _ = ReferenceModel(train, penalty=0).quality(train)
    assert log_loss(train["label"], train["probability"]) < min_loss + TOLERANCE

    labels = test["label"].to_numpy()
    predictions = test["prediction"].to_numpy()
    assert np.array_equal(predictions, test["probability"].to_numpy() > 0.5)
    assert np.mean(labels == predictions) > max(labels.mean(), 1 - labels.mean()) + 0.05


def test_trains_from_export_with_selected_features(
    spark, tiny_dir, empty_dir, tmp_path, frame
):
    export_path = str(tmp_path / "enriched")
    enrich_tunes(spark, tiny_dir, output=export_path)
    scored_df = queries.train_device_classifier(
        spark, empty_dir, export=export_path, features=["state"]
    )
    assert_same_rows(scored_df.select(frame.column_names), frame)
    by_state = scored_df.filter("split = 'train'").groupBy("state")
    assert_same_rows(by_state.max("probability"), by_state.avg("label"), TOLERANCE)


def test_evaluation_uses_about_30_percent_of_rows(spark, tiny_dir, frame):
    cells = queries.evaluate_device_classifier(spark, tiny_dir).collect()
    n_test = sum(cell.n for cell in cells)
    n_correct = sum(cell.n for cell in cells if cell.label == cell.prediction)
    assert abs(n_test - 0.3 * frame.num_rows) < 4 * (0.21 * frame.num_rows) ** 0.5
    assert_same_rows(
        [(c.n_test, c.accuracy) for c in cells], [(n_test, n_correct / n_test)] * 4
    )
    assert n_correct / n_test > 0.85


def test_export_results_match_archive_results(spark, tiny_dir, empty_dir, tmp_path):
    options = {
        "features": [name for name in FEATURES if name != "ethnic_roll_up"],
        "seed": 7,
    }
    study_df = study_from_export(spark, tiny_dir, output=str(tmp_path), **options)
    export_path = str(tmp_path / "enriched")

    expected = queries.evaluate_device_classifier(spark, tiny_dir, **options).toArrow()
    evaluation_df = queries.evaluate_device_classifier(
        spark, empty_dir, export=export_path, **options
    )
    assert_same_rows(evaluation_df, expected)
    assert_same_rows(
        study_df.select("label", "prediction", "n", "accuracy"), expected.drop("n_test")
    )
    combined_df = combine_telemetry(spark, tiny_dir, export=export_path)
    assert_same_rows(combined_df, run_sql_definition(tiny_dir, "combine_telemetry"))


def test_feature_contributions_match_reference_and_sum_to_log_odds(
    spark, tiny_dir, frame, exact
):
    receiver_ids = frame["receiver_id"].to_numpy()
    terms = exact.terms(frame)
    train_mask = is_train_key(receiver_ids)
    explanations = (
        queries.explain_receiver_scores(spark, tiny_dir).sort("place").toArrow()
    )
    assert explanations.num_rows == 12 * len(set(receiver_ids))
    for receiver_id in set(receiver_ids):
        rows = explanations.filter(pc.field("receiver_id") == receiver_id).to_pydict()
        receiver_mask = receiver_ids == receiver_id
        expected = [
            terms[f][receiver_mask].mean() - terms[f][train_mask].mean()
            for f in rows["feature"]
        ]
        assert rows["contribution"] == pytest.approx(expected, abs=0.02)
        assert rows["contribution"] == sorted(rows["contribution"], reverse=True)
        assert rows["place"] == list(range(1, 13)) and set(rows["n_rows"]) == {
            receiver_mask.sum()
        }
        (log_odds,), (base_log_odds,) = set(rows["log_odds"]), set(
            rows["base_log_odds"]
        )
        assert log_odds == pytest.approx(
            base_log_odds + sum(rows["contribution"]), abs=1e-9
        )
        assert (
            abs(log_odds - exact.intercept - sum(terms.values())[receiver_mask].mean())
            < 0.02
        )


def test_saved_model_weights_match_reference(spark, tiny_dir, tmp_path, frame, exact):
    weights_df = queries.fit_holdout_model(
        spark, tiny_dir, output=str(tmp_path / "model")
    )
    expected = [
        (slot, feature, level, exact.scaled_weights[slot])
        for slot, (feature, level) in enumerate(exact.positions)
    ]
    assert_same_rows(weights_df.filter("slot >= 0").drop("weight"), expected, TOLERANCE)
    intercept_row = (-1, "intercept", None, exact.intercept, None)
    assert_same_rows(weights_df.filter("slot < 0"), [intercept_row], 0.01)

    new_session = spark.newSession()
    model = Classifier.load(new_session, str(tmp_path / "model"))
    scored = model.score(new_session.createDataFrame(frame)).toArrow()
    assert (
        np.abs(scored["probability"].to_numpy() - exact.probabilities(scored)).max()
        < TOLERANCE
    )


def test_holdout_receiver_scores_match_reference(spark, tiny_dir, frame, exact):
    scored = queries.score_holdout_receivers(spark, tiny_dir).toArrow()
    assert_same_rows(scored.select(frame.column_names), split_train_test(frame)[1])
    assert (
        np.abs(scored["probability"].to_numpy() - exact.probabilities(scored)).max()
        < TOLERANCE
    )


def test_threshold_curve_matches_reference_scores(spark, tiny_dir, frame, exact):
    test = split_train_test(frame)[1]
    positives = exact.probabilities(test)[test["label"].to_numpy() == 1]
    curve = queries.threshold_curve(spark, tiny_dir).collect()
    assert len(curve) == 99
    for point in curve:
        threshold = point.threshold_pct / 100
        assert (
            sum(positives > threshold + TOLERANCE)
            <= point.tp
            <= sum(positives > threshold - TOLERANCE)
        )


def test_calibration_bin_totals_match_holdout_set(spark, tiny_dir, frame, exact):
    test = split_train_test(frame)[1]
    totals_df = queries.score_calibration(spark, tiny_dir).selectExpr(
        "sum(n_rows)", "sum(n_rows * mean_probability)", "sum(n_rows * positive_share)"
    )
    expected = (
        test.num_rows,
        exact.probabilities(test).sum(),
        test["label"].to_numpy().sum(),
    )
    assert_same_rows(totals_df, [expected], TOLERANCE)


def test_error_rates_cover_every_level(spark, tiny_dir, frame, exact):
    test = split_train_test(frame)[1]
    scores, expected = exact.probabilities(test), []
    for feature in ("ethnic_roll_up", "state", "device_type"):
        levels = test[feature].to_numpy()
        for level in set(levels):
            level_scores = scores[levels == level]
            expected.append((feature, level, len(level_scores), level_scores.mean()))
    rates_df = queries.error_rates_by_group(spark, tiny_dir)
    means_df = rates_df.select("feature", "level", "n_rows", "mean_probability")
    assert_same_rows(means_df, expected, TOLERANCE)


def test_split_leakage(spark, tiny_dir, frame):
    row_keys = [
        f"{receiver}:{latency}"
        for receiver, latency in rows_of(frame.select(["receiver_id", "latency"]))
    ]
    expected = []
    splits = {
        "receiver": split_train_test(frame),
        "row": split_train_test(frame, is_train_key(row_keys)),
    }
    for scheme, (train, test) in splits.items():
        n_leaked = pc.sum(pc.is_in(test["receiver_id"], train["receiver_id"])).as_py()
        metrics = ReferenceModel(train).quality(test)
        expected.append((scheme, train.num_rows, test.num_rows, n_leaked, *metrics))
    assert_same_rows(queries.split_leakage(spark, tiny_dir), expected, TOLERANCE)


def test_cross_validation(spark, tiny_dir, frame):
    folds = hash_values(frame["receiver_id"].to_pylist()) % 3
    results = [
        (
            penalty,
            fold,
            *compute_reference_metrics(
                *split_train_test(frame, folds != fold), penalty=penalty
            )[1:4],
        )
        for penalty in (0.001, 0.01, 0.1)
        for fold in range(3)
    ]
    best_penalty = min(
        {result[0] for result in results},
        key=lambda p: sum(r[-1] for r in results if r[0] == p),
    )
    expected = [(*result, result[0] == best_penalty) for result in results]
    assert_same_rows(
        queries.cross_validate_penalty(spark, tiny_dir), expected, TOLERANCE
    )


def test_feature_ablation(spark, tiny_dir, frame):
    expected = [
        (
            group,
            *compute_reference_metrics(
                *split_train_test(frame), features=set(FEATURES) - set(dropped)
            ),
        )
        for group, dropped in FEATURE_GROUPS.items()
    ]
    assert_same_rows(queries.feature_ablation(spark, tiny_dir), expected, TOLERANCE)


@pytest.mark.parametrize("archive", ["tiny_dir", "awkward_dir"])
def test_count_weighted_fit_matches_fit_on_full_telemetry_join(spark, request, archive):
    data_dir = request.getfixturevalue(archive)
    telemetry = run_sql_definition(data_dir, "load_telemetry")
    tunes = run_sql_definition(data_dir, "model_frame")
    joined = tunes.join(telemetry, "receiver_id", join_type="inner")
    feature_sets = {
        "base": FEATURES,
        "with_telemetry": (*FEATURES, *TELEMETRY.numeric_columns),
    }
    expected = [
        (name, *compute_reference_metrics(*split_train_test(joined), features=features))
        for name, features in feature_sets.items()
    ]
    assert_same_rows(
        queries.combined_device_classifier(spark, data_dir), expected, TOLERANCE
    )


def test_fit_limits_vector_entries_per_partition(spark, tiny_dir, monkeypatch):
    max_partition_sizes = []
    original_fit = LogisticRegression.fit

    def fit_spy(estimator, vectors_df):
        entry_count = F.sum(F.size(F.unwrap_udt("features")["values"]))
        partition_sizes = rows_of(
            vectors_df.groupBy(F.spark_partition_id()).agg(entry_count)
        )
        max_partition_sizes.append(max(count for _, count in partition_sizes))
        return original_fit(estimator, vectors_df)

    monkeypatch.setattr(LogisticRegression, "fit", fit_spy)
    monkeypatch.setattr(classifier, "_MAX_ENTRIES_PER_TASK", 3000, raising=False)
    queries.combined_device_classifier(spark, tiny_dir)
    assert len(max_partition_sizes) == 2 and max(max_partition_sizes) < 3 * 3000


def test_suspected_receivers_are_top_scoring_unlisted_and_load_as_exclusions(
    spark, sample_dir, tmp_path
):
    table = run_sql_definition(sample_dir, "model_frame")
    scored = table.append_column(
        "p", [ReferenceModel(split_train_test(table)[0]).probabilities(table)]
    )
    receivers = rows_of(
        scored.group_by("receiver_id").aggregate([("p", "mean"), ("label", "max")])
    )
    excluded_ids = {
        "",
        *run_sql_definition(sample_dir, "load_exclusions")["receiver_id"].to_pylist(),
    }
    candidates = {
        receiver: score
        for receiver, score, label in receivers
        if not (receiver in excluded_ids or label)
    }

    output_path = str(tmp_path / "proposed")
    ranked_df = queries.suspected_test_receivers(spark, sample_dir, output=output_path)
    proposed = ranked_df.sort("place").collect()
    assert [row.place for row in proposed] == list(range(1, 101))
    scores = [row.score for row in proposed]
    assert scores == pytest.approx(
        [candidates[row.receiver_id] for row in proposed], abs=TOLERANCE
    )
    assert scores == pytest.approx(
        sorted(candidates.values(), reverse=True)[:100], abs=TOLERANCE
    )
    assert_same_rows(
        delimited.load(spark, output_path, EXCLUSIONS), [row[:1] for row in proposed]
    )


def test_behaviour_classifier_reaches_baseline_regression_auc(spark, sample_dir):
    table = run_sql_definition(sample_dir, "receiver_features")
    table = table.append_column("label", table["listed"].cast(pa.int32()))
    features = table.column_names[1:-2]
    train = split_train_test(table)[0]
    for position, field in enumerate(table.schema):
        if field.type == pa.float64():
            imputed = table[field.name].fill_null(pc.mean(train[field.name]))
            table = table.set_column(position, field, imputed)
    *_, baseline_auc = compute_reference_metrics(
        *split_train_test(table), features=features
    )

    scored = queries.behaviour_device_classifier(spark, sample_dir).toArrow()
    label_columns = ["receiver_id", "listed"]
    assert_same_rows(scored.select(label_columns), table.select(label_columns))
    test = split_train_test(scored)[1]
    assert set(test["split"].to_pylist()) == {"test"}
    assert auc(test["listed"], test["probability"]) > baseline_auc - 0.02
