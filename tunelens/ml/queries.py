"""Modelling jobs that run against an archive directory.

Jobs that write take an `output` directory, which defaults to a new one under the shared directory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tunelens.ml import (
    encoding,
    evaluation,
    experiments,
    frame,
    receivers,
    selection,
    splits,
)
from tunelens.ml.classifier import Classifier
from tunelens.ml.training import fit_holdout, train_and_score
from tunelens.plans.datasets import Datasets
from tunelens.schemas import EXCLUSIONS, TELEMETRY
from tunelens.sources.exports import export_csv
from tunelens.sources.tables import write_once
from tunelens.sources.views import publish
from tunelens.sources.workspace import materialize, new_output_path


def model_frame(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Select the label and the 13 model attributes, quarantining invalid enriched rows."""
    return frame.materialize_model_frame(
        Datasets(spark, data_dir).enriched(), output, strict=strict
    )


def receiver_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the data by receiver and publish the `train_rows` and `test_rows` views."""
    df = _load_unmaterialized_frame(spark, data_dir)
    train_df, test_df = splits.get_train_test_sets(splits.split_by_key(df))
    publish(train_df, "train_rows")
    publish(test_df, "test_rows")
    return splits.summarize_receiver_splits(df)


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the levels of the seven categorical features by training set frequency."""
    categorical_features = [
        name for name in frame.FEATURES if name in frame.CATEGORICAL_COLUMNS
    ]
    df = splits.split_by_key(_load_unmaterialized_frame(spark, data_dir))
    return encoding.build_category_index(df, categorical_features)


def feature_vectors(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write each row's feature vector and return its values as separate columns."""
    df = splits.split_by_key(model_frame(spark, data_dir))
    vectors = encoding.feature_vectors(df, frame.FEATURES)
    return write_once(
        vectors, output or new_output_path(spark, "feature-vectors")
    ).drop("features")


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the numeric features with each other and with the label."""
    return selection.compute_correlations(_load_unmaterialized_frame(spark, data_dir))


def category_label_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association between each categorical attribute and the test-device label."""
    return selection.compute_label_association(
        _load_unmaterialized_frame(spark, data_dir)
    )


def feature_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift in the categorical tune features relative to all earlier days."""
    return selection.compute_daily_drift(Datasets(spark, data_dir).tunes())


def train_device_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    export: str | None = None,
    features: Sequence[str] = frame.FEATURES,
    seed: int = splits.SEED,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Train the test-device classifier on a random 70% of the rows and score every row.

    Enriched rows are read from the archive, or from the CSV export at `export` if given.
    """
    enriched = Datasets(spark, data_dir).enriched(export)
    return train_and_score(
        enriched, features=features, seed=seed, strict=strict, frame_folder=output
    )


def evaluate_device_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    export: str | None = None,
    features: Sequence[str] = frame.FEATURES,
    seed: int = splits.SEED,
) -> DataFrame:
    """Report the classifier's confusion matrix and accuracy on the 30% test split."""
    scored_df = train_device_classifier(
        spark, data_dir, export=export, features=features, seed=seed
    )
    return evaluation.confusion_matrix(scored_df.filter(splits.IS_TEST))


def fit_holdout_model(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Fit the regularised model on the training receivers, save it, and return its weights."""
    train_df, _ = _split_by_receiver(model_frame(spark, data_dir))
    model = fit_holdout(train_df)
    model.save(spark, output or new_output_path(spark, "model"))
    return model.weights(train_df)


def score_holdout_receivers(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Fit, save and reload the model, then write its scores for the held-out receivers."""
    output = output or new_output_path(spark, "holdout")
    train_df, test_df = _split_by_receiver(model_frame(spark, data_dir))
    fit_holdout(train_df).save(spark, f"{output}/model")
    return write_once(
        Classifier.load(spark, f"{output}/model").score(test_df), f"{output}/scores"
    )


def explain_receiver_scores(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Fit, save and reload the model, then report feature contributions for each receiver."""
    output = output or new_output_path(spark, "model")
    df = splits.split_by_key(model_frame(spark, data_dir))
    fit_holdout(df.filter(splits.IS_TRAIN)).save(spark, output)
    return receivers.explain_scores(Classifier.load(spark, output), df)


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall and false positives on held-out receivers at every threshold."""
    return evaluation.threshold_curve(_score_holdout(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the model's probability calibration on held-out receivers."""
    return evaluation.calibration_curve(_score_holdout(spark, data_dir))


def error_rates_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare error rates across demographic groups, states and device types."""
    return evaluation.error_rates(_score_holdout(spark, data_dir))


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much leakage from a row-level split inflates the classifier's metrics."""
    return experiments.measure_split_leakage(model_frame(spark, data_dir))


def cross_validate_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the regularisation strength by three-fold cross-validation grouped by receiver."""
    return experiments.cross_validate(model_frame(spark, data_dir))


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit without each feature group to assess its impact and whether ethnicity can be dropped."""
    return experiments.run_feature_ablation(model_frame(spark, data_dir))


def combined_device_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on combined tune, household and telemetry data to measure the lift from telemetry."""
    telemetry = Datasets(spark, data_dir).records(TELEMETRY)
    return experiments.measure_telemetry_lift(
        _load_unmaterialized_frame(spark, data_dir), telemetry
    )


def suspected_test_receivers(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export the 100 unlisted receivers most likely to be test devices, in exclusion list format."""
    df = model_frame(spark, data_dir)
    train_df, _ = _split_by_receiver(df)
    exclusions = Datasets(spark, data_dir).records(EXCLUSIONS)
    candidates = materialize(
        receivers.get_suspected_test_devices(
            fit_holdout(train_df).score(df), exclusions
        )
    )
    export_csv(
        candidates.select("receiver_id"),
        output or new_output_path(spark, "proposed-exclusions"),
    )
    return candidates


def receiver_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row of tune and start-up features per receiver, labelled by the exclusion list."""
    datasets = Datasets(spark, data_dir)
    telemetry = datasets.records(TELEMETRY)
    exclusions = datasets.records(EXCLUSIONS)
    return receivers.receiver_features(datasets.tunes(), telemetry, exclusions)


def behaviour_device_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect test receivers from tune and start-up features alone, without household data."""
    return receivers.score_behaviour(receiver_features(spark, data_dir))


def _load_unmaterialized_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model frame without materializing it, for jobs that read it only once."""
    return frame.model_frame(Datasets(spark, data_dir).enriched())


def _split_by_receiver(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    return splits.get_train_test_sets(splits.split_by_key(rows))


def _score_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    train_df, test_df = _split_by_receiver(model_frame(spark, data_dir))
    return fit_holdout(train_df).score(test_df)
