"""Train the test-device classifier with a row-level split or a receiver-level holdout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tunelens.ml.classifier import Classifier, TrainingSet
from tunelens.ml.frame import FEATURES, materialize_model_frame
from tunelens.ml.splits import IS_TRAIN, SEED, split_by_row

HOLDOUT_REG_PARAM = 0.01


def train_and_score(
    enriched: DataFrame,
    *,
    features: Sequence[str] = FEATURES,
    seed: int = SEED,
    strict: bool = False,
    frame_folder: str | None = None,
) -> DataFrame:
    """Split the model frame 70/30 by row, fit without regularisation, and score both splits.

    A receiver can appear in both splits, so test metrics are optimistic; see
    `experiments.measure_split_leakage`. `frame_folder` stores the model frame and quarantined rows.
    """
    # Enriched rows are distinct, so splitting them first assigns identical model rows independently.
    split_df = split_by_row(enriched, seed=seed)
    model_df = materialize_model_frame(
        split_df, frame_folder, keep=["split"], strict=strict
    )
    return TrainingSet(model_df.filter(IS_TRAIN), features).fit().score(model_df)


def fit_holdout(
    train_df: DataFrame,
    features: Sequence[str] = FEATURES,
    reg_param: float = HOLDOUT_REG_PARAM,
) -> Classifier:
    """Fit the regularised model used to score held-out receivers."""
    return TrainingSet(train_df, features).fit(reg_param)
