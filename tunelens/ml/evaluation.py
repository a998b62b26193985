"""Evaluation metrics for scored DataFrames with `label`, `probability` and `prediction` columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tunelens.functions.columns import unpivot_columns, alias_expressions
from tunelens.operators.ordered import with_running_sums

CONFUSION_SCHEMA = (
    "label double, prediction double, n bigint, n_test bigint, accuracy double"
)
FAIRNESS_FEATURES = ("ethnic_roll_up", "state", "device_type")

# Clip probabilities to [1e-6, 1 - 1e-6] to avoid infinite log loss at 0 and 1.
_CLIPPED_PROBABILITY = "least(greatest(probability, 1e-6), 1 - 1e-6)"
_MEAN_LOG_LOSS = f"-sum(positive * ln({_CLIPPED_PROBABILITY}) + negative * ln(1 - {_CLIPPED_PROBABILITY})) / sum(positive + negative)"


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Return all four confusion matrix cells, even if empty, with the total count and accuracy."""
    cells = ", ".join(
        f"struct({label}D, {predicted}D, count_if(label = {label} AND prediction = {predicted}))"
        for label in (0, 1)
        for predicted in (0, 1)
    )
    return scored.selectExpr(
        f"array({cells}) AS cells",
        "count(prediction) AS n_test",
        "avg(double(label = prediction)) AS accuracy",
    ).selectExpr("inline(cells) AS (label, prediction, n)", "n_test", "accuracy")


def threshold_curve(scored: DataFrame) -> DataFrame:
    """Compute precision, recall and false positive rate at thresholds of 1%, 2%, ... 99%.

    A row is predicted positive if its probability exceeds the threshold. Rows are aggregated once
    into a histogram by the number of thresholds they exceed, so each point on the curve is a sum
    over at most 100 bins.
    """
    nearest_pct = "int(rint(probability * 100))"
    thresholds_exceeded = f"{nearest_pct} - int(probability <= {nearest_pct} / 100)"
    histogram = scored.groupBy(*alias_expressions(exceeded=thresholds_exceeded)).agg(
        *alias_expressions(
            positive="count_if(label = 1)", negative="count_if(label = 0)"
        )
    )

    def sum_bins(count_field: str, condition: str = "true") -> str:
        return f"aggregate(bins, 0L, (n, bin) -> n + if({condition}, bin.{count_field}, 0))"

    is_predicted_positive = "bin.exceeded >= threshold_pct"
    return (
        histogram.selectExpr("collect_list(struct(*)) AS bins")
        .selectExpr("bins", "explode(sequence(1, 99)) AS threshold_pct")
        .selectExpr(
            "threshold_pct",
            f"{sum_bins('positive')} AS n_positive",
            f"{sum_bins('negative')} AS n_negative",
            f"{sum_bins('positive', is_predicted_positive)} AS tp",
            f"{sum_bins('negative', is_predicted_positive)} AS fp",
        )
        .selectExpr(
            "*",
            "try_divide(tp, tp + fp) AS precision",
            "try_divide(tp, n_positive) AS recall",
            "try_divide(fp, n_negative) AS false_positive_rate",
        )
    )


def calibration_curve(scored: DataFrame, bands: int = 10) -> DataFrame:
    """Compute the mean probability and observed positive rate in equal-width probability bins.

    Bins are numbered from 0. For a well-calibrated model, the two values agree in every bin.
    """
    band_expr = f"int(if(probability = 1, {bands - 1}, probability * {bands}))"
    return scored.groupBy(*alias_expressions(band=band_expr)).agg(
        *alias_expressions(
            n_rows="count(*)",
            n_receivers="count(DISTINCT receiver_id)",
            mean_probability="avg(probability)",
            positive_share="avg(label)",
        )
    )


def error_rates(
    scored: DataFrame, features: Sequence[str] = FAIRNESS_FEATURES
) -> DataFrame:
    """Compute false positive and false negative rates per feature level to assess fairness."""
    return (
        scored.selectExpr("*", unpivot_columns(features, "feature", "level"))
        .groupBy("feature", "level")
        .agg(
            *alias_expressions(
                n_rows="count(*)",
                n_positive="count_if(label = 1)",
                mean_probability="avg(probability)",
                false_positive_rate="avg(prediction) FILTER (WHERE label = 0)",
                false_negative_rate="avg(1 - prediction) FILTER (WHERE label = 1)",
            )
        )
    )


def log_loss(scored: DataFrame, by: str, copies: str = "1") -> DataFrame:
    """Compute mean log loss (natural log) per `by` group, with `copies` as the frequency weight."""
    return (
        _select_label_weights(scored, by, copies)
        .groupBy(by)
        .agg(*alias_expressions(log_loss=_MEAN_LOG_LOSS))
    )


def loss_and_auc(scored: DataFrame, by: str, copies: str = "1") -> DataFrame:
    """Compute log loss and exact ROC AUC per group. AUC is null unless both classes are present.

    AUC requires sorted scores. The sort runs across balanced partitions rather than in one task.
    """
    per_score = (
        _select_label_weights(scored, by, copies)
        .groupBy(by, "probability")
        .agg(*alias_expressions(positive="sum(positive)", negative="sum(negative)"))
    )
    mann_whitney_u = "sum(positive * (negatives_so_far - negative / 2))"
    return (
        with_running_sums(per_score, [by], ["probability"], {"negatives": "negative"})
        .groupBy(by)
        .agg(
            *alias_expressions(
                log_loss=_MEAN_LOG_LOSS,
                auc=f"try_divide({mann_whitney_u}, sum(positive) * sum(negative))",
            )
        )
    )


def _select_label_weights(scored: DataFrame, by: str, copies: str) -> DataFrame:
    return scored.selectExpr(
        by,
        "probability",
        f"label * {copies} AS positive",
        f"(1 - label) * {copies} AS negative",
    )
