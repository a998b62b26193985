"""Statistics for feature selection and drift detection."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.functions.columns import unpivot_columns, alias_expressions
from tunelens.ml.frame import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from tunelens.sources.literals import create_local_dataframe

DRIFT_FEATURES = ("device_type", "tune_status", "status_message", "firmware_version")


def compute_correlations(
    df: DataFrame, columns: Sequence[str] = ("label", *NUMERIC_COLUMNS)
) -> DataFrame:
    """Compute the Pearson correlation for each pair of non-null columns; null if either is constant."""

    def correlation_expr(a: str, b: str) -> str:
        both_vary = f"min({a}) < max({a}) AND min({b}) < max({b})"
        pearson_expr = (
            f"try_divide(covar_pop({a}, {b}), stddev_pop({a}) * stddev_pop({b}))"
        )
        return f"if({both_vary}, least(greatest({pearson_expr}, -1D), 1D), NULL)"

    pair_structs = ", ".join(
        f"struct('{a}', '{b}', count(*), {correlation_expr(a, b)})"
        for a, b in combinations(columns, 2)
    )
    return df.selectExpr(f"array({pair_structs}) AS pairs").selectExpr(
        "inline(pairs) AS (feature_a, feature_b, n_rows, correlation)"
    )


def compute_label_association(
    df: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Compute Pearson's chi-square and Cramer's V between each categorical column and the 0/1 label.

    For a binary label, the statistic can be derived from sums over the levels, which avoids
    collecting a contingency table. Null is treated as a separate level.
    """
    feature_stats = (
        df.selectExpr("label", unpivot_columns(columns, "feature", "level"))
        .groupBy("feature", "level")
        .agg(*alias_expressions(n="count(*)", positive="sum(label)"))
        .groupBy("feature")
        .agg(
            *alias_expressions(
                n_levels="count(*)",
                n_rows="sum(n)",
                rate="sum(positive) / sum(n)",
                mean_squared_rate="sum(positive * positive / n) / sum(n)",
            )
        )
    )
    v_squared_expr = "(mean_squared_rate - rate * rate) / (rate * (1 - rate))"
    is_defined = "n_levels > 1 AND rate > 0 AND rate < 1"
    return (
        create_local_dataframe(df.sparkSession, zip(columns), "feature string")
        .join(feature_stats, "feature", "left")
        .selectExpr(
            "*",
            f"if({is_defined}, least(greatest({v_squared_expr}, 0D), 1D), NULL) AS v_squared",
        )
        .selectExpr(
            "feature",
            "coalesce(n_levels, 0) AS n_levels",
            "coalesce(n_rows, 0) AS n_rows",
            "v_squared * n_rows AS chi_square",
            "sqrt(v_squared) AS cramers_v",
        )
    )


def compute_daily_drift(
    tunes: DataFrame, features: Sequence[str] = DRIFT_FEATURES
) -> DataFrame:
    """Compute each feature's total variation distance between each day and all earlier days.

    Increases and decreases in level proportions cancel out, so the distance is the sum of the
    increases. Only levels present on a day can increase, so absent levels need no zero-filling.
    """
    # One row per calendar day, so an unpartitioned window and a broadcast are safe at any volume.
    daily_totals = (
        tunes.groupBy("landing_day")
        .agg(*alias_expressions(n_tunes="count(*)"))
        .selectExpr("*", "sum(n_tunes) OVER (ORDER BY landing_day) - n_tunes AS n_base")
        .filter("n_base > 0")
    )
    prior_count_expr = (
        "sum(count) OVER (PARTITION BY feature, level ORDER BY landing_day) - count"
    )
    return (
        tunes.selectExpr("landing_day", unpivot_columns(features, "feature", "level"))
        .groupBy("landing_day", "feature", "level")
        .count()
        .selectExpr("*", f"{prior_count_expr} AS earlier")
        .join(F.broadcast(daily_totals), "landing_day")
        .groupBy("landing_day", "feature")
        .agg(
            *alias_expressions(
                n_tunes="sum(count)",
                n_unseen="sum(if(earlier = 0, count, 0))",
                drift="least(sum(greatest(count / n_tunes - earlier / n_base, 0D)), 1D)",
            )
        )
    )
