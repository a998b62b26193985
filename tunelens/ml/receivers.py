"""Receiver-level features, scoring and score explanations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.functions.columns import unpivot_columns, alias_expressions
from tunelens.functions.measures import (
    HAS_RECEIVER,
    N_FAILURES,
    HAS_STARTED,
    null_if_negative,
)
from tunelens.functions.text import trimmed_or_null
from tunelens.ml.classifier import Classifier
from tunelens.ml.splits import IS_TRAIN, split_by_key
from tunelens.ml.training import fit_holdout
from tunelens.plans.tunes import with_exclusion_flag
from tunelens.sources.workspace import materialize

_CATEGORICAL_FEATURES = ("device_type", "firmware_version")
_COUNT_FEATURES = ("n_tunes", "n_urls", "n_startups")
_TIMING_FEATURES = ("mean_latency", "mean_startup_time", "mean_network_time")
_RATIO_FEATURES = ("failure_share", "night_share", "startup_success_share")

_NIGHT_END_HOUR = 6


def receiver_features(
    tunes: DataFrame, telemetry: DataFrame, exclusions: DataFrame
) -> DataFrame:
    """Build tune and start-up features per receiver in `tunes`, labelled by the exclusion list."""
    identified_tunes = tunes.filter(HAS_RECEIVER)
    tune_stats = identified_tunes.groupBy("receiver_id").agg(
        *alias_expressions(
            n_tunes="count(*)",
            failure_share=f"{N_FAILURES} / count(*)",
            mean_latency=f"avg({null_if_negative('latency')})",
            n_urls="count(DISTINCT raw_url)",
            night_share=f"avg(double(hour(event_time) < {_NIGHT_END_HOUR}))",
        )
    )
    startup_stats = telemetry.groupBy("receiver_id").agg(
        *alias_expressions(
            n_startups="count(*)",
            mean_startup_time=f"avg({null_if_negative('total_startup_time')})",
            mean_network_time=f"avg({null_if_negative('total_network_time')})",
            startup_success_share=f"avg(double({HAS_STARTED}))",
        )
    )
    features_df = (
        _most_common_device_values(identified_tunes)
        .join(tune_stats, "receiver_id", "right")
        .join(startup_stats, "receiver_id", "left")
        .fillna({"n_startups": 0})
    )
    return with_exclusion_flag(features_df, exclusions)


def score_behaviour(features_df: DataFrame) -> DataFrame:
    """Fit a `listed` classifier on the training split of `receiver_features` and score all receivers.

    Counts and timings are log-transformed so that one high-volume outlier does not dominate the
    feature scale. Missing numeric values are imputed with the training mean.
    """
    prepared_df = features_df.selectExpr(
        "receiver_id",
        "listed",
        "double(listed) AS label",
        *(f"{trimmed_or_null(name)} AS {name}" for name in _CATEGORICAL_FEATURES),
        *(f"log1p({name}) AS {name}" for name in (*_COUNT_FEATURES, *_TIMING_FEATURES)),
        *_RATIO_FEATURES,
    )
    split_df = materialize(split_by_key(prepared_df))
    numeric_features = (*_COUNT_FEATURES, *_TIMING_FEATURES, *_RATIO_FEATURES)
    train_means = split_df.filter(IS_TRAIN).selectExpr(
        *(f"coalesce(avg({c}), 0D) AS {c}" for c in numeric_features)
    )
    imputed_df = split_df.fillna(train_means.first().asDict())
    model = fit_holdout(
        imputed_df.filter(IS_TRAIN), (*_CATEGORICAL_FEATURES, *numeric_features)
    )
    return model.score(imputed_df).select(
        "receiver_id", "listed", "split", "probability"
    )


def get_suspected_test_devices(
    scored_df: DataFrame, exclusions: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the top receivers by mean score, omitting those labelled or listed as test devices."""
    candidates = (
        scored_df.filter(HAS_RECEIVER)
        .groupBy("receiver_id")
        .agg(
            *alias_expressions(
                score="avg(probability)", n_rows="count(*)", labelled="any(label = 1)"
            )
        )
        .filter("NOT labelled")
        .join(exclusions.distinct(), "receiver_id", "left_anti")
    )
    return (
        candidates.orderBy(F.desc("score"), "receiver_id")
        .limit(top_n)
        .selectExpr(
            "receiver_id",
            "row_number() OVER (ORDER BY score DESC, receiver_id) AS place",
            "score",
            "n_rows",
        )
    )


def explain_scores(model: Classifier, df: DataFrame) -> DataFrame:
    """Compute feature contributions to each receiver's mean log odds, relative to the training mean.

    `df` must have a receiver-level `split`. The result is empty unless training included both labels.
    """
    terms = model.terms()
    encoded_df = model.look_up(df.filter(F.lit(model.saw_both_labels)))
    receiver_means = materialize(
        encoded_df.groupBy("receiver_id", "split").agg(
            *alias_expressions(n_rows="count(*)"),
            *(F.avg(term).alias(name) for name, term in terms.items()),
        )
    )
    weighted_mean_exprs = (
        f"nvl(sum({name} * n_rows) / sum(n_rows), 0) AS {name}" for name in terms
    )
    train_means = (
        receiver_means.filter(IS_TRAIN)
        .selectExpr(*weighted_mean_exprs)
        .first()
        .asDict()
    )
    intercept = F.lit(model.intercept).cast("double")
    contribution_exprs = (
        f"struct({train_means[name]!r}D - {name} AS fall, '{name}' AS feature)"
        for name in terms
    )
    return receiver_means.select(
        "receiver_id",
        "n_rows",
        sum(map(F.col, terms), intercept).alias("log_odds"),
        (intercept + sum(train_means.values())).alias("base_log_odds"),
        F.expr(
            f"posexplode(sort_array(array({', '.join(contribution_exprs)}))) AS (position, pull)"
        ),
    ).selectExpr(
        "receiver_id",
        "pull.feature",
        "n_rows",
        "0 - pull.fall AS contribution",
        "position + 1 AS place",
        "log_odds",
        "base_log_odds",
    )


def _most_common_device_values(tunes: DataFrame) -> DataFrame:
    """Return each receiver's most frequent non-null device type and firmware (smallest on ties)."""
    mode_exprs = {
        name: f"(min(struct(-count, value)) FILTER (WHERE attribute = '{name}')).value"
        for name in _CATEGORICAL_FEATURES
    }
    return (
        tunes.selectExpr(
            "receiver_id", unpivot_columns(_CATEGORICAL_FEATURES, "attribute", "value")
        )
        .filter("value IS NOT NULL")
        .groupBy("receiver_id", "attribute", "value")
        .count()
        .groupBy("receiver_id")
        .agg(*alias_expressions(**mode_exprs))
    )
