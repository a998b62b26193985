"""Compare split strategies, regularisation strengths and feature sets using concurrent fits."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame, Row

from tunelens.functions.columns import alias_expressions
from tunelens.ml.classifier import Classifier, Fanout, TrainingSet
from tunelens.ml.encoding import Encoder, fit_encoder
from tunelens.ml.evaluation import log_loss, loss_and_auc
from tunelens.ml.frame import FEATURES
from tunelens.ml.splits import IS_TEST, IS_TRAIN, hash_value, split_by_key
from tunelens.ml.training import HOLDOUT_REG_PARAM
from tunelens.operators.joins import skew_aware_join, union_all
from tunelens.plans.enrichment import combine_telemetry
from tunelens.schemas import TELEMETRY
from tunelens.session import run_concurrently
from tunelens.sources.literals import create_local_dataframe
from tunelens.sources.workspace import materialize

FEATURE_GROUPS = {
    "none": (),
    "tune": ("device_type", "tune_status", "status_message", "latency"),
    "place": ("state", "city"),
    "billing": ("courtesy_ind", "total_payment"),
    "ethnicity": ("ethnic_roll_up",),
    "dwelling": ("dwell_type", "number_of_adults_unit", "demo_fiber"),
}

_METRICS_SCHEMA = (
    "vector_size int, n_train bigint, n_test bigint, log_loss double, auc double"
)


@dataclass(frozen=True)
class Trial:
    """Experiment inputs: a dataset with a `split` column, its features and frequency weights."""

    rows: DataFrame
    features: Sequence[str] | Encoder = FEATURES
    copies: str = "1"
    fanout: Fanout | None = None

    def training_set(self) -> TrainingSet:
        return TrainingSet(
            self.rows.filter(IS_TRAIN), self.features, self.copies, self.fanout
        )

    def sizes(self) -> tuple[int, int]:
        """Return the train and test row counts, weighted by `copies`."""
        count_exprs = (
            f"coalesce(sum(if({split_filter}, {self.copies}, 0)), 0)"
            for split_filter in (IS_TRAIN, IS_TEST)
        )
        return tuple(self.rows.selectExpr(*count_exprs).first())

    def test_scores(self, model: Classifier) -> DataFrame:
        scored = model.score(self.rows.filter(IS_TEST), self.fanout)
        return scored.selectExpr("label", "probability", f"{self.copies} AS copies")


@dataclass(frozen=True)
class TrialResult:
    """Test set results for one fit. Metrics are None unless the training set has both classes."""

    vector_size: int
    n_train: int
    n_test: int
    log_loss: float | None = None
    auc: float | None = None

    @property
    def quality(self) -> tuple[float | None, float | None]:
        """Log loss and AUC, or (None, None) unless the test set also has both classes."""
        return (None, None) if self.auc is None else (self.log_loss, self.auc)


def run_trials(
    trials: Sequence[Trial],
    penalties: Sequence[float] = (HOLDOUT_REG_PARAM,),
    metric_fn: Callable[[DataFrame, str, str], DataFrame] = loss_and_auc,
) -> list[TrialResult]:
    """Fit every trial with every penalty and return results ordered by trial, then penalty.

    Each trial is encoded once, and all fits are evaluated in a single query.
    """
    spark = trials[0].rows.sparkSession
    sizes = run_concurrently(spark, Trial.sizes, trials)
    training_sets = run_concurrently(spark, Trial.training_set, trials)

    def fit_and_score(fit_id: int) -> tuple[Classifier, DataFrame]:
        trial_index, penalty_index = divmod(fit_id, len(penalties))
        model = training_sets[trial_index].fit(penalties[penalty_index])
        return model, trials[trial_index].test_scores(model).selectExpr(
            "*", f"{fit_id} AS fit"
        )

    fits = run_concurrently(spark, fit_and_score, range(len(trials) * len(penalties)))
    metrics_df = metric_fn(union_all(scores for _, scores in fits), "fit", "copies")
    metrics_by_fit = {
        row.pop("fit"): row for row in map(Row.asDict, metrics_df.collect())
    }
    return [
        TrialResult(
            model.encoder.size,
            *sizes[fit_id // len(penalties)],
            **(metrics_by_fit.get(fit_id, {}) if model.saw_both_labels else {}),
        )
        for fit_id, (model, _) in enumerate(fits)
    ]


def measure_split_leakage(df: DataFrame) -> DataFrame:
    """Compare holdout metrics and leakage between receiver-level and row-level splits."""
    split_keys = {"receiver": "receiver_id", "row": "concat(receiver_id, ':', latency)"}
    trials = [Trial(split_by_key(df, key)) for key in split_keys.values()]
    rows = [
        (
            scheme,
            result.n_train,
            result.n_test,
            _count_leaked_rows(trial.rows),
            *result.quality,
        )
        for scheme, trial, result in zip(
            split_keys, trials, run_trials(trials), strict=True
        )
    ]
    schema = """
        scheme string, n_train bigint, n_test bigint, n_leaked bigint, log_loss double, auc double
    """
    return create_local_dataframe(df.sparkSession, rows, schema)


def cross_validate(
    df: DataFrame, penalties: Sequence[float] = (0.001, 0.01, 0.1), n_folds: int = 3
) -> DataFrame:
    """Return log loss per penalty and fold, using k-fold cross-validation grouped by receiver.

    `is_best` marks the penalty with the lowest mean loss; ties go to the larger penalty.
    """
    fold_expr = f"{hash_value('receiver_id')} % {n_folds}"
    trials = [
        Trial(df.selectExpr("*", f"if({fold_expr} = {fold}, 'test', 'train') AS split"))
        for fold in range(n_folds)
    ]
    fold_penalty_pairs = product(range(n_folds), penalties)
    results = dict(
        zip(fold_penalty_pairs, run_trials(trials, penalties, log_loss), strict=True)
    )

    losses: dict[float, list[float]] = {}
    for (_, penalty), result in results.items():
        if result.log_loss is not None:
            losses.setdefault(penalty, []).append(result.log_loss)
    best_penalty = min(
        losses, key=lambda penalty: (fmean(losses[penalty]), -penalty), default=None
    )

    rows = [
        (
            penalty,
            fold,
            result.n_train,
            result.n_test,
            result.log_loss,
            penalty == best_penalty,
        )
        for (fold, penalty), result in results.items()
    ]
    schema = """
        penalty double, fold int, n_train bigint, n_test bigint, log_loss double, is_best boolean
    """
    return create_local_dataframe(df.sparkSession, rows, schema)


def run_feature_ablation(
    df: DataFrame, groups: Mapping[str, Sequence[str]] = FEATURE_GROUPS
) -> DataFrame:
    """Refit the model with each feature group removed and return the holdout metrics."""
    split_df = split_by_key(df)
    encoder = fit_encoder(split_df.filter(IS_TRAIN), FEATURES)
    trials = {
        group: Trial(
            split_df, encoder.of([name for name in FEATURES if name not in dropped])
        )
        for group, dropped in groups.items()
    }
    return _compare_trials(trials, "dropped")


def measure_telemetry_lift(df: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Compare models with and without telemetry features on the many-to-many telemetry join.

    Duplicate rows are aggregated into one row with a count before the join. Without telemetry
    features, a receiver's startups are all identical, so the baseline needs no fan-out. The
    baseline also supplies the row counts and category levels for the telemetry trial, whose join
    runs once for the train split and once for the test split.
    """
    numeric_cols = TELEMETRY.numeric_columns
    startups = materialize(
        telemetry.groupBy("receiver_id", *numeric_cols).agg(
            *alias_expressions(n_startups="count(*)")
        )
    )
    startups_per_receiver = startups.groupBy("receiver_id").agg(
        *alias_expressions(
            n_startups="sum(n_startups)", squared_startups="sum(pow(n_startups, 2))"
        )
    )
    tunes = df.groupBy("receiver_id", "label", *FEATURES).agg(
        *alias_expressions(n_tunes="count(*)")
    )
    base_df = skew_aware_join(
        materialize(tunes), startups_per_receiver, ["receiver_id"], salt_by=["latency"]
    )
    base_df = materialize(split_by_key(base_df))
    encoder = fit_encoder(base_df.filter(IS_TRAIN), FEATURES)

    def join_startups(tunes_df: DataFrame, rows_per_task: int) -> DataFrame:
        return combine_telemetry(
            materialize(tunes_df.drop("n_startups")), startups, rows_per_task
        )

    fanout = Fanout(join_startups, squared_copies="pow(n_tunes, 2) * squared_startups")
    copies = "n_tunes * n_startups"
    trials = {
        "base": Trial(base_df, encoder, copies),
        "with_telemetry": Trial(
            base_df, encoder.of([*FEATURES, *numeric_cols]), copies, fanout
        ),
    }
    return _compare_trials(trials, "feature_set")


def _compare_trials(trials: Mapping[str, Trial], name_column: str) -> DataFrame:
    results = run_trials(list(trials.values()))
    rows = [
        (name, result.vector_size, result.n_train, result.n_test, *result.quality)
        for name, result in zip(trials, results, strict=True)
    ]
    spark = next(iter(trials.values())).rows.sparkSession
    return create_local_dataframe(
        spark, rows, f"{name_column} string, {_METRICS_SCHEMA}"
    )


def _count_leaked_rows(df: DataFrame) -> int:
    """Count test rows whose receiver also appears in the training set."""
    receivers = df.groupBy("receiver_id").agg(
        *alias_expressions(trained=f"any({IS_TRAIN})", n_test=f"count_if({IS_TEST})")
    )
    return receivers.filter("trained").selectExpr("coalesce(sum(n_test), 0)").first()[0]
