"""Incrementally classify receivers by scoring their incoming tunes with a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tunelens.functions.columns import alias_expressions
from tunelens.ml.classifier import THRESHOLD, Classifier
from tunelens.ml.frame import ATTRIBUTES, select_model_attributes
from tunelens.operators.joins import skew_aware_join
from tunelens.plans.tunes import flatten, linear_tunes
from tunelens.schemas import TUNE_FIELDS
from tunelens.sources.tables import Table
from tunelens.sources.workspace import materialize
from tunelens.streaming.runtime import start

_SCHEMA = "receiver_id string, n_scored bigint, probability_sum double, batch_id bigint"


def start_receiver_verdicts(
    events: DataFrame,
    profiles: DataFrame,
    model: Classifier,
    output: str,
    trigger_interval: str | None = None,
    compact_after: int = 20,
) -> StreamingQuery:
    """Start a stream that scores each linear tune with each distinct profile of its receiver.

    Each batch appends score totals only for its own receivers. Once `compact_after` partitions
    accumulate they are compacted into one, so read and write costs do not grow with batch count.
    """
    lookup = materialize(profiles.distinct())

    def score_batch(tunes: DataFrame, batch_id: int) -> None:
        table = _table(tunes.sparkSession, output)
        committed_batches = table.partitions()
        if str(batch_id) in committed_batches:
            return
        joined = skew_aware_join(tunes, lookup, ["receiver_id"], salt_by=["latency"])
        features = select_model_attributes(joined, ["receiver_id"])
        scores = model.score(features).selectExpr(
            "receiver_id", "1L AS n_scored", "probability AS probability_sum"
        )
        batches_to_compact = (
            committed_batches if len(committed_batches) >= compact_after else []
        )
        totals = _sum_scores_by_receiver(
            scores.unionByName(table.read(batches_to_compact).drop("batch_id"))
        )
        table.commit(
            totals.selectExpr("*", f"{batch_id}L AS batch_id"),
            covering=[batch_id],
            dropping=batches_to_compact,
        )

    scorable = linear_tunes(flatten(events)).filter("latency IS NOT NULL")
    tune_stream = scorable.selectExpr(
        "receiver_id", *(c for c in TUNE_FIELDS if c in ATTRIBUTES)
    )
    return start(
        events.sparkSession,
        tune_stream.writeStream.foreachBatch(score_batch),
        output,
        trigger_interval,
    )


def read_receiver_verdicts(spark: SparkSession, output: str) -> DataFrame:
    """Read each receiver's score count, mean probability and test-device flag."""
    return (
        _sum_scores_by_receiver(_table(spark, output).read())
        .selectExpr(
            "receiver_id", "n_scored", "probability_sum / n_scored AS mean_probability"
        )
        .selectExpr("*", f"mean_probability > {THRESHOLD}D AS flagged")
    )


def _sum_scores_by_receiver(partial_sums: DataFrame) -> DataFrame:
    return partial_sums.groupBy("receiver_id").agg(
        *alias_expressions(
            n_scored="sum(n_scored)", probability_sum="sum(probability_sum)"
        )
    )


def _table(spark: SparkSession, output: str) -> Table:
    return Table(spark, f"{output}/verdicts", "batch_id", schema=_SCHEMA)
