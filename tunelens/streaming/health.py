"""Tune volume, failures and latency per server, aggregated over event-time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tunelens.functions.columns import alias_expressions
from tunelens.functions.measures import (
    N_FAILURES,
    partial_mean_aggregates,
    null_if_negative,
)
from tunelens.functions.times import IS_TIMELY, from_epoch_second, time_bucket
from tunelens.plans.tunes import flatten, linear_tunes
from tunelens.session import cached
from tunelens.sources.tables import Table
from tunelens.streaming.runtime import start

_KEYS = ("timely", "hostname", "window_start", "day")
_SCHEMA = """
    timely boolean, hostname string, window_start timestamp_ntz, day date, n_tunes bigint,
    n_failures bigint, latency_sum double, latency_count bigint, max_latency bigint
"""
_MERGE_AGGREGATES = {
    **{
        name: f"sum({name})"
        for name in ("n_tunes", "n_failures", "latency_sum", "latency_count")
    },
    "max_latency": "max(max_latency)",
}


def start_tune_health(
    events: DataFrame,
    output: str,
    trigger_interval: str | None = None,
    window_seconds: int = 900,
) -> StreamingQuery:
    """Start a stream that maintains windowed aggregates from events arriving in any order.

    Each micro-batch's counts, sums and maxima are merged into the stored windows exactly once.
    No watermark closes a window, so no timely tune is dropped. Untimely tunes are reported only
    as a count, and are windowed by landing time.
    """
    bucket_expr = time_bucket("if(timely, event_time, landed_at)", window_seconds)

    def upsert_batch(tunes: DataFrame, batch_id: int) -> None:
        table = _table(tunes.sparkSession, output)
        if batch_id <= table.notes().get("batch_id", -1):
            return
        updates = tunes.groupBy(*_KEYS).agg(
            *alias_expressions(
                n_tunes="count(*)",
                n_failures=N_FAILURES,
                **partial_mean_aggregates("latency"),
                max_latency=f"max({null_if_negative('latency')})",
            )
        )
        with cached(updates):
            days = [row.day for row in updates.select("day").distinct().collect()]
            windows = (
                table.read(days)
                .unionByName(updates)
                .groupBy(*_KEYS)
                .agg(*alias_expressions(**_MERGE_AGGREGATES))
            )
            table.commit(windows.hint("rebalance", "day"), notes={"batch_id": batch_id})

    tune_stream = (
        linear_tunes(flatten(events))
        .selectExpr("*", f"{IS_TIMELY} AS timely")
        .selectExpr(
            "*",
            f"{from_epoch_second(f'{bucket_expr} * {window_seconds}')} AS window_start",
        )
        .selectExpr("*", "CAST(window_start AS date) AS day")
        .select(*_KEYS, "tune_status", "latency")
    )
    return start(
        events.sparkSession,
        tune_stream.writeStream.foreachBatch(upsert_batch),
        output,
        trigger_interval,
    )


def read_tune_health(spark: SparkSession, output: str) -> DataFrame:
    """Read the metrics for each window with timely tunes. Recent windows may be incomplete."""
    mean_expr = "try_divide(latency_sum, latency_count) AS mean_latency"
    timely = _table(spark, output).read().filter("timely")
    return timely.selectExpr(
        "hostname", "window_start", "n_tunes", "n_failures", mean_expr, "max_latency"
    )


def count_untimely_tunes(spark: SparkSession, output: str) -> int:
    """Count linear tunes whose event time is null or too far from landing time, across all runs."""
    untimely = _table(spark, output).read().filter("NOT timely")
    return untimely.selectExpr("coalesce(sum(n_tunes), 0)").first()[0]


def _table(spark: SparkSession, output: str) -> Table:
    return Table(spark, f"{output}/windows", "day", schema=_SCHEMA)
