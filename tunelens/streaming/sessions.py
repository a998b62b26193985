"""Group each receiver's tunes into viewing sessions, split on gaps longer than 30 minutes.

Spark's `session_window` emits a session only after it closes. This table also includes open
sessions, so each micro-batch merges its tunes into the stored sessions they could affect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tunelens.functions.columns import alias_expressions
from tunelens.functions.measures import IS_FAILURE, HAS_RECEIVER
from tunelens.functions.times import (
    HOUR,
    IS_TIMELY,
    TIMELINESS_TOLERANCE_SECONDS,
    epoch_second,
    time_bucket,
)
from tunelens.plans.tunes import flatten, linear_tunes
from tunelens.sources.tables import Table
from tunelens.streaming.runtime import start

GAP_SECONDS = 30 * 60

# Partitioned by `ended_before`: an exclusive, hour-aligned bound on session end, in epoch seconds.
_SCHEMA = """
    receiver_id string, session_start timestamp_ntz, session_end timestamp_ntz, n_tunes bigint,
    n_failures bigint, ended_before bigint
"""
_OPEN_SESSION_SENTINEL = 2**62

_MERGE_AGGREGATES = {
    "session_start": "min(session_start)",
    "session_end": "max(session_end)",
    "n_tunes": "sum(n_tunes)",
    "n_failures": "sum(n_failures)",
}


def start_viewing_sessions(
    events: DataFrame, output: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that merges timely tunes into the sessions table.

    When batches arrive in landing order, only the last few hours of sessions are rewritten. An
    out-of-order batch rewrites older partitions as needed, so the result is the same.
    """

    def upsert_batch(tunes: DataFrame, batch_id: int) -> None:
        table = _table(tunes.sparkSession, output)
        if batch_id <= table.notes().get("batch_id", -1):
            return
        min_event_time, max_landing_time = tunes.selectExpr(
            epoch_second("min(event_time)"), epoch_second("max(landed_at)")
        ).first()
        if min_event_time is None:
            return
        closed_cutoff = (
            (max_landing_time - TIMELINESS_TOLERANCE_SECONDS - GAP_SECONDS)
            // HOUR
            * HOUR
        )
        lower_bound = min(min_event_time - GAP_SECONDS, closed_cutoff)
        affected_partitions = [
            partition
            for partition in table.partitions()
            if int(partition) >= lower_bound
        ]
        sessions = merge_sessions(
            tunes, table.read(affected_partitions).drop("ended_before")
        )
        partition_expr = f"if({epoch_second('session_end')} < {closed_cutoff}, {closed_cutoff}, {_OPEN_SESSION_SENTINEL})"
        table.commit(
            sessions.selectExpr("*", f"{partition_expr} AS ended_before"),
            dropping=affected_partitions,
            notes={"batch_id": batch_id},
        )

    timely = linear_tunes(flatten(events)).filter(f"{HAS_RECEIVER} AND {IS_TIMELY}")
    tune_stream = timely.select("receiver_id", "event_time", "landed_at", "tune_status")
    return start(
        events.sparkSession,
        tune_stream.writeStream.foreachBatch(upsert_batch),
        output,
        trigger_interval,
    )


def read_viewing_sessions(spark: SparkSession, output: str) -> DataFrame:
    """Read all sessions, including those still open."""
    return _table(spark, output).read().drop("ended_before")


def merge_sessions(tunes: DataFrame, sessions: DataFrame) -> DataFrame:
    """Merge new tunes into existing sessions, combining any sessions they connect.

    Tunes in the same `GAP_SECONDS` bucket share a session, so they are pre-aggregated before the
    shuffle. The window then processes at most two buckets per receiver-hour, regardless of volume.
    """
    partial_sessions = (
        tunes.selectExpr(
            "receiver_id",
            "event_time AS session_start",
            "event_time AS session_end",
            "1L AS n_tunes",
            f"bigint({IS_FAILURE}) AS n_failures",
        )
        .groupBy(
            "receiver_id",
            *alias_expressions(slot=time_bucket("session_start", GAP_SECONDS)),
        )
        .agg(*alias_expressions(**_MERGE_AGGREGATES))
        .drop("slot")
    )
    window_spec = "PARTITION BY receiver_id ORDER BY session_start"
    previous_max_end = f"max(session_end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        partial_sessions.unionByName(sessions)
        .selectExpr(
            "*",
            f"session_start > {previous_max_end} + INTERVAL {GAP_SECONDS} SECONDS AS after_gap",
        )
        .selectExpr("*", f"count_if(after_gap) OVER ({window_spec}) AS session_no")
        .groupBy("receiver_id", "session_no")
        .agg(*alias_expressions(**_MERGE_AGGREGATES))
        .drop("session_no")
    )


def _table(spark: SparkSession, output: str) -> Table:
    return Table(spark, f"{output}/sessions", "ended_before", schema=_SCHEMA)
