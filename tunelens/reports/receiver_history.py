"""Per-receiver history: failure streaks and firmware validity periods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.functions.columns import alias_expressions
from tunelens.functions.measures import IS_FAILURE, HAS_RECEIVER, N_FAILURES
from tunelens.operators.ordered import with_running_sums, find_consecutive_runs
from tunelens.schemas import EVENT_DEDUP_COLUMNS


def failure_streaks(tunes: DataFrame, min_length: int = 3) -> DataFrame:
    """Find streaks of at least `min_length` failed tunes after deduplicating redelivered events."""
    attempts = (
        tunes.filter(f"{HAS_RECEIVER} AND event_time IS NOT NULL")
        .selectExpr(*EVENT_DEDUP_COLUMNS)
        .distinct()
        .selectExpr("receiver_id", "event_time", "event_id", f"{IS_FAILURE} AS failed")
    )
    order_by = ["event_time", F.asc_nulls_last("event_id"), F.desc("failed")]
    runs = find_consecutive_runs(
        attempts, "receiver_id", order_by, "failed", "event_time", {"length": "1"}
    )
    streaks = runs.filter(f"failed AND length >= {min_length}")
    return with_running_sums(
        streaks, ["receiver_id"], ["run_no"], {"streaks": "1"}
    ).selectExpr(
        "receiver_id",
        "int(streaks_so_far) AS streak_no",
        "first_time",
        "last_time",
        "length AS n_failures",
        "next_time AS ended_at",
    )


def firmware_history(events: DataFrame) -> DataFrame:
    """Build each receiver's SCD Type 2 firmware history. A rollback starts a new period."""
    counts_by_timestamp = (
        events.filter(
            f"{HAS_RECEIVER} AND event_time IS NOT NULL AND firmware_version IS NOT NULL"
        )
        .groupBy("receiver_id", "event_time", "firmware_version")
        .agg(*alias_expressions(n_tunes="count(*)", n_failures=N_FAILURES))
    )
    periods = find_consecutive_runs(
        counts_by_timestamp,
        "receiver_id",
        ["event_time", "firmware_version"],
        "firmware_version",
        "event_time",
        {"n_tunes": "n_tunes", "n_failures": "n_failures"},
    )
    return periods.selectExpr(
        "receiver_id",
        "int(run_no) AS period_no",
        "firmware_version",
        "previous_value AS previous_version",
        "first_time AS valid_from",
        "next_time AS valid_to",
        "n_tunes",
        "n_failures",
    )


def firmware_change_effect(periods: DataFrame) -> DataFrame:
    """Compare the same receivers' failure rates just before and after each firmware change.

    A fleet-wide comparison would be confounded by which devices run each version.
    """
    previous_periods = periods.selectExpr(
        "receiver_id",
        "period_no + 1 AS period_no",
        "n_tunes AS tunes_before",
        "n_failures AS failures_before",
    )
    return (
        periods.join(previous_periods, ["receiver_id", "period_no"])
        .groupBy("previous_version", "firmware_version")
        .agg(
            *alias_expressions(
                n_changes="count(*)",
                n_receivers="count(DISTINCT receiver_id)",
                tunes_before="sum(tunes_before)",
                tunes_after="sum(n_tunes)",
                failure_rate_before="sum(failures_before) / sum(tunes_before)",
                failure_rate_after="sum(n_failures) / sum(n_tunes)",
            )
        )
    )
