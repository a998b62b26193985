"""Audience metrics: network reach, channel audience and high-volume receivers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.functions.columns import alias_expressions
from tunelens.functions.measures import HAS_RECEIVER, IS_SUCCESS
from tunelens.functions.times import epoch_microsecond, from_epoch_second
from tunelens.operators.joins import skew_aware_join
from tunelens.operators.ordered import with_running_sums
from tunelens.plans.tunes import is_linear, with_exclusion_flag
from tunelens.sources.workspace import materialize

# 2^14 buckets: at most 16 KB per sketch, with a standard error of 0.8%.
_SKETCH_LG_CONFIG_K = 14

_MICROS_PER_MINUTE = 60 * 10**6


def reach_sketches(tunes: DataFrame) -> DataFrame:
    """Count successful tunes and build a HyperLogLog sketch of receivers per network and day."""
    return (
        tunes.filter(f"{IS_SUCCESS} AND {HAS_RECEIVER}")
        .groupBy("company_name", "landing_day")
        .agg(
            *alias_expressions(
                n_tunes="count(*)",
                receivers=f"hll_sketch_agg(receiver_id, {_SKETCH_LG_CONFIG_K})",
            )
        )
    )


def estimate_network_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct receivers per network and day. A null day marks the all-days rollup."""
    grouping_sets = [["company_name", "landing_day"], ["company_name"]]
    return sketches.groupingSets(grouping_sets, "company_name", "landing_day").agg(
        *alias_expressions(
            n_tunes="sum(n_tunes)",
            reach="hll_sketch_estimate(hll_union_agg(receivers))",
        )
    )


def find_high_volume_receivers(
    events: DataFrame, exclusions: DataFrame, share_denominator: int = 500
) -> DataFrame:
    """Find receivers with at least `1 / share_denominator` of a day's events. Counts are exact."""
    identified_events = events.filter(HAS_RECEIVER)
    # One row per calendar day, so it is small enough to broadcast at any volume.
    daily_totals = F.broadcast(
        identified_events.groupBy("landing_day").agg(
            *alias_expressions(n_day="count(*)")
        )
    )
    heavy_hitters = (
        identified_events.groupBy("landing_day", "receiver_id")
        .agg(*alias_expressions(est_events="count(*)"))
        .join(daily_totals, "landing_day")
        .filter(f"est_events * {share_denominator} >= n_day")
    )
    return with_exclusion_flag(heavy_hitters, exclusions).select(
        *heavy_hitters.columns, "listed"
    )


def build_viewing_intervals(
    events: DataFrame, exclusions: DataFrame, max_minutes: int = 30
) -> DataFrame:
    """Build production receivers' viewing intervals, with `since` and `until` in microseconds.

    An interval starts at a successful linear tune and ends at the receiver's next event of any
    kind, capped at `max_minutes`. Start-time ties go to the greatest event ID, then channel.
    """
    max_micros = max_minutes * _MICROS_PER_MINUTE
    is_viewing_start = is_linear() & F.expr(f"{IS_SUCCESS} AND raw_url IS NOT NULL")
    channel_candidate = F.struct(
        "event_id", F.substring_index("raw_url", "?", 1).alias("channel")
    )
    timestamped_events = events.filter(
        f"{HAS_RECEIVER} AND event_time IS NOT NULL"
    ).select(
        "receiver_id",
        F.expr(epoch_microsecond("event_time")).alias("since"),
        F.when(is_viewing_start, channel_candidate).alias("choice"),
    )
    excluded_ids = exclusions.select("receiver_id").distinct()
    # Partition by time slot to avoid sorting a high-volume receiver's full history. Only an event
    # in the same slot, or the first event of the next slot, can end an interval early.
    slotted_events = (
        skew_aware_join(
            timestamped_events,
            excluded_ids,
            ["receiver_id"],
            "left_anti",
            salt_by=["since"],
        )
        .groupBy("receiver_id", "since")
        .agg(*alias_expressions(channel="max(choice).channel"))
        .selectExpr("*", f"since - pmod(since, {max_micros}) AS slot")
    )
    next_slot_first_events = (
        slotted_events.groupBy("receiver_id", "slot")
        .agg(*alias_expressions(since="min(since)"))
        .withColumn("slot", F.col("slot") - max_micros)
    )
    next_event_time = "lead(since) OVER (PARTITION BY receiver_id, slot ORDER BY since)"
    return (
        slotted_events.unionByName(next_slot_first_events, allowMissingColumns=True)
        .selectExpr(
            "* EXCEPT (slot)",
            f"least({next_event_time}, since + {max_micros}) AS until",
        )
        .filter("channel IS NOT NULL")
    )


def channel_audience(intervals: DataFrame, window_minutes: int = 15) -> DataFrame:
    """Compute receiver count, viewing time and peak concurrency per channel and tumbling window."""
    window_micros = window_minutes * _MICROS_PER_MINUTE
    keys = ["channel", "opens"]
    window_starts = f"explode(sequence(since - pmod(since, {window_micros}), until - 1, {window_micros})) AS opens"
    overlaps = materialize(
        intervals.selectExpr("*", window_starts).selectExpr(
            *keys,
            "receiver_id",
            "greatest(since, opens) AS since",
            f"least(until, opens + {window_micros}) AS until",
        )
    )
    totals = overlaps.groupBy(*keys).agg(
        *alias_expressions(
            n_receivers="count(DISTINCT receiver_id)",
            viewing_seconds="sum(until - since) / 1e6",
        )
    )
    concurrency_deltas = (
        overlaps.selectExpr(*keys, "stack(2, since, 1, until, -1) AS (moment, change)")
        .groupBy(*keys, "moment")
        .agg(*alias_expressions(change="sum(change)"))
    )
    peak_concurrency = (
        with_running_sums(concurrency_deltas, keys, ["moment"], {"viewing": "change"})
        .groupBy(*keys)
        .agg(*alias_expressions(peak_receivers="max(viewing_so_far)"))
    )
    return totals.join(peak_concurrency, keys).selectExpr(
        "channel",
        f"{from_epoch_second('opens div 1000000')} AS window_start",
        "n_receivers",
        "viewing_seconds",
        "peak_receivers",
    )
