"""Player startup time and success rate metrics, computed from telemetry."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tunelens.functions.columns import unpivot_columns, alias_expressions
from tunelens.functions.measures import (
    HAS_RECEIVER,
    HAS_STARTED,
    merge_partial_means,
    partial_mean_aggregates,
)

# Startup phases in chronological order.
PHASES = (
    "load",
    "prepare_to_play",
    "play",
    "drm_ready",
    "decoder_streaming",
    "notify_playing",
)
PLAYER_FLAGS = (
    "is_live_flag",
    "needed_license_flag",
    "did_abr_switch_flag",
    "is_fog_enabled",
)

# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000

_PARTIAL_AGGREGATES = {
    "n_startups": "count(*)",
    "n_started": f"count_if({HAS_STARTED})",
    **partial_mean_aggregates("total_startup_time"),
    **partial_mean_aggregates("total_network_time"),
}
_FINAL_AGGREGATES = {
    "success_rate": "sum(n_started) / sum(n_startups)",
    "mean_startup_time": merge_partial_means("total_startup_time"),
    "mean_network_time": merge_partial_means("total_network_time"),
}


def by_household(telemetry: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute startup success rate and timings by state, dwelling type and fiber availability."""
    household_columns = ("state", "dwell_type", "demo_fiber")
    return (
        telemetry.filter(HAS_RECEIVER)
        .groupBy("receiver_id")
        .agg(*alias_expressions(**_PARTIAL_AGGREGATES))
        .join(
            profiles.select("receiver_id", *household_columns).distinct(), "receiver_id"
        )
        .groupBy(*household_columns)
        .agg(
            *alias_expressions(
                n_startups="sum(n_startups)",
                n_receivers="count(*)",
                **_FINAL_AGGREGATES,
            )
        )
    )


def by_player_flags(telemetry: DataFrame) -> DataFrame:
    """Compute startup success rate and timings over a cube of player flags; null means all values.

    Pre-aggregating at the finest grain avoids expanding each input record sixteen times.
    """
    return (
        telemetry.groupBy(*PLAYER_FLAGS)
        .agg(*alias_expressions(**_PARTIAL_AGGREGATES))
        .cube(*PLAYER_FLAGS)
        .agg(*alias_expressions(n_startups="sum(n_startups)", **_FINAL_AGGREGATES))
    )


def phase_breakdown(telemetry: DataFrame) -> DataFrame:
    """Break down the duration of successful startups by phase for each device model."""
    time_columns = ", ".join(f"{phase}_bucket_time" for phase in PHASES)
    phase_names = ", ".join(f"'{phase}'" for phase in PHASES)
    return (
        telemetry.filter(f"{HAS_STARTED} AND least({time_columns}) >= 0")
        .selectExpr("stb_type", f"array({time_columns}) AS times")
        .selectExpr("*", "array_position(times, array_max(times)) - 1 AS slowest")
        .selectExpr("stb_type", "slowest", "posexplode(times) AS (position, time)")
        .groupBy("stb_type", "position")
        .agg(
            *alias_expressions(
                phase=f"array({phase_names})[position]",
                n_startups="count(*)",
                mean_time="avg(time)",
                max_time="max(time)",
                time_share="try_divide(sum(time), sum(sum(time)) OVER (PARTITION BY stb_type))",
                n_slowest="count_if(position = slowest)",
            )
        )
        .drop("position")
    )


def time_percentiles(telemetry: DataFrame) -> DataFrame:
    """Estimate startup and network time percentiles by device model and software version."""
    unpivot_expr = unpivot_columns(
        ["total_startup_time", "total_network_time"], "measure", "time"
    )
    return (
        telemetry.filter(HAS_STARTED)
        .selectExpr("stb_type", "stb_version", unpivot_expr)
        .filter("time >= 0")
        .groupBy("stb_type", "stb_version", "measure")
        .agg(
            *alias_expressions(
                n_values="count(*)",
                cuts=f"percentile_approx(time, array(0.5, 0.95, 0.99), {_PERCENTILE_ACCURACY})",
                max_value="max(time)",
            )
        )
        .selectExpr(
            "stb_type",
            "stb_version",
            "measure",
            "n_values",
            "cuts[0] AS p50",
            "cuts[1] AS p95",
            "cuts[2] AS p99",
            "max_value",
        )
    )
