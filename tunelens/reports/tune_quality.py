"""Channel-change failures and latency by firmware, location, network, host and account.

Tunes are aggregated before any join so that high-volume receivers do not cause skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.functions.columns import alias_expressions
from tunelens.functions.measures import (
    IS_FAILURE,
    HAS_RECEIVER,
    N_FAILURES,
    N_RECEIVERS,
    IS_SUCCESS,
    merge_partial_means,
    partial_mean_aggregates,
    null_if_negative,
)
from tunelens.functions.times import HOUR, from_epoch_second, time_bucket
from tunelens.operators.joins import null_safe_join, skew_aware_join, union_all
from tunelens.operators.ordered import with_running_sums
from tunelens.plans.tunes import with_exclusion_flag
from tunelens.sources.literals import create_local_dataframe


def by_firmware(tunes: DataFrame) -> DataFrame:
    """Aggregate daily failures and latency by partner, device model and firmware version."""
    return tunes.groupBy(
        "landing_day", "partner", "device_type", "firmware_version"
    ).agg(
        *alias_expressions(
            n_tunes="count(*)",
            n_receivers=N_RECEIVERS,
            n_failures=N_FAILURES,
            failure_rate=f"{N_FAILURES} / count(*)",
            mean_latency=f"avg({null_if_negative('latency')})",
        )
    )


def by_place(tunes: DataFrame, profiles: DataFrame) -> DataFrame:
    """Aggregate failures and latency by city, by state and overall.

    A receiver with profiles in two cities is counted in both, but only once per state.
    """
    locations = profiles.selectExpr(
        "receiver_id",
        "stack(3, 'city', state, city, 'state', state, NULL, 'all', NULL, NULL)"
        " AS (grain, state, city)",
    ).distinct()
    per_receiver = tunes.groupBy("receiver_id").agg(
        *alias_expressions(
            n_tunes="count(*)",
            n_failures=N_FAILURES,
            **partial_mean_aggregates("latency"),
        )
    )
    default_total = create_local_dataframe(
        tunes.sparkSession,
        [("all", 0, 0)],
        "grain string, n_tunes bigint, n_failures bigint",
    )
    return (
        union_all([locations.join(per_receiver, "receiver_id"), default_total])
        .groupBy("grain", "state", "city")
        .agg(
            *alias_expressions(
                n_tunes="sum(n_tunes)",
                n_receivers="count(receiver_id)",
                n_failures="sum(n_failures)",
                failure_rate="try_divide(sum(n_failures), sum(n_tunes))",
                mean_latency=merge_partial_means("latency"),
            )
        )
    )


def by_account(
    accounts: DataFrame, devices: DataFrame, tunes: DataFrame, exclusions: DataFrame
) -> DataFrame:
    """Count receivers, test receivers, tunes and failures per account via the device mapping."""
    activity = union_all(
        [
            tunes.selectExpr(
                "receiver_id", "tune_status", "event_time", "false AS from_list"
            ),
            exclusions.selectExpr("receiver_id", "true AS from_list"),
        ]
    )
    per_receiver = activity.groupBy("receiver_id").agg(
        *alias_expressions(
            listed="any(from_list)",
            n_tunes="count_if(NOT from_list)",
            n_failures=N_FAILURES,
            last_tune_time="max(event_time)",
        )
    )
    account_receivers = (
        devices.filter(HAS_RECEIVER).select("account_number", "receiver_id").distinct()
    )
    per_account = (
        skew_aware_join(
            account_receivers,
            per_receiver,
            ["receiver_id"],
            "left",
            salt_by=["account_number"],
        )
        .groupBy("account_number")
        .agg(
            *alias_expressions(
                n_receivers="count(*)",
                n_listed="count_if(listed)",
                n_tunes="sum(n_tunes)",
                n_failures="sum(n_failures)",
                last_tune_time="max(last_tune_time)",
            )
        )
    )
    return (
        accounts.filter("account_number <> ''")
        .groupBy("account_number")
        .agg(*alias_expressions(partner="min(nullif(partner, ''))"))
        .join(per_account, "account_number", "left")
        .fillna(0, ["n_receivers", "n_listed", "n_tunes", "n_failures"])
    )


def listed_versus_production(tunes: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Compare tune metrics for test and production receivers by device model."""
    per_receiver = tunes.groupBy("device_type", "receiver_id").agg(
        *alias_expressions(
            n_tunes="count(*)",
            n_failures=N_FAILURES,
            latency_variance=f"var_pop({null_if_negative('latency')})",
            **partial_mean_aggregates("latency"),
        )
    )
    # Total sum of squares (SS) = within-receiver SS + between-receiver SS.
    group_mean = merge_partial_means("latency")
    ss_within = "sum(latency_variance * latency_count)"
    receiver_mean = "try_divide(latency_sum, latency_count)"
    ss_between = f"sum(latency_sum * {receiver_mean}) - sum(latency_sum) * {group_mean}"
    return (
        with_exclusion_flag(per_receiver, exclusions.filter(HAS_RECEIVER))
        .groupBy("device_type", "listed")
        .agg(
            *alias_expressions(
                n_tunes="sum(n_tunes)",
                n_receivers=f"count_if({HAS_RECEIVER})",
                tune_share="sum(n_tunes) / sum(sum(n_tunes)) OVER (PARTITION BY device_type)",
                failure_rate="sum(n_failures) / sum(n_tunes)",
                mean_latency=group_mean,
                sd_latency=f"sqrt(try_divide({ss_within} + abs({ss_between}), sum(latency_count) - 1))",
            )
        )
    )


def top_failure_messages(tunes: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each device model's `top_n` failure messages and their share of its failures."""
    failures = tunes.filter(IS_FAILURE)
    # Spark applies the rank limit in each task before the shuffle, bounding the rows per model.
    ranked = (
        failures.groupBy("device_type", "status_message")
        .agg(*alias_expressions(n_failures="count(*)", n_receivers=N_RECEIVERS))
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY device_type"
            " ORDER BY n_failures DESC, status_message NULLS LAST) AS place",
        )
        .filter(f"place <= {top_n}")
    )
    totals = failures.groupBy("device_type").count()
    return null_safe_join(ranked, totals, ["device_type"]).selectExpr(
        "device_type",
        "place",
        "status_message",
        "n_failures",
        "n_receivers",
        "n_failures / count AS failure_share",
    )


def latency_percentiles(
    tunes: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute exact latency percentiles of successful tunes per network using a histogram."""
    histogram = (
        tunes.filter(f"{IS_SUCCESS} AND latency >= 0")
        .groupBy("company_name", "latency")
        .count()
    )
    percentile_exprs = {
        f"p{percentile}": f"min(latency) FILTER (WHERE 100 * n_so_far >= {percentile} * n_total)"
        for percentile in percentiles
    }
    return (
        with_running_sums(histogram, ["company_name"], ["latency"], {"n": "count"})
        .groupBy("company_name")
        .agg(
            *alias_expressions(
                n_tunes="sum(count)", **percentile_exprs, max_latency="max(latency)"
            )
        )
    )


def host_failure_spikes(
    tunes: DataFrame,
    *,
    baseline_hours: int = 24,
    min_failures: int = 3,
    spike_factor: int = 3,
) -> DataFrame:
    """Flag hours where a host's failure rate exceeds `spike_factor` times its trailing baseline."""
    # The window holds one row per hour, so its size does not grow with traffic.
    baseline_window = (
        f"OVER (PARTITION BY hostname ORDER BY hour RANGE BETWEEN {baseline_hours} PRECEDING"
        " AND 1 PRECEDING)"
    )
    # Cast to decimal because the product of two counts can overflow 64 bits on large inputs.
    exceeds_threshold = (
        "CAST(n_failures AS decimal(18)) * base_tunes"
        f" > CAST({spike_factor} * base_failures AS decimal(18)) * n_tunes"
    )
    return (
        tunes.filter("hostname IS NOT NULL AND event_time IS NOT NULL")
        .groupBy("hostname", *alias_expressions(hour=time_bucket("event_time", HOUR)))
        .agg(*alias_expressions(n_tunes="count(*)", n_failures=N_FAILURES))
        .selectExpr(
            "hostname",
            f"{from_epoch_second(f'hour * {HOUR}')} AS hour_start",
            "n_tunes",
            "n_failures",
            f"coalesce(sum(n_tunes) {baseline_window}, 0) AS base_tunes",
            f"coalesce(sum(n_failures) {baseline_window}, 0) AS base_failures",
        )
        .withColumn(
            "is_spike", F.expr(f"n_failures >= {min_failures} AND {exceeds_threshold}")
        )
    )
