"""Report entry points that read from an archive directory.

Reports that write take an `output` path, defaulting to a new directory under the shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelens.plans.datasets import Datasets
from tunelens.reports import (
    audience,
    column_profiles,
    identity,
    input_quality,
    receiver_history,
    startups,
    tune_quality,
)
from tunelens.schemas import (
    ACCOUNT_DEVICES,
    ACCOUNTS,
    EXCLUSIONS,
    LAYOUTS,
    PROFILES,
    TELEMETRY,
    Layout,
)
from tunelens.session import run_concurrently
from tunelens.sources.exports import export_csv, read_export
from tunelens.sources.tables import Table, write_once
from tunelens.sources.views import publish
from tunelens.sources.workspace import materialize, new_output_path


def rejected_lines(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Quarantine rejected lines from the five text inputs, partitioned by source."""
    rejected = input_quality.rejected_lines(_classify_inputs(spark, data_dir))
    return write_once(
        rejected, output or new_output_path(spark, "quarantine"), "source"
    )


def input_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile read, dropped, malformed, loaded and duplicate line counts for each text file."""
    return input_quality.audit_files(_classify_inputs(spark, data_dir))


def event_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redelivered, undated, late-arriving and misdated events per landing day."""
    return input_quality.audit_event_delivery(Datasets(spark, data_dir).flat_events())


def receiver_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report receiver coverage across sources to show what the inner joins drop."""
    datasets = Datasets(spark, data_dir)
    records = run_concurrently(
        spark, datasets.records, (ACCOUNT_DEVICES, PROFILES, EXCLUSIONS, TELEMETRY)
    )
    return input_quality.source_coverage(datasets.flat_events(), *records)


def misspelt_receiver_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find receiver IDs that fail to join to events only because of padding or case."""
    datasets = Datasets(spark, data_dir)
    layouts = (ACCOUNT_DEVICES, PROFILES, EXCLUSIONS, TELEMETRY)
    records = dict(
        run_concurrently(
            spark, lambda layout: (layout.name, datasets.records(layout)), layouts
        )
    )
    return input_quality.find_near_match_ids(datasets.flat_events(), records)


def profile_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find receivers with conflicting profiles and list the fields that differ."""
    return input_quality.find_profile_conflicts(
        Datasets(spark, data_dir).records(PROFILES)
    )


def audit_test_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each profile's test flag against the exclusion list and device telemetry."""
    datasets = Datasets(spark, data_dir)
    records = run_concurrently(
        spark, datasets.records, (PROFILES, EXCLUSIONS, TELEMETRY)
    )
    return input_quality.audit_labels(*records)


def enriched_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile enriched tune columns: missing values, cardinality, mode frequency and range."""
    return column_profiles.profile_values(Datasets(spark, data_dir).enriched())


def reload_enriched_export(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export enriched tunes, publish the reloaded CSV as a view and report its inferred schema."""
    output = output or new_output_path(spark, "enriched")
    export_csv(
        Datasets(spark, data_dir).enriched(), output, single_file=False, trim=True
    )
    return column_profiles.profile_schema(
        publish(read_export(spark, output), "enriched_export")
    )


def tune_quality_by_firmware(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily tune failures and latency by partner, device model and firmware version."""
    return tune_quality.by_firmware(Datasets(spark, data_dir).tunes())


def tune_quality_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tune failures and latency by city, by state and overall."""
    datasets = Datasets(spark, data_dir)
    return tune_quality.by_place(datasets.tunes(), datasets.records(PROFILES))


def account_tune_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize tunes, failures and test receivers per customer account."""
    datasets = Datasets(spark, data_dir)
    accounts, devices, exclusions = run_concurrently(
        spark, datasets.records, (ACCOUNTS, ACCOUNT_DEVICES, EXCLUSIONS)
    )
    return tune_quality.by_account(accounts, devices, datasets.tunes(), exclusions)


def listed_versus_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test and production receivers by device model to show bias from test traffic."""
    datasets = Datasets(spark, data_dir)
    return tune_quality.listed_versus_production(
        datasets.tunes(), datasets.records(EXCLUSIONS)
    )


def top_failure_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five most frequent failure messages for each device model."""
    return tune_quality.top_failure_messages(Datasets(spark, data_dir).tunes())


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact channel-change latency percentiles for each network."""
    return tune_quality.latency_percentiles(Datasets(spark, data_dir).tunes())


def host_failure_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours in which a host's failure rate spikes above its trailing 24-hour baseline."""
    return tune_quality.host_failure_spikes(Datasets(spark, data_dir).tunes())


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each receiver's streaks of three or more failed tunes and when they ended."""
    return receiver_history.failure_streaks(Datasets(spark, data_dir).tunes())


def firmware_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each receiver's firmware periods, with upgrades, rollbacks and failures."""
    return receiver_history.firmware_history(Datasets(spark, data_dir).flat_events())


def firmware_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the same receivers' failure rates before and after each firmware change."""
    return receiver_history.firmware_change_effect(
        materialize(firmware_history(spark, data_dir))
    )


def approx_network_reach(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Store daily sketches of each network's receivers, and estimate its reach from them."""
    table = Table(
        spark, output or new_output_path(spark, "reach-sketches"), "landing_day"
    )
    table.commit(audience.reach_sketches(Datasets(spark, data_dir).tunes()))
    return audience.estimate_network_reach(table.read())


def channel_audience(
    spark: SparkSession, data_dir: str, *, max_minutes: int = 30
) -> DataFrame:
    """Measure each linear channel's audience per 15-minute window, excluding test receivers."""
    datasets = Datasets(spark, data_dir)
    intervals = audience.build_viewing_intervals(
        datasets.flat_events(), datasets.records(EXCLUSIONS), max_minutes
    )
    return audience.channel_audience(intervals)


def heavy_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's high-volume receivers and flag those on the exclusion list."""
    datasets = Datasets(spark, data_dir)
    return audience.find_high_volume_receivers(
        datasets.flat_events(), datasets.records(EXCLUSIONS)
    )


def startup_by_household(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare player startup metrics by state, dwelling type and fiber availability."""
    datasets = Datasets(spark, data_dir)
    return startups.by_household(
        *run_concurrently(spark, datasets.records, (TELEMETRY, PROFILES))
    )


def startup_by_player_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare startup time and success rate across all combinations of player flags."""
    return startups.by_player_flags(Datasets(spark, data_dir).records(TELEMETRY))


def startup_phase_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down startup time by phase for each device model."""
    return startups.phase_breakdown(Datasets(spark, data_dir).records(TELEMETRY))


def approx_startup_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate startup and network time percentiles by device model and software version."""
    return startups.time_percentiles(Datasets(spark, data_dir).records(TELEMETRY))


def device_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group receivers into connected components linked by shared accounts or devices."""
    return identity.identity_groups(Datasets(spark, data_dir).records(ACCOUNT_DEVICES))


def hops_to_test_receiver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hop count from each receiver to the nearest known test receiver."""
    datasets = Datasets(spark, data_dir)
    return identity.hops_to_listed(
        datasets.records(ACCOUNT_DEVICES), datasets.records(EXCLUSIONS)
    )


def _classify_inputs(spark: SparkSession, data_dir: str) -> dict[Layout, DataFrame]:
    classified_lines = run_concurrently(
        spark, Datasets(spark, data_dir).classified, LAYOUTS
    )
    return dict(zip(LAYOUTS, classified_lines, strict=True))
