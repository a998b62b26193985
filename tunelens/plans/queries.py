"""Batch job entry points that run against an archive directory.

Jobs that write data take an `output` directory, defaulting to a new one in the shared directory.
Jobs that read raw files first restore those files from the archive.
"""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tunelens.ml.frame import FEATURES
from tunelens.ml.splits import SEED
from tunelens.plans import (
    compaction,
    daily,
    enrichment,
    incremental,
    inputs,
    profiles,
    tunes,
)
from tunelens.plans.datasets import Datasets, count_view_keys
from tunelens.plans.export_study import study_export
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
from tunelens.sources import delimited
from tunelens.sources.events import read_event_day, with_landing_day, write_event_days
from tunelens.sources.exports import export_and_count, export_csv
from tunelens.sources.replay import restore_text_files
from tunelens.sources.tables import Table
from tunelens.sources.views import preview, publish
from tunelens.sources.workspace import (
    materialize,
    new_output_path,
    create_scratch_folder,
)

STUDY_DAY = date(2017, 11, 28)


def scan_linear_tunes_day(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = STUDY_DAY,
    medium: str = "IP",
    asset_class: str = "LINEAR_TV",
) -> DataFrame:
    """Filter one day's Avro events to linear TV over IP and register the `day_tunes` view."""
    events_path = _restore_events(Datasets(spark, data_dir))
    events = read_event_day(spark, events_path, day, allow_empty=True)
    day_tunes = publish(tunes.linear_tunes(events, medium, asset_class), "day_tunes")
    return tunes.flatten(day_tunes).drop("landing_day")


def distinct_tunes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct device, server, channel and outcome combinations in linear tunes."""
    return tunes.deduplicate_tunes(Datasets(spark, data_dir).tunes())


def export_accounts(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the account extract and export it as a single CSV file."""
    output = output or new_output_path(spark, "accounts")
    accounts = _load_restored(spark, data_dir, ACCOUNTS, output, strict)
    export_and_count(accounts, f"{output}/accounts")
    return accounts


def load_account_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the mapping of accounts to devices and receiver IDs. Its lines cannot be malformed."""
    input_dir = _restore_text(Datasets(spark, data_dir), ACCOUNT_DEVICES)
    return delimited.load(spark, input_dir, ACCOUNT_DEVICES)


def load_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the labelled household profiles into 18 typed columns."""
    return _load_restored(spark, data_dir, PROFILES, output, strict)


def load_exclusions(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the weekly exclusion list of test receivers."""
    return _load_restored(spark, data_dir, EXCLUSIONS, output, strict)


def load_telemetry(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load player startup telemetry for all days into 36 typed columns."""
    return _load_restored(spark, data_dir, TELEMETRY, output, strict)


def build_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = STUDY_DAY,
    output: str | None = None,
) -> DataFrame:
    """Build labelled profiles for the receivers seen on `day` and write them as CSV."""
    day_profiles = materialize(_build_profiles_for_day(Datasets(spark, data_dir), day))
    export_csv(
        day_profiles, output or new_output_path(spark, "profiles"), single_file=False
    )
    return day_profiles


def enrich_tunes(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Join household profiles to the deduplicated linear tunes and export a single CSV file."""
    enriched = materialize(Datasets(spark, data_dir).enriched())
    export_and_count(enriched, output or new_output_path(spark, "enriched"))
    return enriched


def preview_enriched(
    spark: SparkSession, data_dir: str, *, rows: int = 1000
) -> DataFrame:
    """Return up to `rows` enriched tunes, in no particular order."""
    return preview(Datasets(spark, data_dir).enriched(), rows)


def combine_telemetry(
    spark: SparkSession, data_dir: str, *, export: str | None = None
) -> DataFrame:
    """Join enriched tunes to startup telemetry on receiver (many-to-many), returning 67 columns.

    Enriched tunes are read from the CSV export at `export` if given, otherwise from the archive.
    """
    data = Datasets(spark, data_dir)
    dfs = run_concurrently(
        spark, materialize, [data.enriched(export), data.records(TELEMETRY)]
    )
    return enrichment.combine_telemetry(*dfs)


def telemetry_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-receiver fan-out of the many-to-many telemetry join without running it."""
    data = Datasets(spark, data_dir)
    return enrichment.telemetry_fanout(data.enriched(), data.records(TELEMETRY))


def match_startups_to_tunes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each player startup to the nearest tune on the same receiver within 30 seconds."""
    data = Datasets(spark, data_dir)
    telemetry = data.records(TELEMETRY, keep=("file_path", "line_no"))
    return enrichment.match_startups(telemetry, data.tunes())


def recover_receiver_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing receiver IDs in tunes by looking up the device's MAC address."""
    data = Datasets(spark, data_dir)
    mac_lookup = tunes.resolve_mac_address_owners(
        data.flat_events(), data.records(TELEMETRY)
    )
    return tunes.recover_receiver_ids(data.tunes(), mac_lookup).drop("landing_day")


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the eight datasets as views and count their rows and keys in SQL."""
    Datasets(spark, data_dir).publish()
    return count_view_keys(spark)


def check_day_inputs(
    spark: SparkSession, data_dir: str, *, day: date = STUDY_DAY, strict: bool = False
) -> DataFrame:
    """Report missing inputs for each date in the month of `day` and any other date with data."""
    month_days = [
        day.replace(day=i + 1) for i in range(monthrange(day.year, day.month)[1])
    ]
    raw_inputs = _restore_inputs(Datasets(spark, data_dir))
    return inputs.check_daily_readiness(
        spark, raw_inputs, month_days, other_days=True, strict=strict
    )


def run_day(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = STUDY_DAY,
    output: str | None = None,
    check_inputs: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Run the full study pipeline for one day, from raw files to exports and model metrics."""
    raw_inputs = _restore_inputs(Datasets(spark, data_dir), day)
    output = output or new_output_path(spark, "study")
    return daily.run_day(
        spark, raw_inputs, day, output, check_inputs=check_inputs, strict=strict
    )


def study_from_export(
    spark: SparkSession,
    data_dir: str,
    *,
    features: Sequence[str] = FEATURES,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Export the enriched tunes, then join that export to telemetry and evaluate the model."""
    data = Datasets(spark, data_dir)
    output = output or new_output_path(spark, "export-study")
    export_csv(data.enriched(), f"{output}/enriched")
    telemetry_path = _restore_text(data, TELEMETRY)
    return study_export(
        spark,
        f"{output}/enriched",
        telemetry_path,
        output,
        features=features,
        seed=seed,
    )


def compact_event_archive(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compact the Avro event files into a table partitioned by landing day and read it back."""
    output = output or new_output_path(spark, "compact-events")
    table = compaction.event_table(spark, output)
    if table.exists():
        # Restored files get new names on every run, so they would be re-ingested as new data.
        raise FileExistsError(output)
    compaction.compact_events(spark, _restore_events(Datasets(spark, data_dir)), output)
    flag_exprs = (
        f"{name} IS NOT NULL AS has_{name}" for name in ("device", "header", "asset")
    )
    return tunes.flatten(table.read(), *flag_exprs)


def production_tunes(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write linear tunes partitioned by landing day, excluding test receivers."""
    data = Datasets(spark, data_dir)
    table = Table(
        spark, output or new_output_path(spark, "production-tunes"), "landing_day"
    )
    incremental.write_production_days(table, data.tunes(), data.records(EXCLUSIONS))
    return table.read()


def backfill_enriched_days(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Backfill the daily enrichment for each landing day missing from the table."""
    data = Datasets(spark, data_dir)
    table = Table(
        spark, output or new_output_path(spark, "enriched-days"), "landing_day"
    )
    incremental.backfill_days(table, data.tunes(), data.records(PROFILES))
    return table.read()


def upsert_receiver_state(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert each receiver's latest model, firmware and addresses, one day at a time."""
    table = Table(spark, output or new_output_path(spark, "receiver-state"))
    incremental.merge_receiver_days(table, Datasets(spark, data_dir).flat_events())
    return incremental.receiver_state(table)


def merge_profile_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = STUDY_DAY,
    output: str | None = None,
) -> DataFrame:
    """Build profiles for `day` and upsert them into the existing extract, flagging changes."""
    data = Datasets(spark, data_dir)
    table = Table(spark, output or new_output_path(spark, "profile-table"))
    if not table.exists():
        profiles.store_profiles(table, data.records(PROFILES))
    return profiles.refresh_profiles(
        table, materialize(_build_profiles_for_day(data, day))
    )


def _build_profiles_for_day(data: Datasets, day: date) -> DataFrame:
    events = tunes.filter_by_landing_days(data.flat_events(), [day])
    return profiles.build_profiles(
        data.households(),
        data.records(ACCOUNT_DEVICES),
        events,
        data.records(EXCLUSIONS),
    )


def _load_restored(
    spark: SparkSession, data_dir: str, layout: Layout, output: str | None, strict: bool
) -> DataFrame:
    input_dir = _restore_text(Datasets(spark, data_dir), layout)
    path = inputs.telemetry_glob(input_dir) if layout is TELEMETRY else input_dir
    quarantine_path = f"{output or new_output_path(spark, layout.name)}/quarantine"
    return delimited.load(
        spark, path, layout, strict=strict, quarantine=quarantine_path
    )


def _restore_inputs(data: Datasets, day: date | None = None) -> inputs.RawInputs:
    """Restore all six inputs as files, filtering events and telemetry to `day` if given."""

    def restore(layout: Layout | None) -> str:
        return (
            _restore_text(data, layout, day) if layout else _restore_events(data, day)
        )

    return inputs.RawInputs(*run_concurrently(data.spark, restore, [None, *LAYOUTS]))


def _restore_text(data: Datasets, layout: Layout, day: date | None = None) -> str:
    restore_dir = f"{create_scratch_folder(data.spark)}/{layout.name}"
    lines = data.lines(layout)
    if day and layout is TELEMETRY:
        lines = lines.filter(lines.file_path.startswith(f"{day:%Y/%m/%d}/"))
    restore_text_files(lines, restore_dir, by_day=layout is TELEMETRY)
    return restore_dir


def _restore_events(data: Datasets, day: date | None = None) -> str:
    restore_dir = create_scratch_folder(data.spark)
    events = with_landing_day(data.events())
    write_event_days(
        tunes.filter_by_landing_days(events, [day]) if day else events, restore_dir
    )
    return restore_dir
