"""Data quality checks on the inputs, including records dropped by ingestion and joins."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.functions.columns import alias_expressions
from tunelens.functions.measures import HAS_RECEIVER
from tunelens.functions.text import trimmed_or_null
from tunelens.operators.joins import skew_aware_join, union_all
from tunelens.plans.tunes import linear_tunes, with_exclusion_flag
from tunelens.schemas import EVENT_DEDUP_COLUMNS, PROFILE_ATTRIBUTES, PROFILES, Layout
from tunelens.sources.delimited import IS_MALFORMED, get_rejected_lines
from tunelens.sources.workspace import materialize


def rejected_lines(classified_lines: Mapping[Layout, DataFrame]) -> DataFrame:
    """Return every rejected line with its source, location and rejection reason."""
    return union_all(
        get_rejected_lines(lines, layout).selectExpr(
            f"'{layout.line_table}' AS source", "*"
        )
        for layout, lines in classified_lines.items()
    )


def audit_files(classified_lines: Mapping[Layout, DataFrame]) -> DataFrame:
    """Report each file's line counts by kind, duplicate count and strict validation result."""
    lines = union_all(
        df.selectExpr(f"'{layout.line_table}' AS source", "*")
        for layout, df in classified_lines.items()
    )
    line_counts = lines.groupBy("source", "file_path").agg(
        *alias_expressions(
            n_lines="count(*)",
            n_header="count_if(kind = 'header')",
            n_short="count_if(kind = 'short')",
            n_malformed=f"count_if({IS_MALFORMED})",
            n_records="count_if(kind = 'record')",
        )
    )
    # Count each distinct record once, in the first file that contains it.
    first_seen_counts = (
        lines.filter("kind = 'record'")
        .groupBy("source", "line")
        .agg(F.min("file_path").alias("file_path"))
        .groupBy("source", "file_path")
        .agg(*alias_expressions(n_first="count(*)"))
    )
    return line_counts.join(
        first_seen_counts, ["source", "file_path"], "left"
    ).selectExpr(
        *line_counts.columns,
        "n_records - coalesce(n_first, 0) AS n_repeats",
        "n_malformed = 0 AS passes_strict",
    )


def audit_event_delivery(events: DataFrame) -> DataFrame:
    """Count redelivered, undated, late-arriving and misdated events per landing day."""
    daily_counts = events.groupBy("landing_day").agg(
        *alias_expressions(
            n_rows="count(*)",
            n_undated="count_if(event_time IS NULL)",
            n_ahead="count_if(event_time > landed_at)",
            n_late="count_if(landed_at > event_time + INTERVAL 1 HOUR)",
            n_other_day="count_if(CAST(event_time AS date) <> landing_day)",
        )
    )
    first_seen_counts = (
        events.groupBy(*EVENT_DEDUP_COLUMNS)
        .agg(F.min("landing_day").alias("landing_day"))
        .groupBy("landing_day")
        .agg(*alias_expressions(n_new="count(*)"))
    )
    return (
        daily_counts.join(first_seen_counts, "landing_day", "left")
        .fillna({"n_new": 0})
        .selectExpr(
            "landing_day",
            "n_rows",
            "n_new",
            "n_rows - n_new AS n_redelivered",
            "n_undated",
            "n_ahead",
            "n_late",
            "n_other_day",
        )
    )


def source_coverage(
    events: DataFrame,
    devices: DataFrame,
    profiles: DataFrame,
    exclusions: DataFrame,
    telemetry: DataFrame,
) -> DataFrame:
    """Count receivers, tunes and startups by the combination of sources a receiver appears in."""
    sources = {
        "events": events,
        "devices": devices,
        "profiles": profiles,
        "exclusions": exclusions,
        "telemetry": telemetry,
    }
    source_ids = union_all(
        df.selectExpr("receiver_id", f"'{name}' AS source")
        for name, df in {**sources, "linear": linear_tunes(events)}.items()
    )
    presence_flags = {f"in_{name}": f"any(source = '{name}')" for name in sources}
    return (
        source_ids.filter(HAS_RECEIVER)
        .groupBy("receiver_id")
        .agg(
            *alias_expressions(
                **presence_flags,
                tunes="count_if(source = 'linear')",
                startups="count_if(source = 'telemetry')",
            )
        )
        .groupBy(*presence_flags)
        .agg(
            *alias_expressions(
                n_receivers="count(*)",
                n_linear_tunes="sum(tunes)",
                n_startups="sum(startups)",
            )
        )
    )


def find_near_match_ids(
    events: DataFrame, datasets: Mapping[str, DataFrame]
) -> DataFrame:
    """Find receiver IDs in `datasets` that match events only after trimming and uppercasing.

    Joins compare IDs exactly, so these IDs cause missed profile enrichment or test receivers that
    are not excluded. `seen_as` is the ID variant with the most events.
    """
    normalized_id = f"upper({trimmed_or_null('receiver_id')}) AS plain_id"
    event_counts = events.filter(HAS_RECEIVER).groupBy("receiver_id").count()
    most_frequent_variants = (
        event_counts.selectExpr("*", normalized_id)
        .groupBy("plain_id")
        .agg(
            *alias_expressions(
                seen_as="min(struct(-count, receiver_id)).receiver_id",
                n_events="max(count)",
            )
        )
    )
    dataset_ids = union_all(
        df.selectExpr(f"'{name}' AS dataset", "receiver_id")
        for name, df in datasets.items()
    )
    unmatched_ids = (
        dataset_ids.groupBy("dataset", "receiver_id")
        .agg(*alias_expressions(n_records="count(*)"))
        .join(event_counts, "receiver_id", "left_anti")
    )
    return (
        unmatched_ids.selectExpr("*", normalized_id)
        .join(most_frequent_variants, "plain_id")
        .select("dataset", "receiver_id", "n_records", "seen_as", "n_events")
    )


def find_profile_conflicts(profiles: DataFrame) -> DataFrame:
    """Find receivers with conflicting profiles, which fan out enriched rows and can mix labels."""
    diff_exprs = ", ".join(
        f"if(min({name}) <> max({name}), '{name}', NULL)" for name in PROFILE_ATTRIBUTES
    )
    versions = materialize(profiles.groupBy(*PROFILES.columns).count())
    # Conflicts are rare, so filter to the affected receivers before comparing fields.
    conflicting_ids = (
        versions.groupBy("receiver_id")
        .agg(*alias_expressions(n="count(*)"))
        .filter("n > 1")
    )
    return (
        skew_aware_join(
            versions,
            conflicting_ids,
            ["receiver_id"],
            "left_semi",
            salt_by=["account_number"],
        )
        .groupBy("receiver_id")
        .agg(
            *alias_expressions(
                n_records="sum(count)",
                n_versions="count(*)",
                n_accounts="count(DISTINCT account_number)",
                differing_fields=f"concat_ws(',', {diff_exprs})",
                label_conflict="any(test_flag = '0') AND any(test_flag = '1')",
            )
        )
    )


def audit_labels(
    profiles: DataFrame, exclusions: DataFrame, telemetry: DataFrame
) -> DataFrame:
    """Compare each profiled receiver's test flag with the exclusion list and its telemetry."""
    profile_labels = (
        profiles.filter(HAS_RECEIVER)
        .groupBy("receiver_id")
        .agg(
            *alias_expressions(
                by_profile="max(CASE test_flag WHEN '1' THEN true WHEN '0' THEN false END)"
            )
        )
    )
    is_test_device = (
        "CASE lower(is_test_device) WHEN 'true' THEN true WHEN 'false' THEN false END"
    )
    telemetry_labels = telemetry.groupBy("receiver_id").agg(
        *alias_expressions(by_telemetry=f"max({is_test_device})")
    )
    return (
        with_exclusion_flag(profile_labels, exclusions)
        .join(telemetry_labels, "receiver_id", "left")
        .selectExpr(
            "receiver_id",
            "by_profile",
            "listed AS by_list",
            "by_telemetry",
            "coalesce(by_profile = listed, true) AND coalesce(by_telemetry = listed, true)"
            " AS agrees",
        )
    )
