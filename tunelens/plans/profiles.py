"""Build labelled household profiles and upsert them into a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.functions.columns import alias_expressions
from tunelens.operators.joins import estimate_key_counts, skew_aware_join
from tunelens.plans.tunes import with_exclusion_flag
from tunelens.schemas import PROFILES
from tunelens.sources.tables import Table


def build_profiles(
    households: DataFrame, devices: DataFrame, events: DataFrame, exclusions: DataFrame
) -> DataFrame:
    """Join households to their receivers that appear in `events`, flagging those in `exclusions`.

    Duplicate household and device records multiply rows; duplicate events and exclusions do not.
    """
    account_receivers = devices.select("account_number", "receiver_id")
    receiver_flags = flag_active_receivers(events, exclusions)
    active_receivers = skew_aware_join(
        account_receivers, receiver_flags, ["receiver_id"], salt_by=["account_number"]
    )
    join_keys = ["account_number"]
    joined = skew_aware_join(
        active_receivers,
        households,
        join_keys,
        salt_by=["receiver_id", "latitude", "longitude"],
        load=estimate_key_counts(account_receivers, join_keys),
        lookup_load=estimate_key_counts(households, join_keys),
    )
    return joined.selectExpr(*PROFILES.columns)


def flag_active_receivers(events: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Return the distinct receivers in `events`, with `test_flag` '1' if excluded, else '0'."""
    receivers = with_exclusion_flag(events.select("receiver_id").distinct(), exclusions)
    return receivers.selectExpr("receiver_id", "if(listed, '1', '0') AS test_flag")


def merge_profiles(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert and deduplicate profiles, replacing all existing rows of each receiver in `updates`.

    `action` records whether the receiver was 'inserted', 'replaced' or 'kept'. `relabelled` is
    true if the replacement changed its set of test flags.
    """
    unioned = existing.selectExpr(*PROFILES.columns, "false AS is_new").unionByName(
        updates.selectExpr(*PROFILES.columns, "true AS is_new")
    )
    versions = unioned.distinct()
    change_flags = (
        versions.groupBy("receiver_id", "test_flag")
        .agg(*alias_expressions(in_old="any(NOT is_new)", in_new="any(is_new)"))
        .groupBy("receiver_id")
        .agg(
            *alias_expressions(
                has_old="any(in_old)",
                has_new="any(in_new)",
                differs="any(in_old <> in_new)",
            )
        )
    )
    return (
        skew_aware_join(
            versions, change_flags, ["receiver_id"], salt_by=["account_number"]
        )
        .filter("is_new OR NOT has_new")
        .selectExpr(
            *PROFILES.columns,
            "CASE WHEN NOT has_old THEN 'inserted' WHEN has_new THEN 'replaced' ELSE 'kept' END"
            " AS action",
            "has_old AND has_new AND differs AS relabelled",
        )
    )


def store_profiles(table: Table, profiles: DataFrame) -> None:
    """Initialize a profile table from an extract."""
    table.commit(
        profiles.withColumns({"action": F.lit("kept"), "relabelled": F.lit(False)})
    )


def refresh_profiles(table: Table, updates: DataFrame) -> DataFrame:
    """Upsert profiles into a stored table in a single commit and return its updated contents."""
    table.commit(merge_profiles(table.read(), updates))
    return table.read()
