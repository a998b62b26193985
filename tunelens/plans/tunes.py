"""Filter and flatten tune events, exclude test receivers and recover missing receiver IDs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelens.functions.columns import alias_expressions
from tunelens.functions.measures import HAS_RECEIVER
from tunelens.operators.joins import skew_aware_join
from tunelens.schemas import EVENT_DEDUP_COLUMNS, TUNE_FIELDS, TUNE_PATHS
from tunelens.sources.events import with_landing_day

# Reported by a device when its MAC address is unknown.
_PLACEHOLDER_MAC_ADDRESS = "00:00:00:00:00:00"


def is_linear(medium: str = "IP", asset_class: str = "LINEAR_TV") -> Column:
    return (F.col("delivery_medium") == medium) & (F.col("asset_class") == asset_class)


def linear_tunes(
    events: DataFrame, medium: str = "IP", asset_class: str = "LINEAR_TV"
) -> DataFrame:
    """Filter nested or flat events by exact medium and asset class (default: live TV over IP)."""
    return events.filter(is_linear(medium, asset_class))


def flatten(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten struct fields to their leaf names, adding `landing_day` and `extra_columns`."""
    columns = ("landing_day", "event_id", "event_time", "landed_at", *TUNE_PATHS)
    return with_landing_day(events).selectExpr(*columns, *extra_columns)


def filter_by_landing_days(df: DataFrame, days: Iterable[date]) -> DataFrame:
    return df.filter(
        F.col("landing_day").isin([F.to_date(F.lit(str(day))) for day in days])
    )


def get_landing_days(df: DataFrame) -> list[date]:
    """Return the distinct landing days in ascending order."""
    return sorted(
        row.landing_day for row in df.select("landing_day").distinct().collect()
    )


def deduplicate_tunes(tunes: DataFrame, group_columns: Sequence[str] = ()) -> DataFrame:
    """Deduplicate tunes on device, server, channel and outcome within `group_columns`.

    Event IDs and timestamps are dropped, so separate tunes with equal attributes become one row.
    """
    return tunes.selectExpr(*group_columns, *TUNE_FIELDS).distinct()


def with_exclusion_flag(df: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Add a `listed` column indicating whether the receiver is on the exclusion list.

    The input should be pre-aggregated to a few rows per receiver to avoid join skew.
    """
    excluded_ids = (
        exclusions.select("receiver_id").distinct().withColumn("listed", F.lit(True))
    )
    return df.join(excluded_ids, "receiver_id", "left").fillna({"listed": False})


def production_tunes(tunes: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Filter out tunes from test receivers. Tunes without a receiver ID are always kept."""
    excluded_ids = exclusions.filter(HAS_RECEIVER).select("receiver_id").distinct()
    columns = ("landing_day", *EVENT_DEDUP_COLUMNS)
    filtered = skew_aware_join(
        tunes, excluded_ids, ["receiver_id"], "left_anti", salt_by=["event_id"]
    )
    return filtered.selectExpr(*columns)


def resolve_mac_address_owners(events: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Map each `mac_address` to its `owner`, the receiver in more than half of its records."""
    return (
        events.select("mac_address", "receiver_id")
        .union(telemetry.select("mac", "receiver_id"))
        .filter(
            f"{HAS_RECEIVER} AND mac_address NOT IN ('', '{_PLACEHOLDER_MAC_ADDRESS}')"
        )
        .groupBy("mac_address", "receiver_id")
        .count()
        .groupBy("mac_address")
        .agg(
            *alias_expressions(
                owner="if(2 * max(count) > sum(count), max_by(receiver_id, count), NULL)"
            )
        )
        .dropna()
    )


def recover_receiver_ids(tunes: DataFrame, owners: DataFrame) -> DataFrame:
    """Fill missing receiver IDs from the MAC address owner and record provenance in `id_source`.

    Only tunes with a missing ID are joined, so the rest avoid a shuffle.
    """
    missing_id_tunes = tunes.filter(f"{HAS_RECEIVER} IS NOT TRUE").drop("receiver_id")
    recovered = (
        skew_aware_join(
            missing_id_tunes, owners, ["mac_address"], "left", salt_by=["event_id"]
        )
        .selectExpr("*", "if(owner IS NULL, 'unknown', 'recovered') AS id_source")
        .withColumnRenamed("owner", "receiver_id")
    )
    reported = tunes.filter(HAS_RECEIVER).withColumn("id_source", F.lit("reported"))
    return reported.unionByName(recovered)
