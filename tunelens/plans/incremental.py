"""Incremental table loads by landing day. Every job is idempotent and safe to interrupt."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame

from tunelens.functions.columns import alias_expressions
from tunelens.functions.measures import HAS_RECEIVER
from tunelens.plans.enrichment import enrich_tunes
from tunelens.plans.tunes import (
    filter_by_landing_days,
    get_landing_days,
    production_tunes,
)
from tunelens.sources.tables import Table
from tunelens.sources.workspace import materialize

_STATE_FIELDS = ("device_type", "firmware_version", "mac_address", "ip_address")


def write_production_days(
    table: Table, tunes: DataFrame, exclusions: DataFrame
) -> None:
    """Overwrite the partition of each day in `tunes` with its tunes from customer receivers.

    A partition becomes empty if all of its tunes have been excluded since the last run.
    """
    table.commit(production_tunes(tunes, exclusions), covering=get_landing_days(tunes))


def enrich_days(
    table: Table, tunes: DataFrame, profiles: DataFrame, days: Sequence[date]
) -> None:
    """Overwrite the partitions for `days` with enriched tunes, leaving the others unchanged."""
    table.commit(
        enrich_tunes(
            filter_by_landing_days(tunes, days), profiles, per=["landing_day"]
        ),
        covering=days,
    )


def backfill_days(
    table: Table, tunes: DataFrame, profiles: DataFrame, days_per_commit: int = 14
) -> list[date]:
    """Enrich every landing day not yet committed to the table, and return those days.

    A larger `days_per_commit` means fewer scans of the events but more lost work if interrupted.
    """
    committed_days = set(table.partitions())
    pending_days = [
        day for day in get_landing_days(tunes) if str(day) not in committed_days
    ]
    for batch in batched(pending_days, days_per_commit):
        enrich_days(table, tunes, profiles, batch)
    if not table.exists():
        enrich_days(table, tunes, profiles, [])
    return pending_days


def merge_receiver_days(table: Table, events: DataFrame) -> list[date]:
    """Merge each unprocessed landing day into the receiver state table, and return those days.

    A day is marked as merged in the same commit as its rows, so it is never counted twice; pass
    complete days only. Events are aggregated in a single pass, regardless of the number of days.
    """
    merged_days = set(table.notes().get("merged_days", []))
    observations = events.filter(
        f"{HAS_RECEIVER} AND event_time IS NOT NULL"
    ).selectExpr(
        "landing_day",
        "receiver_id",
        "event_time AS first_seen",
        "1L AS n_rows",
        f"struct(event_time, event_id, {', '.join(_STATE_FIELDS)}) AS latest",
    )
    pending_days = [
        day for day in get_landing_days(events) if str(day) not in merged_days
    ]
    daily_state = materialize(
        _aggregate_observations(
            filter_by_landing_days(observations, pending_days), "landing_day"
        ),
        "landing_day",
    )
    for day in pending_days:
        state = filter_by_landing_days(daily_state, [day]).drop("landing_day")
        if table.exists():
            state = _aggregate_observations(state.unionByName(table.read()))
        merged_days.add(str(day))
        table.commit(state, notes={"merged_days": sorted(merged_days)})
    if not table.exists():
        table.commit(daily_state.drop("landing_day"))
    return pending_days


def receiver_state(table: Table) -> DataFrame:
    """Return each receiver's first and last seen times and latest model, firmware and addresses."""
    return table.read().selectExpr(
        "receiver_id",
        "first_seen",
        "latest.event_time AS last_seen",
        "n_rows",
        *(f"latest.{name}" for name in _STATE_FIELDS),
    )


def _aggregate_observations(observations: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate observations or partial aggregates per receiver, independent of row order."""
    return observations.groupBy("receiver_id", *extra_keys).agg(
        *alias_expressions(
            first_seen="min(first_seen)", n_rows="sum(n_rows)", latest="max(latest)"
        )
    )
