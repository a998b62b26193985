"""Join tunes to household profiles and player telemetry on receiver ID."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.functions.columns import alias_expressions
from tunelens.functions.measures import HAS_RECEIVER
from tunelens.functions.times import parse_strict_timestamp
from tunelens.operators.joins import estimate_key_counts, skew_aware_join, tiled_join
from tunelens.operators.nearest import find_nearest_events
from tunelens.plans.tunes import deduplicate_tunes
from tunelens.schemas import ENRICHED_COLUMNS, TUNE_FIELDS
from tunelens.session import cached
from tunelens.sources.workspace import materialize


def enrich_tunes(
    tunes: DataFrame, profiles: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Join the 14 tune fields to the receiver's profiles and return the distinct rows.

    Both sides are deduplicated before the join. This is equivalent to deduplicating afterwards
    but avoids shuffling the wide joined rows. `per` lists additional deduplication key columns.
    """
    join_keys = ["receiver_id"]
    joined = skew_aware_join(
        tunes.selectExpr(*per, *TUNE_FIELDS),
        profiles.distinct(),
        join_keys,
        salt_by=["latency"],
        load=estimate_key_counts(tunes, join_keys),
        distinct=lambda df, extra_keys: deduplicate_tunes(df, [*per, *extra_keys]),
    )
    return joined.selectExpr(*per, *ENRICHED_COLUMNS)


def combine_telemetry(
    enriched: DataFrame, telemetry: DataFrame, rows_per_task: int | None = None
) -> DataFrame:
    """Join each enriched row to every startup of its receiver, regardless of time.

    A receiver with m rows and n startups yields m * n rows. When that product is large, the
    receiver's larger side is split across tasks. Use `telemetry_fanout` to check the output size
    first, or `match_startups` to avoid the fan-out. Join keys are counted before the join, so
    both inputs should be materialized or cached. Set `rows_per_task` if downstream tasks retain
    the joined rows.
    """
    telemetry_cols = [
        "receiver_id AS telemetry_receiver_id" if name == "receiver_id" else name
        for name in telemetry.columns
    ]
    if rows_per_task:
        joined = tiled_join(enriched, telemetry, ["receiver_id"], rows_per_task)
        return joined.selectExpr(*enriched.columns, *telemetry_cols)
    key_counts = _count_rows_per_receiver(enriched, telemetry).withColumnRenamed(
        "n_combined", "count"
    )
    with cached(key_counts):
        joined = skew_aware_join(
            enriched,
            telemetry,
            ["receiver_id"],
            salt_by=["latency", "total_startup_time"],
            load=key_counts.filter("n_enriched >= n_startups"),
            lookup_load=key_counts.filter("n_enriched < n_startups"),
        )
    return joined.selectExpr(*enriched.columns, *telemetry_cols)


def count_combined(enriched: DataFrame, telemetry: DataFrame) -> int:
    """Compute the row count of `combine_telemetry` from per-key counts, avoiding the full join."""
    counts = _count_rows_per_receiver(enriched, telemetry)
    return counts.selectExpr("coalesce(sum(n_combined), 0)").first()[0]


def telemetry_fanout(enriched: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Return each receiver's row count and share of the `combine_telemetry` output."""
    counts = materialize(_count_rows_per_receiver(enriched, telemetry))
    total = counts.selectExpr("sum(n_combined)").scalar()
    return counts.withColumn("combined_share", F.try_divide("n_combined", total))


def with_started_at(telemetry: DataFrame) -> DataFrame:
    """Parse `start_time` into `started_at`, which is null for malformed or invalid timestamps."""
    return telemetry.selectExpr(
        "*", f"{parse_strict_timestamp('start_time')} AS started_at"
    )


def match_startups(
    telemetry: DataFrame, tunes: DataFrame, within_seconds: int = 30
) -> DataFrame:
    """Left join each startup, identified by file and line, to its receiver's nearest tune in time."""
    startup_cols = (
        "file_path",
        "line_no",
        "receiver_id",
        "started_at",
        "total_startup_time",
    )
    startups = materialize(with_started_at(telemetry).selectExpr(*startup_cols))
    nearest_tunes = find_nearest_events(
        startups.filter(f"{HAS_RECEIVER} AND started_at IS NOT NULL"),
        tunes.filter(f"{HAS_RECEIVER} AND event_time IS NOT NULL"),
        key="receiver_id",
        moment="started_at",
        time="event_time",
        tie_breakers=("event_id", "latency"),
        within_seconds=within_seconds,
    )
    join_keys = ["receiver_id", "started_at"]
    joined = skew_aware_join(
        startups, nearest_tunes, join_keys, "left", salt_by=["line_no"]
    )
    return joined.selectExpr(*startup_cols, "event_id", "event_time", "latency")


def _count_rows_per_receiver(enriched: DataFrame, telemetry: DataFrame) -> DataFrame:
    return (
        enriched.groupBy("receiver_id")
        .agg(*alias_expressions(n_enriched="count(*)"))
        .join(
            telemetry.groupBy("receiver_id").agg(
                *alias_expressions(n_startups="count(*)")
            ),
            "receiver_id",
        )
        .selectExpr("*", "n_enriched * n_startups AS n_combined")
    )
