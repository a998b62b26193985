"""An as-of join that matches the nearest event before or after a timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.functions.columns import alias_expressions
from tunelens.functions.times import epoch_second, time_buckets_within, time_bucket


def find_nearest_events(
    probes: DataFrame,
    events: DataFrame,
    *,
    key: str,
    moment: str,
    time: str,
    tie_breakers: Sequence[str],
    within_seconds: int,
) -> DataFrame:
    """Match each distinct (key, moment) to the key's nearest event, at most `within_seconds` away.

    `moment` timestamps must be whole seconds. Ties are broken by earliest event, then by ascending
    `tie_breakers`, nulls last. Returns the `key`, `moment`, `time` and `tie_breakers` columns.

    Only the first or last event of a second can be nearest to a whole-second timestamp, so events
    are pre-aggregated to those two, then joined to the probes on time buckets as wide as the search
    window. This bounds the number of candidates per probe, even for a hot key.
    """
    bucket_seconds = 2 * within_seconds + 1
    tie_fields = ", ".join(
        f"{name} IS NULL AS {name}_missing, {name}" for name in tie_breakers
    )
    negated_time = f"TIMESTAMP_NTZ '1970-01-01 00:00:00' - {time}"
    events_by_second = events.groupBy(
        key,
        *alias_expressions(
            slot=time_bucket(time, bucket_seconds), second=epoch_second(time)
        ),
    ).agg(
        *alias_expressions(
            earliest=f"min(struct({time}, {tie_fields}))",
            latest=f"min(struct({negated_time}, struct({time}, {tie_fields}) AS event)).event",
        )
    )
    bucketed_probes = (
        probes.select(key, moment)
        .distinct()
        .selectExpr(
            "*",
            f"explode({time_buckets_within(moment, within_seconds, bucket_seconds)}) AS slot",
        )
    )
    return (
        bucketed_probes.join(events_by_second, [key, "slot"])
        .selectExpr(
            key, moment, f"if(earliest.{time} >= {moment}, earliest, latest) AS event"
        )
        .selectExpr("*", f"abs(event.{time} - {moment}) AS distance")
        .filter(f"distance <= INTERVAL {within_seconds} SECONDS")
        .groupBy(key, moment)
        .agg(F.expr("min(struct(distance, event)).event AS event"))
        .selectExpr(key, moment, *(f"event.{name}" for name in (time, *tie_breakers)))
    )
