"""Stream-stream join of tunes and telemetry on receiver and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tunelens.functions.measures import HAS_RECEIVER
from tunelens.functions.times import (
    FILE_DAY,
    to_zoned_timestamp,
    time_buckets_within,
    time_bucket,
)
from tunelens.operators.copies import merge_local_duplicates
from tunelens.plans.enrichment import with_started_at
from tunelens.plans.tunes import flatten, linear_tunes
from tunelens.schemas import TELEMETRY
from tunelens.sources import delimited
from tunelens.streaming.runtime import read_appended, start

_TUNE_COLUMNS = ("receiver_id", "event_id", "event_time", "tune_status", "latency")
_STARTUP_COLUMNS = (
    "file_path",
    "line_no",
    "started_at",
    "total_startup_time",
    "tune_success",
)
_SCHEMA = """
    receiver_id string, event_id bigint, event_time timestamp_ntz, tune_status string,
    latency bigint, file_path string, line_no bigint, started_at timestamp_ntz,
    total_startup_time double, tune_success int
"""


def start_tune_startup_pairs(
    events: DataFrame,
    lines: DataFrame,
    header: str | None,
    output: str,
    trigger_interval: str | None = None,
    within_seconds: int = 5,
    wait_days: int | None = None,
    n_salts: int = 8,
) -> StreamingQuery:
    """Start a stream that joins tunes to the same receiver's startups within `within_seconds`.

    The join key includes a time bucket. This spreads a hot receiver across tasks and limits
    comparisons to rows a few seconds apart. A receiver with a stuck clock still skews one bucket,
    so tunes are also salted and startups are replicated to each of the `n_salts` salt values.
    `n_salts` must not change for the lifetime of the checkpoint.

    Either side may arrive days before the other, so by default both stay in state indefinitely,
    pruned to the output columns. Set `wait_days` to bound the state, which drops pairs whose sides
    arrive further apart. Watermarks use arrival time because receiver clocks can be wrong.
    """
    bucket_seconds = 4 * within_seconds + 1
    valid_tunes = linear_tunes(flatten(events)).filter(
        f"{HAS_RECEIVER} AND event_time IS NOT NULL"
    )
    tunes = merge_local_duplicates(
        valid_tunes.selectExpr(*_TUNE_COLUMNS, "landing_day")
    ).selectExpr(
        *_TUNE_COLUMNS,
        "copies",
        f"{time_bucket('event_time', bucket_seconds)} AS slot",
        f"pmod(hash(event_id, event_time, latency), {n_salts}) AS lane",
        f"{to_zoned_timestamp('landing_day')} AS tune_came",
    )
    classified = delimited.classify_lines(lines, TELEMETRY, header)
    startups = (
        with_started_at(
            delimited.records(classified, TELEMETRY, keep=("file_path", "line_no"))
        )
        .filter(HAS_RECEIVER)
        .selectExpr(
            "receiver_id",
            *_STARTUP_COLUMNS,
            f"explode({time_buckets_within('started_at', within_seconds, bucket_seconds)}) AS slot",
            f"{to_zoned_timestamp(FILE_DAY)} AS startup_came",
        )
        .selectExpr("*", f"explode(sequence(0, {n_salts - 1})) AS lane")
    )
    time_condition = (
        f"abs(event_time - started_at) <= INTERVAL {within_seconds} SECONDS"
    )
    if wait_days is not None:
        tunes = tunes.withWatermark("tune_came", f"{wait_days + 1} days")
        startups = startups.withWatermark("startup_came", f"{wait_days + 1} days")
        max_delay = f"INTERVAL {24 * wait_days} HOURS"
        time_condition += f" AND tune_came >= startup_came - {max_delay} AND tune_came <= startup_came + {max_delay}"
    pairs = (
        tunes.join(startups, ["receiver_id", "slot", "lane"])
        .filter(time_condition)
        .selectExpr("*", "explode(sequence(1, copies))")
        .selectExpr(*_TUNE_COLUMNS, *_STARTUP_COLUMNS)
    )
    writer = pairs.writeStream.format("parquet").option("path", f"{output}/pairs")
    return start(events.sparkSession, writer, output, trigger_interval)


def read_tune_startup_pairs(spark: SparkSession, output: str) -> DataFrame:
    return read_appended(spark, f"{output}/pairs", _SCHEMA)
