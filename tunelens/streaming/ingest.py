"""Append-only streams for deduplicated tunes, enriched tunes and telemetry records.

Duplicates can arrive arbitrarily late, so deduplication state is kept indefinitely by default.
State is keyed by a 32-byte digest instead of the full row, which also balances it across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tunelens.functions.columns import row_digest
from tunelens.functions.times import to_zoned_timestamp
from tunelens.operators.copies import merge_local_duplicates
from tunelens.operators.joins import skew_aware_join
from tunelens.plans.tunes import flatten, linear_tunes
from tunelens.schemas import (
    ENRICHED_COLUMNS,
    ENRICHED_SCHEMA,
    EVENT_DEDUP_COLUMNS,
    LINE_SCHEMA,
    PROFILES,
    TELEMETRY,
    TUNE_FIELDS,
    TUNE_SCHEMA,
)
from tunelens.session import cached
from tunelens.sources import delimited
from tunelens.sources.storage import Storage
from tunelens.sources.tables import write_once
from tunelens.streaming.runtime import append_batch, read_appended, start


def start_unique_tunes(
    events: DataFrame,
    output: str,
    trigger_interval: str | None = None,
    remember_days: int | None = None,
) -> StreamingQuery:
    """Start a stream that appends linear tunes, dropping duplicates however late they arrive.

    Set `remember_days` to bound the state; duplicates landing after that may be emitted again.
    """
    unique_tunes = _deduplicate_stream(
        linear_tunes(flatten(events)), EVENT_DEDUP_COLUMNS, remember_days
    )
    writer = unique_tunes.writeStream.format("parquet").option(
        "path", f"{output}/tunes"
    )
    return start(events.sparkSession, writer, output, trigger_interval)


def read_unique_tunes(spark: SparkSession, output: str) -> DataFrame:
    schema = f"event_id bigint, event_time timestamp_ntz, {TUNE_SCHEMA}"
    return read_appended(spark, f"{output}/tunes", schema)


def start_enriched_tunes(
    events: DataFrame,
    profiles: DataFrame,
    output: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that joins tunes to profiles and appends each distinct row once.

    A tune is joined only when first seen, so the profiles must not change. The first run saves
    a snapshot of them in `output`, and every restart reuses that snapshot.
    """
    spark = events.sparkSession
    snapshot_path = f"{output}/profiles"
    if not Storage(spark, output).exists(snapshot_path):
        write_once(profiles.distinct(), snapshot_path)
    lookup = spark.read.schema(PROFILES.schema).parquet(snapshot_path)

    def write_batch(new_tunes: DataFrame, batch_id: int) -> None:
        with cached(new_tunes):
            enriched = skew_aware_join(
                new_tunes, lookup, ["receiver_id"], salt_by=["latency"]
            )
            append_batch(
                enriched.selectExpr(*ENRICHED_COLUMNS), f"{output}/enriched", batch_id
            )

    unique_tunes = _deduplicate_stream(linear_tunes(flatten(events)), TUNE_FIELDS)
    return start(
        spark,
        unique_tunes.writeStream.foreachBatch(write_batch),
        output,
        trigger_interval,
    )


def read_enriched_tunes(spark: SparkSession, output: str) -> DataFrame:
    return read_appended(spark, f"{output}/enriched", ENRICHED_SCHEMA)


def start_telemetry_load(
    lines: DataFrame,
    header: str | None,
    output: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that appends telemetry records to a table and quarantines malformed lines.

    The header is passed in rather than inferred, since files may arrive in any order.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(delimited.classify_lines(batch, TELEMETRY, header)) as classified:
            records = delimited.records(
                classified, TELEMETRY, keep=("file_path", "line_no")
            )
            malformed = delimited.get_rejected_lines(
                classified.filter(delimited.IS_MALFORMED), TELEMETRY
            )
            append_batch(records, f"{output}/records", batch_id)
            append_batch(malformed, f"{output}/quarantine", batch_id)

    return start(
        lines.sparkSession,
        lines.writeStream.foreachBatch(write_batch),
        output,
        trigger_interval,
    )


def read_telemetry(spark: SparkSession, output: str) -> DataFrame:
    schema = f"file_path string, line_no bigint, {TELEMETRY.schema}"
    return read_appended(spark, f"{output}/records", schema)


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    schema = f"{LINE_SCHEMA}, n_fields int, reason string, bad_field string, bad_value string"
    return read_appended(spark, f"{output}/quarantine", schema)


def _deduplicate_stream(
    tunes: DataFrame, columns: Sequence[str], remember_days: int | None = None
) -> DataFrame:
    digest_expr = f"{row_digest(columns)} AS digest"
    if remember_days is None:
        with_digest = merge_local_duplicates(tunes.selectExpr(*columns)).selectExpr(
            "*", digest_expr
        )
        return with_digest.dropDuplicates(["digest"]).selectExpr(*columns)
    return (
        merge_local_duplicates(tunes.selectExpr(*columns, "landing_day"))
        .selectExpr("*", digest_expr, f"{to_zoned_timestamp('landing_day')} AS landed")
        .withWatermark("landed", f"{remember_days + 1} days")
        .dropDuplicatesWithinWatermark(["digest"])
        .selectExpr(*columns)
    )
