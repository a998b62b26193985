"""Shared streaming utilities: file sources, default settings and an exactly-once append."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tunelens.errors import LateInputError
from tunelens.schemas import EVENT_SCHEMA, LINE_SCHEMA
from tunelens.session import settings
from tunelens.sources.literals import create_local_dataframe
from tunelens.sources.storage import Storage

# Applied unless set on the session. Unbounded state must be stored off the JVM heap.
_STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def event_stream(
    spark: SparkSession, inbox: str, max_files: int | None = None
) -> DataFrame:
    """Stream nested tune events from `inbox`, at most `max_files` files per micro-batch."""
    return _read_file_stream(spark, inbox, EVENT_SCHEMA, max_files)


def line_stream(
    spark: SparkSession, inbox: str, max_files: int | None = None
) -> DataFrame:
    """Stream numbered text lines from `inbox`, at most `max_files` files per micro-batch."""
    return _read_file_stream(spark, inbox, LINE_SCHEMA, max_files)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under `output`.

    With a `trigger_interval` such as "1 minute", the query runs until stopped. Otherwise it
    processes the available files and terminates, which suits scheduled runs.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    defaults = {
        k: v for k, v in _STREAM_DEFAULTS.items() if spark.conf.get(k, None) is None
    }
    with settings(spark, defaults):
        return writer.trigger(**trigger).start(checkpointLocation=f"{output}/progress")


def await_stream(query: StreamingQuery) -> None:
    """Wait for a query to end. Raise if a watermark dropped rows, to avoid silent data loss."""
    query.awaitTermination()
    state_operators = (
        op for progress in query.recentProgress for op in progress.stateOperators
    )
    if n_dropped := sum(op.numRowsDroppedByWatermark for op in state_operators):
        raise LateInputError(
            f"{n_dropped} rows or groups came after the watermark had passed them"
        )


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Idempotently append a micro-batch to a Parquet table, skipping it if already written."""
    storage = Storage(df.sparkSession, path)
    batch_path = f"{path}/batch={batch_id}"
    if storage.exists(batch_path):
        # Upstream stateful operators must still process every row to commit their state.
        df.write.save(format="noop", mode="append")
        return
    with storage.publishing(batch_path) as staging_path:
        df.write.parquet(staging_path)


def read_appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all rows appended to `path`, or return an empty DataFrame before the first batch."""
    if not Storage(spark, path).exists(path):
        return create_local_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(path).drop("batch")


def _read_file_stream(
    spark: SparkSession, inbox: str, schema: str, max_files: int | None
) -> DataFrame:
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(inbox)
