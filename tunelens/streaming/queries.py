"""Entry points that run the streaming jobs over archived data.

The archive is replayed into an inbox in a few batches. The stream processes each batch, stops,
and resumes from its checkpoint for the next, as it would under a scheduler. Each function returns
the final results. `output` must be a new folder and defaults to one under the shared root.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tunelens.ml.classifier import Classifier
from tunelens.ml.frame import materialize_model_frame
from tunelens.ml.splits import split_by_key, get_train_test_sets
from tunelens.ml.training import fit_holdout
from tunelens.plans.datasets import Datasets
from tunelens.schemas import PROFILES, TELEMETRY
from tunelens.session import estimated_bytes, settings, shuffle_partitions
from tunelens.sources.replay import deliver_in_batches
from tunelens.sources.storage import Storage
from tunelens.sources.workspace import (
    materialize,
    new_output_path,
    create_scratch_folder,
)
from tunelens.streaming import health, ingest, pairs, sessions, verdicts
from tunelens.streaming.runtime import event_stream, await_stream, line_stream

log = logging.getLogger(__name__)

_BYTES_PER_PARTITION = 8 * 2**20


def stream_unique_tunes(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Ingest linear tunes as a stream, deduplicating redelivered events."""
    output = _get_fresh_output_path(spark, output, "unique-tunes")
    _replay_stream(
        lambda events: ingest.start_unique_tunes(events, output),
        events=Datasets(spark, data_dir).events(),
    )
    return ingest.read_unique_tunes(spark, output)


def stream_enrich_tunes(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Enrich tunes with household profiles as they arrive, emitting each distinct row once."""
    datasets, output = Datasets(spark, data_dir), _get_fresh_output_path(
        spark, output, "enriched-stream"
    )
    profiles = datasets.records(PROFILES)
    _replay_stream(
        lambda events: ingest.start_enriched_tunes(events, profiles, output),
        events=datasets.events(),
    )
    return ingest.read_enriched_tunes(spark, output)


def stream_load_telemetry(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load telemetry files as they arrive, quarantining malformed lines without failing."""
    datasets, output = Datasets(spark, data_dir), _get_fresh_output_path(
        spark, output, "telemetry-stream"
    )
    header = datasets.header(TELEMETRY)
    _replay_stream(
        lambda lines: ingest.start_telemetry_load(lines, header, output),
        lines=datasets.lines(TELEMETRY),
    )
    return ingest.read_telemetry(spark, output)


def stream_tune_health(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Monitor tune volume, failures and latency per server in 15-minute event-time windows."""
    output = _get_fresh_output_path(spark, output, "tune-health")
    _replay_stream(
        lambda events: health.start_tune_health(events, output),
        events=Datasets(spark, data_dir).events(),
    )
    log.info(
        "set aside %d undated or untimely tunes",
        health.count_untimely_tunes(spark, output),
    )
    return health.read_tune_health(spark, output)


def stream_tune_startup_pairs(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Join the tune stream to the telemetry stream by receiver, within five seconds."""
    datasets, output = Datasets(spark, data_dir), _get_fresh_output_path(
        spark, output, "tune-startup-pairs"
    )
    header = datasets.header(TELEMETRY)
    _replay_stream(
        lambda events, lines: pairs.start_tune_startup_pairs(
            events, lines, header, output
        ),
        events=datasets.events(),
        lines=datasets.lines(TELEMETRY),
    )
    return pairs.read_tune_startup_pairs(spark, output)


def stream_viewing_sessions(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Sessionize each receiver's incoming tunes with a 30-minute inactivity gap."""
    output = _get_fresh_output_path(spark, output, "viewing-sessions")
    _replay_stream(
        lambda events: sessions.start_viewing_sessions(events, output),
        events=Datasets(spark, data_dir).events(),
    )
    return sessions.read_viewing_sessions(spark, output)


def stream_score_tunes(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Train and save the test-device model, then classify receivers from their incoming tunes."""
    datasets, output = Datasets(spark, data_dir), _get_fresh_output_path(
        spark, output, "receiver-verdicts"
    )
    train, _ = get_train_test_sets(
        split_by_key(materialize_model_frame(datasets.enriched()))
    )
    fit_holdout(train).save(spark, f"{output}/model")

    model = Classifier.load(spark, f"{output}/model")
    profiles = materialize(datasets.records(PROFILES))
    _replay_stream(
        lambda events: verdicts.start_receiver_verdicts(
            events, profiles, model, output
        ),
        events=datasets.events(),
    )
    return verdicts.read_receiver_verdicts(spark, output)


def _replay_stream(start: Callable[..., StreamingQuery], **tables: DataFrame) -> None:
    """Replay archived `events`, `lines` or both as streams, passed to `start` by keyword."""
    spark = next(iter(tables.values())).sparkSession
    inbox_root = create_scratch_folder(spark)
    sources = {"events": event_stream, "lines": line_stream}
    # Spark cannot coalesce state store partitions, so use fewer of them for a small replay.
    estimated_partitions = (
        sum(map(estimated_bytes, tables.values())) // _BYTES_PER_PARTITION
    )
    n_partitions = min(
        shuffle_partitions(spark),
        max(estimated_partitions, spark.sparkContext.defaultParallelism),
    )
    with settings(spark, {"spark.sql.shuffle.partitions": str(n_partitions)}):
        for _ in deliver_in_batches(tables, inbox_root):
            await_stream(
                start(
                    **{
                        name: sources[name](spark, f"{inbox_root}/{name}")
                        for name in tables
                    }
                )
            )


def _get_fresh_output_path(
    spark: SparkSession, output: str | None, purpose: str
) -> str:
    """Return an unused output path. A replay resends every row, so it must not resume a run."""
    if output and Storage(spark, output).names(output):
        raise FileExistsError(output)
    return output or new_output_path(spark, purpose)
