"""Streaming tests for crash recovery, out-of-order input and boundary cases."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.exact_model import ReferenceModel, is_train_key
from tests.support import (
    EVENTS_ARROW_SCHEMA,
    LINES_ARROW_SCHEMA,
    assert_same_rows,
    at,
    run_sql_definition,
    event,
    header,
    make_line_rows,
    rows_of,
    make_startup_line,
    write_parquet,
)
from tunelens.errors import LateInputError
from tunelens.ml.classifier import TrainingSet
from tunelens.ml.frame import CATEGORICAL_COLUMNS
from tunelens.plans.datasets import Datasets
from tunelens.schemas import PROFILES, TELEMETRY
from tunelens.session import settings
from tunelens.sources.literals import create_local_dataframe
from tunelens.sources.tables import Table
from tunelens.streaming import health, ingest, pairs, queries, sessions, verdicts
from tunelens.streaming.runtime import event_stream, await_stream, line_stream


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


class StreamingHarness:
    """Test harness with two streaming file sources (events and lines) and an output directory."""

    def __init__(self, spark, base_dir):
        self.folder = base_dir
        self.output = str(base_dir / "output")
        for source in ("events", "lines"):
            (base_dir / source).mkdir()
        self.last_query = None
        self.events = event_stream(spark, str(base_dir / "events"))
        self.lines = line_stream(spark, str(base_dir / "lines"))

    def run(self, start_query, events=(), lines=(), crash_after=None):
        """Write one input batch at a time, restarting the query for each."""
        for batch_id in range(max(len(events), len(lines))):
            for source, batches, schema in (
                ("events", events, EVENTS_ARROW_SCHEMA),
                ("lines", lines, LINES_ARROW_SCHEMA),
            ):
                if batches[batch_id:]:
                    path = self.folder / source / f"{batch_id}.parquet"
                    write_parquet(path, batches[batch_id], schema)
            self.last_query = start_query()
            await_stream(self.last_query)
            if batch_id == crash_after:
                self.forget_that_batch_finished(batch_id)
                await_stream(start_query())

    def forget_that_batch_finished(self, batch_id):
        """Delete a batch's commit log entry to simulate a crash between sink write and commit."""
        commits_dir = self.folder / "output/progress/commits"
        (commits_dir / str(batch_id)).unlink()
        (commits_dir / f".{batch_id}.crc").unlink()


def split_shuffled_rows(data_dir, table):
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    random.Random(6).shuffle(rows)
    return [rows[::2], rows[1::2]]


def test_deduplication_handles_crash_and_out_of_order_input(
    spark, tmp_path, awkward_dir
):
    harness = StreamingHarness(spark, tmp_path)
    batches = split_shuffled_rows(awkward_dir, "tune_events")
    harness.run(
        lambda: ingest.start_unique_tunes(harness.events, harness.output),
        batches,
        crash_after=0,
    )
    result_df = ingest.read_unique_tunes(spark, harness.output)
    assert_same_rows(result_df, run_sql_definition(awkward_dir, "stream_unique_tunes"))


def test_bounded_state_deduplicates_only_within_watermark(spark, tmp_path):
    harness = StreamingHarness(spark, tmp_path)
    batches = [
        [event(), event(landed_at=at(days=1))],
        [event(landed_at=at(days=2)), event("other", at(days=9))],
        [event("other", at(days=9))],
        [event(landed_at=at(days=9))],
    ]
    harness.run(
        lambda: ingest.start_unique_tunes(
            harness.events, harness.output, remember_days=2
        ),
        batches,
    )
    result_df = ingest.read_unique_tunes(spark, harness.output).select("receiver_id")
    assert_same_rows(result_df, [("R1",), ("other",), ("R1",)])


def test_enrichment_handles_crash_and_out_of_order_input(spark, tmp_path, awkward_dir):
    harness = StreamingHarness(spark, tmp_path)
    profiles_df = Datasets(spark, awkward_dir).records(PROFILES)
    harness.run(
        lambda: ingest.start_enriched_tunes(
            harness.events, profiles_df, harness.output
        ),
        split_shuffled_rows(awkward_dir, "tune_events"),
        crash_after=0,
    )
    result_df = ingest.read_enriched_tunes(spark, harness.output)
    assert_same_rows(result_df, run_sql_definition(awkward_dir, "enrich_tunes"))


def test_telemetry_and_quarantine_recover_from_crash(spark, tmp_path, awkward_dir):
    harness = StreamingHarness(spark, tmp_path)
    harness.run(
        lambda: ingest.start_telemetry_load(
            harness.lines, header(TELEMETRY), harness.output
        ),
        lines=split_shuffled_rows(awkward_dir, "telemetry_lines"),
        crash_after=0,
    )
    result_df = ingest.read_telemetry(spark, harness.output)
    assert_same_rows(
        result_df, run_sql_definition(awkward_dir, "stream_load_telemetry")
    )
    malformed = run_sql_definition(
        awkward_dir,
        "rejected_lines",
        """
        SELECT * EXCLUDE source FROM defined WHERE source = 'telemetry_lines' AND reason <> 'short'
        """,
    )
    assert_same_rows(ingest.read_quarantine(spark, harness.output), malformed)


def test_stream_join_handles_crash_and_out_of_order_input(spark, tmp_path, awkward_dir):
    harness = StreamingHarness(spark, tmp_path)
    header_line = header(TELEMETRY)
    harness.run(
        lambda: pairs.start_tune_startup_pairs(
            harness.events, harness.lines, header_line, harness.output
        ),
        split_shuffled_rows(awkward_dir, "tune_events"),
        split_shuffled_rows(awkward_dir, "telemetry_lines"),
        crash_after=0,
    )
    result_df = pairs.read_tune_startup_pairs(spark, harness.output)
    assert_same_rows(
        result_df, run_sql_definition(awkward_dir, "stream_tune_startup_pairs")
    )


def test_hot_key_with_identical_timestamps_is_spread_across_tasks(spark, tmp_path):
    harness = StreamingHarness(spark, tmp_path)
    skewed_events = [event(event_id=n) for n in range(400)]
    with settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        harness.run(
            lambda: pairs.start_tune_startup_pairs(
                harness.events, harness.lines, None, harness.output
            ),
            [skewed_events],
            [
                make_line_rows(
                    {
                        "2017/11/28/a.csv": [
                            make_startup_line(),
                            make_startup_line(time=at(seconds=6)),
                        ]
                    }
                )
            ],
        )
    result_df = pairs.read_tune_startup_pairs(spark, harness.output)
    assert_same_rows(
        result_df.select("event_id", "line_no"), [(n, 1) for n in range(400)]
    )
    rows_per_task = [
        pq.read_metadata(file).num_rows for file in tmp_path.glob("output/pairs/part-*")
    ]
    assert max(rows_per_task) < 250


def test_watermarked_join_matches_only_rows_within_wait_window(spark, tmp_path):
    harness = StreamingHarness(spark, tmp_path)
    lines = make_line_rows(
        {f"2017/11/{day}/a.csv": [make_startup_line()] for day in (25, 26, 30)}
    )
    harness.run(
        lambda: pairs.start_tune_startup_pairs(
            harness.events, harness.lines, None, harness.output, wait_days=2
        ),
        [[], [event()], *[[event("later", at(days=20))]] * 2],
        [
            lines[:2],
            lines[2:],
            make_line_rows({"2017/12/18/a.csv": [make_startup_line("later")]}),
        ],
    )
    assert harness.last_query.lastProgress.stateOperators[0].numRowsRemoved >= 4
    result_df = pairs.read_tune_startup_pairs(spark, harness.output).select("file_path")
    assert_same_rows(result_df, [("2017/11/26/a.csv",), ("2017/11/30/a.csv",)])


def test_sessionization_handles_crash_and_out_of_order_input(
    spark, tmp_path, awkward_dir
):
    harness = StreamingHarness(spark, tmp_path)
    harness.run(
        lambda: sessions.start_viewing_sessions(harness.events, harness.output),
        split_shuffled_rows(awkward_dir, "tune_events"),
        crash_after=0,
    )
    result_df = sessions.read_viewing_sessions(spark, harness.output)
    assert_same_rows(
        result_df, run_sql_definition(awkward_dir, "stream_viewing_sessions")
    )


def test_late_tune_merges_sessions_without_rewriting_closed_sessions(spark, tmp_path):
    harness = StreamingHarness(spark, tmp_path)
    after_gap = at(minutes=90, microseconds=1)
    batches = [
        [
            event(time=at(days=-1)),
            event(),
            event(time=at(hours=1)),
            event(time=after_gap),
        ],
        [event(delivery_medium="CABLE")],
        [event(time=at(minutes=30), landed_at=at(minutes=150), tune_status="FAILURE")],
    ]
    harness.run(
        lambda: sessions.start_viewing_sessions(harness.events, harness.output), batches
    )
    assert_same_rows(
        sessions.read_viewing_sessions(spark, harness.output).drop("receiver_id"),
        [
            (at(days=-1), at(days=-1), 1, 0),
            (at(), at(hours=1), 3, 1),
            (after_gap, after_gap, 1, 0),
        ],
    )
    rewritten_dirs = Table(
        spark, f"{harness.output}/sessions", "ended_before"
    ).unused_folders()
    assert len(rewritten_dirs) == 1


def test_health_includes_boundary_tunes_and_counts_untimely_tunes(spark, tmp_path):
    harness = StreamingHarness(spark, tmp_path)
    earliest = at(hours=-2, microseconds=-1)
    latest = at(hours=2, microseconds=-1)
    fields = {"landed_at": at(microseconds=-1), "hostname": None}
    batches = [
        [
            event(time=earliest, **fields),
            event(time=latest, **fields),
            event(time=None, **fields),
        ],
        [event(time=at(days=300), **fields)],
        [event(time=at(hours=-3), **fields)],
        [event(time=earliest, tune_status="FAILURE", latency=300, **fields)],
    ]
    harness.run(
        lambda: health.start_tune_health(harness.events, harness.output),
        batches,
        crash_after=0,
    )
    assert_same_rows(
        health.read_tune_health(spark, harness.output),
        [
            (None, at(minutes=-135), 2, 1, 200.0, 300),
            (None, at(minutes=105), 1, 0, 100.0, 100),
        ],
    )
    assert health.count_untimely_tunes(spark, harness.output) == 3


def test_health_handles_crash_and_out_of_order_input(spark, tmp_path, awkward_dir):
    harness = StreamingHarness(spark, tmp_path)
    first, second = split_shuffled_rows(awkward_dir, "tune_events")
    batches = [first, second[::2], second[1::2]]
    harness.run(
        lambda: health.start_tune_health(harness.events, harness.output),
        batches,
        crash_after=1,
    )
    result_df = health.read_tune_health(spark, harness.output)
    assert_same_rows(result_df, run_sql_definition(awkward_dir, "stream_tune_health"))


def test_watermarked_stream_raises_on_late_input(spark, tmp_path):
    harness = StreamingHarness(spark, tmp_path)
    batches = [[event()], [event()], [event(time=at(days=-9))]]
    with pytest.raises(LateInputError):
        harness.run(
            lambda: ingest.start_unique_tunes(harness.events, harness.output, None, 2),
            batches,
        )


def test_verdicts_are_correct_after_crash_and_compaction(spark, tmp_path, awkward_dir):
    harness = StreamingHarness(spark, tmp_path)
    profiles_df = Datasets(spark, awkward_dir).records(PROFILES)
    positive_df = create_local_dataframe(spark, [(1.0, 5)], "label double, latency int")
    constant_model = TrainingSet(positive_df, ["latency"]).fit()
    receiver, n_profiles = profiles_df.distinct().groupBy("receiver_id").count().first()
    harness.run(
        lambda: verdicts.start_receiver_verdicts(
            harness.events, profiles_df, constant_model, harness.output, compact_after=2
        ),
        [[event(receiver), event(receiver, latency=None)]] * 4,
        crash_after=2,
    )
    result_df = verdicts.read_receiver_verdicts(spark, harness.output)
    assert rows_of(result_df) == [(receiver, 4 * n_profiles, 1.0, True)]
    assert Table(spark, f"{harness.output}/verdicts").partitions() == ["2", "3"]


def test_verdicts_match_reference_model_mean_scores(spark, awkward_dir):
    model_frame = run_sql_definition(awkward_dir, "model_frame")
    model = ReferenceModel(
        model_frame.filter(is_train_key(model_frame["receiver_id"].to_pylist()))
    )
    profiles = run_sql_definition(
        awkward_dir, "load_profiles", "SELECT DISTINCT * FROM defined"
    )
    rows = [
        tune | profile
        for tune in run_sql_definition(awkward_dir, "tunes").to_pylist()
        for profile in profiles.to_pylist()
        if tune["receiver_id"] == profile["receiver_id"] and tune["latency"] is not None
    ]
    trimmed = [
        row | {name: (row[name] or "").strip() for name in CATEGORICAL_COLUMNS}
        for row in rows
    ]
    table = pa.Table.from_pylist(trimmed)
    scored = table.append_column("p", [model.probabilities(table)])
    expected = scored.group_by("receiver_id").aggregate([("p", "count"), ("p", "mean")])
    assert_same_rows(
        queries.stream_score_tunes(spark, awkward_dir).drop("flagged"), expected, 2e-3
    )
