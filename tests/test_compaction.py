"""Test event table compaction across incremental loads and failed runs."""

from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.support import assert_same_rows, at, event, make_nested_events_df
from tunelens import cli
from tunelens.errors import MissingInputError
from tunelens.plans.compaction import compact_events, event_table
from tunelens.sources.events import write_event_days

MONDAY = date(2017, 11, 27)
TUESDAY = date(2017, 11, 28)


def get_part_file_mtimes(directory):
    return {file: file.stat().st_mtime_ns for file in directory.rglob("part-*")}


def test_compacts_new_files_once_without_rewriting_other_partitions(
    spark, tmp_path, capsys
):
    raw_path = str(tmp_path / "raw")
    table_path = str(tmp_path / "table")
    first_batch = [event(time=at(days=-1)), *[event()] * 7]
    second_batch = [event(), event(device=None)]
    write_event_days(make_nested_events_df(spark, first_batch).repartition(4), raw_path)
    assert compact_events(spark, raw_path, table_path) == [MONDAY, TUESDAY]
    table = event_table(spark, table_path)
    monday_files = table.read([MONDAY]).inputFiles()

    write_event_days(make_nested_events_df(spark, second_batch), raw_path)
    source_mtimes = get_part_file_mtimes(tmp_path / "raw")
    assert compact_events(spark, raw_path, table_path, rows_per_file=5) == [TUESDAY]
    assert compact_events(spark, raw_path, table_path) == []
    stored_df = table.read().drop("source_file", "landing_day")
    assert_same_rows(
        stored_df, make_nested_events_df(spark, first_batch + second_batch)
    )
    assert table.read([MONDAY]).inputFiles() == monday_files and len(monday_files) == 1
    assert len(table.read([TUESDAY]).inputFiles()) == 2
    assert get_part_file_mtimes(tmp_path / "raw") == source_mtimes

    export_path = str(tmp_path / "plain")
    assert (
        cli.main(
            ["table", table_path, "--partitions", str(TUESDAY), "--save", export_path]
        )
        == 0
    )
    assert spark.read.parquet(export_path).count() == 9
    capsys.readouterr()
    assert cli.main(["unused", table_path]) == 0
    stdout = capsys.readouterr().out
    assert stdout.count(f"landing_day={TUESDAY}") == 1 and str(MONDAY) not in stdout


def test_failed_run_leaves_committed_partitions_readable(spark, tmp_path):
    raw_path = str(tmp_path / "raw")
    table_path = str(tmp_path / "table")
    write_event_days(
        make_nested_events_df(spark, [event(time=at(days=-1)), event()]), raw_path
    )
    # Corrupt an input file so the run fails on the second day.
    file = next((tmp_path / "raw/2017/11/28").glob("*/*.avro"))
    original_bytes = file.read_bytes()
    file.write_bytes(b"not avro")
    with pytest.raises((PySparkException, Py4JJavaError)):
        compact_events(spark, raw_path, table_path)
    assert event_table(spark, table_path).read().count() == 1

    file.write_bytes(original_bytes)
    assert compact_events(spark, raw_path, table_path) == [TUESDAY]
    assert event_table(spark, table_path).read().count() == 2


def test_missing_input_root_raises(spark, tmp_path):
    with pytest.raises(MissingInputError):
        compact_events(spark, str(tmp_path / "nowhere"), str(tmp_path / "table"))
