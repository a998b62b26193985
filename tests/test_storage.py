"""Tests for daily Avro partitions, CSV exports, tables, views and the shared directory."""

import csv
import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import assert_same_rows, at, event, make_nested_events_df, rows_of
from tunelens.errors import EmptyInputError, MalformedInputError
from tunelens.plans.datasets import VIEW_KEYS, Datasets, release_views
from tunelens.session import settings
from tunelens.sources.events import read_event_day, write_event_days
from tunelens.sources.exports import export_and_count, export_csv, read_export
from tunelens.sources.literals import create_local_dataframe
from tunelens.sources.storage import Storage
from tunelens.sources.tables import Table
from tunelens.sources.workspace import (
    materialize,
    materialize_and_clean_up,
    shared_root,
)

MONDAY = date(2017, 11, 27)
TUESDAY = date(2017, 11, 28)
DAY_SCHEMA = "landing_day date, n int"

EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        " ",
        " padded\t",
        "a,b",
        'say "hi"',
        '"',
        '""',
        "back\\",
        '\\"',
        "#note",
    ),
    *("two\nlines", "cr\ronly", "crlf\r\nend", "ends\r", "é\U0001f4fa", "x" * 9000),
]


def test_avro_round_trip_reads_only_requested_day(spark, tmp_path):
    expected = [
        event(time=at(microseconds=1)),
        event(None, None, device=None, latency=None),
    ]
    write_event_days(
        make_nested_events_df(spark, [expected[0], event(time=at(days=-1))]),
        str(tmp_path),
    )
    write_event_days(make_nested_events_df(spark, expected[1:]), str(tmp_path))
    # Corrupt the other day's file so that any attempt to read it fails.
    next((tmp_path / "2017/11/27").glob("*/*.avro")).write_bytes(b"not avro")

    assert_same_rows(
        read_event_day(spark, str(tmp_path), TUESDAY),
        make_nested_events_df(spark, expected),
    )
    with pytest.raises(EmptyInputError):
        read_event_day(spark, str(tmp_path), date(2017, 11, 29))


@pytest.mark.parametrize("can_concatenate", [True, False])
def test_export_writes_single_standard_csv_file(
    spark, tmp_path, monkeypatch, can_concatenate
):
    monkeypatch.setattr(Storage, "can_concatenate", lambda self, path: can_concatenate)
    df = create_local_dataframe(
        spark, enumerate(EDGE_CASE_STRINGS), "id int, text string"
    ).repartition(5)
    assert export_and_count(df, str(tmp_path / "out")) == len(EDGE_CASE_STRINGS)

    (csv_path,) = (tmp_path / "out").glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        header, *records = csv.reader(csv_file)
    assert header == ["id", "text"]
    assert sorted(records) == sorted(
        [str(n), value or ""] for n, value in enumerate(EDGE_CASE_STRINGS)
    )


@pytest.mark.parametrize("single_file", [True, False])
def test_export_round_trip_is_lossless_with_explicit_schema(
    spark, tmp_path, single_file
):
    schema = "first string, number double, last string"
    rows = [(text, None if text else 0.1 + 0.2, text) for text in EDGE_CASE_STRINGS]
    export_dir = str(tmp_path / "out")
    export_csv(
        create_local_dataframe(spark, rows, schema), export_dir, single_file=single_file
    )
    assert_same_rows(read_export(spark, export_dir, schema), rows, tolerance=0)


@pytest.mark.parametrize("declared", [True, False])
def test_single_file_is_parsed_in_parallel_across_arbitrary_splits(
    spark, tmp_path, declared
):
    # Random strings, plus a value that spans several splits and whose lines look like records.
    rng, alphabet = random.Random(3), 'a ,"\n\n\r\\#é\ufeff\uffff'
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(1500)]
    texts += [*EDGE_CASE_STRINGS, "\x00", "nul\x00,\x00", "a,1,b\n\n" * 900]
    rows = [(text, n, texts[n - 1]) for n, text in enumerate(texts)]
    schema = "first string, `the\nnumber` int, last string"
    export_dir = str(tmp_path / "out")
    export_csv(create_local_dataframe(spark, rows, schema), export_dir)

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        reloaded_df = read_export(spark, export_dir, schema if declared else None)
    expected = (
        rows
        if declared
        else [(first or None, n, last or None) for first, n, last in rows]
    )
    assert reloaded_df.columns == ["first", "the\nnumber", "last"]
    assert_same_rows(reloaded_df, expected)
    rows_per_task = rows_of(reloaded_df.groupBy(F.input_file_name()).count())
    assert max(count for _, count in rows_per_task) < len(rows) / 10


def test_read_export_raises_on_malformed_quotes(spark, tmp_path):
    # Simulate a truncated file and a file with unescaped quotes. Neither may silently lose rows.
    (tmp_path / "short.csv").write_text('id,text\n1,a\n2,"b\n')
    (tmp_path / "stray.csv").write_text('id,text\n1,5" box\n2,a\n3,7" box\n')
    with pytest.raises(MalformedInputError, match="inside a quoted value"):
        read_export(spark, str(tmp_path / "short.csv"), "id int, text string")
    with pytest.raises(PySparkException, match="not doubled"):
        read_export(spark, str(tmp_path / "stray.csv"), "id int, text string")


def test_schema_inference_coerces_values(spark, tmp_path):
    schema = "a string, b string, c string, d string, e string, f double"
    df = create_local_dataframe(
        spark, [("0012", "", " p ", "2020-01-02", "3000000000", 2.0)], schema
    )
    export_csv(df, str(tmp_path / "out"), trim=True)
    reloaded_df = read_export(spark, str(tmp_path / "out"))
    assert rows_of(reloaded_df) == [
        (12, None, "p", date(2020, 1, 2), 3_000_000_000, 2.0)
    ]
    assert [
        dtype for _, dtype in reloaded_df.dtypes
    ] == "int string string date bigint double".split()


def test_type_is_inferred_only_if_all_values_match_strictly(spark, tmp_path):
    expected_types = {
        ("2015-03-04", "2015-3-4"): "string",
        ("2015-03-04", "2015-03"): "string",
        ("2015-03-04", "2015-02-30"): "string",
        ("2015-03-04", "2015"): "string",
        ("2015-03-04", None): "date",
        ("1D", "2F"): "string",
        ("1", "NaN"): "string",
        ("-2147483648", "+02147483647"): "int",
        ("1", "2147483648"): "bigint",
        ("2147483648", "1e3"): "double",
        ("", None): "string",
    }
    schema = ", ".join(f"c{index} string" for index in range(len(expected_types)))
    export_csv(
        create_local_dataframe(spark, zip(*expected_types), schema),
        str(tmp_path / "out"),
    )
    reloaded_df = read_export(spark, str(tmp_path / "out"))
    assert [dtype for _, dtype in reloaded_df.dtypes] == list(expected_types.values())
    assert len(rows_of(reloaded_df)) == 2


def test_export_is_atomic_and_never_overwrites(spark, tmp_path):
    with pytest.raises(FileExistsError):
        export_csv(spark.range(1), str(tmp_path))
    with pytest.raises(PySparkException):
        export_csv(
            spark.range(9).filter("assert_true(id < 8) IS NULL"), str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


def test_commit_overwrites_only_affected_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), "landing_day")
    table.commit(
        create_local_dataframe(spark, [(MONDAY, 1), (TUESDAY, 2)], DAY_SCHEMA),
        notes={"a": 1},
    )
    table.commit(
        create_local_dataframe(spark, [(TUESDAY, 3)], DAY_SCHEMA), notes={"b": 2}
    )
    assert_same_rows(table.read(), [(MONDAY, 1), (TUESDAY, 3)])
    assert_same_rows(table.read([MONDAY]), [(MONDAY, 1)])
    assert table.notes() == {"a": 1, "b": 2}
    assert [Path(folder).name for folder in table.unused_folders()] == [
        f"landing_day={TUESDAY}"
    ]

    table.commit(
        create_local_dataframe(spark, [], DAY_SCHEMA),
        covering=[MONDAY],
        dropping=[TUESDAY],
    )
    assert table.partitions() == [str(MONDAY)]
    assert rows_of(table.read()) == []


def test_failed_commit_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.commit(spark.range(2))
    with pytest.raises(PySparkException):
        table.commit(spark.range(9).filter("assert_true(id < 8) IS NULL"))
    with pytest.raises(OSError, match="9 rows"):
        table.commit(spark.range(9), expected_rows=8)
    assert_same_rows(table.read(), [(0,), (1,)])


def test_published_views_can_be_replaced_and_released(spark, tiny_dir, empty_dir):
    Datasets(spark, tiny_dir).publish()
    previous_df = spark.table("profiles")
    assert previous_df.count() > 0 and previous_df.storageLevel.useMemory

    Datasets(spark, empty_dir).publish()
    enriched_df = spark.table("enriched")
    assert enriched_df.count() == 0 and enriched_df.storageLevel.useMemory
    assert not previous_df.storageLevel.useMemory

    release_views(spark)
    assert not any(spark.catalog.tableExists(view) for view in VIEW_KEYS)
    assert not enriched_df.storageLevel.useMemory


def test_materialize_writes_to_shared_directory(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        shared_root(spark).removeprefix("file:") in file for file in files
    )


def test_cleanup_removes_only_intermediate_job_files(spark):
    existing_df = materialize(spark.range(3))
    temp_files = []

    def job():
        doubled_df = materialize(existing_df.selectExpr("2 * id AS id"))
        temp_files.extend(doubled_df.inputFiles())
        return doubled_df

    assert_same_rows(materialize_and_clean_up(spark, job), [(0,), (2,), (4,)])
    assert temp_files and not any(map(Storage(spark, temp_files[0]).exists, temp_files))
    assert existing_df.count() == 3


def test_shared_root_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        shared_root(make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(make_cluster_session({}))
