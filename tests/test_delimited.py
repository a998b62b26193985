"""Test loading of delimited extracts. All malformed lines are synthetic."""

import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import (
    assert_same_rows,
    header,
    line,
    make_line_rows,
    rows_of,
    write_text_files,
)
from tunelens import session
from tunelens.errors import EmptyInputError, MalformedInputError
from tunelens.schemas import (
    ACCOUNT_DEVICES,
    ACCOUNTS,
    EXCLUSIONS,
    LAYOUTS,
    LINE_SCHEMA,
    PROFILES,
    TELEMETRY,
    Layout,
)
from tunelens.sources import delimited
from tunelens.sources.archive import read_numbered_lines
from tunelens.sources.literals import create_local_dataframe
from tunelens.sources.replay import restore_text_files
from tunelens.sources.views import drop_views


def make_truncated_line(layout, n_fields):
    return layout.separator.join(line(layout).split(layout.separator)[:n_fields])


EXPECTED_LINE_KINDS = {
    ACCOUNTS: {
        header(ACCOUNTS): "record",
        "a|b|c": "incomplete",
        "a|b|c|": "incomplete",
        "": "incomplete",
        "|||d": "record",
        "a|b|c||e": "record",
    },
    ACCOUNT_DEVICES: {
        header(ACCOUNT_DEVICES): "header",
        "a|b|c|": "short",
        'a|b|c|""': "record",
        "a|b|c|d|e": "record",
    },
    PROFILES: {
        make_truncated_line(PROFILES, 15): "short",
        make_truncated_line(PROFILES, 16): "incomplete",
        make_truncated_line(PROFILES, 17): "incomplete",
        line(PROFILES, city='"Spring, Field"'): "bad_number",
        **{
            line(PROFILES, zip4=v): "bad_number"
            for v in ("", " 7", "7.0", "2147483648", "٧")
        },
        **{
            line(PROFILES, zip4=v): "record"
            for v in ("+7", "-2147483648", "000000000007", '1"2')
        },
        **{line(PROFILES, latitude=v): "bad_number" for v in ("", ".", "1d")},
        **{line(PROFILES, latitude=v): "bad_number" for v in ("nan", "inf", "1e999")},
        **{
            line(PROFILES, latitude=v): "record"
            for v in ("7", "7.", ".5", " 1.2E2\t", "1e-999")
        },
    },
    EXCLUSIONS: {
        "": "record",
        ",": "incomplete",
        ",,,": "incomplete",
        ",note": "record",
    },
    TELEMETRY: {
        make_truncated_line(TELEMETRY, 12): "short",
        make_truncated_line(TELEMETRY, 13): "incomplete",
        make_truncated_line(TELEMETRY, 35): "incomplete",
        make_truncated_line(TELEMETRY, 36): "record",
    },
}


@pytest.mark.parametrize("layout", LAYOUTS, ids=lambda layout: layout.name)
def test_classifies_lines(spark, layout):
    lines_df = create_local_dataframe(
        spark, zip(EXPECTED_LINE_KINDS[layout]), "line string"
    )
    assert (
        dict(rows_of(delimited.classify_lines(lines_df, layout, header(layout))))
        == EXPECTED_LINE_KINDS[layout]
    )


MIXED_TYPE_LAYOUT = Layout(
    "mixed", "mixed_lines", ",", False, "i int, d double, s string", guard=2
)
FRAGMENTS_STRATEGY = st.lists(
    st.sampled_from([*'0123456789.+-eE" \t', "2147483647", "nan", " "]), max_size=3
)
FIELD_STRATEGY = st.one_of(
    FRAGMENTS_STRATEGY.map("".join), st.integers(-99, 99).map(str)
)


def parse_by_hand(text):
    fields = text.split(",")
    while text and fields and not fields[-1]:
        fields.pop()
    if len(fields) < 3:
        return None
    int_field, double_field, string_field = (
        field.replace('"', "") for field in fields[:3]
    )
    if (
        not re.fullmatch(r"[+-]?[0-9]+", int_field)
        or not -(2**31) <= int(int_field) < 2**31
    ):
        return None
    try:
        double_value = float(double_field.encode())
    except ValueError:
        return None
    return (
        (int(int_field), double_value, string_field)
        if math.isfinite(double_value)
        else None
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(FIELD_STRATEGY, min_size=2, max_size=4).map(",".join),
        min_size=60,
        max_size=80,
    )
)
def test_records_match_reference_parser(spark, texts):
    classified_df = delimited.classify_lines(
        create_local_dataframe(spark, zip(texts), "line string"),
        MIXED_TYPE_LAYOUT,
        None,
    )
    expected = [record for record in map(parse_by_hand, texts) if record]
    assert_same_rows(delimited.records(classified_df, MIXED_TYPE_LAYOUT), expected)
    assert delimited.get_rejected_lines(
        classified_df, MIXED_TYPE_LAYOUT
    ).count() == len(texts) - len(expected)


def test_header_is_read_from_first_non_empty_file_by_name(spark, tmp_path):
    files = {
        "a.csv": [],
        "b [1] 100%.csv": ["R1", "R2"],
        "c.csv": ["R3", "R1"] + ["R4"] * 50,
    }
    loaded_df = delimited.load(spark, write_text_files(tmp_path, files), EXCLUSIONS)
    assert_same_rows(loaded_df, [("R2",), ("R3",)] + [("R4",)] * 50)


def test_load_registers_cached_view_until_dropped(spark, tmp_path):
    files = {"a.txt": ['"007"| Ann |""|p|extra']}
    delimited.load(spark, write_text_files(tmp_path, files), ACCOUNTS)
    assert rows_of(spark.sql("SELECT * FROM accounts")) == [("007", " Ann ", "", "p")]
    assert spark.catalog.isCached("accounts")
    drop_views(spark, "accounts")
    assert not spark.catalog.tableExists("accounts")


def test_malformed_lines_are_quarantined_or_fail_strict_load(spark, tmp_path):
    malformed_line = line(PROFILES, zip4='" 7"', latitude="north")
    files = {
        "a.csv": [
            header(PROFILES),
            line(PROFILES, zip="00501"),
            "noise",
            malformed_line,
        ]
    }
    path = write_text_files(tmp_path / "in", files)
    quarantine_path = str(tmp_path / "quarantine")

    loaded_df = delimited.load(
        spark, path, PROFILES, quarantine=quarantine_path, cache=False
    )
    assert rows_of(loaded_df.select("zip")) == [(501,)]
    quarantined_df = spark.read.parquet(quarantine_path).drop("file_path")
    assert rows_of(quarantined_df) == [(malformed_line, 18, "bad_number", "zip4", " 7")]
    with pytest.raises(MalformedInputError, match="zip4.*a.csv"):
        delimited.load(spark, path, PROFILES, strict=True)


def test_short_lines_do_not_fail_strict_load(spark, tmp_path):
    path = write_text_files(
        tmp_path, {"a.csv": [header(PROFILES), "noise", line(PROFILES)]}
    )
    assert delimited.load(spark, path, PROFILES, strict=True, cache=False).count() == 1


@pytest.mark.parametrize("pattern", ["", "/*.csv", "/missing"])
def test_empty_input_raises_unless_allowed(spark, tmp_path, pattern):
    path = write_text_files(tmp_path, {"empty.txt": []}) + pattern
    with pytest.raises(EmptyInputError):
        delimited.load(spark, path, EXCLUSIONS)
    assert delimited.load(spark, path, EXCLUSIONS, allow_empty=True).count() == 0


def test_restored_files_preserve_all_lines_in_order(spark, tmp_path):
    files = {
        "2017/11/28/b.csv": ["\ufeffmarked", "", " b ", "\ufeffmarked too"],
        "2017/11/27/_odd name*.gz": [f"line {number}" for number in range(40)],
        f"2017/11/28/../é{'a' * 300}.csv": ['"a",é'],
    }
    lines_df = create_local_dataframe(
        spark, [row.values() for row in make_line_rows(files)], LINE_SCHEMA
    )
    restore_text_files(lines_df, str(tmp_path / "out"), by_day=True, lines_per_piece=3)

    restored_df = read_numbered_lines(spark, str(tmp_path / "out")).orderBy(
        "file_path", "line_no"
    )
    assert [(path[:10], text) for path, _, text in rows_of(restored_df)] == [
        (path[:10], text) for path in sorted(files) for text in files[path]
    ]


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    files = {
        "a+b c/long.txt": [f"line {number}" for number in range(300)],
        "short.txt": ["", "x"],
    }
    with session.settings(spark, {"spark.sql.files.maxPartitionBytes": "256"}):
        lines_df = read_numbered_lines(
            spark, write_text_files(tmp_path / "raw files", files)
        )
    assert_same_rows(lines_df, [tuple(row.values()) for row in make_line_rows(files)])
