"""Helpers for building test inputs and comparing results. All IDs, names and addresses are synthetic."""

import math
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tunelens.definitions import load_definition
from tunelens.plans.tunes import flatten
from tunelens.schemas import EVENT_SCHEMA, LAYOUTS, PROFILES, TELEMETRY

NOON = datetime(2017, 11, 28, 12)

CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_STRUCT_FIELDS = {
    "device": "receiver_id mac_address device_type partner ip_address firmware_version".split(),
    "header": ["hostname"],
    "asset": ["raw_url", "company_name"],
}
_ARROW_TYPES = {"string": pa.string(), "int": pa.int32(), "double": pa.float64()}

EVENTS_ARROW_SCHEMA = pa.schema(
    {
        "event_id": pa.int64(),
        "event_time": pa.timestamp("us"),
        "landed_at": pa.timestamp("us"),
        **{
            name: pa.struct(dict.fromkeys(_STRUCT_FIELDS[name], pa.string()))
            for name in _STRUCT_FIELDS
        },
        "delivery_medium": pa.string(),
        "asset_class": pa.string(),
        "tune_status": pa.string(),
        "status_message": pa.string(),
        "latency": pa.int64(),
    }
)
HOUSEHOLDS_ARROW_SCHEMA = pa.schema(
    (name, _ARROW_TYPES[dtype])
    for name, dtype in PROFILES.types.items()
    if name not in ("receiver_id", "test_flag")
)
LINES_ARROW_SCHEMA = pa.schema(
    {"file_path": pa.string(), "line_no": pa.int64(), "line": pa.string()}
)


def at(**offset):
    return NOON + timedelta(**offset)


def event(receiver_id="R1", time=NOON, **fields):
    """Build a successful linear tune event with no landing delay. Pass struct fields by leaf name."""
    flat_fields = {
        "event_id": 1,
        "event_time": time,
        "landed_at": time or NOON,
        "receiver_id": receiver_id,
        "hostname": "edge-1",
        "delivery_medium": "IP",
        "asset_class": "LINEAR_TV",
        "tune_status": "SUCCESS",
        "latency": 100,
    } | fields
    structs = {
        name: {field: flat_fields.get(field) for field in field_names}
        for name, field_names in _STRUCT_FIELDS.items()
    }
    return structs | flat_fields


def header(layout):
    return layout.separator.join(layout.columns)


def line(layout, **fields):
    """Build a delimited record, defaulting string fields to 'x' and all other fields to 1."""
    defaults = {
        name: "x" if dtype == "string" else "1" for name, dtype in layout.types.items()
    }
    assert fields.keys() <= defaults.keys()
    return layout.separator.join(str(value) for value in (defaults | fields).values())


def make_startup_line(receiver_id="R1", time=NOON, **fields):
    return line(TELEMETRY, receiver_id=receiver_id, start_time=time, **fields)


def make_line_rows(lines_by_path):
    """Build line table rows from a mapping of file paths to lists of lines."""
    return [
        {"file_path": path, "line_no": line_no, "line": text}
        for path, lines in lines_by_path.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def write_parquet(path, rows, schema):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_archive(output_dir, events=(), households=(), **extracts):
    """Write an archive directory and return its path. Pass each extract as layout_name={path: lines}."""
    write_parquet(output_dir / "tune_events.parquet", events, EVENTS_ARROW_SCHEMA)
    write_parquet(
        output_dir / "households.parquet", households, HOUSEHOLDS_ARROW_SCHEMA
    )
    for layout in LAYOUTS:
        rows = make_line_rows(extracts.get(layout.name, {}))
        write_parquet(
            output_dir / f"{layout.line_table}.parquet",
            reversed(rows),
            LINES_ARROW_SCHEMA,
        )
    return str(output_dir)


def write_text_files(output_dir, lines_by_path):
    for path, lines in lines_by_path.items():
        (output_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / path).write_text(
            "".join(f"{text}\n" for text in lines), encoding="utf-8"
        )
    return str(output_dir)


def make_nested_events_df(spark, events):
    return spark.createDataFrame(
        pa.Table.from_pylist(list(events), EVENTS_ARROW_SCHEMA), EVENT_SCHEMA
    )


def make_flat_events_df(spark, events):
    return flatten(make_nested_events_df(spark, events))


def run_sql_definition(data_dir, name, outer_query="SELECT * FROM defined"):
    """Run a SQL definition on an archive in DuckDB, optionally applying an outer query."""
    with duckdb.connect() as connection:
        for table in (
            "tune_events",
            "households",
            *(layout.line_table for layout in LAYOUTS),
        ):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(
            connection.sql(
                f"WITH defined AS ({load_definition(name)}) {outer_query}"
            ).arrow()
        )


def rows_of(result):
    """Convert a DataFrame or Arrow table to a list of tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def count_shuffled_rows(df):
    """Return the total shuffle records written. The DataFrame must already have been collected."""

    def sum_shuffle_records(node):
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        records_written = metric.get().value() if metric.isDefined() else 0
        return records_written + sum(
            sum_shuffle_records(children.apply(n)) for n in range(children.size())
        )

    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def assert_same_rows(actual, expected, tolerance=1e-7):
    """Assert rows match in any order, including duplicates. Float tolerance allows for summation order."""

    def to_sorted_rows(result):
        rows = result if isinstance(result, list) else rows_of(result)
        return sorted(rows, key=_sort_key)

    def values_match(a, b):
        if isinstance(a, float) and isinstance(b, float):
            return (
                math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
                or a != a
                and b != b
            )
        return a == b

    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row):
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    float_keys = [
        f"{value + 0.0:.5e}" if isinstance(value, float) else "" for value in row
    ]
    return non_float_keys, float_keys
