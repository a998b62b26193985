"""Raw data archive: a folder with one Parquet table per input, with text left unparsed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tunelens.functions.columns import alias_expressions
from tunelens.schemas import (
    EVENT_SCHEMA,
    HOUSEHOLD_SCHEMA,
    LAYOUTS,
    LINE_SCHEMA,
    Layout,
)
from tunelens.sources import delimited
from tunelens.sources.events import read_all_events, with_landing_day
from tunelens.sources.storage import Storage
from tunelens.sources.tables import write_once
from tunelens.sources.workspace import materialize

EVENT_TABLE = "tune_events"
RAW_TABLES = (EVENT_TABLE, *(layout.line_table for layout in LAYOUTS))


class Archive:
    """Access to `tune_events`, `households` and the five raw line tables in `folder`.

    Each is a Parquet file or folder named <table>.parquet. If the events are partitioned by
    `landing_day`, jobs that filter on it benefit from partition pruning.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")

    def events(self) -> DataFrame:
        return self._table(EVENT_TABLE, EVENT_SCHEMA)

    def households(self) -> DataFrame:
        return self._table("households", HOUSEHOLD_SCHEMA)

    def lines(self, layout: Layout) -> DataFrame:
        """Return an extract's raw lines with their `file_path` and `line_no`."""
        return self._table(layout.line_table, LINE_SCHEMA)

    def header(self, layout: Layout) -> str | None:
        return delimited.first_line(self.lines(layout)) if layout.has_header else None

    def classified(self, layout: Layout) -> DataFrame:
        """Return an extract's lines with their classification in `kind`."""
        return delimited.classify_lines(self.lines(layout), layout, self.header(layout))

    def records(self, layout: Layout, keep: Sequence[str] = ()) -> DataFrame:
        """Return an extract's typed records; `keep` may include `file_path` and `line_no`."""
        return delimited.records(self.classified(layout), layout, keep)

    def add(self, table: str, source_dir: str) -> DataFrame:
        """Create one of `RAW_TABLES` from the raw files under `source_dir`."""
        if table != EVENT_TABLE:
            return write_once(
                read_numbered_lines(self.spark, source_dir), self._path(table)
            )
        events = with_landing_day(read_all_events(self.spark, source_dir))
        return write_once(events, self._path(table), "landing_day")

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read text files recursively as numbered lines, with paths relative to `folder`.

    Large files are still read in parallel splits. Lines are numbered within each split, then
    offset by the line counts of the preceding splits to compute `line_no`.
    """
    root = Storage(spark, folder).absolute(folder).rstrip("/")
    uri_expr = "url_decode(replace(_metadata.file_path, '+', '%2B'))"
    rel_path_expr = (
        f"substr(regexp_replace({uri_expr}, '^[^:]+:(//[^/]*)?', ''), {len(root) + 2})"
    )
    lines = materialize(
        spark.read.text(folder, recursiveFileLookup=True).selectExpr(
            f"{rel_path_expr} AS file_path",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS id",
            "value AS line",
        )
    )
    lines_before = (
        "sum(count(*)) OVER (PARTITION BY file_path ORDER BY split) - count(*)"
    )
    offsets = lines.groupBy("file_path", "split").agg(
        *alias_expressions(shift=f"{lines_before} + 1 - min(id)")
    )
    return lines.join(offsets, ["file_path", "split"]).selectExpr(
        "file_path", "id + shift AS line_no", "line"
    )
