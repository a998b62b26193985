"""Compact small Avro event files into a single table partitioned by landing day."""

from __future__ import annotations

import hashlib
import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.schemas import EVENT_SCHEMA
from tunelens.sources.events import AVRO_FORMAT, day_folder, list_event_days
from tunelens.sources.tables import Table

_SCHEMA = f"{EVENT_SCHEMA}, source_file string, landing_day date"

# Identify files by relative path, starting at the day folder, so the archive can be relocated.
_RELATIVE_PATH_PATTERN = r".*/(\d{4}/\d\d/\d\d/.*)"


def event_table(spark: SparkSession, path: str) -> Table:
    """Return the compacted table of nested events, with `source_file` and `landing_day` columns."""
    return Table(spark, path, "landing_day", schema=_SCHEMA)


def compact_events(
    spark: SparkSession, root: str, table_path: str, *, rows_per_file: int = 2_000_000
) -> list[date]:
    """Ingest all new files under `root` into the table and return the days that changed.

    Each day is rewritten, validated against its source row count and committed separately, so
    completed days stay readable if the job is interrupted. Days with an unchanged file listing
    are not read. Source files must be immutable once they land; this job does not modify them.
    """
    table = event_table(spark, table_path)
    changed_days = []
    listing_hashes = table.notes()
    for day in list_event_days(spark, root):
        events = spark.read.load(
            f"{day_folder(root, day)}/*", format=AVRO_FORMAT, schema=EVENT_SCHEMA
        )
        listing_hash = hashlib.sha256(
            "\n".join(sorted(events.inputFiles())).encode()
        ).hexdigest()
        if listing_hashes.get(str(day)) == listing_hash:
            continue
        existing_events = table.read([day])
        new_events = _filter_new_files(events, existing_events).selectExpr(
            "*", f"DATE '{day}' AS landing_day"
        )
        if n_new := new_events.count():
            n_rows = existing_events.count() + n_new
            compacted = existing_events.unionByName(new_events).repartition(
                math.ceil(n_rows / rows_per_file)
            )
            table.commit(
                compacted, notes={str(day): listing_hash}, expected_rows=n_rows
            )
            changed_days.append(day)
    return changed_days


def _filter_new_files(events: DataFrame, existing_events: DataFrame) -> DataFrame:
    """Return the events from files that have not been ingested yet, adding `source_file`.

    Collecting one day's file names is safe because Spark already holds them on the driver.
    Previously ingested files are pruned without being opened.
    """
    ingested_files = [
        row.source_file
        for row in existing_events.select("source_file").distinct().collect()
    ]
    relative_path = F.regexp_extract("_metadata.file_path", _RELATIVE_PATH_PATTERN, 1)
    return events.filter(~relative_path.isin(ingested_files)).withColumn(
        "source_file", relative_path
    )
