"""Raw input locations and daily data readiness checks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tunelens.errors import EmptyInputError, MissingInputError
from tunelens.functions.columns import alias_expressions
from tunelens.functions.times import LANDING_DAY, parse_strict_date
from tunelens.operators.joins import union_all
from tunelens.schemas import EVENT_SCHEMA, LAYOUTS, TELEMETRY, Layout
from tunelens.sources.archive import EVENT_TABLE
from tunelens.sources.events import AVRO_FORMAT, day_folder
from tunelens.sources.literals import create_local_dataframe
from tunelens.sources.storage import Storage
from tunelens.sources.workspace import materialize

# A telemetry delivery is either a single file or a folder of part files inside a day folder.
_DELIVERY_PATH_PATTERN = r"/(\d{4}/\d\d/\d\d/[^/]*\.csv)(/[^/]*)?$"


@dataclass(frozen=True)
class RawInputs:
    """Locations of the raw input files.

    `events` and `telemetry` are root paths containing YYYY/MM/DD folders. Each of the others is
    a file, a folder or a glob, and is read in full.
    """

    events: str
    accounts: str
    account_devices: str
    profiles: str
    exclusions: str
    telemetry: str

    def text_path(self, layout: Layout, day: date | None) -> str:
        if layout is TELEMETRY:
            return telemetry_glob(self.telemetry, day)
        return getattr(self, layout.name)


def telemetry_glob(root: str, day: date | None = None) -> str:
    """Return a glob matching the telemetry files for `day`, or for all days if it is None."""
    return f"{day_folder(root, day)}/*.csv"


def require_locations(spark: SparkSession, **locations: str) -> None:
    """Raise MissingInputError for the first of the named paths or globs that matches nothing."""
    for name, location in locations.items():
        if not Storage(spark, location).matches(location):
            raise MissingInputError(f"{name}: {location} does not exist")


def check_daily_readiness(
    spark: SparkSession,
    inputs: RawInputs,
    days: Sequence[date],
    *,
    other_days: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Report each day's delivery counts, which inputs are empty, and whether it is `ready`.

    A missing location is treated as a configuration error rather than late data, and fails fast.

    Args:
        other_days: Also report days outside `days` that have data. If False, their folders are
            not listed.
        strict: Raise EmptyInputError if a day is not ready.
    """
    require_locations(spark, **vars(inputs))
    scan_days = [None] if other_days else sorted(set(days))
    requested_days = create_local_dataframe(spark, zip(days), "run_day date")
    counts = (
        union_all(
            [
                requested_days,
                _count_hourly_events(spark, inputs, scan_days),
                _list_deliveries(spark, inputs, scan_days),
            ]
        )
        .groupBy("run_day")
        .agg(
            *alias_expressions(
                n_events="nvl(sum(count), 0)",
                n_empty_hours="int(24 - count(hour))",
                n_telemetry_files="count(delivery)",
            )
        )
    )
    is_missing = {
        EVENT_TABLE: "n_events = 0",
        TELEMETRY.line_table: "n_telemetry_files = 0",
    } | {
        layout.line_table: spark.read.text(inputs.text_path(layout, None)).isEmpty()
        for layout in LAYOUTS
        if layout is not TELEMETRY
    }
    missing_names_sql = ", ".join(
        f"if({is_missing[name]}, '{name}', NULL)" for name in sorted(is_missing)
    )
    report = materialize(
        counts.selectExpr(
            "*",
            f"concat_ws(',', {missing_names_sql}) AS missing_inputs",
            "missing_inputs = '' AS ready",
        )
    )
    if strict and (
        first_incomplete := report.filter("NOT ready").orderBy("run_day").first()
    ):
        raise EmptyInputError(
            f"{first_incomplete.run_day} has no rows of {first_incomplete.missing_inputs}"
        )
    return report


def _count_hourly_events(
    spark: SparkSession, inputs: RawInputs, days: Sequence[date | None]
) -> DataFrame:
    patterns = (f"{day_folder(inputs.events, day)}/*" for day in days)
    existing_paths = list(filter(Storage(spark, inputs.events).matches, patterns))
    events = spark.read.load(existing_paths, format=AVRO_FORMAT, schema=EVENT_SCHEMA)
    return events.groupBy(
        *alias_expressions(run_day=LANDING_DAY, hour="hour(landed_at)")
    ).count()


def _list_deliveries(
    spark: SparkSession, inputs: RawInputs, days: Sequence[date | None]
) -> DataFrame:
    patterns = (telemetry_glob(inputs.telemetry, day) for day in days)
    existing_paths = list(filter(Storage(spark, inputs.telemetry).matches, patterns))
    day_expr = parse_strict_date("replace(left(delivery, 10), '/', '-')")
    return (
        spark.read.text(existing_paths)
        .selectExpr(
            f"regexp_extract(_metadata.file_path, r'{_DELIVERY_PATH_PATTERN}') AS delivery"
        )
        .distinct()
        .selectExpr("delivery", f"{day_expr} AS run_day")
        .dropna()
    )
