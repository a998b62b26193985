"""The command line: `python -m tunelens --help`."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tunelens.errors import InputError
from tunelens.ml import queries as ml_queries
from tunelens.plans import daily
from tunelens.plans import queries as plan_queries
from tunelens.plans.compaction import compact_events
from tunelens.plans.datasets import Datasets
from tunelens.plans.export_study import study_export
from tunelens.plans.inputs import RawInputs, check_daily_readiness
from tunelens.reports import queries as report_queries
from tunelens.session import session_builder
from tunelens.sources.archive import RAW_TABLES, Archive
from tunelens.sources.literals import create_local_dataframe
from tunelens.sources.tables import Table, write_once
from tunelens.streaming import queries as stream_queries

# How the keyword arguments of the jobs are spelt on the command line.
_OPTIONS: dict[str, dict[str, Any]] = {
    "day": {"type": date.fromisoformat, "help": "the landing day, as YYYY-MM-DD"},
    "output": {"help": "the folder for what the job writes"},
    "strict": {
        "action": "store_true",
        "help": "fail on bad input instead of setting it aside",
    },
    "medium": {"help": "the delivery medium to keep"},
    "asset_class": {"help": "the asset class to keep"},
    "rows": {"type": int, "help": "how many rows to return"},
    "export": {"help": "a CSV export of the enriched tunes to start from"},
    "features": {"nargs": "+", "help": "the columns to learn from"},
    "seed": {"type": int, "help": "the seed of the split into train and test"},
    "check_inputs": {
        "action": "store_true",
        "help": "stop if an input has no rows for the day",
    },
    "max_minutes": {"type": int, "help": "how long a viewing lasts at most"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status: 0, or 1 if the input or output was at fault."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    save = options.pop("save")
    show = options.pop("show")
    width = 0 if command is _unused else 60
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tunelens").setLevel(logging.INFO)

    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    try:
        result = command(spark, **options)
        (write_once(result, save) if save else result).show(show, truncate=width)
    except (InputError, FileExistsError, FileNotFoundError, AnalysisException) as error:
        print(f"tunelens: {type(error).__name__}: {error}", file=sys.stderr)
        return 1
    return 0


def _study(
    spark: SparkSession,
    day: date,
    output: str,
    check_inputs: bool,
    strict: bool,
    **paths: str,
) -> DataFrame:
    """Run the whole study for one day from raw files."""
    inputs = RawInputs(**paths)
    return daily.run_day(
        spark, inputs, day, output, check_inputs=check_inputs, strict=strict
    )


def _check(
    spark: SparkSession, days: Sequence[date], strict: bool, **paths: str
) -> DataFrame:
    """Tell for some days whether all raw inputs of the study were delivered."""
    return check_daily_readiness(spark, RawInputs(**paths), days, strict=strict)


def _compact(spark: SparkSession, events: str, table: str) -> DataFrame:
    """Add newly arrived Avro files to the compact table of events, and list the days changed."""
    return create_local_dataframe(
        spark, zip(compact_events(spark, events, table)), "landing_day date"
    )


def _table(
    spark: SparkSession, table: str, partitions: Sequence[str] | None
) -> DataFrame:
    """Read the current rows of a table that a job keeps; --save gives them as plain Parquet."""
    return Table(spark, table).read(partitions)


def _unused(spark: SparkSession, table: str) -> DataFrame:
    """List a table's replaced and half-written folders, which a retention job may remove."""
    return create_local_dataframe(
        spark, zip(Table(spark, table).unused_folders()), "folder string"
    )


def _archive(spark: SparkSession, table: str, source: str, data_dir: str) -> DataFrame:
    """Add one raw input to an archive folder, as the Parquet table that the jobs read."""
    return Archive(spark, data_dir).add(table, source).selectExpr("count(*) AS n_rows")


def _sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run a SQL statement over the published datasets of an archive folder."""
    Datasets(spark, data_dir).publish()
    return spark.sql(statement)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tunelens")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(name: str, command: Callable[..., DataFrame]) -> argparse.ArgumentParser:
        purpose = inspect.getdoc(command)
        summary = purpose.splitlines()[0].replace("%", "%%")
        added = commands.add_parser(name, help=summary, description=purpose)
        added.add_argument(
            "--save", metavar="FOLDER", help="also store the result as Parquet"
        )
        added.add_argument(
            "--show", type=int, default=20, help="how many rows to print"
        )
        added.set_defaults(command=command)
        return added

    def add_options(
        added: argparse.ArgumentParser, command: Callable[..., DataFrame]
    ) -> None:
        for option, default in (command.__kwdefaults__ or {}).items():
            added.add_argument(
                _format_flag(option), default=default, **_OPTIONS[option]
            )

    study = add("study", _study)
    check = add("check", _check)
    for command in (study, check):
        for field in dataclasses.fields(RawInputs):
            command.add_argument(
                _format_flag(field.name), required=True, metavar="PATH"
            )
        command.add_argument("--strict", **_OPTIONS["strict"])
    study.add_argument("--day", required=True, **_OPTIONS["day"])
    study.add_argument("--output", required=True, **_OPTIONS["output"])
    study.add_argument("--check-inputs", **_OPTIONS["check_inputs"])
    check.add_argument("--days", required=True, nargs="+", **_OPTIONS["day"])

    from_export = add("study_export", study_export)
    from_export.add_argument("export", **_OPTIONS["export"])
    from_export.add_argument(
        "telemetry", help="the folder above the telemetry's day folders"
    )
    from_export.add_argument("--output", required=True, **_OPTIONS["output"])
    add_options(from_export, study_export)

    compact = add("compact", _compact)
    compact.add_argument("events", help="the folder above the events' day folders")
    table = add("table", _table)
    unused = add("unused", _unused)
    for command in (compact, table, unused):
        command.add_argument("table", help="the table's folder")
    table.add_argument(
        "--partitions", nargs="+", help="read only these, such as landing days"
    )

    archive = add("archive", _archive)
    archive.add_argument("table", choices=RAW_TABLES)
    archive.add_argument("source", help="the folder above the raw files")
    archive.add_argument("data_dir", help="the archive folder")

    sql = add("sql", _sql)
    sql.add_argument("data_dir", help="the archive folder")
    sql.add_argument("statement")

    for module in (plan_queries, report_queries, ml_queries, stream_queries):
        for name, job in inspect.getmembers(module, inspect.isfunction):
            if job.__module__ == module.__name__ and not name.startswith("_"):
                added = add(name, job)
                added.add_argument("data_dir", help="the archive folder")
                add_options(added, job)
    return parser


def _format_flag(name: str) -> str:
    return "--" + name.replace("_", "-")
