"""Command-line entry point for the corpus jobs: `python -m tunelens.llm --help`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tunelens.llm import queries
from tunelens.session import session_builder
from tunelens.sources.tables import write_once


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tunelens.llm")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in inspect.getmembers(queries, inspect.isfunction):
        if job.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(name, help=job.__doc__.replace("%", "%%"))
            subparser.add_argument("data_dir", help="the corpus folder")
            subparser.add_argument(
                "--save", metavar="FOLDER", help="store the result as Parquet"
            )
            subparser.set_defaults(job=job)
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    result = args.job(spark, args.data_dir)
    (write_once(result, args.save) if args.save else result).show()


if __name__ == "__main__":
    main()
