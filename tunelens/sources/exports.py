"""Write CSV exports for consumers outside Spark, and read them back."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.functions.text import is_double, is_int
from tunelens.functions.times import parse_strict_date
from tunelens.sources.csv_splits import read_in_splits
from tunelens.sources.storage import Storage
from tunelens.sources.workspace import materialize

log = logging.getLogger(__name__)

SINGLE_FILE_NAME = "part-00000.csv"

# Standard CSV: a quote inside a value is doubled, and a backslash is an ordinary character.
_DIALECT = {"quote": '"', "escape": '"', "lineSep": "\n"}

# A non-empty null marker stops the reader from parsing a quoted empty string as null.
_UNUSED_NULL_MARKER = "\x00null\x00"

# Candidate types for schema inference, keyed by bit flag, narrowest first.
_TYPES_BY_BIT = {1: "int", 2: "bigint", 4: "double", 8: "date"}


def export_csv(
    df: DataFrame, folder: str, *, single_file: bool = True, trim: bool = False
) -> None:
    """Write a DataFrame to a new folder as CSV with a header.

    The folder appears only when it is complete. If it exists, FileExistsError is raised.

    Args:
        single_file: Produce one file. Tasks still write in parallel, and the file system
            concatenates the part files. Stores without concat support fall back to a single
            task, so disable this for large exports there. If False, each part has its own header.
        trim: Strip leading and trailing whitespace from each value.
    """
    storage = Storage(df.sparkSession, folder)
    should_concat = single_file and storage.can_concatenate(folder)
    if single_file and not should_concat:
        df = df.repartition(1)

    writer = df.write.options(
        **_DIALECT, ignoreLeadingWhiteSpace=trim, ignoreTrailingWhiteSpace=trim
    )
    with storage.publishing(folder) as staging:
        if should_concat:
            with storage.scratch(staging) as parts_dir:
                writer.csv(parts_dir)
                merged_path = _concat_parts_with_header(storage, parts_dir, df.columns)
                storage.move(merged_path, f"{staging}/{SINGLE_FILE_NAME}")
        else:
            writer.csv(staging, header=True)


def export_and_count(df: DataFrame, folder: str) -> int:
    """Export a materialized or cached DataFrame as one CSV file; log and return the row count."""
    export_csv(df, folder)
    n_rows = df.count()
    log.info("exported %d rows to %s", n_rows, folder)
    return n_rows


def read_export(
    spark: SparkSession, folder: str, schema: str | None = None, *, stored: bool = False
) -> DataFrame:
    """Read a CSV export into a DataFrame.

    With a schema, values round-trip exactly and '' stays distinct from null. Without one,
    '' becomes null and each column is inferred as the first of int, bigint, double, date and string
    that fits all its values: '0012' becomes 12, but '1D' and '2015-3-4' remain strings.

    A single file is parsed in parallel splits and materialized in the shared folder. A multi-part
    export is parsed file by file on every action, unless `stored` is set to materialize it too.
    """
    options = _DIALECT | {"multiLine": "true"}
    if schema is not None:
        options |= {"nullValue": _UNUSED_NULL_MARKER, "mode": "FAILFAST"}
    df = spark.read.options(**options).csv(folder, schema=schema, header=True)
    if len(df.inputFiles()) == 1:
        df = read_in_splits(spark, folder, df.schema, options)
    elif stored:
        df = materialize(df)
    return _with_inferred_types(df) if schema is None else df


def _with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast string columns to types inferred by ANDing each value's bitmask of compatible types."""
    numeric_mask = f"CASE WHEN {is_int('text')} THEN 7 WHEN {is_int('text', 'bigint')} THEN 6 ELSE 4 END"
    type_mask = f"if({is_double('text')}, {numeric_mask}, if({parse_strict_date('text')} IS NULL, 0, 8))"
    names = ["`" + name.replace("`", "``") + "`" for name in df.columns]
    masks = (
        df.selectExpr(f"posexplode(array({', '.join(names)})) AS (position, text)")
        .filter("text IS NOT NULL")
        .groupBy("position")
        .agg(F.expr(f"bit_and({type_mask})"))
    )
    dtypes = ["string"] * len(names)
    for position, mask in masks.collect():
        dtypes[position] = next(
            (dtype for bit, dtype in _TYPES_BY_BIT.items() if mask & bit), "string"
        )
    return df.selectExpr(
        *(f"CAST({n} AS {dtype}) AS {n}" for n, dtype in zip(names, dtypes))
    )


def _concat_parts_with_header(storage: Storage, folder: str, columns: list[str]) -> str:
    """Concatenate headerless part files into one file with a header row and return its path."""
    parts = [f"{folder}/{name}" for name in storage.names(folder)]
    header_path = f"{folder}/header"
    merged_path = f"{folder}/whole"
    storage.write_text(header_path, ",".join(map(_quote_column_name, columns)) + "\n")
    storage.concatenate(
        [header_path, *(part for part in parts if storage.size(part))], merged_path
    )
    return merged_path


def _quote_column_name(column: str) -> str:
    return column if column.isidentifier() else '"' + column.replace('"', '""') + '"'
