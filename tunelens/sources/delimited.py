"""Layout-driven loader for all five delimited extracts.

The extracts are not CSV. Quotes escape nothing and are stripped, trailing empty fields are
ignored, and headers are detected by value, so Spark's CSV reader would produce different rows.

Each line's `kind` is set by the first matching rule:

    header      equal to the input's first line, if the layout has headers
    short       fewer fields than `layout.guard`; dropped as noise
    incomplete  fewer fields than the layout; malformed
    bad_number  a numeric field does not parse; malformed
    record      anything else
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.errors import EmptyInputError, MalformedInputError
from tunelens.functions.text import count_fields, is_double, is_int, split_fields
from tunelens.schemas import Layout
from tunelens.sources.literals import create_local_dataframe
from tunelens.sources.storage import Storage
from tunelens.sources.tables import write_once
from tunelens.sources.views import publish

IS_MALFORMED = "kind IN ('incomplete', 'bad_number')"

# Numbers that need no further validation: too short to overflow, with no exponent or padding.
_PLAIN_NUMBER_PATTERNS = {
    "int": r'"?-?\d{1,9}"?',
    "double": r'"?-?\d{1,18}(?:\.\d*)?"?',
}


def classify_lines(lines: DataFrame, layout: Layout, header: str | None) -> DataFrame:
    """Add each line's `kind`. Every numeric field is validated, even if it is never read.

    A regex fast path accepts typical lines; only the rest are validated field by field.
    """
    n_fields = count_fields("line", layout.separator)
    kind = F.expr(f"""
        CASE WHEN line RLIKE r'{_plain_record_pattern(layout)}' THEN 'record'
             WHEN {n_fields} < {layout.guard} THEN 'short'
             WHEN {n_fields} < {len(layout.columns)} THEN 'incomplete'
             WHEN {_first_invalid_number_expr(layout)} > 0 THEN 'bad_number'
             ELSE 'record' END
    """)
    if layout.has_header and header is not None:
        kind = F.when(F.col("line") == header, "header").otherwise(kind)
    return lines.withColumn("kind", kind)


def records(
    classified: DataFrame, layout: Layout, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse valid lines into typed records, placing the `keep` columns first."""
    # The generator blocks predicate pushdown, which would split the line again for each filter.
    fields = f"explode(array({split_fields('line', layout.separator)})) AS fields"
    casts = [
        f"try_cast(get(fields, {position}) AS {dtype}) AS {name}"
        for position, (name, dtype) in enumerate(layout.types.items())
    ]
    return (
        classified.filter("kind = 'record'")
        .selectExpr(*keep, fields)
        .selectExpr(*keep, *casts)
    )


def get_rejected_lines(classified: DataFrame, layout: Layout) -> DataFrame:
    """Return rejected lines with the rejection reason and the first invalid numeric field."""
    line_columns = [name for name in classified.columns if name != "kind"]
    names = ", ".join(f"'{name}'" for name in layout.columns)
    return (
        classified.filter("kind NOT IN ('header', 'record')")
        .selectExpr(
            "*",
            f"if(kind = 'bad_number', {_first_invalid_number_expr(layout)} - 1, NULL) AS bad",
        )
        .selectExpr(
            *line_columns,
            f"{count_fields('line', layout.separator)} AS n_fields",
            "kind AS reason",
            f"get(array({names}), bad) AS bad_field",
            f"get({split_fields('line', layout.separator)}, bad) AS bad_value",
        )
    )


def load(
    spark: SparkSession,
    path: str,
    layout: Layout,
    *,
    strict: bool = False,
    quarantine: str | None = None,
    allow_empty: bool = False,
    cache: bool = True,
) -> DataFrame:
    """Load an extract from text files and publish it as the SQL view `layout.name`.

    Args:
        path: A file, a folder or a glob.
        strict: Fail on the first malformed line instead of skipping it.
        quarantine: A new folder to write malformed lines to as Parquet.
        allow_empty: Accept an input with no lines, and therefore no header.
        cache: Cache the parsed records for later queries.
    """
    if Storage(spark, path).matches(path):
        lines = spark.read.text(path).selectExpr("_metadata.file_path", "value AS line")
    elif allow_empty:
        lines = create_local_dataframe(spark, [], "file_path string, line string")
    else:
        raise EmptyInputError(f"{layout.name}: nothing matches {path}")

    header = _first_line_of_files(lines) if layout.has_header else None
    if layout.has_header and header is None and not allow_empty:
        raise EmptyInputError(f"{layout.name}: no lines in {path}")

    classified = classify_lines(lines, layout, header)
    malformed = get_rejected_lines(classified.filter(IS_MALFORMED), layout)
    if strict and (bad_row := malformed.first()):
        # Omit the raw line from the error message, since it may contain personal data.
        reason = (
            f"bad number in {bad_row.bad_field}"
            if bad_row.bad_field
            else "too few fields"
        )
        raise MalformedInputError(
            f"{layout.name}: {reason} on a line of {bad_row.file_path}"
        )
    if quarantine:
        # In strict mode there are no malformed lines at this point, so avoid a second scan.
        write_once(malformed.limit(0) if strict else malformed, quarantine)
    return publish(records(classified, layout), layout.name, cache=cache)


def first_line(lines: DataFrame) -> str | None:
    """Return the first line ordered by `file_path` and `line_no`, or None if there are no lines.

    The key is looked up first so that line text is read from only one row group.
    """
    first_key = (
        lines.select("file_path", "line_no").orderBy("file_path", "line_no").first()
    )
    if first_key is None:
        return None
    is_first = (F.col("file_path") == first_key.file_path) & (
        F.col("line_no") == first_key.line_no
    )
    return lines.filter(is_first).first().line


def _first_line_of_files(lines: DataFrame) -> str | None:
    """Return the first line of the first non-empty file by name; Spark itself scans by size."""
    for file in sorted(unquote(uri) for uri in lines.inputFiles()):
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file)
        first_split = lines.sparkSession.read.text(escaped_path).filter(
            "_metadata.file_block_start = 0"
        )
        if row := first_split.first():
            return row.value
    return None


def _plain_record_pattern(layout: Layout) -> str:
    """Build a fast-path regex that matches nearly all valid records and no invalid ones."""
    separator = f"\\{layout.separator}"
    *leading_types, last_type = layout.types.values()
    fields = [
        _PLAIN_NUMBER_PATTERNS.get(dtype, f"[^{separator}]*+")
        for dtype in leading_types
    ]
    fields.append(_PLAIN_NUMBER_PATTERNS.get(last_type, f"[^{separator}]++"))
    return rf"\A{separator.join(fields)}(?:{separator}|\z)"


def _first_invalid_number_expr(layout: Layout) -> str:
    """Build SQL for the 1-based position of the first invalid numeric field, or 0 if none."""
    types = ", ".join(f"'{dtype}'" for dtype in layout.types.values())
    is_valid = f"""
        CASE wanted WHEN 'int' THEN {is_int("field")}
                    WHEN 'double' THEN {is_double("field")}
                    ELSE true END
    """
    fields = split_fields("line", layout.separator)
    checks = f"zip_with({fields}, array({types}), (field, wanted) -> {is_valid})"
    return f"int(array_position({checks}, false))"
