"""Column-level data profiling, with one output row per column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType, NumericType, StructField

from tunelens.functions.columns import alias_expressions
from tunelens.sources.literals import create_local_dataframe

# Cast values to the widest type in their family so they stay distinct when grouped.
_TYPE_FAMILIES = {"text": "string", "whole": "bigint", "fraction": "double"}


def profile_values(df: DataFrame) -> DataFrame:
    """Profile each column's missing values, exact cardinality, mode frequency and numeric range.

    All columns share one scan and one shuffle of (column, value) counts.
    """
    stack_args = ", ".join(
        _unpivot_column_expr(position, field)
        for position, field in enumerate(df.schema)
    )
    value_counts = (
        df.selectExpr(
            f"stack({len(df.columns)}, {stack_args}) AS (position, text, whole, fraction)"
        )
        .groupBy("position", *_TYPE_FAMILIES)
        .count()
        .selectExpr("*", "coalesce(double(whole), fraction) AS number")
        .selectExpr("*", "text IS NULL AND number IS NULL AS missing")
    )
    profile = value_counts.groupBy("position").agg(
        *alias_expressions(
            n_rows="sum(count)",
            n_null="sum(count) FILTER (WHERE missing)",
            n_empty="sum(count) FILTER (WHERE text = '')",
            n_distinct="count_if(NOT missing)",
            top_count="max(count) FILTER (WHERE NOT missing)",
            min_value="min(number)",
            max_value="max(number)",
            mean_value="try_divide(sum(number * count), sum(count) FILTER (WHERE NOT missing))",
        )
    )
    schema = "position int, column_name string"
    column_names = create_local_dataframe(
        df.sparkSession, enumerate(df.columns), schema
    )
    return (
        column_names.join(profile, "position", "left")
        .drop("position")
        .fillna(0, ["n_rows", "n_null", "n_empty", "n_distinct", "top_count"])
    )


def profile_schema(df: DataFrame) -> DataFrame:
    """Return each column's position, type and null count, e.g. to check a reloaded export."""
    entries = ", ".join(
        f"struct('{name}', {position}, '{dtype}', count(*), count_if(`{name}` IS NULL))"
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    )
    return df.selectExpr(f"array({entries}) AS entries").selectExpr(
        "inline(entries) AS (column_name, column_position, inferred_type, n_rows, n_null)"
    )


def _unpivot_column_expr(position: int, field: StructField) -> str:
    field_family = "text"
    if isinstance(field.dataType, NumericType):
        field_family = (
            "whole" if isinstance(field.dataType, IntegralType) else "fraction"
        )
    cast_exprs = (
        f"CAST({f'`{field.name}`' if family == field_family else 'NULL'} AS {dtype})"
        for family, dtype in _TYPE_FAMILIES.items()
    )
    return f"{position}, {', '.join(cast_exprs)}"
