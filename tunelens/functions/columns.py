"""Helpers for building expressions over multiple columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_expressions(**expressions: str) -> list[Column]:
    """Return one column per SQL expression, aliased to its keyword name."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def unpivot_columns(columns: Iterable[str], name_column: str, value_column: str) -> str:
    """Return SQL that unpivots columns of the same type into (name, value) rows, keeping nulls."""
    pairs = [f"'{column}', {column}" for column in columns]
    return f"stack({len(pairs)}, {', '.join(pairs)}) AS ({name_column}, {value_column})"


def row_digest(columns: Iterable[str]) -> str:
    """Return SQL for a 32-byte SHA-256 hash of the column values, for use as a long-lived key.

    Values are length-prefixed to distinguish null from '' and keep column boundaries unambiguous.
    """
    string_exprs = [f"CAST({column} AS string)" for column in columns]
    prefixed_exprs = [
        f"coalesce(concat(octet_length({expr}), ':', {expr}), '-')"
        for expr in string_exprs
    ]
    return f"unhex(sha2(concat({', '.join(prefixed_exprs)}), 256))"
