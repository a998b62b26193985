"""Parallel reader for a single CSV file whose values may contain line breaks.

Spark reads a multiline CSV file in one task, because a split may start inside a quoted value.
In standard CSV, that happens exactly when an odd number of quotes precedes the split. This reader
first counts the quotes in each split, then assembles each split's lines into records. Only
records that cross a split boundary are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tunelens.errors import MalformedInputError
from tunelens.functions.columns import alias_expressions
from tunelens.session import settings
from tunelens.sources.workspace import materialize

_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"

_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"'
_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|[^",\n]*+)'

# Unescaped quotes would merge separate records, so multiline records must be standard CSV.
# `from_csv` treats U+FEFF and U+FFFF as internal markers unless they are quoted.
_VALIDATED_RECORD_EXPR = rf"""
    CASE WHEN contains(record, '\n') AND record NOT RLIKE r'\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\z'
         THEN raise_error('a CSV value has a quote that is not doubled')
         WHEN contains(record, '\uFEFF') OR contains(record, '\uFFFF')
         THEN regexp_replace(record, r'{_QUOTED_FIELD_PATTERN}|([^",]++)', '"$1$2"')
         ELSE record END
"""


def read_in_splits(
    spark: SparkSession, path: str, schema: StructType, options: Mapping[str, str]
) -> DataFrame:
    """Read a single CSV file in parallel, skipping its header, and materialize the records."""
    # Every pass must use the same split boundaries, even if executors are added or removed.
    min_partitions = spark.conf.get(_MIN_PARTITIONS_CONF, None) or str(
        spark.sparkContext.defaultParallelism
    )
    with settings(spark, {_MIN_PARTITIONS_CONF: min_partitions}):
        lines = spark.read.text(path, lineSep="\n").selectExpr(
            "_metadata.file_block_start AS split",
            """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1 AS odd""",
            "binary(value) AS line",
        )
        start_splits = _find_cross_split_records(lines, path)
        records = (
            _build_record_fragments(lines, start_splits)
            .where("begun IS NULL")
            .drop("split")
        )
        if spanned_splits := {
            split
            for pair in start_splits.items()
            if pair[1] is not None
            for split in pair
        }:
            fragments = _build_record_fragments(
                lines.where(F.col("split").isin(spanned_splits)), start_splits
            ).dropna()
            concat_expr = "listagg(piece, X'0A') WITHIN GROUP (ORDER BY split)"
            reassembled = fragments.groupBy("begun").agg(
                *alias_expressions(header="any(header)", piece=concat_expr)
            )
            records = records.union(reassembled)
        raw_df = records.where("NOT header AND piece != X''").selectExpr(
            "string(piece) AS record"
        )
        # Without a trailing delimiter, a quoted last value would lose its NUL characters.
        terminated_record = F.expr(f"{_VALIDATED_RECORD_EXPR} || ','")
        parsed = F.from_csv(
            terminated_record, f"{schema.toDDL()}, _end string", dict(options)
        )
        return materialize(raw_df.select(F.inline(F.array(parsed))).drop("_end"))


def _find_cross_split_records(lines: DataFrame, path: str) -> dict[int, int | None]:
    """Map each split to the earlier split where its first record starts, or None if none."""
    counts = lines.groupBy("split").agg(*alias_expressions(n_odd="count_if(odd)"))
    start_splits, start_split = {}, None
    for split, n_odd in sorted(counts.collect()):
        start_splits[split] = start_split
        if n_odd:
            start_split = split if (n_odd + (start_split is not None)) % 2 else None
    if start_split is not None:
        raise MalformedInputError(f"{path} ends inside a quoted value")
    return start_splits


def _build_record_fragments(
    lines: DataFrame, start_splits: Mapping[int, int | None]
) -> DataFrame:
    """Concatenate each split's lines by record; `begun` is a cross-split record's first split."""
    schema = pa.schema(
        {
            "split": pa.int64(),
            "begun": pa.int64(),
            "header": pa.bool_(),
            "piece": pa.binary(),
        }
    )

    # Nested functions are pickled by value, so workers don't need this package installed.
    def assemble_fragments(rows):
        for split, split_rows in groupby(rows, itemgetter(0)):
            start_split = start_splits[split]
            is_header = split == 0
            buffer = []
            in_quotes = start_split is not None
            for _, has_odd_quotes, line in split_rows:
                buffer.append(line)
                in_quotes ^= has_odd_quotes
                if not in_quotes:
                    yield split, start_split, is_header, b"\n".join(buffer)
                    start_split, is_header, buffer = None, False, []
            if buffer:
                yield split, (
                    split if start_split is None else start_split
                ), is_header, b"\n".join(buffer)

    def process_batches(batches):
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for fragments in batched(assemble_fragments(rows), 4096):
            yield pa.record_batch(list(map(list, zip(*fragments))), schema=schema)

    return lines.mapInArrow(process_batches, from_arrow_schema(schema))
