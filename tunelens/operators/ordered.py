"""Order-dependent computations per key that avoid putting an entire key in one window partition.

A window partitioned by key sends all of a key's rows to one task. To handle skew, rows are
range-partitioned by (key, order) into balanced slices, so a large key spans many. Windows run
within each slice, and a one-row summary per slice propagates results across slice boundaries.
A key has at most as many summaries as there are shuffle partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelens.functions.columns import alias_expressions
from tunelens.operators.joins import null_safe_join
from tunelens.sources.workspace import materialize

SLICE_COLUMN = "slice_no"

SortOrder = Sequence[Column | str]


def with_running_sums(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, measures: Mapping[str, str]
) -> DataFrame:
    """Add a running sum `<name>_so_far` and a per-key total `<name>_total` for each measure.

    Running sums include the current row. `order_by` must have no ties within a key. The output
    of `find_consecutive_runs` reuses its existing slices. If `keys` is empty, the sums are global.
    """
    if not keys:
        keyed = df.withColumn("_all", F.lit(0))
        return with_running_sums(keyed, ["_all"], order_by, measures).drop("_all")
    # Each query resamples the range bounds, so materialize the slices before reusing them.
    sliced = (
        df
        if SLICE_COLUMN in df.columns
        else materialize(_range_partition(df, keys, order_by))
    )
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    offsets = (
        sliced.groupBy(*keys, SLICE_COLUMN)
        .agg(
            *alias_expressions(
                **{name: f"sum({expr})" for name, expr in measures.items()}
            )
        )
        .selectExpr(
            *keys,
            SLICE_COLUMN,
            *(
                f"sum({n}) OVER ({partition_clause} ORDER BY {SLICE_COLUMN}) - {n} AS {n}_so_far"
                for n in measures
            ),
            *(f"sum({n}) OVER ({partition_clause}) AS {n}_total" for n in measures),
        )
    )
    running_window = _slice_window(keys, order_by).rowsBetween(
        Window.unboundedPreceding, 0
    )
    running_sums = {
        f"{name}_so_far": F.col(f"{name}_so_far")
        + F.expr(f"sum({expr})").over(running_window)
        for name, expr in measures.items()
    }
    return (
        null_safe_join(sliced, offsets, [*keys, SLICE_COLUMN])
        .withColumns(running_sums)
        .drop(SLICE_COLUMN)
    )


def find_consecutive_runs(
    df: DataFrame,
    key: str,
    order_by: SortOrder,
    value_col: str,
    time_col: str,
    measures: Mapping[str, str],
) -> DataFrame:
    """Return one row per maximal run of consecutive equal values within a key (gaps and islands).

    Keys, values and times must not be null, and rows that tie in `order_by` must have the same
    value. The result has the key, a 1-based `run_no`, the value, `previous_value`, `first_time`,
    `last_time`, `next_time` (the start of the next run), the sum of each measure, and the
    slice in which the run starts.
    """
    partial_runs = materialize(
        _find_runs_per_slice(df, key, order_by, value_col, time_col, measures)
    )

    key_window = f"OVER (PARTITION BY {key} ORDER BY {SLICE_COLUMN})"
    slice_boundaries = (
        partial_runs.groupBy(key, SLICE_COLUMN)
        .agg(
            *alias_expressions(
                n_pieces="count(*)",
                opens_at="min(first_time)",
                opens_with=f"min_by({value_col}, piece_no)",
                closes_with=f"max_by({value_col}, piece_no)",
            )
        )
        .selectExpr(
            "*",
            f"lag(closes_with) {key_window} AS value_before",
            f"lead(opens_at) {key_window} AS time_after",
        )
        .selectExpr(
            key,
            SLICE_COLUMN,
            "value_before",
            "time_after",
            f"sum(n_pieces - int(opens_with <=> value_before)) {key_window} - n_pieces AS runs_before",
        )
    )
    return (
        partial_runs.join(slice_boundaries, [key, SLICE_COLUMN])
        .groupBy(key, F.expr("runs_before + piece_no AS run_no"), value_col)
        .agg(
            *alias_expressions(
                previous_value=f"min_by(coalesce(previous_value, value_before), {SLICE_COLUMN})",
                first_time="min(first_time)",
                last_time="max(last_time)",
                next_time=f"max_by(coalesce(next_time, time_after), {SLICE_COLUMN})",
                **{name: f"sum({name})" for name in measures},
                **{SLICE_COLUMN: f"min({SLICE_COLUMN})"},
            )
        )
    )


def _find_runs_per_slice(
    df: DataFrame,
    key: str,
    order_by: SortOrder,
    value_col: str,
    time_col: str,
    measures: Mapping[str, str],
) -> DataFrame:
    """Find runs within each slice. A run that spans several slices yields a partial run in each."""
    slice_window = _slice_window([key], order_by)
    running_window = slice_window.rowsBetween(Window.unboundedPreceding, 0)
    partial_run_window = f"OVER (PARTITION BY {key}, {SLICE_COLUMN} ORDER BY piece_no)"
    return (
        _range_partition(df, [key], order_by)
        .withColumn(
            "changed", ~F.lag(value_col).over(slice_window).eqNullSafe(F.col(value_col))
        )
        .withColumn("piece_no", F.count_if("changed").over(running_window))
        .groupBy(key, SLICE_COLUMN, "piece_no", value_col)
        .agg(
            *alias_expressions(
                first_time=f"min({time_col})",
                last_time=f"max({time_col})",
                **{name: f"sum({expr})" for name, expr in measures.items()},
            )
        )
        .selectExpr(
            "*",
            f"lag({value_col}) {partial_run_window} AS previous_value",
            f"lead(first_time) {partial_run_window} AS next_time",
        )
    )


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    return df.repartitionByRange(*keys, *order_by).withColumn(
        SLICE_COLUMN, F.spark_partition_id()
    )


def _slice_window(keys: Sequence[str], order_by: SortOrder):
    return Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order_by)
