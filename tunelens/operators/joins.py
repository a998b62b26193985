"""Skew-aware equi-joins that prevent hot keys from overloading a task."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.functions.columns import alias_expressions
from tunelens.session import cached, estimated_bytes, fits_broadcast, shuffle_partitions

# Hot key threshold and salt bucket size, as fractions of an average shuffle partition.
# Buckets are hashed to tasks and often collide, so an even load requires many small buckets.
_HOT_KEY_PARTITION_FRACTION = 1 / 4
_SALT_BUCKET_PARTITION_FRACTION = 1 / 32

# Sample size for hot key detection: bytes per shuffle partition, and a minimum sampling fraction.
_SAMPLE_BYTES = 2**20
_MIN_SAMPLE_FRACTION = 0.01


def skew_aware_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    salt_by: Sequence[str] = (),
    load: DataFrame | None = None,
    lookup_load: DataFrame | None = None,
    distinct: Callable[[DataFrame, Sequence[str]], DataFrame] | None = None,
) -> DataFrame:
    """Compute `facts.join(lookup, keys, how)`, distributing hot keys across tasks.

    A lookup within the session's broadcast threshold is joined without shuffling the facts.
    Otherwise, the fact rows of each hot key are salted across several tasks, and only the lookup
    rows for those keys are replicated.

    Args:
        how: "inner", "left", "left_semi" or "left_anti".
        salt_by: A few narrow columns that vary within a hot key. If empty, the salt depends only
            on the input partition, so rows spread no further than they already do.
        load: The join keys with a `count` proportional to the work per key. Defaults to
            `estimate_key_counts` on the facts; pass it if a cheaper or better estimate exists.
        lookup_load: Like `load`, for a lookup that may also have hot keys. Inner joins only.
        distinct: Deduplicates the facts, preserving the extra columns passed to it. Only hot key
            rows need an additional shuffle for this; the rest reuse the join's shuffle.
    """
    supported_types = (
        ("inner", "left", "left_semi", "left_anti")
        if lookup_load is None
        else ("inner",)
    )
    if how not in supported_types:
        raise ValueError(f"a {how} join cannot be salted like this")
    keys, salt_cols = list(keys), []
    if fits_broadcast(lookup):
        return (distinct(facts, []) if distinct else facts).join(lookup, keys, how)

    if hot_keys := find_hot_keys(
        estimate_key_counts(facts, keys) if load is None else load, keys
    ):
        if distinct:
            # Deduplicate hot key rows first, as salting would spread duplicates across buckets.
            is_hot = F.xxhash64(*keys).isin(*hot_keys)
            facts = facts.filter(~is_hot).unionByName(
                distinct(facts.filter(is_hot), [])
            )
        salt_cols.append("_fact_salt")
        facts, lookup = _salt_hot_keys(
            facts, lookup, keys, hot_keys, salt_cols[-1], salt_by
        )
    if lookup_load is not None and (hot_keys := find_hot_keys(lookup_load, keys)):
        salt_cols.append("_lookup_salt")
        lookup, facts = _salt_hot_keys(
            lookup, facts, keys, hot_keys, salt_cols[-1], salt_by
        )
    if distinct:
        facts = distinct(facts.repartition(*keys, *salt_cols), salt_cols)
    return facts.join(lookup, keys + salt_cols, how).drop(*salt_cols)


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_task: int
) -> DataFrame:
    """Compute a many-to-many inner join with about `rows_per_task` rows or fewer per task.

    Spark sizes join tasks by their input, but the output can be arbitrarily larger. This join
    counts the output first, so both sides should be materialized. Keys with a large cross product
    are salted on both sides to form tiles, which replicates far fewer rows than salting one side.
    """
    keys, salt_cols = list(keys), []
    rows_per_tile = math.ceil(rows_per_task * _SALT_BUCKET_PARTITION_FRACTION)
    tagged_keys = left.selectExpr(*keys, "true AS is_left").union(
        right.selectExpr(*keys, "false")
    )
    count_exprs = alias_expressions(m="count_if(is_left)", n="count_if(NOT is_left)")
    with cached(tagged_keys.dropna().groupBy(*keys).agg(*count_exprs)) as key_counts:
        (total_rows,) = key_counts.selectExpr(
            "nvl(sum(greatest(m * n, m + n)), 0)"
        ).first()
        # Each hot key fills at least a fixed fraction of a task, so only a few per task are collected.
        hot_keys = key_counts.filter(
            F.expr("m * n") > rows_per_task * _HOT_KEY_PARTITION_FRACTION
        )
        hot_keys = hot_keys.select(F.xxhash64(*keys), "m", "n").collect()

    def get_bucket_count(row_count: int, other_row_count: int) -> int:
        return math.ceil(
            row_count / max(math.isqrt(rows_per_tile), rows_per_tile // other_row_count)
        )

    if hot_keys:
        salt_cols = ["_left_salt", "_right_salt"]
        left_buckets = {key_hash: get_bucket_count(m, n) for key_hash, m, n in hot_keys}
        right_buckets = {
            key_hash: get_bucket_count(n, m) for key_hash, m, n in hot_keys
        }
        right_cols = right.columns
        left, right = _salt_hot_keys(
            left, right, keys, left_buckets, salt_cols[0], left.columns
        )
        right, left = _salt_hot_keys(
            right, left, keys, right_buckets, salt_cols[1], right_cols
        )
    # An explicit partition count prevents adaptive query execution from coalescing partitions.
    num_partitions = max(
        math.ceil(total_rows / rows_per_task),
        left.sparkSession.sparkContext.defaultParallelism,
    )
    left, right = (
        df.repartition(num_partitions, *keys, *salt_cols) for df in (left, right)
    )
    return left.join(right, keys + salt_cols).drop(*salt_cols)


def estimate_key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key with a `count` proportional to its row count, sampling large inputs.

    The counts only control partitioning, so sampling error affects performance, not correctness.
    """
    target_bytes = _SAMPLE_BYTES * shuffle_partitions(df.sparkSession)
    if (input_bytes := estimated_bytes(df)) > target_bytes:
        df = df.sample(max(target_bytes / input_bytes, _MIN_SAMPLE_FRACTION), seed=0)
    return df.groupBy(*keys).count()


def find_hot_keys(load: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return a mapping from each hot key's hash to the number of salt buckets it needs.

    Each hot key fills at least a fixed fraction of a shuffle partition, so the result size is
    bounded by a multiple of the partition count, regardless of data volume.
    """
    num_partitions = shuffle_partitions(load.sparkSession)
    relative_size = (
        F.try_divide("count", load.selectExpr("sum(count)").scalar()) * num_partitions
    )
    hot_keys = load.select(F.xxhash64(*keys), relative_size.alias("size")).filter(
        F.col("size") > _HOT_KEY_PARTITION_FRACTION
    )
    return {
        key_hash: math.ceil(size / _SALT_BUCKET_PARTITION_FRACTION)
        for key_hash, size in hot_keys.collect()
    }


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality, so null keys match each other."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _salt_hot_keys(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    keys: Sequence[str],
    bucket_counts: dict[int, int],
    salt_col: str,
    salt_by: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Assign each skewed row to one of its key's salt buckets and replicate the other side to all."""
    values_sql = ", ".join(
        f"({key_hash}L, {count})" for key_hash, count in bucket_counts.items()
    )
    buckets_df = skewed_df.sparkSession.sql(
        f"VALUES {values_sql} AS hot(_hash, _pieces)"
    )

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = df.join(
            F.broadcast(buckets_df), F.xxhash64(*keys) == F.col("_hash"), "left"
        )
        return joined_df.selectExpr("*", f"{salt_expr} AS {salt_col}").drop(
            *buckets_df.columns
        )

    # Include the input partition ID in the hash to spread identical rows. Unlike a random salt,
    # it is stable across task retries.
    hash_args = ", ".join(
        ["spark_partition_id()", *(c for c in salt_by if c in skewed_df.columns)]
    )
    return (
        with_salt(
            skewed_df,
            f"if(_pieces IS NULL, 0, int(pmod(xxhash64({hash_args}), _pieces)))",
        ),
        with_salt(replicated_df, "explode(sequence(0, nvl(_pieces, 1) - 1))"),
    )
