"""Deterministic train/test splits.

Every split uses a seeded hash of the row's values. Unlike `randomSplit`, it does not depend
on partitioning or row order, so it is reproducible across clusters and task retries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tunelens.functions.columns import alias_expressions

# Seed and training fraction used in the study.
SEED = 35262
TRAIN_FRACTION = 0.7

IS_TRAIN = "split = 'train'"
IS_TEST = "split = 'test'"

_HASH_RANGE = 2**32


def hash_value(key: str, seed: int = SEED) -> str:
    """Return SQL that hashes a string key into [0, 2^32), reproducible on any system with MD5."""
    return f"bigint(conv(substr(md5(concat('{seed}:', {key})), 1, 8), 16, 10))"


def split_by_key(
    rows: DataFrame,
    key: str = "receiver_id",
    *,
    share: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add a `split` column assigned per key. Splitting by receiver prevents household leakage."""
    return _with_split_column(rows, hash_value(key, seed), share)


def split_by_row(
    rows: DataFrame, *, share: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a `split` column assigned independently for each distinct row."""
    return _with_split_column(rows, f"pmod(xxhash64({seed}, *), {_HASH_RANGE})", share)


def get_train_test_sets(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the disjoint train and test sets defined by the `split` column."""
    return rows.filter(IS_TRAIN).drop("split"), rows.filter(IS_TEST).drop("split")


def summarize_receiver_splits(df: DataFrame) -> DataFrame:
    """Return each receiver's hash, `split_by_key` assignment, and total and positive row counts."""
    receiver_counts = df.groupBy("receiver_id").agg(
        *alias_expressions(n_rows="count(*)", n_positive="count_if(label = 1)")
    )
    return split_by_key(receiver_counts).selectExpr(
        "receiver_id",
        f"{hash_value('receiver_id')} AS hash_value",
        "split",
        "n_rows",
        "n_positive",
    )


def _with_split_column(rows: DataFrame, hash_expr: str, share: float) -> DataFrame:
    return rows.selectExpr(
        "*", f"if({hash_expr} / {_HASH_RANGE} < {share}D, 'train', 'test') AS split"
    )
