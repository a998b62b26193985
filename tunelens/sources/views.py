"""Temporary views for querying datasets with Spark SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def publish(df: DataFrame, name: str, *, cache: bool = False) -> DataFrame:
    """Register `df` as the temporary view `name`, replacing and uncaching any existing one."""
    drop_views(df.sparkSession, name)
    df.createOrReplaceTempView(name)
    return df.cache() if cache else df


def drop_views(spark: SparkSession, *names: str) -> None:
    """Drop temporary views and release their cached data. Unknown names are ignored."""
    for name in names:
        spark.catalog.dropTempView(name)


def preview(df: DataFrame, n: int = 1000) -> DataFrame:
    """Return up to `n` arbitrary rows for inspection."""
    return df.limit(n)
