"""Parquet tables with atomic commits.

Each update writes a new version folder, then adds a small commit file that maps each partition
to its folder:

    commits/0000000002.json
    version=<id>/landing_day=2017-11-28/part-*.parquet

Readers use the latest commit, so they never see a partial write, and a failed job leaves the
previous version readable. Nothing is overwritten or deleted; `unused_folders` lists what a
retention job may remove. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tunelens.sources.literals import create_local_dataframe
from tunelens.sources.storage import Storage

# Placeholder partition key for an unpartitioned table.
_UNPARTITIONED = ""


def write_once(
    df: DataFrame, path: str, partition_column: str | None = None
) -> DataFrame:
    """Write an immutable Parquet table with no commit log, and read it back."""
    spark = df.sparkSession
    with Storage(spark, path).publishing(path) as staging_path:
        df.write.parquet(staging_path, partitionBy=partition_column)
    return spark.read.schema(df.schema).parquet(path).selectExpr(*df.columns)


class Table:
    """A versioned Parquet table backed by a commit log.

    Args:
        partition_column: The date or integer column to partition by, if any. Only needed for
            writes.
        schema: Allows the table to be read as an empty DataFrame before its first commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_column: str | None = None,
        *,
        schema: str | None = None,
    ) -> None:
        self.path = path.rstrip("/")
        self._schema = schema
        self._spark = spark
        self._column = partition_column
        self._storage = Storage(spark, path)

    def exists(self) -> bool:
        return self._latest()["number"] > 0

    def partitions(self) -> list[str]:
        """Return the committed partition values as strings, including empty partitions."""
        return sorted(self._latest()["folders"])

    def notes(self) -> dict[str, Any]:
        """Return the commit metadata recorded by writers, such as the days merged so far."""
        return self._latest()["notes"]

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the latest snapshot, optionally restricted to the given partitions."""
        commit = self._latest()
        if commit["number"]:
            schema = StructType.fromJson(commit["schema"])
        elif self._schema:
            schema = StructType.fromDDL(self._schema)
        else:
            raise FileNotFoundError(f"no table at {self.path}")
        selected = (
            commit["folders"] if partitions is None else set(map(str, partitions))
        )
        paths = [
            f"{self.path}/{folder}"
            for folder in map(commit["folders"].get, sorted(selected))
            if folder
        ]
        if not paths:
            return create_local_dataframe(self._spark, [], schema)
        reader = self._spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).selectExpr(*schema.names)

    def commit(
        self,
        df: DataFrame,
        *,
        covering: Iterable[object] = (),
        dropping: Iterable[object] = (),
        notes: Mapping[str, Any] | None = None,
        expected_rows: int | None = None,
    ) -> None:
        """Atomically replace the partitions present in `df`, or the whole table if unpartitioned.

        Args:
            covering: Partitions to mark as written even if `df` has no rows for them.
            dropping: Partitions to drop unless `df` has rows for them.
            notes: Metadata to record in the same commit; other existing keys are preserved.
            expected_rows: Fail without committing if the written row count differs from this.
        """
        previous = self._latest()
        dropped = set(map(str, dropping))
        folders = {
            key: folder
            for key, folder in previous["folders"].items()
            if key not in dropped
        }
        folders |= dict.fromkeys(map(str, covering)) | self._write(df, expected_rows)
        commit = {
            "number": previous["number"] + 1,
            "schema": df.schema.jsonValue(),
            "folders": folders,
            "notes": {**previous["notes"], **(notes or {})},
        }
        with self._storage.publishing(
            self._commit_file(commit["number"])
        ) as staging_path:
            self._storage.write_text(staging_path, json.dumps(commit))

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted folders, safe to delete while no job uses the table."""
        in_use = set(self._latest()["folders"].values())
        versions = [
            name
            for name in self._storage.names(self.path)
            if name.startswith("version=")
        ]
        all_folders = (
            folder
            for name in versions
            for folder in self._partitions_in(name).values() or [name]
        )
        return [
            f"{self.path}/{folder}" for folder in all_folders if folder not in in_use
        ]

    def _write(self, df: DataFrame, expected_rows: int | None) -> dict[str, str]:
        version = f"version=v{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path}/{version}", partitionBy=self._column)
        if expected_rows is not None:
            row_count = (
                self._spark.read.schema(df.schema)
                .parquet(f"{self.path}/{version}")
                .count()
            )
            if row_count != expected_rows:
                raise OSError(
                    f"{self.path}/{version} has {row_count} rows, not {expected_rows}"
                )
        return (
            self._partitions_in(version) if self._column else {_UNPARTITIONED: version}
        )

    def _partitions_in(self, version: str) -> dict[str, str]:
        names = self._storage.names(f"{self.path}/{version}")
        return {
            name.partition("=")[2]: f"{version}/{name}" for name in names if "=" in name
        }

    def _commit_file(self, commit_number: int) -> str:
        return f"{self.path}/commits/{commit_number:010d}.json"

    def _latest(self) -> dict[str, Any]:
        """Return the latest commit. Numbers are contiguous, so binary search avoids a listing."""

        def is_missing(commit_number: int) -> bool:
            return not self._storage.exists(self._commit_file(commit_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest_number = bisect_left(range(1, upper_bound), True, key=is_missing)
        if not latest_number:
            return {"number": 0, "folders": {}, "notes": {}}
        return json.loads(self._storage.read_text(self._commit_file(latest_number)))
