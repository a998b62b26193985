"""Shared cluster storage for job data that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tunelens.sources.storage import Storage

# Parent of the scratch folders created while `materialize_and_clean_up` runs a job.
_intermediate_folder: ContextVar[str | None] = ContextVar("interim", default=None)


def shared_root(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names; only local mode may do without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tunelens-"))
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root for the outputs of one run."""
    return f"{shared_root(spark)}/tunelens/{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder under the shared root, deleted by the time the application exits."""
    root = shared_root(spark)
    return Storage(spark, root).session_folder(
        _intermediate_folder.get() or f"{root}/tunelens"
    )


def materialize(rows: DataFrame, *partition_columns: str) -> DataFrame:
    """Write `rows` to shared storage and read them back, so they are computed only once.

    The copy truncates the lineage and survives executor loss. Parquet also enables downstream
    column pruning and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark)
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.parquet(folder, mode="append", partitionBy=list(partition_columns) or None)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_and_clean_up(
    spark: SparkSession,
    job: Callable[[], DataFrame],
    write_result: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Run a job, write its result, and delete the intermediate data it materialized."""
    root = shared_root(spark)
    with Storage(spark, root).scratch(f"{root}/tunelens") as folder:
        token = _intermediate_folder.set(folder)
        try:
            result = job()
        finally:
            _intermediate_folder.reset(token)
        return write_result(result)
