"""Read and write nested Avro tune events in subfolders of YYYY/MM/DD day folders."""

from __future__ import annotations

import uuid
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tunelens.errors import EmptyInputError, MissingInputError
from tunelens.functions.times import LANDING_DAY
from tunelens.schemas import EVENT_SCHEMA
from tunelens.sources.literals import create_local_dataframe
from tunelens.sources.storage import Storage

# The class ships with Spark SQL; the short name "avro" would need an extra jar.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def day_folder(root: str, day: date | None) -> str:
    """Return the folder for `day`, or a glob matching all day folders if `day` is None."""
    return f"{root.rstrip('/')}/{day.isoformat().replace('-', '/') if day else '*/*/*'}"


def list_event_days(spark: SparkSession, root: str) -> list[date]:
    """Return the sorted dates of non-empty day folders, skipping folders that are not dates."""
    storage, days = Storage(spark, root), []
    if not storage.exists(root):
        raise MissingInputError(f"events: {root} does not exist")
    for year in storage.names(root):
        for month in storage.names(f"{root}/{year}"):
            for day in storage.names(f"{root}/{year}/{month}"):
                with suppress(ValueError):
                    days.append(date.fromisoformat(f"{year}-{month}-{day}"))
    return [day for day in days if storage.names(day_folder(root, day))]


def with_landing_day(events: DataFrame) -> DataFrame:
    """Add `landing_day` if missing. An existing column is kept to preserve partition pruning."""
    if "landing_day" in events.columns:
        return events
    return events.selectExpr("*", f"{LANDING_DAY} AS landing_day")


def read_event_day(
    spark: SparkSession, root: str, day: date, *, allow_empty: bool = False
) -> DataFrame:
    """Read one landing day's events using the files' schema, without listing other days."""
    pattern = f"{day_folder(root, day)}/*"
    if Storage(spark, root).matches(pattern):
        return spark.read.format(AVRO_FORMAT).load(pattern)
    if not allow_empty:
        raise EmptyInputError(f"no events match {pattern}")
    return create_local_dataframe(spark, [], EVENT_SCHEMA)


def read_all_events(spark: SparkSession, root: str) -> DataFrame:
    """Read the events for all landing days."""
    return spark.read.format(AVRO_FORMAT).load(root, recursiveFileLookup=True)


def write_event_days(events: DataFrame, root: str) -> None:
    """Append events to their landing day folders, creating one new subfolder per day."""
    storage = Storage(events.sparkSession, root)
    delivery = f"delivery-{uuid.uuid4().hex}"
    with storage.scratch(root) as staging:
        with_landing_day(events).write.save(
            staging, format=AVRO_FORMAT, partitionBy="landing_day"
        )
        for partition in storage.names(staging):
            day = date.fromisoformat(partition.removeprefix("landing_day="))
            storage.move(
                f"{staging}/{partition}", f"{day_folder(root, day)}/{delivery}"
            )
