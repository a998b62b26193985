"""A map-side combiner for streaming deduplication and joins, which lack partial aggregation."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType


def merge_local_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch without a shuffle, adding their count as `copies`.

    Each batch emits a heavily duplicated row only once, so its copies cannot overload the task
    that handles its key. Duplicates in different batches are not merged.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def deduplicate_batches(batches):
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            counts = groups.aggregate([([], "count_all")])
            yield from counts.rename_columns({"count_all": "copies"}).to_batches()

    return df.mapInArrow(
        deduplicate_batches, StructType([*df.schema, StructField("copies", LongType())])
    )
