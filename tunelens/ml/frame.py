"""Prepare enriched tune data as classifier input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tunelens.errors import MalformedInputError
from tunelens.functions.text import trimmed_or_null
from tunelens.session import settings
from tunelens.sources.storage import Storage
from tunelens.sources.workspace import create_scratch_folder

# Attributes selected by the study, in feature vector order.
ATTRIBUTES = (
    "device_type",
    "company_name",
    "tune_status",
    "status_message",
    "latency",
    "state",
    "city",
    "courtesy_ind",
    "ethnic_roll_up",
    "total_payment",
    "dwell_type",
    "number_of_adults_unit",
    "demo_fiber",
)
NUMERIC_COLUMNS = (
    "latency",
    "courtesy_ind",
    "total_payment",
    "number_of_adults_unit",
    "demo_fiber",
)
CATEGORICAL_COLUMNS = tuple(name for name in ATTRIBUTES if name not in NUMERIC_COLUMNS)

# The network (company_name) is kept for analysis but is not a model feature.
FEATURES = tuple(name for name in ATTRIBUTES if name != "company_name")

_TEST_FLAG_EXPR = trimmed_or_null("string(test_flag)")
_LABEL_EXPR = f"CASE {_TEST_FLAG_EXPR} WHEN '0' THEN 0D WHEN '1' THEN 1D END"
_IS_VALID_ROW = "label IS NOT NULL AND latency IS NOT NULL"

# Allowing more concurrent writers than partition values avoids a sort by the partition column.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def select_model_attributes(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the `keep` expressions and model attributes, trimming categories and nulling blanks."""
    attribute_exprs = (
        (
            f"{trimmed_or_null(f'string({name})')} AS {name}"
            if name in CATEGORICAL_COLUMNS
            else name
        )
        for name in ATTRIBUTES
    )
    return df.selectExpr(*keep, *attribute_exprs)


def model_frame(enriched: DataFrame) -> DataFrame:
    """Return the receiver ID, label and attributes of rows with a non-null label and latency."""
    return _select_with_label(enriched).filter(_IS_VALID_ROW)


def materialize_model_frame(
    enriched: DataFrame,
    output_dir: str | None = None,
    *,
    keep: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Materialize `model_frame` in a new directory to avoid recomputing it on each training pass.

    The same write quarantines invalid rows, with their raw flag, in `output_dir`/usable=false.
    With `strict`, any invalid row raises MalformedInputError instead.
    """
    spark = enriched.sparkSession
    output_dir = output_dir or f"{create_scratch_folder(spark)}/model_frame"
    flagged_df = _select_with_label(enriched, "test_flag", *keep).selectExpr(
        "*", f"{_IS_VALID_ROW} AS usable"
    )
    storage = Storage(spark, output_dir)
    with storage.publishing(output_dir) as staging_dir, settings(
        spark, _UNSORTED_WRITE_CONF
    ):
        flagged_df.write.parquet(staging_dir, partitionBy="usable")
        if strict and storage.exists(f"{staging_dir}/usable=false"):
            raise MalformedInputError(
                "some enriched rows have no 0/1 test_flag or no latency"
            )
    stored_df = spark.read.schema(flagged_df.schema).parquet(output_dir)
    return stored_df.filter("usable").selectExpr(
        "receiver_id", "label", *ATTRIBUTES, *keep
    )


def _select_with_label(enriched: DataFrame, *keep: str) -> DataFrame:
    return select_model_attributes(
        enriched, ["receiver_id", f"{_LABEL_EXPR} AS label", *keep]
    )
