"""Run the pipeline's downstream steps using only the enriched export and the telemetry."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tunelens.functions.columns import alias_expressions
from tunelens.functions.text import trimmed_or_null
from tunelens.ml.evaluation import confusion_matrix
from tunelens.ml.frame import FEATURES
from tunelens.ml.splits import IS_TEST, SEED
from tunelens.ml.training import train_and_score
from tunelens.plans.enrichment import combine_telemetry
from tunelens.plans.inputs import require_locations, telemetry_glob
from tunelens.schemas import ENRICHED_SCHEMA, TELEMETRY
from tunelens.sources import delimited
from tunelens.sources.exports import read_export
from tunelens.sources.tables import write_once
from tunelens.sources.workspace import materialize


def study_export(
    spark: SparkSession,
    export: str,
    telemetry: str,
    output: str,
    *,
    features: Sequence[str] = FEATURES,
    seed: int = SEED,
) -> DataFrame:
    """Join a CSV export of enriched tunes to telemetry and evaluate the classifier on the export.

    The export's string columns are trimmed and empty strings become null. The result is joined
    to all days under the `telemetry` root and written to `output`/combined. Returns the confusion
    matrix, with the model's row count per label and the row counts of the export and the join.
    """
    require_locations(spark, export=export, telemetry=telemetry)
    exported = read_export(spark, export, ENRICHED_SCHEMA, stored=True)
    trim_exprs = (
        f"{trimmed_or_null(name)} AS {name}" if dtype == "string" else name
        for name, dtype in exported.dtypes
    )
    startups = delimited.load(
        spark, telemetry_glob(telemetry), TELEMETRY, allow_empty=True, cache=False
    )
    combined = combine_telemetry(
        exported.selectExpr(*trim_exprs), materialize(startups)
    )
    combined = write_once(combined, f"{output}/combined")

    # The model trims its columns after the train/test split, so rows that become identical
    # after trimming are assigned to splits independently.
    scored = train_and_score(exported, features=features, seed=seed)
    label_counts = scored.groupBy("label").agg(*alias_expressions(n_label="count(*)"))
    return (
        confusion_matrix(scored.filter(IS_TEST))
        .join(label_counts, "label", "left")
        .selectExpr(
            "label",
            "prediction",
            "n",
            "nvl(n_label, 0) AS n_label",
            "accuracy",
            f"{exported.count()}L AS n_enriched",
            f"{combined.count()}L AS n_combined",
        )
    )
