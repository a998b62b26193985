"""End-to-end daily pipeline, from raw files to exports and model metrics."""

from __future__ import annotations

import logging
import operator
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tunelens.ml.evaluation import CONFUSION_SCHEMA, confusion_matrix
from tunelens.ml.splits import IS_TEST
from tunelens.ml.training import train_and_score
from tunelens.plans.enrichment import combine_telemetry, count_combined, enrich_tunes
from tunelens.plans.inputs import RawInputs, check_daily_readiness, require_locations
from tunelens.plans.tunes import deduplicate_tunes, flatten, linear_tunes
from tunelens.schemas import (
    ACCOUNTS,
    ENRICHED_SCHEMA,
    LAYOUTS,
    PROFILES,
    TELEMETRY,
    TUNE_FIELDS,
    Layout,
)
from tunelens.session import run_concurrently
from tunelens.sources import delimited
from tunelens.sources.events import read_event_day
from tunelens.sources.exports import export_csv, read_export
from tunelens.sources.literals import create_local_dataframe
from tunelens.sources.storage import Storage
from tunelens.sources.tables import write_once
from tunelens.sources.views import publish
from tunelens.sources.workspace import materialize

log = logging.getLogger(__name__)


def run_day(
    spark: SparkSession,
    inputs: RawInputs,
    day: date,
    output: str,
    *,
    check_inputs: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Run the daily pipeline and return a one-row summary of row counts and classifier accuracy.

    Each of these folders becomes visible under `output`/<day> only once it is fully written:

        quarantine/<input>   malformed lines
        accounts             a single CSV file
        enriched             a single CSV file
        enriched_parquet     the same rows as Parquet, for parallel reads downstream
        confusion_matrix     a single CSV file

    A rerun resumes from existing outputs without overwriting them. The five extracts,
    `enriched` and `combined` (its join to the telemetry) remain registered as SQL views.

    A missing input location fails the run before anything is written. With `check_inputs`,
    so does an input that has no rows for the day. `strict` implies `check_inputs` and also
    fails on malformed lines.
    """
    require_locations(spark, **vars(inputs))
    if check_inputs or strict:
        check_daily_readiness(spark, inputs, [day], strict=True)
    run = _DailyRun(spark, inputs, day, f"{output.rstrip('/')}/{day}", strict)
    extracts = dict(
        zip(LAYOUTS, run_concurrently(spark, run.load, LAYOUTS), strict=True)
    )
    run.export(extracts[ACCOUNTS], "accounts")

    tunes = run.linear_tunes()
    enriched = publish(run.enriched(tunes, extracts[PROFILES]), "enriched")
    run.export(enriched, "enriched")
    publish(combine_telemetry(enriched, extracts[TELEMETRY]), "combined")

    scored = train_and_score(enriched)
    confusion_rows = confusion_matrix(scored.filter(IS_TEST)).collect()
    run.export(
        create_local_dataframe(spark, confusion_rows, CONFUSION_SCHEMA),
        "confusion_matrix",
    )
    log.info(
        "confusion matrix of %s: %s",
        day,
        {(r.label, r.prediction): r.n for r in confusion_rows},
    )

    count_fns = {f"n_{layout.name}": df.count for layout, df in extracts.items()} | {
        "n_linear_tunes": tunes.count,
        "n_distinct_tunes": deduplicate_tunes(tunes).count,
        "n_enriched": enriched.count,
        "n_combined": lambda: count_combined(enriched, extracts[TELEMETRY]),
        "n_model_rows": scored.count,
        "n_test": scored.filter(IS_TEST).count,
    }
    counts = run_concurrently(spark, operator.call, count_fns.values())
    for df in extracts.values():
        df.unpersist()
    schema = f"run_day date, {', '.join(f'{name} bigint' for name in count_fns)}, accuracy double"
    return create_local_dataframe(
        spark, [(day, *counts, confusion_rows[0].accuracy)], schema
    )


@dataclass(frozen=True)
class _DailyRun:
    """File I/O steps of the daily pipeline. Outputs from earlier runs are never overwritten."""

    spark: SparkSession
    inputs: RawInputs
    day: date
    folder: str
    strict: bool

    def load(self, layout: Layout) -> DataFrame:
        return delimited.load(
            self.spark,
            self.inputs.text_path(layout, self.day),
            layout,
            strict=self.strict,
            allow_empty=not self.strict,
            quarantine=self._unwritten(f"quarantine/{layout.name}"),
        )

    def linear_tunes(self) -> DataFrame:
        """Materialize the day's linear tunes as Parquet to avoid repeated row-by-row Avro decoding."""
        root = self.inputs.events
        events = read_event_day(self.spark, root, self.day, allow_empty=not self.strict)
        return materialize(flatten(linear_tunes(events)).selectExpr(*TUNE_FIELDS))

    def enriched(self, tunes: DataFrame, profiles: DataFrame) -> DataFrame:
        """Return the day's enriched tunes. Existing output takes precedence over the inputs."""
        if not (parquet_path := self._unwritten("enriched_parquet")):
            return self.spark.read.parquet(f"{self.folder}/enriched_parquet")
        if self._unwritten("enriched"):
            return write_once(enrich_tunes(tunes, profiles), parquet_path)
        exported = read_export(self.spark, f"{self.folder}/enriched", ENRICHED_SCHEMA)
        return write_once(exported, parquet_path)

    def export(self, df: DataFrame, name: str) -> None:
        if output_path := self._unwritten(name):
            export_csv(df, output_path)

    def _unwritten(self, name: str) -> str | None:
        """Return the path of the named output, or None if it already exists."""
        path = f"{self.folder}/{name}"
        return None if Storage(self.spark, path).exists(path) else path
