"""Base datasets used by most jobs, read from an archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelens.plans.enrichment import enrich_tunes
from tunelens.plans.tunes import flatten, linear_tunes
from tunelens.schemas import ENRICHED_SCHEMA, LAYOUTS, PROFILES
from tunelens.session import run_concurrently
from tunelens.sources.archive import Archive
from tunelens.sources.exports import read_export
from tunelens.sources.views import publish, drop_views

# Maps each SQL view to its entity key column.
VIEW_KEYS = {
    "tune_events": "device.receiver_id",
    "linear_tunes": "device.receiver_id",
    "accounts": "account_number",
    "account_devices": "receiver_id",
    "profiles": "receiver_id",
    "exclusions": "receiver_id",
    "telemetry": "receiver_id",
    "enriched": "receiver_id",
}


class Datasets(Archive):
    """An archive reader that applies the pipeline's initial transformations."""

    def flat_events(self) -> DataFrame:
        """Return all events, flattened, regardless of medium."""
        return flatten(self.events())

    def tunes(self) -> DataFrame:
        """Return the flattened linear IP tunes."""
        return linear_tunes(self.flat_events())

    def enriched(self, export_path: str | None = None) -> DataFrame:
        """Return deduplicated tunes joined to profiles, read from a CSV export if one is given."""
        if export_path:
            return read_export(self.spark, export_path, ENRICHED_SCHEMA)
        return enrich_tunes(self.tunes(), self.records(PROFILES))

    def publish(self) -> None:
        """Register every dataset in `VIEW_KEYS` as a SQL view.

        Parsed and joined datasets are cached. Events are not, because rescanning their Parquet
        files with column pruning is cheaper than caching them.
        """
        publish(linear_tunes(publish(self.events(), "tune_events")), "linear_tunes")
        extracts = dict(
            zip(
                LAYOUTS,
                run_concurrently(self.spark, self.records, LAYOUTS),
                strict=True,
            )
        )
        for layout, df in extracts.items():
            publish(df, layout.name, cache=True)
        publish(enrich_tunes(self.tunes(), extracts[PROFILES]), "enriched", cache=True)


def release_views(spark: SparkSession) -> None:
    """Drop the views registered by `Datasets.publish` and release their cached data."""
    drop_views(spark, *reversed(VIEW_KEYS))


def count_view_keys(spark: SparkSession) -> DataFrame:
    """Count rows, distinct keys and rows with a null or empty key in each view, using SQL."""
    statements = (f"""
        SELECT '{view}' AS dataset,
               count(*) AS n_rows,
               count(DISTINCT nullif({key}, '')) AS n_keys,
               count_if(nullif({key}, '') IS NULL) AS n_keyless
        FROM {view}
        """ for view, key in VIEW_KEYS.items())
    return spark.sql("UNION ALL".join(statements))
