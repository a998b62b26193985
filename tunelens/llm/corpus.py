"""Corpus reader and settings shared by the corpus jobs and pipeline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.llm.quality import NeighbourModel, fit_neighbours
from tunelens.operators.ordered import with_running_sums

MIN_QUALITY = 0.7
SHARDS = 40

# Label type -> (number of folds, fold held out from training).
_LABEL_FOLDS = {"quality": (4, 2), "toxic": (5, 0)}


class Corpus:
    """Reads `documents`, `labels`, `benchmark` and `pages`, each stored as <table>.parquet."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")

    def documents(self) -> DataFrame:
        return self._table(
            "documents",
            "doc_id long, text string, lang string, source string, n_chars long",
        )

    def benchmark(self) -> DataFrame:
        return self._table("benchmark", "item_id long, text string")

    def pages(self) -> DataFrame:
        return self._table("pages", "page_id long, url string, html string")

    @staticmethod
    def held_out(label_type: str) -> Column:
        """Flag documents in the holdout set of the "quality" or "toxic" classifier."""
        num_folds, holdout_fold = _LABEL_FOLDS[label_type]
        return F.expr(
            f"crc32(binary(string(doc_id))) % {num_folds} = {holdout_fold} AS held_out"
        )

    def training_labels(self, label_type: str) -> DataFrame:
        """Return the (doc_id, label) rows for a label type, excluding the holdout set."""
        labels = self._table("labels", "doc_id long, quality int, toxic int")
        return labels.filter(~self.held_out(label_type)).selectExpr(
            "doc_id", f"{label_type} AS label"
        )

    def quality_model(self) -> NeighbourModel:
        return fit_neighbours(self.documents(), self.training_labels("quality"))

    def _table(self, name: str, schema: str) -> DataFrame:
        """Read a Parquet table and cast it to `schema`, ignoring any extra columns."""
        casts = (
            f"CAST({column} AS {data_type})"
            for column, data_type in map(str.split, schema.split(","))
        )
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet").selectExpr(
            *casts
        )


def assign_round_robin_weights(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1)
) -> DataFrame:
    """Return (source, weight) rows, cycling through `weights` in source order with nulls last."""
    sources = docs.select("source").distinct()
    ranked = with_running_sums(
        sources, [], [F.asc_nulls_last("source")], {"sources": "1"}
    )
    weight_idx = (F.col("sources_so_far") - 1) % len(weights)
    return ranked.select("source", F.lit(list(weights))[weight_idx].alias("weight"))


def shard_dimensions() -> list[Column | str]:
    """Return language, source and length, with length log-scaled so outliers do not dominate."""
    return ["lang", "source", F.log1p("n_chars")]
