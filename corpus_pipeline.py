"""Build training shards from a raw corpus: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory containing
the labels and benchmark. Every stage except the last returns `DOCUMENT_COLUMNS`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.llm.corpus import (
    MIN_QUALITY,
    SHARDS,
    Corpus,
    assign_round_robin_weights,
    shard_dimensions,
)
from tunelens.llm.decontamination import decontaminate
from tunelens.llm.frames import stored
from tunelens.llm.minhash import drop_near_duplicates
from tunelens.llm.mixing import mix_sources
from tunelens.llm.quality import score_quality
from tunelens.llm.sharding import assign_shards
from tunelens.sources.workspace import materialize_and_clean_up

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the corpus's quality classifier, including null and empty texts."""
    scored_df = score_quality(
        docs.select(DOCUMENT_COLUMNS), Corpus(spark, sf_dir).quality_model()
    )
    return scored_df.filter(F.col("score") >= MIN_QUALITY).select(DOCUMENT_COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (80% similarity on five-word shingles).

    Texts with no words never match and are kept. Null IDs are dropped and repeated IDs deduplicated.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage, and rows with a null ID."""
    return decontaminate(
        docs.select(DOCUMENT_COLUMNS), Corpus(spark, sf_dir).benchmark()
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, up to three times each, dropping those with no words."""
    return mix_sources(
        docs.select(DOCUMENT_COLUMNS), assign_round_robin_weights(docs)
    ).documents()


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row, even if duplicate or empty, a `shard` (of 40) and a unique `slot` in it."""
    return assign_shards(
        docs.select(DOCUMENT_COLUMNS), shard_dimensions(), shards=SHARDS
    )


STAGES = [
    ("quality_classifier", keep_good),
    ("minhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the corpus's documents.

    Each stage's output is written as Parquet to the shared directory and read by the next stage.
    It is deleted once that stage is materialized, so at most two copies exist at a time.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if not n_stages:
            return Corpus(spark, sf_dir).documents()
        _, stage = STAGES[n_stages - 1]
        return materialize_and_clean_up(
            spark, lambda: stage(spark, run_stages(n_stages - 1), sf_dir), stored
        )

    return run_stages(len(STAGES))
