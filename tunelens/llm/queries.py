"""Corpus processing jobs. Each takes a SparkSession and a directory of corpus Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.functions.columns import alias_expressions
from tunelens.llm import (
    decontamination,
    minhash,
    mixing,
    quality,
    rules,
    sharding,
    substrings,
    toxicity,
    warc,
)
from tunelens.llm.corpus import (
    MIN_QUALITY,
    SHARDS,
    Corpus,
    assign_round_robin_weights,
    shard_dimensions,
)
from tunelens.llm.frames import stored
from tunelens.sources.workspace import new_output_path


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix documents by source weight and report the number of words sampled from each."""
    docs = Corpus(spark, data_dir).documents()
    return mixing.mix_sources(docs, assign_round_robin_weights(docs)).usage()


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 0.85 Jaccard similarity on three-word shingles; keep one per cluster."""
    scheme = minhash.MinHash(shingle_words=3, threshold=0.85)
    return minhash.cluster_near_duplicates(Corpus(spark, data_dir).documents(), scheme)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 100 bytes or more and report per-document statistics."""
    return substrings.remove_duplicate_substrings(
        Corpus(spark, data_dir).documents()
    ).select(
        "doc_id",
        "n_bytes",
        *alias_expressions(
            n_removed="n_bytes - length(kept)",
            n_spans="bigint(size(spans))",
            kept_sha256="sha2(kept, 256)",
        ),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with k-NN, holding out a quarter from training."""
    corpus = Corpus(spark, data_dir)
    return quality.score_quality(corpus.documents(), corpus.quality_model()).select(
        "doc_id", corpus.held_out("quality"), "score", _prediction_column(MIN_QUALITY)
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write all pages as WARC archives, then read them back and return the record metadata."""
    output_dir = output or new_output_path(spark, "warc")
    warc.write_warc(Corpus(spark, data_dir).pages(), output_dir)
    return warc.read_warc(spark, output_dir, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with the item count and closest match."""
    corpus = Corpus(spark, data_dir)
    leaks = decontamination.find_leaks(corpus.documents(), corpus.benchmark())
    leaks_by_doc = leaks.groupBy("doc_id").agg(
        *alias_expressions(
            n_items="count(*)", closest="min(struct(edits, item_id, start, end))"
        )
    )
    return (
        corpus.documents()
        .select("doc_id")
        .join(leaks_by_doc, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "nvl(n_items, 0) AS n_items",
            "closest.item_id AS closest_item",
            "closest.edits",
            "closest.start AS span_start",
            "closest.end AS span_end",
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score toxicity with a 20% holdout and flag documents using per-language thresholds."""
    corpus = Corpus(spark, data_dir)
    docs = corpus.documents()
    labels = corpus.training_labels("toxic")
    scored = toxicity.score_toxicity(docs, toxicity.fit_network(docs, labels))
    scored = stored(scored.select("doc_id", "lang", "score"))
    return toxicity.flag_toxic(
        scored, stored(toxicity.tune_language_thresholds(scored, labels))
    ).select(
        "doc_id",
        corpus.held_out("toxic"),
        "score",
        _prediction_column(toxicity.DEFAULT_THRESHOLD),
        "threshold",
        "flagged",
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of equal byte size, clustered by language, source and length."""
    metadata = (
        Corpus(spark, data_dir)
        .documents()
        .withColumn("size", sharding.document_bytes())
    )
    checksum = F.expr("crc32(binary(nvl(text, '')))")
    metadata = stored(metadata.withColumn("text_crc32", checksum).drop("text"))
    return sharding.assign_shards(
        metadata, shard_dimensions(), shards=SHARDS, size=F.col("size")
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document with fixed quality rules and per-group outlier detection."""
    return rules.apply_quality_rules(Corpus(spark, data_dir).documents()).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.round("distance", 4).alias("distance"),
    )


def _prediction_column(threshold: float) -> Column:
    return (F.col("score") >= threshold).cast("int").alias("predicted")
