"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelens.operators.joins import skew_aware_join
from tunelens.session import settings
from tunelens.sources.workspace import materialize

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text_col: str = "text") -> Column:
    """Count the words in a column, returning 0 for null."""
    return F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def stored(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up its upstream shuffle files."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with settings(rows.sparkSession, cleanup_conf):
        return materialize(rows)


def join_metadata(
    docs: DataFrame,
    metadata: DataFrame,
    join_keys: Sequence[str] = ("doc_id",),
    how: str = "inner",
) -> DataFrame:
    """Join narrow metadata rows to large documents on evenly distributed join keys.

    The metadata grows with the corpus, so it is never broadcast. It is the build side of a shuffle
    hash join, so the documents are shuffled but never sorted or spilled.
    """
    return docs.join(metadata.hint("shuffle_hash"), list(join_keys), how)


def deduplicate_by_id(
    rows: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest `content_col` value per id.

    Only ids are shuffled unless there are duplicates.
    """
    rows = rows.filter(F.col(id_col).isNotNull())
    duplicate_ids = rows.groupBy(id_col).count().filter("count > 1")
    if duplicate_ids.isEmpty():
        return rows
    duplicate_ids = stored(duplicate_ids)
    unique_rows, duplicate_rows = (
        skew_aware_join(
            rows, duplicate_ids.select(id_col), [id_col], how, load=duplicate_ids
        )
        for how in ("left_anti", "left_semi")
    )
    row_struct = F.struct("*")
    max_row = F.max_by(row_struct, F.struct(content_col, F.to_json(row_struct))).alias(
        "row"
    )
    return unique_rows.unionByName(
        duplicate_rows.groupBy(id_col).agg(max_row).select("row.*")
    ).select(columns(rows))


def columns(rows: DataFrame) -> list[Column]:
    """Return all columns in order, quoting their names to handle special characters."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in rows.columns]


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, rows_per_label: int
) -> DataFrame:
    """Sample up to `rows_per_label` (doc_id, text, label) rows for each of the labels 0 and 1.

    `labels` has `doc_id` and `label`. Other label values and labels for unknown documents are
    ignored. If a document has several labels, the maximum is used. Rows are selected by a hash of
    the id, so the sample does not depend on partitioning.
    """
    valid_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    negatives, positives = (
        valid_labels.filter(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows_per_label)
        for label in (0, 1)
    )
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(negatives.union(positives)), "doc_id"
    )
    return sampled_docs.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
