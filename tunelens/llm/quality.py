"""A k-nearest-neighbour quality classifier over latent semantic analysis (LSA) embeddings.

A text's terms are its words, word shapes and bigram recurrence distances. They are hashed into a
fixed-size count vector, IDF-weighted and projected onto the leading singular vectors of the
labelled texts. The labelled vectors are broadcast, and every document is compared with all of
them, one block of documents at a time.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.llm.arrays import (
    WordBatch,
    iter_text_chunks,
    to_list_array,
    mix64,
    rolling_hashes,
    build_translation_table,
)
from tunelens.llm.frames import sample_labelled_docs

# Number of feature buckets for words, word shapes and bigram recurrences.
_WORDS, _OUTLINES, _RECURRENCES = 512, 480, 32
_N_TERMS = _WORDS + _OUTLINES + _RECURRENCES

_CASE_PRESERVING_TABLE = build_translation_table()
# Word shapes map each byte to its character class: lowercase, uppercase, digit or non-ASCII.
_CHAR_CLASS_TABLE = np.frombuffer(
    bytes.maketrans(
        (string.ascii_letters + string.digits).encode() + bytes(range(128, 256)),
        b"a" * 26 + b"A" * 26 + b"0" * 10 + b"u" * 128,
    ),
    np.uint8,
).astype(np.uint64)

# At this scale, dot products of quantized unit vectors are exact in single precision, so a text's
# cosine similarities and ties do not depend on which block it is scored in.
_QUANTIZATION_SCALE = 2**11
# Number of texts per matrix multiplication.
_BLOCK_SIZE = 256


@dataclass(frozen=True)
class NeighbourModel:
    """A fitted k-NN model: the term projection, and the training unit vectors and labels."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_neighbours(
    docs: DataFrame,
    labels: DataFrame,
    *,
    rows_per_label: int = 3000,
    dimensions: int = 32,
) -> NeighbourModel:
    """Fit the LSA projection on documents with a `label` of 0 or 1, and embed them.

    Labelled texts without words are ignored, as are the labels that `sample_labelled_docs` ignores.

    Args:
        rows_per_label: Sample size limit per label, which bounds the data collected and broadcast.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_chunks(batch["text"]):
                metadata = batch[rows].drop_columns("text")
                terms = _count_terms(texts).astype(np.float32)
                yield metadata.append_column("terms", to_list_array(terms)).filter(
                    terms.any(axis=1)
                )

    sample = sample_labelled_docs(docs, labels, rows_per_label)
    schema = sample.select("doc_id", "label").schema.toDDL() + ", terms array<float>"
    train_table = sample.mapInArrow(count_terms, schema).toArrow().sort_by("doc_id")
    blocks = [
        block["terms"].flatten().to_numpy().reshape(-1, _N_TERMS)
        for block in train_table.to_batches(_BLOCK_SIZE)
    ] or [np.zeros((0, _N_TERMS))]

    idf = np.log1p(
        len(train_table)
        / (1 + sum(np.count_nonzero(block, axis=0) for block in blocks))
    )
    tfidf_blocks = (_l2_normalize(block * idf) for block in blocks)
    components = np.linalg.eigh(
        sum(rows.T @ rows for rows in tfidf_blocks)
    ).eigenvectors[:, ::-1]
    projection = idf[:, None] * components[:, : min(dimensions, len(train_table))]
    vectors = np.concatenate([_embed(block, projection) for block in blocks])
    return NeighbourModel(projection, vectors, train_table["label"].to_numpy())


def score_quality(
    docs: DataFrame, model: NeighbourModel, *, neighbours: int = 9
) -> DataFrame:
    """Add `score`, the similarity-weighted fraction of a text's nearest neighbours with label 1.

    Neighbours are weighted by inverse squared cosine distance, and ties with the k-th neighbour are
    included. A score depends only on the row's full text, so duplicate rows score the same and
    nulls in other columns have no effect. A null or wordless text scores 0. If the model has no
    training examples, all other texts score 1.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        local_model = NeighbourModel(**broadcast_model.value)
        blocks = iter_text_chunks(column, max_rows=_BLOCK_SIZE)
        return pa.array(
            np.concatenate(
                [
                    _compute_knn_scores(texts, local_model, neighbours)
                    for _, texts in blocks
                ]
            )
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on the score.
    return docs.withColumn("score", score.asNondeterministic()("text"))


def _compute_knn_scores(
    texts: Sequence[bytes], model: NeighbourModel, neighbours: int
) -> np.ndarray:
    terms = _count_terms(texts)
    has_words = terms.any(axis=1).astype(float)
    if not len(model.labels):
        return has_words
    cosines = _embed(terms, model.projection) @ model.vectors.T
    kth = max(len(model.labels) - neighbours, 0)
    text_idx, neighbour_idx = np.nonzero(
        cosines >= np.partition(cosines, kth, axis=1)[:, [kth]]
    )
    weights = (1.01 - cosines[text_idx, neighbour_idx].astype(float)) ** -2
    return (
        has_words
        * np.bincount(text_idx, weights * model.labels[neighbour_idx])
        / np.bincount(text_idx, weights)
    )


def _count_terms(texts: Sequence[bytes]) -> np.ndarray:
    """Return a row of square-root-scaled term counts for each text."""
    words = WordBatch(texts, _CASE_PRESERVING_TABLE)
    hashes, text_idx = words.hashes(), words.owners()
    word_shapes = (
        _CHAR_CLASS_TABLE.take(words.data.take(words.starts)) << 16
        | _CHAR_CLASS_TABLE.take(words.data.take(words.starts + words.lengths - 1)) << 8
        | np.minimum(words.lengths // 4, 4).astype(np.uint64)
    )
    buckets = (
        hashes % _WORDS,
        _WORDS + (mix64(word_shapes) >> 32) * _OUTLINES // 2**32,
        _WORDS + _OUTLINES + _bigram_recurrence_features(hashes, text_idx),
    )
    flat_idx = np.concatenate(
        [text_idx * _N_TERMS + bucket.astype(np.int64) for bucket in buckets]
    )
    return np.sqrt(np.bincount(flat_idx, minlength=len(texts) * _N_TERMS)).reshape(
        -1, _N_TERMS
    )


def _bigram_recurrence_features(hashes: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Return the bit length of each bigram's distance to its previous use in the text, or 0."""
    features = np.zeros(len(hashes), np.int64)
    bigrams = rolling_hashes(hashes, 2)
    valid_starts = np.flatnonzero(text_idx[:-1] == text_idx[1:])
    sorted_keys = np.sort(
        bigrams[valid_starts] >> 32 << 32 | valid_starts.astype(np.uint64)
    )
    sorted_bigrams = sorted_keys >> 32
    positions = sorted_keys.astype(np.uint32)
    repeats = np.flatnonzero(sorted_bigrams[1:] == sorted_bigrams[:-1])
    repeats = repeats[text_idx[positions[repeats]] == text_idx[positions[repeats + 1]]]
    features[positions[repeats + 1]] = np.frexp(
        positions[repeats + 1] - positions[repeats]
    )[1]
    return features


def _embed(terms: np.ndarray, projection: np.ndarray) -> np.ndarray:
    return (
        np.round(_l2_normalize(terms @ projection) * _QUANTIZATION_SCALE)
        / _QUANTIZATION_SCALE
    ).astype(np.float32)


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)
