"""A toxicity classifier: a convolutional network over hashed word embeddings (Kim, 2014).

Filters of several widths are convolved over the full text and max-pooled, so one insult has the
same effect in a long text as in a short one. The network is trained in NumPy on a bounded sample
of labelled rows; scoring and calibration run on Spark over all rows.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.functions.columns import alias_expressions
from tunelens.llm.arrays import (
    WordBatch,
    iter_text_chunks,
    mix64,
    concat_ranges,
    build_translation_table,
)
from tunelens.llm.frames import sample_labelled_docs, stored
from tunelens.operators.joins import skew_aware_join

DEFAULT_THRESHOLD = 0.5

_STRIP_PUNCTUATION_TABLE = build_translation_table(separators=string.punctuation)
_TABLE_BITS = 19
# A word's embedding sums two rows for the full word and one for each of these prefix lengths, so
# that unseen inflections of a known stem are recognised.
_STEM_BYTES = (4, 5, 7)
# Trained weights are quantized so that sums are exact and independent of summation order.
_QUANTIZATION_SCALE = 2**7
# Long texts are convolved in batches of this many words.
_WORDS_PER_BATCH = 2**15


@dataclass(frozen=True)
class TextCNN:
    """Model weights. Filters are sorted by descending width, and embedding row 0 is padding."""

    embeddings: np.ndarray
    widths: np.ndarray
    filters: np.ndarray
    biases: np.ndarray
    outputs: np.ndarray
    intercept: np.ndarray

    def responses(self, embedding_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the word embeddings and each filter's response to the window starting at each word."""
        embedded = self.embeddings.take(embedding_ids[0], axis=0)
        for ids in embedding_ids[1:]:
            embedded += self.embeddings.take(ids, axis=0)
        responses = self.filters[0] @ embedded.T
        for tap in range(1, len(self.filters)):
            n_active = np.count_nonzero(self.widths > tap)
            responses[:n_active, :-tap] += (
                self.filters[tap, :n_active] @ embedded[tap:].T
            )
        return embedded, responses

    def decide(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden activations and probability of label 1 from max-pooled responses."""
        hidden = np.maximum(pooled.astype(float) + self.biases, 0)
        log_odds = (hidden * self.outputs).sum(axis=1) + self.intercept
        return hidden, np.exp(-np.logaddexp(0, -log_odds))

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        max_width = len(self.filters)
        embedding_ids, bounds = _encode(texts, max_width)
        pooled = np.full((len(texts), len(self.widths)), -np.inf)
        for start in range(0, embedding_ids.shape[1], _WORDS_PER_BATCH):
            batch_bounds = np.clip(bounds - start, 0, _WORDS_PER_BATCH)
            in_batch = batch_bounds[:, 0] < batch_bounds[:, 1]
            _, responses = self.responses(
                embedding_ids[:, start : start + _WORDS_PER_BATCH + max_width]
            )
            batch_max = np.maximum.reduceat(
                responses, batch_bounds[in_batch].ravel(), axis=1
            )[:, ::2].T
            pooled[in_batch] = np.maximum(pooled[in_batch], batch_max)
        return self.decide(pooled)[1]


def fit_network(
    docs: DataFrame,
    labels: DataFrame,
    *,
    rows_per_label: int = 3000,
    bytes_per_label: int = 12 * 2**20,
    widths: Sequence[int] = (1, 2, 3),
    filters_per_width: int = 6,
    embedding_dim: int = 8,
    steps: int = 400,
    seed: int = 0,
) -> TextCNN:
    """Train the network deterministically on full documents with a `label` of 0 or 1.

    If there are no usable labels, the network scores every text as 0.5.

    Args:
        rows_per_label, bytes_per_label: Limits on the labelled sample collected to the driver.
        steps: The number of gradient steps, each on a minibatch of 32 texts.
    """
    sample_df = stored(sample_labelled_docs(docs, labels, rows_per_label))
    # Deduplicate texts so that rare words in duplicates do not appear predictive of the label.
    sizes_df = sample_df.groupBy("label", F.xxhash64("text")).agg(
        *alias_expressions(doc_id="min(doc_id)", size="nvl(max(octet_length(text)), 0)")
    )
    cumulative_bytes = "sum(size) OVER (PARTITION BY label ORDER BY xxhash64(doc_id))"
    selected_df = (
        sizes_df.filter(F.col("size") <= bytes_per_label)
        .withColumn("so_far", F.expr(cumulative_bytes))
        .filter(F.col("so_far") <= bytes_per_label)
    )
    train_table = (
        sample_df.join(F.broadcast(selected_df), "doc_id", "left_semi")
        .toArrow()
        .sort_by("doc_id")
    )
    padding, encoded_texts = max(widths), []
    for _, chunk in iter_text_chunks(pc.utf8_lower(train_table["text"])):
        embedding_ids, bounds = _encode(chunk, padding)
        encoded_texts += [
            embedding_ids[:, start : end + padding] for start, end in bounds
        ]
    targets = train_table["label"].to_numpy()

    rng = np.random.default_rng(seed)
    filter_widths = np.repeat(sorted(widths, reverse=True), filters_per_width)
    network = _init_network(encoded_texts, targets, filter_widths, embedding_dim, rng)
    if encoded_texts:
        _train(network, encoded_texts, targets, steps, rng)
    else:
        network.outputs[:] = network.intercept[:] = 0
    for weights in (
        network.embeddings,
        network.filters,
        network.biases,
        network.outputs,
    ):
        weights[:] = np.round(weights * _QUANTIZATION_SCALE) / _QUANTIZATION_SCALE
    return network


def score_toxicity(docs: DataFrame, network: TextCNN) -> DataFrame:
    """Add `score`, the probability that the text is toxic.

    The score depends only on the row's full text, so duplicate rows get the same score and nulls in
    other columns have no effect. Text that is null or has no words is scored as one padding token.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(vars(network))

    @F.arrow_udf("double")
    def score(batch: pa.Array) -> pa.Array:
        model = TextCNN(**broadcast_weights.value)
        chunks = iter_text_chunks(pc.utf8_lower(batch), 2**17)
        return pa.array(np.concatenate([model.scores(texts) for _, texts in chunks]))

    # Mark the UDF nondeterministic so Spark does not evaluate it twice when filtering on the score.
    return docs.withColumn("score", score.asNondeterministic()("text"))


def tune_language_thresholds(
    scored_df: DataFrame, labels: DataFrame, *, min_toxic: int = 20
) -> DataFrame:
    """Return the `threshold` per `lang`, in steps of 0.01, with the best F1 on all labelled rows.

    Ties go to the threshold closest to 0.5, then to the lower one. Languages with fewer than
    `min_toxic` toxic rows are omitted. A null language is treated as its own group.
    """
    valid_labels_df = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(*alias_expressions(label="max(label)"))
    )
    histogram_df = (
        scored_df.select("doc_id", "lang", "score")
        .join(valid_labels_df, "doc_id")
        .groupBy("lang", F.expr("int(least(floor(score * 100), 99)) AS step"))
        .agg(*alias_expressions(n="count(*)", toxic="sum(label)"))
    )
    grid_df = (
        histogram_df.select("lang")
        .distinct()
        .selectExpr("*", "explode(sequence(0, 99)) AS step")
    )
    cumulative_window = "OVER (PARTITION BY lang ORDER BY step DESC)"
    return (
        grid_df.unionByName(histogram_df, allowMissingColumns=True)
        .selectExpr(
            "lang",
            "step",
            "sum(toxic) OVER (PARTITION BY lang) AS n_toxic",
            f"nvl(sum(toxic) {cumulative_window}, 0) AS n_caught",
            f"nvl(sum(n) {cumulative_window}, 0) AS n_flagged",
        )
        .filter(f"step > 0 AND n_toxic >= {max(min_toxic, 1)}")
        .selectExpr("*", "2 * n_caught / (n_flagged + n_toxic) AS f1")
        .groupBy("lang")
        .agg(
            *alias_expressions(
                threshold="min(struct(-f1, abs(step - 50), step)).step / 100D"
            )
        )
    )


def flag_toxic(scored_df: DataFrame, thresholds_df: DataFrame) -> DataFrame:
    """Add the `threshold` for each row's language (0.5 by default) and the `flagged` column."""
    keyed_df = scored_df.select(
        F.struct("*").alias("row"), F.struct("lang").alias("key"), "doc_id"
    )
    lookup_df = thresholds_df.select(F.struct("lang").alias("key"), "threshold")
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    row = F.col("row").withField("threshold", threshold)
    row = row.withField("flagged", F.col("row.score") >= threshold)
    joined_df = skew_aware_join(
        keyed_df, lookup_df, ["key"], "left", salt_by=["doc_id"]
    )
    return joined_df.select(row.alias("row")).select("row.*")


def _encode(texts: Sequence[bytes], padding: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding ids of all words, padded after each text, and each text's (start, end)."""
    words = WordBatch(texts, _STRIP_PUNCTUATION_TABLE)
    word_hashes = words.hashes()
    hashes = [
        word_hashes,
        word_hashes << 32,
        *(mix64(words.hashes(size) + size) for size in _STEM_BYTES),
    ]
    lengths = np.maximum(words.counts, 1)
    ends = np.cumsum(lengths + padding) - padding
    embedding_ids = np.zeros((len(hashes), ends[-1] + padding), np.int32)
    positions = concat_ranges(ends - lengths, words.counts)
    for ids, hash_values in zip(embedding_ids, hashes):
        ids[positions] = 1 + (hash_values >> 64 - _TABLE_BITS).astype(np.int32)
    return embedding_ids, np.stack([ends - lengths, ends], axis=1)


def _init_network(
    encoded_texts: list[np.ndarray],
    targets: np.ndarray,
    widths: np.ndarray,
    embedding_dim: int,
    rng: np.random.Generator,
) -> TextCNN:
    """Initialize small random filters and seed one embedding dimension with toxicity log ratios.

    Max pooling propagates gradients only to a text's highest-scoring window. With fully random
    initialization, that window would rarely contain one of the few informative words.
    """
    label_counts = np.zeros((2, 2**_TABLE_BITS + 1))
    for embedding_ids, target in zip(encoded_texts, targets):
        unique_ids, counts = np.unique(embedding_ids, return_counts=True)
        label_counts[target, unique_ids] += 1 + np.log(counts)
    # Smooth with pseudocounts, split between the labels in proportion to their total counts.
    prior = 40 * (label_counts.sum(axis=1) + 1) / (label_counts.sum() + 2)
    log_counts = np.log1p(label_counts / prior[:, None])

    embeddings = np.zeros((label_counts.shape[1], embedding_dim), np.float32)
    embeddings[1:, 0] = (log_counts[1] - log_counts[0])[1:]
    filters = rng.normal(0, 0.1, (widths[0], len(widths), embedding_dim)).astype(
        np.float32
    )
    filters[0, :, 0] += 0.5
    filters[np.arange(widths[0])[:, None] >= widths] = 0
    biases = np.zeros(len(widths))
    output_weights = np.full(len(widths), 1 / len(widths))
    return TextCNN(
        embeddings, widths, filters, biases, output_weights, np.full(1, -2.0)
    )


def _train(
    network: TextCNN,
    encoded_texts: list[np.ndarray],
    targets: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Minimise the log loss in place, using SGD for the embeddings and Adam for other parameters."""
    params = (network.filters, network.biases, network.outputs, network.intercept)
    moments = [np.zeros((2, *param.shape)) for param in params]
    for step in range(1, steps + 1):
        batch = rng.integers(len(encoded_texts), size=32)
        grads, embedding_ids, embedding_grads = compute_gradients(
            network, [encoded_texts[i] for i in batch], targets[batch]
        )
        learning_rate = 1 - (step - 1) / steps
        for ids in embedding_ids:
            np.subtract.at(
                network.embeddings,
                ids,
                learning_rate * embedding_grads.astype(np.float32),
            )
        network.embeddings[0] = 0
        for param, grad, (first_moment, second_moment) in zip(params, grads, moments):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            grad_rms = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
            param -= 0.02 * learning_rate * first_moment / (1 - 0.9**step) / grad_rms


def compute_gradients(
    network: TextCNN, encoded_texts: list[np.ndarray], targets: np.ndarray
) -> tuple[tuple[np.ndarray, ...], np.ndarray, np.ndarray]:
    """Return mean log loss gradients as (four dense gradients, embedding ids, embedding gradients)."""
    embedding_ids = np.concatenate(encoded_texts, axis=1)
    taps = np.arange(len(network.filters))
    embedded, responses = network.responses(embedding_ids)
    bounds = np.cumsum([0, *(text.shape[1] for text in encoded_texts)])
    max_positions = np.stack(
        [
            start + responses[:, start : end - len(taps)].argmax(1)
            for start, end in pairwise(bounds)
        ]
    )
    hidden, scores = network.decide(responses[np.arange(len(responses)), max_positions])

    logit_grads = (scores - targets) / len(encoded_texts)
    pooled_grads = logit_grads[:, None] * network.outputs * (hidden > 0)
    windows = max_positions + taps[:, None, None]
    filter_grads = np.einsum("nf,tnfd->tfd", pooled_grads, embedded[windows])
    filter_grads[taps[:, None] >= network.widths] = 0
    grads = (
        filter_grads,
        pooled_grads.sum(axis=0),
        logit_grads @ hidden,
        logit_grads.sum(keepdims=True),
    )
    return (
        grads,
        embedding_ids[:, windows],
        np.einsum("nf,tfd->tnfd", pooled_grads, network.filters),
    )
