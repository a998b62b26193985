"""Test the quality and toxicity classifiers on held-out rows. Junk and insults are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import documents, prose, read_table_rows
from tests.support import assert_same_rows, rows_of
from tunelens.llm import quality, queries, toxicity
from tunelens.sources.literals import create_local_dataframe

JOBS = {
    "quality": (queries.quality_scores, 4, 2, 0.7),
    "toxic": (queries.toxicity_scores, 5, 0, 0.5),
}


def labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, label int")


def junk(seed):
    return prose(seed).upper().replace(" ", "!! ")


def make_toxic_text(seed, insult="grumbleworts", n_words=60):
    return f"{prose(seed, n_words)} {insult} {prose(-seed, 20)}"


@pytest.mark.parametrize("kind", JOBS)
def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path, kind):
    job, n_folds, held_out_fold, threshold = JOBS[kind]

    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % n_folds == held_out_fold

    scored_by_id = {row.doc_id: row for row in job(spark, sample_dir).collect()}
    assert len(scored_by_id) == 1000
    for doc_id, row in scored_by_id.items():
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
        assert row.held_out == is_held_out(doc_id)
    label_rows = read_table_rows(sample_dir, "labels")
    eval_pairs = [
        (r[kind], scored_by_id[r["doc_id"]].predicted)
        for r in label_rows
        if is_held_out(r["doc_id"])
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for actual, predicted in eval_pairs
                    if actual == label
                ]
            )
            >= 0.8
        )
    assert np.mean([actual == predicted for actual, predicted in eval_pairs]) >= 0.95

    flipped_labels = [
        row | {kind: row[kind] ^ is_held_out(row["doc_id"])} for row in label_rows
    ]
    masked_docs = [
        row | {"lang": "xx", "source": "s"}
        for row in read_table_rows(sample_dir, "documents")
    ]
    pq.write_table(
        pa.Table.from_pylist(masked_docs[::-1]), tmp_path / "documents.parquet"
    )
    schema = pq.read_schema(f"{sample_dir}/labels.parquet")
    pq.write_table(
        pa.Table.from_pylist(flipped_labels, schema), tmp_path / "labels.parquet"
    )
    rescored_df = job(spark, str(tmp_path)).select("doc_id", "score")
    assert_same_rows(
        rescored_df,
        [(doc_id, row.score) for doc_id, row in scored_by_id.items()],
        tolerance=0,
    )


def test_quality_scores_match_brute_force_knn(spark):
    texts = [junk(n) if n % 3 == 0 else prose(n) for n in range(60)]
    noisy_labels_df = labels(
        spark, [(n, int(n % 3 != 0 and n % 7 != 0)) for n in range(60)]
    )
    docs = documents(spark, texts)
    model = quality.fit_neighbours(docs, noisy_labels_df)

    expected = []
    for doc_id, vector in enumerate(model.vectors.astype(float)):
        cosines = [float(vector @ other) for other in model.vectors]
        neighbours = [
            n for n, cosine in enumerate(cosines) if cosine >= sorted(cosines)[-5]
        ]
        weights = [(1.01 - cosines[n]) ** -2 for n in neighbours]
        expected.append(
            (doc_id, float(np.average(model.labels[neighbours], weights=weights)))
        )
    scored_df = quality.score_quality(docs, model, neighbours=5)
    assert_same_rows(scored_df.select("doc_id", "score"), expected)


def test_quality_model_caps_training_sample_and_scores_edge_cases(spark):
    train_rows = [(n, junk(n) if n % 2 else prose(n)) for n in range(40)] + [
        (0, prose(0)),
        (50, None),
    ]
    label_rows = [(n, 1 - n % 2) for n in range(40)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (50, 7),
        (99, 0),
    ]
    model = quality.fit_neighbours(
        documents(spark, train_rows, clashing=True),
        labels(spark, label_rows),
        rows_per_label=12,
    )
    assert len(model.labels) == 24

    trailing_junk_text = f"{prose('start')} " + " ".join(map(junk, range(900)))
    rows = [(None, prose("a"), None, None), (1, junk("b")), (1, junk("b"))]
    rows += [(2, None), (3, " "), (4, trailing_junk_text)]
    scored_df = quality.score_quality(documents(spark, rows, clashing=True), model)
    expected = [(None, 1.0), *((doc_id, 0.0) for doc_id in (1, 1, 2, 3, 4))]
    assert_same_rows(scored_df.select("doc_id", "score"), expected)


def test_detects_toxicity_at_any_position_and_in_unseen_inflections(spark):
    train_texts = [
        make_toxic_text(n) if n % 3 == 0 else prose(n, 80) for n in range(150)
    ] + [None]
    labels_df = labels(spark, [(n, int(n % 3 == 0 and n < 150)) for n in range(151)])
    network = toxicity.fit_network(
        documents(spark, train_texts, clashing=True), labels_df
    )

    toxic = [
        make_toxic_text(201, n_words=100_000),
        make_toxic_text(202, "GRUMBLEWORTS!"),
        "grumbleworts",
    ]
    clean = [prose(203), prose(203), prose(204, 20_000), None, "", "..."]
    rows = [
        (None, text, None, None)
        for text in [*toxic, *clean, make_toxic_text(205, "grumbling")]
    ]
    scored_df = toxicity.score_toxicity(documents(spark, rows, clashing=True), network)
    *scores, inflected_score = (row.score for row in scored_df.collect())
    assert [score >= 0.5 for score in scores] == [True] * len(toxic) + [False] * len(
        clean
    )
    assert (
        scores[3] == scores[4]
        and len(set(scores[-3:])) == 1
        and inflected_score > scores[3]
    )


def test_wide_filters_learn_toxic_bigram_of_benign_words(spark):
    def make_text(n):
        first, second = ("sour", "turnip") if n % 2 else ("turnip", "sour")
        return f"{prose(n, 3)} {first} {second} {prose(-n, 3)}"

    labels_df = labels(spark, [(n, n % 2) for n in range(400)])
    docs = documents(spark, map(make_text, range(500)))
    scored_df = toxicity.score_toxicity(
        docs.filter("doc_id >= 400"), toxicity.fit_network(docs, labels_df)
    )
    assert scored_df.filter("score >= 0.5 = (doc_id % 2 = 1)").count() >= 95


def test_gradients_agree_with_finite_differences():
    rng = np.random.default_rng(0)
    widths = np.array([2, 2, 1])
    filters = rng.normal(size=(2, 3, 4)) * (np.arange(2)[:, None] < widths)[..., None]
    network = toxicity.TextCNN(
        rng.normal(size=(9, 4)),
        widths,
        filters,
        np.ones(3),
        rng.normal(size=3) / 9,
        np.zeros(1),
    )
    texts = [rng.integers(9, size=(2, n)) for n in (3, 6, 9)]
    targets = np.array([0, 1, 1])

    def compute_loss():
        max_pooled = [
            network.responses(indices)[1][:, :-2].max(axis=1) for indices in texts
        ]
        return -np.log(
            np.abs(1 - targets - network.decide(np.array(max_pooled))[1])
        ).mean()

    layer_grads, embedding_indices, token_grads = toxicity.compute_gradients(
        network, texts, targets
    )
    embedding_grads = np.zeros_like(network.embeddings)
    for indices in embedding_indices:
        np.add.at(embedding_grads, indices, token_grads)
    layers = (network.filters, network.biases, network.outputs, network.intercept)
    for layer, grad in zip(
        (*layers, network.embeddings), (*layer_grads, embedding_grads), strict=True
    ):
        loss_before = compute_loss()
        step = 1e-7 * rng.normal(size=layer.shape)
        layer += step
        assert compute_loss() - loss_before == pytest.approx(
            (grad * step).sum(), rel=1e-3
        )


def test_per_language_thresholds_separate_labels(spark):
    scores_by_lang = {
        "shy": (0.05, 0.2),
        "loud": (0.8, 0.95),
        None: (0.6, 1.0),
        "plain": (0.0, 0.9),
    }
    rows = [
        (lang, scores[label], label)
        for lang, scores in scores_by_lang.items()
        for label in (0, 1, 1)
    ]
    rows = [
        (n, *row) for n, row in enumerate([*rows, ("rare", 0.3, 1), ("shy", 0.2, None)])
    ]
    scored_df = create_local_dataframe(
        spark, rows, "doc_id long, lang string, score double, label int"
    )
    thresholds = toxicity.tune_language_thresholds(scored_df, scored_df, min_toxic=2)
    assert_same_rows(
        thresholds, [("shy", 0.2), ("loud", 0.81), (None, 0.61), ("plain", 0.5)]
    )
    flagged_df = toxicity.flag_toxic(scored_df, thresholds).sort("doc_id")
    assert [row.flagged for row in flagged_df.collect()] == [False, True, True] * 4 + [
        False,
        True,
    ]


def test_classifiers_handle_empty_labels_and_documents(spark):
    docs = documents(spark, ["a", None])
    empty_docs = documents(spark, [])
    empty_labels_df = labels(spark, [])
    model = quality.fit_neighbours(empty_docs, empty_labels_df)
    network = toxicity.fit_network(empty_docs, empty_labels_df)
    assert rows_of(quality.score_quality(docs, model).select("score")) == [
        (1.0,),
        (0.0,),
    ]
    assert rows_of(toxicity.score_toxicity(docs, network).select("score")) == [
        (0.5,),
        (0.5,),
    ]
    assert (
        rows_of(
            toxicity.score_toxicity(quality.score_quality(empty_docs, model), network)
        )
        == []
    )
