"""Check text statistics against Python and robust distances against NumPy. Low-quality text is synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    assert_no_python_udfs,
    documents,
    prose,
    read_table_rows,
    read_texts_by_id,
    split_words,
)
from tests.support import assert_same_rows
from tunelens.llm import queries
from tunelens.llm.outliers import (
    chi_square_cdf,
    chi_square_quantile,
    add_robust_distances,
)
from tunelens.llm.rules import apply_quality_rules, compute_text_statistics
from tunelens.sources.literals import create_local_dataframe


def compute_expected_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def compute_reference_distances(points):
    """Compute robust Mahalanobis distances by running C-steps on exact subsets to convergence."""
    consistency_factor = 0.75 / chi_square_cdf(chi_square_quantile(0.75, 3), 5)
    squared_distances = ((points - np.median(points, axis=0)) ** 2).sum(axis=1)
    for _ in range(50):
        inliers = points[np.argsort(squared_distances)[: len(points) * 3 // 4]]
        covariance = consistency_factor * np.cov(inliers.T, bias=True) + np.eye(3)
        centred = points - inliers.mean(axis=0)
        squared_distances = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
    return np.sqrt(squared_distances)


def test_rules_agree_with_sample_quality_labels(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.rule_verdicts(spark, sample_dir).collect()
    }
    for doc_id, text in read_texts_by_id(sample_dir).items():
        n_words, *_, n_repeated = counts = compute_expected_statistics(text)
        assert rows_by_id[doc_id][1:7] == (
            *counts,
            n_words < 50 or 2 * n_repeated > n_words,
        )
    assert not any(row.kept and row.base_failed for row in rows_by_id.values())
    labelled_rows = [
        (r["quality"], rows_by_id[r["doc_id"]])
        for r in read_table_rows(sample_dir, "labels")
    ]
    assert (
        np.mean(
            [
                row.kept
                for is_high_quality, row in labelled_rows
                if is_high_quality and not row.base_failed
            ]
        )
        >= 0.98
    )
    assert (
        np.mean(
            [row.kept for is_high_quality, row in labelled_rows if not is_high_quality]
        )
        <= 0.05
    )


def test_rules_use_no_python_udfs(spark, tiny_dir):
    assert_no_python_udfs(spark, lambda: queries.rule_verdicts(spark, tiny_dir))


def test_text_statistics_handle_edge_cases(spark):
    rng, fragments = random.Random(0), [
        "a ",
        "b ",
        "a",
        "\n",
        "\n",
        "\r",
        "\x0b",
        "📺#",
        "\xa0",
        "<é>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    texts += [
        None,
        "",
        "a",
        "a a",
        "a a a",
        "a a a a",
        prose("long", 200_000),
        "x y\n" * 100_000,
    ]
    stats_df = compute_text_statistics(documents(spark, texts, clashing=True))
    assert_same_rows(
        stats_df.drop("lang", "source", "n_lines", "n_capitals"),
        [(n, *compute_expected_statistics(text)) for n, text in enumerate(texts)],
    )


def test_outliers_are_detected_per_source(spark, like_a_cluster):
    def make_table_text(seed):
        return prose(seed).replace(" ", " | ")

    groups = [
        ((None, None), [prose] * 110 + [make_table_text] * 15, prose),
        (("en", "tables"), [make_table_text] * 60 + [prose] * 3, make_table_text),
        (("en", "too few"), [make_table_text] * 4 + [prose], prose),
        (("de", None), [prose] * 120, prose),
    ]
    cases = [
        (group, factory, factory is inlier_factory)
        for group, factories, inlier_factory in groups
        for factory in factories
    ]
    rows = [(n, factory(n), *group) for n, (group, factory, _) in enumerate(cases)]
    result_df = apply_quality_rules(
        documents(spark, rows, clashing=True), prior_rows=15
    )
    expected = [(n, should_keep) for n, (*_, should_keep) in enumerate(cases)]
    assert_same_rows(result_df.select("doc_id", "kept"), expected)


@pytest.mark.parametrize(
    "copies", [0, 1, 150], ids=["no rows", "one to fit on", "all alike"]
)
def test_only_base_rules_apply_when_variance_is_zero(spark, copies):
    def make_repetitive_text(n_repeated):
        return " ".join(
            ["again"] * n_repeated + [f"wo{n:03d}" for n in range(100 - n_repeated)]
        )

    cases = [
        (None, False),
        (prose(1, 49), False),
        (make_repetitive_text(51), False),
        (make_repetitive_text(50), True),
    ]
    docs_df = documents(spark, [(None, text) for text, _ in cases] * copies)
    result_df = apply_quality_rules(docs_df).select("base_failed", "kept")
    assert_same_rows(
        result_df, [(not should_keep, should_keep) for _, should_keep in cases] * copies
    )


def test_robust_distances_resist_outlier_masking(spark):
    rng, rows, expected = np.random.default_rng(0), [], []
    for group in ("a", None):
        points = rng.normal(size=(2000, 3)) @ rng.normal(
            0, 20, size=(3, 3)
        ) + rng.normal(0, 50, 3)
        points[:400] = points[:400] / 9 + 600
        rows += [
            (len(rows) + n, group, *point) for n, point in enumerate(points.tolist())
        ]
        expected += compute_reference_distances(points).tolist()
    points_df = create_local_dataframe(
        spark, rows, "n int, kind string, x double, y double, z double"
    )
    distances_df = add_robust_distances(
        points_df, ["kind"], ["x", "y", "z"], prior_rows=0
    )
    actual = distances_df.sort("n").toArrow()["distance"]
    assert actual.to_pylist() == pytest.approx(expected, rel=0.12, abs=0.1)
    assert min(actual.to_pylist()[:400]) > 8


def test_chi_square_quantiles_match_reference_values():
    actual = [chi_square_quantile(*case) for case in ((0.95, 1), (0.5, 2), (0.999, 5))]
    assert actual == pytest.approx([3.841, 1.386, 20.515], abs=1e-3)
