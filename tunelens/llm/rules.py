"""Unsupervised quality filters: two fixed thresholds, then outlier detection by language and source."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.functions.columns import alias_expressions
from tunelens.llm.frames import WORD_PATTERN, stored
from tunelens.llm.outliers import chi_square_quantile, add_robust_distances

# Outlier detection features, each scaled by its typical variation in ordinary prose. Length is
# excluded because a long document is unusual but not low quality.
FEATURES = (
    "ln(word_chars / n_words) / 0.08",
    "n_symbols / n_words / 0.03",
    "n_repeat_words / n_words / 0.1",
    "n_dup_lines / n_lines / 0.15",
    "n_capitals / word_chars / 0.04",
)


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return doc_id, lang, source and full-text counts for each row. Counts are 0 for null text.

    `word_chars` counts the code points in words, `n_symbols` the characters #*$%&|<> and
    `n_capitals` the letters A to Z. `n_lines` counts the lines containing a word, and `n_dup_lines`
    how many of those duplicate an earlier line. `n_repeat_words` counts the words covered by
    trigrams that occur more than once.
    """
    word_slices = (f"slice(words, {n + 1}, n_windows) AS word{n}" for n in range(3))
    matches_previous, matches_next = (
        " AND ".join(
            f"window.word{n} = get(windows, place {offset}).word{n}" for n in range(3)
        )
        for offset in ("- 1", "+ 1")
    )
    # Sorting makes equal trigrams adjacent. Each repeated trigram covers up to three more words.
    is_repeated = f"(window, place) -> {matches_previous} OR {matches_next}"
    words_covered = "(start, place) -> least(3, start - get(starts, place - 1))"
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    return (
        docs.selectExpr("doc_id", "lang", "source", "nvl(text, '') AS text")
        .withColumns(
            {
                "words": F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
                "lines": lines,
            }
        )
        .selectExpr("*", "greatest(size(words) - 2, 0) AS n_windows")
        .selectExpr(
            "*", *word_slices, "slice(sequence(0, n_windows), 1, n_windows) AS start"
        )
        .selectExpr(
            "*", "sort_array(arrays_zip(word0, word1, word2, start)) AS windows"
        )
        .selectExpr("*", f"sort_array(filter(windows, {is_repeated}).start) AS starts")
        .select(
            "doc_id",
            "lang",
            "source",
            *alias_expressions(
                n_words="bigint(size(words))",
                word_chars="bigint(length(array_join(words, '')))",
                n_symbols="bigint(regexp_count(text, '[#*$%&|<>]'))",
                n_dup_lines="bigint(size(lines) - size(array_distinct(lines)))",
                n_repeat_words=f"aggregate(transform(starts, {words_covered}), 0L, (sum, n) -> sum + n)",
                n_lines="bigint(size(lines))",
                n_capitals="bigint(regexp_count(text, '[A-Z]'))",
            ),
        )
    )


def apply_quality_rules(
    docs: DataFrame,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    false_positive_rate: float = 1e-6,
    prior_rows: int = 50,
) -> DataFrame:
    """Return text statistics with `base_failed`, the robust `distance` over `FEATURES`, and `kept`.

    A document fails the base rules if it is too short or too repetitive; null and empty texts
    always fail. The remaining documents are used to fit estimates per language and source, with
    null as a regular value, and are kept unless they are outliers in their group. Every row is
    evaluated, and duplicate rows are counted once per occurrence. Empty input returns no rows.

    Args:
        false_positive_rate: The fraction of a normal distribution beyond the distance threshold.
        prior_rows: The weight, in rows, of the corpus-wide estimate used as each group's prior.
    """
    is_repetitive = f"100 * n_repeat_words > {max_repeat_percent} * n_words"
    fails_base_rules = f"n_words < {max(min_words, 1)} OR {is_repetitive}"
    stats_df = stored(compute_text_statistics(docs)).withColumn(
        "base_failed", F.expr(fails_base_rules)
    )
    distances_df = add_robust_distances(
        stats_df,
        ["lang", "source"],
        [f"if(n_words > 0, {feature}, NULL)" for feature in FEATURES],
        fit_on="NOT base_failed",
        prior_rows=prior_rows,
    )
    max_distance = math.sqrt(
        chi_square_quantile(1 - false_positive_rate, len(FEATURES))
    )
    return distances_df.withColumn(
        "kept", F.expr(f"NOT base_failed AND distance <= {max_distance}")
    )
