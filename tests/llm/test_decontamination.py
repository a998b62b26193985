"""Test benchmark leak detection against brute-force alignment, using synthetic edits."""

import random
import re

import numpy as np
import pytest

from tests.llm.support import documents, prose, read_table_rows, read_texts_by_id
from tests.support import assert_same_rows, rows_of
from tunelens.llm import queries
from tunelens.llm.decontamination import (
    MatchConfig,
    decontaminate,
    find_leaks,
    iter_passage_slices,
)
from tunelens.sources.literals import create_local_dataframe


def benchmark(spark, texts):
    return create_local_dataframe(spark, enumerate(texts), "item_id long, text string")


def min_substring_edit_distance(item, text):
    """Return the minimum edit distance from `item` to any substring of `text`, using full DP."""
    text_chars = np.array(list(text))
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in item:
        row = np.append(
            row[0] + 1, np.minimum(row[:-1] + (text_chars != char), row[1:] + 1)
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row.min())


def test_sample_corpus_leaks_match_substring_search(spark, sample_dir):
    items = [row["text"] for row in read_table_rows(sample_dir, "benchmark")]
    expected = [
        (doc_id, any(item in text for item in items))
        for doc_id, text in read_texts_by_id(sample_dir).items()
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    leaks_df = queries.benchmark_leaks(spark, sample_dir)
    assert_same_rows(leaks_df.select("doc_id", "contaminated"), expected)


def test_filter_has_no_false_negatives_within_edit_budget(spark):
    rng = random.Random(0)

    def make_random_text(n):
        return "".join(rng.choices("abcdé", k=n))

    def apply_random_edits(item, edits):
        for pos in sorted(rng.sample(range(len(item)), edits), reverse=True):
            item = item[:pos] + rng.choice(["", "x", "x" + item[pos]]) + item[pos + 1 :]
        return item

    items = [make_random_text(n) for n in (40, 49, 73, 100)]
    texts = [
        make_random_text(rng.randrange(3) * 17)
        + apply_random_edits(item, edits)
        + make_random_text(rng.randrange(3) * 9)
        for item in items * 3
        for edits in range(14)
    ]
    worst_cases = [
        re.sub("(.{8})(.)", edit, items[3], count=10)
        for edit in (r"\1", r"\1x", r"\1x\2")
    ]
    texts += [*worst_cases, items[3][10:], items[3][:-10], items[3][11:]]
    expected = [
        (doc_id, item_id, edits)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (edits := min_substring_edit_distance(item, text)) <= len(item) // 10
    ]
    leaks_df = find_leaks(
        documents(spark, texts), benchmark(spark, items), slice_chars=100
    )
    assert_same_rows(leaks_df.select("doc_id", "item_id", "edits"), expected)


@pytest.mark.parametrize("slice_chars", [500, 2**21])
def test_finds_verbatim_passage_at_every_offset(spark, slice_chars):
    item = "".join(random.Random(1).choices("abcdefghé", k=1000))
    texts = [
        f"{'x' * (offset % 13)} {item[offset : offset + 100]} xyz"
        for offset in range(901)
    ]
    leaks_df = find_leaks(
        documents(spark, texts), benchmark(spark, [item]), slice_chars=slice_chars
    )
    assert leaks_df.count() == len(texts)
    assert_same_rows(
        leaks_df.select("doc_id", "edits"), [(offset, 0) for offset in range(901)]
    )


def test_edited_excerpt_leaks_match_brute_force_alignment(spark):
    rng = random.Random(2)
    items = ["".join(rng.choices("abcdé", k=n)) for n in (101, 190)]
    items.append(items[1][:17] * 7 + items[0][:30])
    texts = []
    for item in items * 25:
        offset = rng.randrange(len(item) - 95)
        text = item[offset : offset + rng.randint(88, 120)]
        for pos in sorted(
            rng.sample(range(len(text)), rng.randrange(14)), reverse=True
        ):
            text = text[:pos] + rng.choice(["", "x", "x" + text[pos]]) + text[pos + 1 :]
        texts.append("y" * rng.randrange(12) + text + "y" * rng.randrange(3))
    min_distances = [
        (
            doc_id,
            item_id,
            min(
                min_substring_edit_distance(item[n : n + 100], text)
                for n in range(len(item) - 99)
            ),
        )
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    ]
    assert {10, 11} <= {edits for *_, edits in min_distances}
    leaks_df = find_leaks(documents(spark, texts), benchmark(spark, items))
    assert_same_rows(
        leaks_df.select("doc_id", "item_id", "edits"),
        [r for r in min_distances if r[2] <= 10],
    )


def test_reports_spans_and_handles_partial_quotes_and_edge_cases(spark):
    item = prose("item", 60).rstrip(".")
    long_text = prose("long", 200_000)
    reformatted_item = item.upper().replace(" ", " ,\n")
    texts = [
        *(f"📺 é {item} end", reformatted_item, f"{long_text} {item}", item[130:290]),
        *(item[:50], item[50:100], None, "", "too short", "a" * 300_000),
    ]
    benchmark_df = benchmark(spark, [item, None, "", "too short", "a" * 100])
    leaks_df = find_leaks(
        documents(spark, texts, clashing=True).coalesce(1), benchmark_df
    )
    spans = {doc_id: tuple(rest) for doc_id, *rest in rows_of(leaks_df)}
    assert spans.pop(3)[0] == 0 and spans.pop(9)[0] == 4
    assert spans == {
        0: (0, 4, 4 + len(item), 0),
        1: (0, 0, len(reformatted_item), 0),
        2: (0, len(long_text) + 1, len(texts[2]), 0),
        8: (3, 0, len("too short"), 0),
    }


def test_short_items_require_exact_match(spark, caplog):
    # The questions are synthetic test data.
    letters = "".join(random.Random(3).choices("bcdfg", k=39))
    items = [
        "who painted the blue barn",
        "谁画了蓝谷仓",
        *(letters[:n] for n in range(1, 40)),
    ]
    texts = [
        *items,
        *(f"xx{item} {item}x" for item in items),
        "who painted the blue bar",
        "n",
    ]
    texts += [f"{letters[:20]}x{letters[21:]}", letters[:38]]
    expected = [
        (doc_id, item_id, text.find(item), text.rfind(item) + len(item), 0)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if item in text
    ]
    benchmark_df = benchmark(spark, [*(f"{item.upper()}?" for item in items), "?!"])
    leak_rows = rows_of(find_leaks(documents(spark, texts).coalesce(1), benchmark_df))
    assert len(leak_rows) == len(expected)
    assert_same_rows(leak_rows, expected)
    assert "8 items of under 8 characters" in caplog.text


def test_long_item_is_split_across_slices_without_losing_matches(spark):
    item = prose("item", 600)
    benchmark_df = benchmark(spark, [item]).union(benchmark(spark, [item]))
    slices = [
        batch["passage"].to_pylist()
        for batch in iter_passage_slices(benchmark_df, MatchConfig(), 2000)
    ]
    assert (
        len(slices) > 2 and max(sum(map(len, passages)) for passages in slices) <= 2000
    )
    (single_slice,) = iter_passage_slices(benchmark_df, MatchConfig(), 10**6)
    assert sorted(sum(slices, [])) == sorted(set(single_slice["passage"].to_pylist()))

    excerpts_df = documents(
        spark, [item[offset : offset + 200] for offset in range(0, len(item) - 200, 90)]
    )
    leaks_df = find_leaks(excerpts_df, benchmark_df, slice_chars=2000)
    assert_same_rows(
        leaks_df.select("doc_id", "edits"), [(n, 0) for n in range(excerpts_df.count())]
    )


def test_decontaminate_preserves_clean_rows(spark, like_a_cluster):
    item = prose("item", 20)
    clean_rows = [(1, prose(1)), (1, prose(1)), (2, None, None, None)]
    docs = documents(
        spark, [*clean_rows, (3, item), (3, "other"), (None, item)], clashing=True
    )
    decontaminated_df = decontaminate(docs, benchmark(spark, [item, item]))
    assert_same_rows(decontaminated_df, documents(spark, clean_rows, clashing=True))


def test_finds_no_leaks_when_either_table_is_empty(spark):
    assert rows_of(find_leaks(documents(spark, [prose(1)]), benchmark(spark, []))) == []
    assert rows_of(find_leaks(documents(spark, []), benchmark(spark, [prose(1)]))) == []


def test_match_config_rejects_error_rate_too_high_for_lossless_filtering():
    with pytest.raises(ValueError):
        MatchConfig(error_rate=0.2)
