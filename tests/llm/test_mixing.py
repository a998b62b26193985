"""Test source mixing against iteratively computed targets and the underlying tokens."""

import re
from collections import Counter, defaultdict
from itertools import batched, cycle

import numpy as np
import pytest

from tests.llm.support import (
    assert_no_python_udfs,
    documents,
    read_table_rows,
    split_words,
)
from tests.support import assert_same_rows, rows_of
from tunelens.llm import queries
from tunelens.llm.corpus import assign_round_robin_weights
from tunelens.llm.mixing import draw_slot_counts, mix_sources, permute_index
from tunelens.sources.literals import create_local_dataframe


def compute_expected_targets(sizes):
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle((5, 2, 1)))
    )
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        remaining = sum(sizes.values()) - sum(capped.values())
        targets = {
            name: remaining * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: 3.0 * sizes[name]
            for name in uncapped
            if targets[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def assert_meets_targets(usage_df, doc_rows):
    sizes, sampled_tokens = Counter(), Counter()
    for _, text, source in doc_rows:
        sizes[source] += len(split_words(text))
    targets = compute_expected_targets(sizes)
    usage_rows = usage_df.collect()
    assert_same_rows(
        [row[:4] for row in usage_rows],
        [
            (n, len(split_words(text)), sizes[source], targets[source])
            for n, text, source in doc_rows
        ],
    )
    for row in usage_rows:
        assert 0 <= row.taken <= 3 * row.size
        sampled_tokens[row.source] += row.taken
    assert dict(sampled_tokens) == pytest.approx(targets, abs=0.5001)


def make_numbered_text(doc_id, n_tokens):
    return " \n".join(f"{doc_id}.{n}" for n in range(n_tokens))


def test_sample_corpus_mix_meets_targets_without_python_udfs(spark, tiny_dir):
    doc_rows = [
        (r["doc_id"], r["text"], r["source"])
        for r in read_table_rows(tiny_dir, "documents")
    ]
    assert_meets_targets(queries.source_mix(spark, tiny_dir), doc_rows)
    assert_no_python_udfs(spark, lambda: queries.source_mix(spark, tiny_dir))


def test_slots_are_not_broadcast(spark, tiny_dir, capsys):
    queries.source_mix(spark, tiny_dir).explain()
    assert re.search(r"SortMergeJoin .*block#", capsys.readouterr().out)


def test_redistributes_capped_targets_with_edge_case_sources_and_rows(
    spark, like_a_cluster
):
    sizes = {
        "": 3,
        "Z": 3000,
        "a": 40_000,
        "blank": 0,
        "é": 5000,
        "📺": 1024,
        None: 2048,
    }
    doc_rows = [
        (n, make_numbered_text(n, size), source)
        for n, (source, size) in enumerate(sizes.items())
    ]
    doc_rows += [(-1, None, "a"), (-2, " \t", None), (-3, "no\xa0break", "a")]
    input_rows = [
        (n, text, None, source)
        for n, text, source in [*doc_rows, doc_rows[1], (None, "lost", "a")]
    ]
    docs = documents(spark, input_rows, clashing=True)
    assert_meets_targets(
        mix_sources(docs, assign_round_robin_weights(docs)).usage(), doc_rows
    )


def test_slots_contain_packed_blocks_without_repeats_within_an_epoch(spark):
    rows = [
        (n, make_numbered_text(n, n % 23), "en", "abbbbc"[n % 6]) for n in range(120)
    ]
    docs = documents(spark, rows, clashing=True)
    weights_df = create_local_dataframe(
        spark, [("a", 2), ("b", 3), ("other", 9)], "source string, weight int"
    )
    options = {"block_tokens": 16, "shard_blocks": 10}
    mix = mix_sources(docs, weights_df, **options)

    blocks = sorted(rows_of(mix.blocks()))
    assert [row[:2] for row in blocks] == [divmod(n, 10) for n in range(len(blocks))]
    assert {source for _, _, source, _ in blocks} == {"a", "b"}
    for name in "ab":
        token_stream = [
            word
            for _, text, _, source in rows
            if source == name
            for word in text.split()
        ]
        packed_blocks = {block[0]: list(block) for block in batched(token_stream, 16)}
        sampled_blocks = [tokens for _, _, source, tokens in blocks if source == name]
        assert all(
            tokens == packed_blocks[tokens[0]][: len(tokens)]
            for tokens in sampled_blocks
        )
        assert sum(tokens != packed_blocks[tokens[0]] for tokens in sampled_blocks) <= 1
        counts = Counter(tokens[0] for tokens in sampled_blocks)
        assert (
            max(counts.values())
            - min(counts[first_token] for first_token in packed_blocks)
            <= 1
        )

    counts = Counter(token for *_, tokens in blocks for token in tokens)
    expected = [(n,) for n, *_ in rows for _ in range(counts[f"{n}.{n % 23 // 2}"])]
    assert mix.documents().columns == docs.columns
    assert_same_rows(mix.documents().select("doc_id"), expected)
    assert_same_rows(
        mix_sources(docs.repartition(5), weights_df, **options).pieces, mix.pieces
    )


@pytest.mark.parametrize("size", [1, 2, 97, 1000])
def test_permutation_is_bijective_and_depends_on_key(spark, size):
    permuted_df = spark.range(size).selectExpr(
        *(permute_index("id", str(size), key) for key in "12")
    )
    first, second = zip(*rows_of(permuted_df))
    assert sorted(first) == sorted(second) == list(range(size))
    assert (
        size < 97
        or abs(np.corrcoef([first, second, range(size)]) - np.eye(3)).max() < 0.3
    )


def test_per_shard_counts_have_multinomial_variance(spark):
    schema = "source string, source_size long, target double"
    sources_df = create_local_dataframe(
        spark, [("a", 9000, 5000.0), ("b", 9000, 15000.0)], schema
    )
    counts = defaultdict(list)
    for row in draw_slot_counts(
        sources_df, block_tokens=1, shard_blocks=50, seed=0
    ).collect():
        counts[row.source].append(row["count"])
    assert (sum(counts["a"]), sum(counts["b"])) == (5000, 15000)
    assert np.var(counts["b"]) == pytest.approx(50 * 0.25 * 0.75, rel=0.25)


@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no rows", "no words"])
def test_samples_no_tokens_from_empty_input(spark, texts):
    docs = documents(spark, texts)
    usage_df = mix_sources(docs, assign_round_robin_weights(docs)).usage()
    assert_same_rows(usage_df, [(n, 0, 0, 0.0, 0, "web") for n in range(len(texts))])
