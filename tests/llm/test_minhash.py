"""Test near-duplicate clustering against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import documents, prose, read_texts_by_id
from tests.support import assert_same_rows, rows_of
from tunelens.llm import minhash, queries
from tunelens.llm.minhash import MinHash, drop_near_duplicates, cluster_near_duplicates


def brute_force_clusters(texts, width, threshold_pct):
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    cluster_ids = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = {
                doc_id: low if label == high else label
                for doc_id, label in cluster_ids.items()
            }
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            cluster_ids[doc_id],
            cluster_ids[doc_id] == doc_id,
        )
        for doc_id in texts
    ]


def replace_words(text, positions):
    return " ".join(
        f"new{n}" if n in positions else word for n, word in enumerate(text.split())
    )


def test_sample_corpus_clusters_match_brute_force(spark, tiny_dir):
    expected = brute_force_clusters(read_texts_by_id(tiny_dir), 3, 85)
    assert not all(is_canonical for *_, is_canonical in expected)
    assert_same_rows(queries.near_duplicates(spark, tiny_dir), expected)


def test_handles_threshold_boundaries_transitive_matches_and_edge_cases(spark):
    words = [f"w{n}" for n in range(102)]
    long_text = prose("long", 150_000)
    texts = [
        *(
            None,
            None,
            "",
            " \n",
            "one",
            "ONE",
            "one two",
            "one\ttwo ",
            "two one",
            "É a",
            "é a",
        ),
        *(" ".join(words), " ".join(words[:87]), " ".join(words[16:])),
        *(
            replace_words(prose("chain", 100), range(5, 10 * step, 5))
            for step in range(8)
        ),
        *(long_text, long_text + " end", "a a a a a", "a a a"),
    ]
    expected = brute_force_clusters(dict(enumerate(texts)), 3, 85)
    assert [row[2] for row in expected[11:14]] == [11, 11, 13] and expected[21][2] == 14
    clusters_df = cluster_near_duplicates(
        documents(spark, texts, clashing=True), MinHash(3, 0.85)
    )
    assert_same_rows(clusters_df, expected)


def test_large_buckets_spanning_many_blocks_lose_no_matches(spark, like_a_cluster):
    rng = random.Random(1)
    original = prose("crowd", 200)
    variant = replace_words(original, range(0, 200, 30))
    texts = [
        *[original] * 100,
        *(
            replace_words(original, rng.sample(range(200), rng.randint(1, 8)))
            for _ in range(120)
        ),
        *(
            replace_words(variant, rng.sample(range(200), rng.randint(1, 5)))
            for _ in range(60)
        ),
        *map(prose, range(20)),
    ]
    rng.shuffle(texts)
    expected = brute_force_clusters(dict(enumerate(texts)), 5, 80)
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), MinHash(block_bytes=30_000)
    )
    assert_same_rows(clusters_df, expected)


def test_pivot_shingles_are_not_counted_as_private_when_first_block_is_empty(spark):
    config = MinHash(block_bytes=1000)
    prefix = prose("common", 100)
    suffix = prose("tail", 60)
    id_rows = spark.range(0, 50, 1, 1).filter("pmod(xxhash64(id), 2) = 1").take(4)
    pivot, member, other_pivot, other_member = (row.id for row in id_rows)
    rows = [(pivot, f"{prefix} {suffix}"), (member, f"{prefix} {suffix} one")]
    rows += [(other_pivot, prefix), (other_member, f"{prefix} {suffix} two")]
    docs = documents(spark, rows).select("doc_id", "text").coalesce(1)
    sketches_df = docs.mapInArrow(
        lambda batches: minhash._compute_sketches(batches, config),
        minhash._SKETCH_SCHEMA,
    )
    # Two large buckets of two blocks each, with all members in the second block.
    pivot_col = F.when(F.col("doc_id").isin(pivot, member), pivot).otherwise(
        other_pivot
    )
    candidates_df = docs.join(sketches_df, "doc_id").withColumns(
        {"pivot": pivot_col.cast("long"), "size": F.lit(config.block_bytes)}
    )
    screened = {
        row.doc_id: row
        for row in minhash._screen_large_buckets(candidates_df, config).collect()
    }
    assert (screened[member].private, screened[other_member].private) == (1, 1)
    assert min(screened[member].slack, screened[other_member].slack) >= 1


@pytest.mark.parametrize("own_words", [45, 140], ids=["one crowd", "several crowds"])
def test_skips_pairwise_comparison_of_texts_sharing_only_a_template(
    spark, monkeypatch, own_words
):
    template = prose("template", 300)
    texts = [f"{template} {prose(n, own_words)}" for n in range(400)]
    texts += [f"{texts[n]} and more" for n in (17, 170)]
    n_compared = spark.sparkContext.accumulator(0)
    original_link = minhash._link

    def link_spy(tile, config):
        n_compared.add(len(tile))
        return original_link(tile, config)

    monkeypatch.setattr(minhash, "_link", link_spy)
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), MinHash(block_bytes=30_000)
    )
    assert_same_rows(clusters_df, brute_force_clusters(dict(enumerate(texts)), 5, 80))
    # With a tile for every pair of blocks, each text would be compared over 40 times.
    assert n_compared.value < 5 * len(texts)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (3, prose(1)),
        (3, prose(1)),
        (4, prose(1)),
        (None, prose(2)),
        (5, "a"),
        (5, "b"),
    ]
    docs = documents(spark, [*rows, (-6, None, None, None)], clashing=True)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [(3, prose(1)), (5, "b"), (-6, None)]
    )


def test_empty_input_yields_no_clusters(spark):
    assert rows_of(cluster_near_duplicates(documents(spark, []))) == []


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_corrected_jaccard_estimates_are_unbiased_for_any_bit_width(bits):
    config = MinHash(bits=bits)
    rng = np.random.default_rng(bits)
    estimates = []
    for _ in range(60):
        shingle_hashes = rng.integers(2**64, size=400, dtype=np.uint64)
        signatures = config.pack(
            config.minima([shingle_hashes[:300], shingle_hashes[100:]])
        )
        estimates.append(config.estimate(signatures[0], signatures[1:]))
    assert signatures[0].nbytes == 256 * bits // 8
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.02)
