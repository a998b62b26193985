"""Test sharding guarantees: balanced byte sizes, contiguous slots and clustering by metadata."""

import random
import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.support import documents, read_texts_by_id
from tests.support import assert_same_rows, rows_of
from tunelens.llm import queries
from tunelens.llm.sharding import assign_shards, write_shards
from tunelens.session import settings


def group_by_shard(rows):
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    for shard_rows in rows_by_shard.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return rows_by_shard


def test_sample_corpus_shards_are_balanced(spark, sample_dir):
    rows = queries.shard_assignment(spark, sample_dir).collect()
    assert_same_rows(
        [(*row[:4], row.grown_shard) for row in rows],
        [
            (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "bytes", None)
            for doc_id, text in read_texts_by_id(sample_dir).items()
        ],
    )
    sizes = {
        shard: sum(row.size for row in shard_rows)
        for shard, shard_rows in group_by_shard(rows).items()
    }
    expected_sizes = dict.fromkeys(range(40), sum(sizes.values()) / 40)
    assert sizes == pytest.approx(expected_sizes, abs=max(row.size for row in rows))


def test_shards_match_recursive_weighted_median_splits(spark):
    rng = random.Random(0)
    points = [
        (n, rng.random(), rng.random() ** 3, rng.randint(1, 50)) for n in range(600)
    ]
    points += [(600, 0.0, 0.0, 1), (601, 1.0, 1.0, 1)]

    def split_into_shards(rows, n_shards):
        if n_shards == 1:
            return [rows]
        axis = max(
            (1, 2),
            key=lambda a: max(row[a] for row in rows) - min(row[a] for row in rows),
        )
        rows = sorted(rows, key=lambda row: row[axis])
        target_weight = sum(row[3] for row in rows) * (n_shards // 2) // n_shards
        split_index = min(
            range(len(rows)),
            key=lambda n: abs(sum(row[3] for row in rows[:n]) - target_weight),
        )
        return split_into_shards(rows[:split_index], n_shards // 2) + split_into_shards(
            rows[split_index:], n_shards - n_shards // 2
        )

    points_df = spark.createDataFrame(points, "doc_id long, x double, y double, w long")
    target_bytes = sum(point[3] for point in points) // 7 + 1
    sharded_df = assign_shards(
        points_df, ["x", "y"], target_bytes=target_bytes, size=F.col("w"), tolerance=0
    )
    expected = [
        (row[0], shard)
        for shard, rows in enumerate(split_into_shards(points, 7))
        for row in rows
    ]
    assert_same_rows(sharded_df.select("doc_id", "shard"), expected)


def test_identical_metadata_is_sharded_evenly_regardless_of_partitioning(
    spark, like_a_cluster
):
    docs_df = documents(spark, ["the same text"] * 400)
    rows = assign_shards(docs_df, shards=4).collect()
    assert [len(shard_rows) for shard_rows in group_by_shard(rows).values()] == [
        100
    ] * 4
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(assign_shards(docs_df.repartition(5), shards=4), rows)


def test_deep_split_tree_keeps_query_plan_small(spark):
    df = spark.range(5000).selectExpr("id AS doc_id", "id AS x")
    sharded_df = assign_shards(df, ["x"], shards=5000, size=F.lit(1))
    assert sharded_df.filter("shard = x AND slot = 0").count() == 5000


def test_edge_case_rows_are_assigned_slots_and_written_in_order(spark, tmp_path):
    rows = [
        (None, None, None, None),
        (1, ""),
        *[(2, "twin", None, "a")] * 3,
        (3, "x" * 2_000_000),
    ]
    docs_df = documents(spark, rows, clashing=True)
    sharded_df = assign_shards(docs_df, shards=3)
    assert_same_rows(sharded_df.drop("shard", "slot"), docs_df.drop("shard", "slot"))
    assert group_by_shard(sharded_df.collect()).keys() <= {0, 1, 2}

    assert write_shards(sharded_df, str(tmp_path / "shards")).count() == len(rows)
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        slots = pq.ParquetFile(file).read()["slot"].to_pylist()
        assert slots == list(range(len(slots)))


def test_large_shard_is_written_by_multiple_tasks_in_contiguous_slot_ranges(
    spark, tmp_path, like_a_cluster
):
    sharded_df = spark.range(1050).selectExpr(
        "id AS doc_id", "0 AS shard", "1049 - id AS slot"
    )
    write_shards(sharded_df, str(tmp_path / "shards"), file_rows=100)
    files = sorted(tmp_path.glob("shards/shard=0/*.parquet"))
    slots_per_file = [pq.ParquetFile(file).read()["slot"].to_pylist() for file in files]
    assert slots_per_file == [
        list(range(1050))[start : start + 100] for start in range(0, 1050, 100)
    ]
    assert len({file.name.split("-")[1] for file in files}) > 1


def test_empty_input_returns_no_rows(spark):
    assert rows_of(assign_shards(documents(spark, []), shards=40)) == []
