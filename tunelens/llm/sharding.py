"""Partition documents into byte-balanced shards, clustered by metadata as the leaves of a k-d tree.

Each node is split at the byte-weighted median of its widest dimension. The medians of a level are
computed together by iterative histogram refinement, so building the tree shuffles only aggregates,
never rows. The tree has one leaf per shard and is sent to tasks as a literal.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tunelens.functions.columns import alias_expressions
from tunelens.llm.frames import stored
from tunelens.session import shuffle_partitions
from tunelens.sources.storage import Storage

MAX_SHARDS = 2**18
# Storage size of a row, excluding its text.
ROW_OVERHEAD_BYTES = 16

# A row's split key in each dimension is its scaled coordinate followed by a tie-breaking hash.
_COORDINATE_BITS, _TIE_BITS = 24, 36
_HISTOGRAM_BINS = 1024
# Ranges are hash-partitioned across tasks, so balancing the load requires many small ranges.
_HASH_RANGES_PER_TASK = 32


class _Node(NamedTuple):
    first_shard: int
    shards: int
    weight: int


def document_bytes() -> Column:
    """Return the UTF-8 byte length of the text (0 if null) plus `ROW_OVERHEAD_BYTES`."""
    return F.expr(f"bigint(nvl(octet_length(text), 0)) + {ROW_OVERHEAD_BYTES}")


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str] = ("lang", "source", "n_chars"),
    *,
    shards: int | None = None,
    target_bytes: int = 2**30,
    size: Column | None = None,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Add `shard` and `slot`, the row's zero-based index within its shard in pseudorandom order.

    Numeric dimensions are min-max scaled. Other dimensions are categorical and ordered by hash.
    Null and non-finite values sort first. Ties in metadata are broken by a hash of doc_id and size,
    so one source or duplicate group may span many shards. Rows that also share doc_id and size go
    to the same shard with different slots. Rows are never split, so a row larger than a shard can
    leave another shard empty. Empty input returns no rows.

    Args:
        shards: The number of shards. Defaults to the number needed to meet `target_bytes`.
        size: A positive weight for each row. Defaults to `document_bytes`.
        tolerance: Each split is accurate to within one row or this fraction of a shard.
    """
    weighted_df = docs.select(
        F.struct("*").alias("row"),
        "doc_id",
        (document_bytes() if size is None else size).alias("weight"),
        F.array(
            *(_dimension_coordinate(docs, dimension) for dimension in dimensions)
        ).alias("at"),
    ).selectExpr(
        "row", "weight", "at", f"xxhash64(doc_id, weight) & {2**_TIE_BITS - 1} AS tie"
    )
    points_df = stored(weighted_df.drop("row"))

    axes = range(len(dimensions))
    extent_exprs = (
        f"array(nvl(min(at[{axis}]), 0), nvl(max(at[{axis}]), 0))" for axis in axes
    )
    total_weight, *extents = points_df.selectExpr(
        "nvl(sum(weight), 0)", *extent_exprs
    ).first()
    shards = (
        max(1, math.ceil(total_weight / target_bytes)) if shards is None else shards
    )
    if not 0 < shards <= MAX_SHARDS:
        raise ValueError(f"there must be 1 to {MAX_SHARDS} shards, not {shards}")
    split_keys = F.array(
        *(_split_key(axis, *extent) for axis, extent in zip(axes, extents))
    )
    points_df = points_df.withColumn("at", split_keys)
    rows_df = weighted_df.withColumn("at", split_keys)

    tree, level = [], [_Node(0, shards, total_weight)]
    for _ in range((shards - 1).bit_length()):
        splits, level = _split_level(
            _assign_tree_nodes(points_df, tree),
            level,
            axes,
            tolerance * total_weight / shards,
        )
        tree.append(splits)

    n_hash_ranges = math.ceil(
        _HASH_RANGES_PER_TASK * shuffle_partitions(docs.sparkSession) / shards
    )
    ranked_df = _assign_slots(
        _assign_tree_nodes(rows_df, tree),
        _assign_tree_nodes(points_df, tree),
        n_hash_ranges,
    )
    shard = F.get(_array_literal([leaf.first_shard for leaf in level], "int"), "node")
    row = F.col("row").withField("shard", shard).withField("slot", F.col("slot"))
    return ranked_df.select(row.alias("row")).select("row.*")


def write_shards(
    sharded_df: DataFrame, path: str, *, file_rows: int = 2**16
) -> DataFrame:
    """Write rows as Parquet, partitioned by shard and sorted by slot.

    Each file holds `file_rows` consecutive slots; only the last file of a shard may hold fewer.
    These blocks are range-partitioned across tasks, so no task has to write all of a large shard.
    """
    spark = sharded_df.sparkSession
    partitioned_df = sharded_df.repartitionByRange(
        "shard", F.expr(f"slot div {file_rows}")
    )
    sorted_df = partitioned_df.sortWithinPartitions("shard", "slot")
    with Storage(spark, path).publishing(path) as staging_path:
        sorted_df.write.option("maxRecordsPerFile", file_rows).parquet(
            staging_path, partitionBy="shard"
        )
    return spark.read.schema(sharded_df.schema).parquet(path)


def _dimension_coordinate(docs: DataFrame, dimension: Column | str) -> Column:
    value = F.col(dimension) if isinstance(dimension, str) else dimension
    if not isinstance(docs.select(value).schema[0].dataType, NumericType):
        value = F.when(value.isNotNull(), F.xxhash64(value))
    return F.when(F.abs(value.cast("double")) < math.inf, value.cast("double"))


def _split_key(axis: int, low: float, high: float) -> Column:
    normalized = (F.col("at")[axis] / 2 - low / 2) / (high / 2 - low / 2 or 1.0)
    scaled = F.coalesce(1 + F.floor(normalized * (2**_COORDINATE_BITS - 2)), F.lit(0))
    return F.shiftleft(scaled, _TIE_BITS) + F.col("tie")


def _array_literal(values: list, element_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def _assign_tree_nodes(df: DataFrame, tree: list[list[dict | None]]) -> DataFrame:
    """Add `node`, each row's node index after all splits. Rows in an unsplit node go left."""

    def child_index(node: Column, splits: Column) -> Column:
        split = F.get(splits, node)
        return 2 * node + F.when(F.get("at", split.axis) >= split.key, 1).otherwise(0)

    levels = _array_literal(tree, "array<struct<axis: int, key: long>>")
    return df.withColumn(
        "node", F.coalesce(F.aggregate(levels, F.lit(0), child_index), F.lit(0))
    )


def _split_level(
    points_df: DataFrame, level: list[_Node], axes: range, weight_tolerance: float
) -> tuple[list[dict | None], list[_Node]]:
    """Return the split for each node in a level (None if not needed) and the next level's nodes."""
    max_key = 2 ** (_COORDINATE_BITS + _TIE_BITS) - 1
    search_ranges = [[] for _ in level]
    for node_ranges, node in zip(search_ranges, level):
        if node.shards > 1 and node.weight:
            # With an odd number of shards, shift the split off the median to keep leaves balanced.
            target_weight = node.weight * (node.shards // 2) // node.shards
            node_ranges += [
                dict(axis=axis, low=0, high=max_key, below=0, wanted=target_weight)
                for axis in axes
            ]

    splits = [None] * len(level)
    children = [
        child for node in level for child in (node, _Node(node.first_shard, 0, 0))
    ]
    while any(search_ranges):
        median_bins = sorted(
            _find_median_bins(points_df, search_ranges),
            key=lambda bin: (bin.width, -bin.axis),
        )
        widest_by_node = {bin.node: bin for bin in median_bins}
        search_ranges = [[] for _ in level]
        for node_index, bin in widest_by_node.items():
            if bin.low < bin.high and bin.weight > weight_tolerance:
                search_ranges[node_index].append(bin.asDict())
                continue
            first_shard, shards, weight = level[node_index]
            goes_left = 2 * (bin.wanted - bin.below) > bin.weight
            left = _Node(first_shard, shards // 2, bin.below + goes_left * bin.weight)
            right = _Node(
                first_shard + left.shards, shards - left.shards, weight - left.weight
            )
            children[2 * node_index : 2 * node_index + 2] = left, right
            splits[node_index] = dict(
                axis=bin.axis, key=bin.high + 1 if goes_left else bin.low
            )
    return splits, children


def _find_median_bins(
    points_df: DataFrame, search_ranges: list[list[dict]]
) -> list[Row]:
    """Return each key range's `width` and the bin where cumulative weight reaches the target."""
    element_type = (
        "array<struct<axis: int, low: long, high: long, below: long, wanted: long>>"
    )
    partition_spec = "PARTITION BY node, axis"
    return (
        points_df.select(
            "*",
            F.inline_outer(F.get(_array_literal(search_ranges, element_type), "node")),
        )
        .filter("get(at, axis) BETWEEN low AND high")
        .withColumn(
            "bin",
            F.expr(
                f"(get(at, axis) - low) div ((high - low) div {_HISTOGRAM_BINS} + 1)"
            ),
        )
        .groupBy("node", "axis", "below", "wanted", "bin")
        .agg(
            *alias_expressions(
                weight="sum(weight)",
                low="min(get(at, axis))",
                high="max(get(at, axis))",
            )
        )
        .selectExpr(
            "* EXCEPT (below)",
            f"below + sum(weight) OVER ({partition_spec} ORDER BY bin) - weight AS below",
            f"max(high >> {_TIE_BITS}) OVER ({partition_spec}) - min(low >> {_TIE_BITS}) OVER ({partition_spec})"
            " AS width",
        )
        .filter("below <= wanted AND wanted < below + weight")
        .collect()
    )


def _assign_slots(
    rows_df: DataFrame, points_df: DataFrame, n_hash_ranges: int
) -> DataFrame:
    """Rank each shard's rows by hash, ranking hash ranges separately so they run in parallel."""
    hash_range = F.expr(f"tie div {math.ceil(2**_TIE_BITS / n_hash_ranges)} AS lane")
    offset = "sum(count(*)) OVER (PARTITION BY node ORDER BY lane) - count(*)"
    offsets_df = (
        points_df.select("node", hash_range)
        .groupBy("node", "lane")
        .agg(*alias_expressions(before=offset))
    )
    rank = "row_number() OVER (PARTITION BY node, lane ORDER BY tie, at, row.doc_id)"
    return (
        rows_df.select("*", hash_range)
        .join(F.broadcast(offsets_df), ["node", "lane"])
        .withColumn("slot", F.expr(f"before + {rank} - 1"))
    )
