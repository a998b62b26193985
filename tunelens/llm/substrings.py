"""Exact deduplication of long byte substrings using the Burrows-Wheeler transform (BWT).

A window is `min_length` consecutive bytes of a text. A single task cannot index the whole corpus,
so windows are partitioned such that equal windows are always colocated:

1. A window's anchor is its minimizer, the short substring with the smallest hash. Equal windows
   have equal anchors, so a window with a unique anchor cannot be a duplicate.
2. All occurrences of an anchor share a partition key, `home`, which identifies one of the text
   chunks containing it. Adjacent windows usually share a key and are shuffled as one region.
3. Each task sorts the suffixes of its regions and finds those that share a full window by
   breadth-first backward extension, up to `min_length`.
4. A partition too large for one task is split by salting. Unresolved windows are reprocessed with
   full windows as anchors, which at least halves every oversized partition per iteration.

Hashes are used only for partitioning. Window equality is always determined from the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.functions.columns import alias_expressions
from tunelens.llm.arrays import (
    iter_text_chunks,
    concat_ranges,
    run_start_mask,
    rolling_hashes,
)
from tunelens.llm.frames import join_metadata, deduplicate_by_id, stored
from tunelens.operators.joins import skew_aware_join, union_all
from tunelens.session import shuffle_partitions
from tunelens.sources.workspace import materialize_and_clean_up

_ANCHOR_RUN_SCHEMA = "anchor long, doc_id long, offset long, start long, windows long"
_SHARD_RESULT_SCHEMA = "doc_id long, offset long, end long, data binary"
# Fraction of the text sampled to detect anchors that are too frequent to count in one task.
_SAMPLE_FRACTION = 0.01


def remove_duplicate_substrings(
    docs: DataFrame, *, min_length: int = 100, piece_bytes: int = 2**19
) -> DataFrame:
    """Remove every byte covered by a window that also occurs earlier in the corpus.

    Occurrences are ordered by doc_id, then by start offset. Windows may overlap, never cross
    documents, and are compared on the original input. Returns one row per document with doc_id,
    n_bytes, `spans` (start and end of each maximal removed range) and `kept` (the remaining bytes).
    `kept` is binary because a span boundary may fall inside a multibyte character.

    Null text is treated as empty, and long texts are split across tasks. Rows with a null id are
    dropped, and for duplicate ids the greatest text is used. Empty input returns no rows.

    Args:
        piece_bytes: Approximate number of bytes a task indexes at a time. Does not affect results.
    """
    if not 0 < 2 * min_length <= piece_bytes:
        raise ValueError("min_length must be positive and at most half of piece_bytes")
    texts_df = deduplicate_by_id(docs.select("doc_id", "text")).selectExpr(
        "bigint(doc_id) AS doc_id", "binary(coalesce(text, '')) AS data"
    )
    spans_df = materialize_and_clean_up(
        docs.sparkSession,
        lambda: _merge_spans(
            _find_duplicate_windows(texts_df, min_length, piece_bytes)
        ),
        stored,
    )
    retained_segments = (
        "zip_with(array_prepend(spans.end, 0L), array_append(spans.start, n_bytes), "
        "(low, high) -> string(substring(data, int(low) + 1, int(high - low))))"
    )
    return (
        join_metadata(texts_df, spans_df, how="left")
        .selectExpr("*", "bigint(length(data)) AS n_bytes")
        .withColumn("spans", F.coalesce("spans", F.array()))
        .selectExpr(
            "doc_id",
            "n_bytes",
            "spans",
            f"binary(array_join({retained_segments}, '')) AS kept",
        )
    )


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Build the cyclic suffix array of `data`, sorted by prefix doubling to at least `depth` bytes.

    Backward search for shorter strings does not depend on the order beyond that depth.
    """
    bits = len(data).bit_length()
    positions = np.arange(len(data))
    keys, sorted_depth = data.astype(np.int64), 4
    keys = keys << 8 | np.roll(keys, -1)
    keys = keys << 16 | np.roll(keys, -2)
    while True:
        if max(32, 2 * bits) + bits < 64:
            # Sorting keys packed with their positions is several times faster than argsort.
            keys = np.sort(keys << bits | positions)
            order, keys = keys & (1 << bits) - 1, keys >> bits
        else:
            order = np.argsort(keys)
            keys = keys[order]
        if sorted_depth >= depth:
            return order
        keys[order] = np.cumsum(run_start_mask(keys))
        keys = keys << bits | np.roll(keys, -sorted_depth)
        sorted_depth *= 2


def build_bounded_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the longest common prefix (LCP) lengths of adjacent sorted suffixes, up to `limit`.

    Only the Burrows-Wheeler transform is read. Level n holds intervals of suffixes that share an
    n-byte prefix. Each is extended backwards by every byte that precedes it, and a new interval
    that ends at an unvisited boundary sets the LCP there to n. See Beller, Gog, Ohlebusch
    and Schnattinger, "Computing the longest common prefix array based on the Burrows-Wheeler
    transform" (2013).
    """
    size = len(bwt)
    fl_mapping = np.argsort(bwt, kind="stable").astype(np.int32)
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf_mapping[fl_mapping] = np.arange(size)
    # For each BWT position, find the previous and next occurrence of the same byte.
    is_new_byte = run_start_mask(bwt[fl_mapping])
    prev_occurrence[fl_mapping] = np.where(is_new_byte, -1, np.roll(fl_mapping, 1))
    next_occurrence[fl_mapping] = np.where(
        np.roll(is_new_byte, -1), size, np.roll(fl_mapping, -1)
    )

    lcp = np.full(size + 1, limit, np.int32)
    lcp[[0, size]] = 0
    lows, highs = np.array([[0], [size]], np.int32)
    for length in range(limit):
        widths = highs - lows
        positions = concat_ranges(lows, widths)
        first_positions = positions.compress(
            prev_occurrence.take(positions) < lows.repeat(widths)
        )
        last_positions = positions.compress(
            next_occurrence.take(positions) >= highs.repeat(widths)
        )
        # The extended intervals are disjoint, so their endpoints can be sorted independently.
        lows = np.sort(lf_mapping.take(first_positions))
        highs = np.sort(lf_mapping.take(last_positions)) + 1
        unvisited = lcp.take(highs) == limit
        lows = lows.compress(unvisited)
        highs = highs.compress(unvisited)
        lcp[highs] = length
    return lcp[:size]


def _find_duplicate_windows(
    texts_df: DataFrame, min_length: int, piece_bytes: int
) -> DataFrame:
    """Return the possibly overlapping byte ranges (doc_id, offset, end) of duplicate windows."""
    # Limit the windows per chunk so that, even stored individually, they fit in piece_bytes / 2.
    stride = piece_bytes // (2 * min_length)
    offsets = f"explode(sequence(0L, length(data) - {min_length}, {stride})) AS offset"
    chunks_df = (
        texts_df.filter(F.length("data") >= min_length)
        .selectExpr("*", offsets)
        .withColumn(
            "data",
            F.expr(f"substring(data, int(offset) + 1, {stride + min_length - 1})"),
        )
    )
    anchor_length = max(1, min_length // 3)
    duplicate_dfs = []
    while True:
        regions_df = stored(_find_shared_regions(chunks_df, min_length, anchor_length))
        region_bytes = f"windows + {min_length - 1}"
        key_sizes_df = stored(
            regions_df.groupBy("home").agg(
                *alias_expressions(count=f"sum({region_bytes})")
            )
        )
        total_bytes, max_bytes = key_sizes_df.selectExpr(
            "nvl(sum(count), 0)", "nvl(max(count), 0)"
        ).first()
        skewed_keys_df = key_sizes_df.filter(f"count > {piece_bytes}")
        salt = f"pmod(xxhash64(doc_id, offset, start), nvl(ceil(count / {piece_bytes}), 1))"
        joined_df = skew_aware_join(
            regions_df,
            skewed_keys_df,
            ["home"],
            "left",
            load=key_sizes_df,
            salt_by=["doc_id"],
        )
        sharded_df = join_metadata(
            chunks_df, joined_df, ["doc_id", "offset"]
        ).selectExpr(
            f"pmod(xxhash64(home, {salt}), {4 * total_bytes // piece_bytes + 1}) AS shard",
            "doc_id",
            "offset + start AS offset",
            f"substring(data, int(start) + 1, int({region_bytes})) AS data",
            "count IS NOT NULL AS divided",
        )
        results_df = stored(
            sharded_df.groupBy("shard").applyInArrow(
                lambda table: _find_shard_duplicates(table, min_length),
                _SHARD_RESULT_SCHEMA,
            )
        )
        duplicate_dfs.append(results_df.filter("data IS NULL"))
        if max_bytes <= piece_bytes:
            return union_all(duplicate_dfs)
        chunks_df = results_df.filter("data IS NOT NULL").drop("end")
        anchor_length = min_length


def _find_shared_regions(
    chunks_df: DataFrame, min_length: int, anchor_length: int
) -> DataFrame:
    """Return runs of windows with non-unique anchors, each with its partition key `home`."""

    def extract_anchors(df: DataFrame) -> DataFrame:
        return df.mapInArrow(
            lambda batches: _compute_anchor_runs(batches, min_length, anchor_length),
            _ANCHOR_RUN_SCHEMA,
        )

    # Frequent anchors are known to repeat, so they need not be shuffled to one task for counting.
    frequent_anchors_df = stored(
        extract_anchors(chunks_df.sample(_SAMPLE_FRACTION, seed=0))
        .groupBy("anchor")
        .agg(
            *alias_expressions(
                seen="count(*)", known_home="min(xxhash64(doc_id, offset))"
            )
        )
        .filter("seen > 4")
        .orderBy(F.desc("seen"))
        .limit(16 * shuffle_partitions(chunks_df.sparkSession))
        .drop("seen")
    )
    over_anchor = "OVER (PARTITION BY anchor)"
    preceding_windows = (
        "sum(windows) OVER (PARTITION BY doc_id, offset, home ORDER BY start) - windows"
    )
    return (
        extract_anchors(chunks_df)
        .join(F.broadcast(frequent_anchors_df), "anchor", "left")
        .withColumn(
            "anchor", F.expr("nvl2(known_home, xxhash64(doc_id, offset), anchor)")
        )
        .selectExpr(
            "*",
            f"nvl(known_home, min(xxhash64(doc_id, offset)) {over_anchor}) AS home",
            f"count(*) {over_anchor} AS occurrences",
        )
        .filter("occurrences > 1 OR known_home IS NOT NULL")
        .withColumn("skipped", F.expr(f"start - ({preceding_windows})"))
        .groupBy("doc_id", "offset", "home", "skipped")
        .agg(*alias_expressions(start="min(start)", windows="sum(windows)"))
        .drop("skipped")
    )


def _merge_spans(ranges_df: DataFrame) -> DataFrame:
    window_spec = "PARTITION BY doc_id ORDER BY offset"
    prev_max_end = f"max(end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        ranges_df.selectExpr("*", f"offset > {prev_max_end} AS opens")
        .selectExpr("*", f"count_if(opens) OVER ({window_spec}) AS span_no")
        .groupBy("doc_id", "span_no")
        .agg(*alias_expressions(span="struct(min(offset) AS start, max(end) AS end)"))
        .groupBy("doc_id")
        .agg(*alias_expressions(spans="sort_array(collect_list(span))"))
    )


def _compute_anchor_runs(
    batches: Iterator[pa.RecordBatch], min_length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    """Split text chunks into runs of consecutive windows that share an anchor."""
    n_candidates = min_length - anchor_length + 1
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["data"], 2**15):
            data, text_starts, window_counts = _concatenate(texts, min_length)
            hashes = rolling_hashes(data.astype(np.uint64), anchor_length)
            # Sliding minimum over the high 32 bits of each hash, with its position in the low bits.
            minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
            covered = 1
            while covered < n_candidates:
                step = min(covered, n_candidates - covered)
                minima = np.minimum(minima[:-step], minima[step:])
                covered = covered + step

            is_run_start = run_start_mask(minima)
            is_run_start[text_starts] = True
            starts = np.flatnonzero(is_run_start)
            text_indices = np.searchsorted(text_starts, starts, "right") - 1
            in_bounds = starts < (text_starts + window_counts)[text_indices]
            starts = starts[in_bounds]
            text_indices = text_indices[in_bounds]
            anchors = hashes[minima[starts].astype(np.uint32)]
            # Periodic text repeats the same anchor many times; two rows suffice to detect that.
            is_new_anchor = run_start_mask(anchors) | run_start_mask(text_indices)
            keep_mask = is_new_anchor | np.roll(is_new_anchor, 1)
            starts = starts[keep_mask]
            text_indices = text_indices[keep_mask]
            anchors = anchors[keep_mask]
            ends = np.minimum(
                np.append(starts[1:], len(data)),
                (text_starts + window_counts)[text_indices],
            )
            yield pa.record_batch(
                {
                    "anchor": anchors.view(np.int64),
                    "doc_id": batch["doc_id"][rows].take(text_indices),
                    "offset": batch["offset"][rows].take(text_indices),
                    "start": starts - text_starts[text_indices],
                    "windows": ends - starts,
                }
            )


def _find_shard_duplicates(regions: pa.Table, min_length: int) -> pa.Table:
    """Return a shard's runs of duplicate windows (null `data`) and unresolved runs (with `data`)."""
    regions = regions.sort_by([("doc_id", "ascending"), ("offset", "ascending")])
    data, region_starts, window_counts = _concatenate(
        regions["data"].to_pylist(), min_length
    )
    is_window = np.zeros(len(data), bool)
    is_window[concat_ranges(region_starts, window_counts)] = True

    suffix_array = build_suffix_array(data, min_length)
    group_ids = np.cumsum(
        build_bounded_lcp_array(data[suffix_array - 1], min_length) < min_length
    )
    is_valid = is_window[suffix_array]
    first_occurrences = np.minimum.reduceat(
        suffix_array[is_valid], np.flatnonzero(run_start_mask(group_ids[is_valid]))
    )
    is_duplicate = is_window.copy()
    is_duplicate[first_occurrences] = False

    is_run_start = run_start_mask(is_duplicate) | run_start_mask(is_window)
    is_run_start[region_starts] = True
    starts = np.flatnonzero(is_run_start)
    lengths = np.diff(starts, append=len(data)) + min_length - 1
    region_indices = np.searchsorted(region_starts, starts, "right") - 1
    keep_mask = (
        is_duplicate[starts]
        | is_window[starts] & regions["divided"].to_numpy()[region_indices]
    )
    starts, lengths, region_indices = (
        starts[keep_mask],
        lengths[keep_mask],
        region_indices[keep_mask],
    )
    offsets = (
        regions["offset"].to_numpy()[region_indices]
        + starts
        - region_starts[region_indices]
    )
    unresolved_data = [
        None if is_duplicate[s] else data[s : s + n].tobytes()
        for s, n in zip(starts, lengths)
    ]
    return pa.table(
        {
            "doc_id": regions["doc_id"].take(region_indices),
            "offset": offsets,
            "end": offsets + lengths,
            "data": pa.array(unresolved_data, pa.binary()),
        }
    )


def _concatenate(
    texts: list[bytes], min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated bytes, and the start offset and window count of each text."""
    sizes = np.array([len(text) for text in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    return data, np.cumsum(sizes) - sizes, sizes - min_length + 1
