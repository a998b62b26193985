"""Near-duplicate clustering with b-bit MinHash (Li and Koenig, 2010).

Two documents are a candidate pair if they share an LSH band. Their Jaccard similarity is estimated
from packed signatures, which hold only the low bits of the MinHash values. Pairs that are not
clearly below the threshold are then verified against their full shingle sets.

Candidate pairs are never materialized as rows. Documents that share a band are compared in tiles of
bounded size, and each tile emits at most one edge per document. A candidate group too large for one
tile is first screened in linear time against its pivot, the most central member. This prunes
comparisons among the pivot's near duplicates and among documents that only share a template.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.functions.columns import alias_expressions
from tunelens.llm.arrays import (
    WordBatch,
    iter_text_chunks,
    to_list_array,
    mix64,
    concat_ranges,
    run_start_mask,
    rolling_hashes,
    build_translation_table,
)
from tunelens.llm.frames import join_metadata, columns, deduplicate_by_id, stored
from tunelens.operators.graph import connected_components
from tunelens.operators.joins import skew_aware_join

_LOWERCASE_TABLE = build_translation_table(lower=True)
_SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, bands array<long>, signature array<long>"
_COMPARISON_COLUMNS = ["doc_id", "text", "bands", "signature"]
_SCREENING_SCHEMA = (
    "doc_id long, pivot long, settled boolean, n_shingles long, extras array<long>"
)
# Per-document overhead added to the text size, which also bounds the number of rows in a block.
_ROW_BYTES = 1024


@dataclass(frozen=True)
class MinHash:
    """MinHash parameters and hashing routines for near-duplicate detection.

    Attributes:
        shingle_words: Words per shingle. A shorter text is one shingle; A-Z are lower-cased.
        threshold: Minimum Jaccard similarity for two documents to be near duplicates.
        permutations: Number of MinHash values per document, a multiple of 64.
        bits: Number of low bits of each MinHash value kept in a signature: 1, 2, 4 or 8.
        max_miss: Acceptable probability that a pair exactly at the threshold shares no band.
        block_bytes: Approximate block size in bytes; a tile is one or two blocks.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    permutations: int = 256
    bits: int = 4
    max_miss: float = 1e-5
    block_bytes: int = 2**20

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8)
            or self.permutations % 64
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(f"unusable parameters: {self}")

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    @property
    def band_rows(self) -> int:
        """The largest band size that satisfies `max_miss`, which minimizes false positives."""
        k = self.permutations
        valid_sizes = (
            r
            for r in range(1, k + 1)
            if (1 - self.threshold**r) ** (k // r) <= self.max_miss
        )
        return max(valid_sizes, default=1)

    def shingle_sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        words = WordBatch(texts, _LOWERCASE_TABLE)
        width = self.shingle_words
        starts = np.cumsum(words.counts + width) - (words.counts + width)
        padded = np.zeros(len(words.starts) + width * len(texts), np.uint64)
        padded[concat_ranges(starts, words.counts)] = words.hashes()
        shingles = rolling_hashes(padded, width)
        ends = starts + np.maximum(words.counts - width + 1, words.counts > 0)
        sorted_shingles = (
            np.sort(shingles[start:end]) for start, end in zip(starts, ends)
        )
        return [values[run_start_mask(values)] for values in sorted_shingles]

    def minima(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return a row of MinHash values per set: its minimum under each 32-bit permutation."""
        padded_sets = [
            shingles if len(shingles) else np.zeros(1, np.uint64)
            for shingles in shingle_sets
        ]
        starts = np.cumsum([0, *map(len, padded_sets[:-1])])
        values = (np.concatenate(padded_sets) >> 32).astype(np.uint32)
        factors = (
            mix64(np.arange(1, self.permutations + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        permuted = np.empty_like(values)
        minhashes = [
            np.minimum.reduceat(np.multiply(values, f, out=permuted), starts)
            for f in factors
        ]
        return np.stack(minhashes, axis=1).astype(np.uint64)

    def band_keys(self, minhashes: np.ndarray) -> np.ndarray:
        """Hash each LSH band to a 64-bit bucket key."""
        band_size = self.band_rows
        n_bands = self.permutations // self.band_rows
        hashes = mix64(minhashes | np.arange(self.permutations, dtype=np.uint64) << 32)
        return (
            hashes[:, : band_size * n_bands].reshape(-1, n_bands, band_size).sum(axis=2)
        )

    def pack(self, minhashes: np.ndarray) -> np.ndarray:
        """Pack the low bits of the MinHash values into 64-bit words, one bit plane at a time."""
        planes = [(minhashes >> bit & 1).astype(bool) for bit in range(self.bits)]
        return np.packbits(np.hstack(planes), axis=1).view(np.uint64)

    def estimate(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarities from packed signatures, correcting for b-bit collisions."""
        planes = (others ^ signature).reshape(
            len(others), self.bits, self.permutations // 64
        )
        mismatches = np.bitwise_count(np.bitwise_or.reduce(planes, axis=1)).sum(axis=1)
        return 1 - mismatches / self.permutations / (1 - 0.5**self.bits)

    @property
    def least_estimate(self) -> float:
        """The minimum estimate to keep a candidate: six standard errors below the threshold."""
        p_no_collision = 1 - 0.5**self.bits
        p_mismatch = (1 - self.threshold) * p_no_collision
        return (
            self.threshold
            - 6
            * math.sqrt(p_mismatch * (1 - p_mismatch) / self.permutations)
            / p_no_collision
        )


def cluster_near_duplicates(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Cluster near duplicates, returning doc_id, n_shingles, component_id and kept per document.

    `component_id` is the smallest id in the connected component, and that document is kept. A null
    or wordless text has no shingles and forms its own cluster. Texts are never truncated. Rows with
    a null id are dropped, and for duplicate ids the row with the greatest text is used.
    Empty input returns no rows.
    """
    return _assign_clusters(deduplicate_by_id(docs.select("doc_id", "text")), scheme)


def drop_near_duplicates(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Return the rows that `cluster_near_duplicates` keeps, one per cluster, with all columns."""
    unique_docs = deduplicate_by_id(docs)
    duplicate_ids = stored(
        _assign_clusters(unique_docs, scheme).filter("NOT kept").select("doc_id")
    )
    return join_metadata(unique_docs, duplicate_ids, how="left_anti").select(
        columns(docs)
    )


def _assign_clusters(docs: DataFrame, scheme: MinHash) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = stored(
        texts.mapInArrow(
            lambda batches: _compute_sketches(batches, scheme), _SKETCH_SCHEMA
        )
    )
    # Collapse all documents with identical shingle sets into one representative.
    unique_sets = stored(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            *alias_expressions(doc_id="min(doc_id)", count="count(*)"),
            *alias_expressions(bands="first(bands)", signature="first(signature)"),
        )
    )
    components = connected_components(
        _build_duplicate_edges(texts, unique_sets, scheme)
    )
    clusters = unique_sets.join(
        components, F.col("doc_id") == F.col("node"), "left"
    ).selectExpr("digest", "coalesce(component, doc_id) AS least")
    doc_digests = sketches.select("doc_id", "n_shingles", "digest")
    return (
        skew_aware_join(
            doc_digests,
            clusters,
            ["digest"],
            "left",
            load=unique_sets,
            salt_by=["doc_id"],
        )
        .selectExpr("doc_id", "n_shingles", "coalesce(least, doc_id) AS component_id")
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def _build_duplicate_edges(
    texts: DataFrame, unique_sets: DataFrame, scheme: MinHash
) -> DataFrame:
    """Return edges (a, b) with the same connected components as the verified candidate pairs."""
    doc_buckets = unique_sets.selectExpr("doc_id", "explode(bands) AS bucket")
    bucket_counts = stored(doc_buckets.groupBy("bucket").count().filter("count > 1"))

    def join_on_bucket(rows: DataFrame, lookup: DataFrame) -> DataFrame:
        return skew_aware_join(
            rows, lookup, ["bucket"], load=bucket_counts, salt_by=["doc_id"]
        )

    # Use each document's best-connected candidate as its pivot, so that candidates mostly end up in
    # the same cell and a text is shuffled to one tile instead of one per band.
    connectivity_sql = (
        "struct(sum(count) OVER (PARTITION BY doc_id) AS reach, doc_id) AS standing"
    )
    scored = stored(
        join_on_bucket(doc_buckets, bucket_counts).selectExpr(
            "bucket", "doc_id", connectivity_sql
        )
    )
    pivots = (
        join_on_bucket(
            scored,
            scored.groupBy("bucket").agg(*alias_expressions(best="max(standing)")),
        )
        .groupBy("doc_id")
        .agg(
            *alias_expressions(pivot="max(best).doc_id", buckets="collect_list(bucket)")
        )
        .join(unique_sets.select("doc_id", "bands", "signature"), "doc_id")
    )
    candidates = stored(
        join_metadata(texts, pivots).withColumn(
            "size", F.octet_length("text") + _ROW_BYTES
        )
    )

    screened = _screen_large_buckets(candidates, scheme)
    cell_sql = "struct(pivot, settled, int(log2(private + 1)) AS stratum)"
    cells = (
        candidates.join(screened, ["doc_id", "pivot"], "left")
        .fillna(0, ["private", "slack"])
        .selectExpr(
            "doc_id", "size", "buckets", "private", "slack", f"{cell_sql} AS cell"
        )
    )
    assignments = stored(_assign_blocks(stored(cells), scheme)).withColumn(
        "bucket", F.explode("buckets")
    )
    bucket_cells = assignments.groupBy("bucket", F.col("cell").alias("other")).agg(
        *alias_expressions(
            other_blocks="max(blocks)",
            least_private="min(private)",
            most_slack="max(slack)",
        )
    )
    needs_comparison = """
        cell.settled IS NULL OR other.settled IS NULL
        OR least_private <= slack AND private <= most_slack
            AND NOT (cell.settled AND other.settled AND cell.pivot = other.pivot)
    """
    # Pair a document with each block of every cell that shares a bucket and may still match it.
    tiles = (
        join_on_bucket(assignments.drop("buckets"), bucket_cells)
        .filter(needs_comparison)
        .selectExpr("doc_id", "xxhash64(cell, block) AS own", "other", "other_blocks")
        .distinct()
        .selectExpr("*", "explode(sequence(0L, other_blocks - 1)) AS other_block")
        .selectExpr("doc_id", "own", "xxhash64(other, other_block) AS met")
        .selectExpr("doc_id", "xxhash64(least(own, met), greatest(own, met)) AS tile")
    )
    grouped = join_metadata(candidates.select(_COMPARISON_COLUMNS), tiles).groupBy(
        "tile"
    )
    edges = grouped.applyInArrow(lambda tile: _link(tile, scheme), "a long, b long")
    return edges.union(screened.filter("settled").select("doc_id", "pivot"))


def _screen_large_buckets(candidates: DataFrame, scheme: MinHash) -> DataFrame:
    """Compare each document in a multi-block cell with the cell's pivot.

    `settled` documents are connected to the pivot, and therefore to each other. `private` counts
    the shingles found in no other screened document. These enlarge the Jaccard union, so a document
    can only match those whose `private` count is at most its `slack`.
    """
    cells = candidates.selectExpr("doc_id", "size", "pivot AS cell")
    # Replicate the pivot to every non-empty block, and always to block 0, which emits its shingles.
    assignments_sql = (
        "stack(3, doc_id, block, cell, block, cell, 0L) AS (doc_id, block)"
    )
    large_cells = _assign_blocks(cells, scheme).filter("blocks > 1")
    blocks = large_cells.selectExpr(assignments_sql, "cell AS pivot").distinct()
    grouped = join_metadata(candidates.select(_COMPARISON_COLUMNS), blocks).groupBy(
        "pivot", "block"
    )
    screened = stored(
        grouped.applyInArrow(
            lambda block: _screen_block(block, scheme), _SCREENING_SCHEMA
        )
    )
    private_counts = (
        screened.selectExpr("doc_id", "pivot", "explode(extras) AS shingle")
        .groupBy("shingle")
        .agg(
            *alias_expressions(
                doc_id="min(doc_id)", pivot="min(pivot)", holders="count(*)"
            )
        )
        .filter("holders = 1 AND doc_id <> pivot")
        .groupBy("doc_id", "pivot")
        .agg(*alias_expressions(private="count(*)"))
    )
    threshold = scheme.exact_threshold
    slack_sql = f"(n_shingles - private) * {threshold.denominator} div {threshold.numerator} - n_shingles"
    with_counts = screened.join(private_counts, ["doc_id", "pivot"], "left").fillna(
        0, "private"
    )
    return with_counts.selectExpr(
        "doc_id", "pivot", "settled", "private", f"{slack_sql} AS slack"
    )


def _assign_blocks(rows: DataFrame, scheme: MinHash) -> DataFrame:
    """Hash-partition each cell, adding its block count (`blocks`) and each row's `block`."""
    cell_sizes = stored(rows.groupBy("cell").agg(*alias_expressions(count="sum(size)")))
    block_counts = cell_sizes.selectExpr(
        "cell", f"ceil(count / {scheme.block_bytes}) AS blocks"
    )
    joined = skew_aware_join(
        rows, block_counts, ["cell"], load=cell_sizes, salt_by=["doc_id"]
    )
    return joined.withColumn("block", F.expr("pmod(xxhash64(doc_id), blocks)"))


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], scheme: MinHash
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            shingle_sets = scheme.shingle_sets(texts)
            minhashes = scheme.minima(shingle_sets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        sha256(shingles).digest()[:16] for shingles in shingle_sets
                    ],
                    "bands": to_list_array(scheme.band_keys(minhashes).view(np.int64)),
                    "signature": to_list_array(scheme.pack(minhashes).view(np.int64)),
                }
            )


def _screen_block(block: pa.Table, scheme: MinHash) -> pa.Table:
    """Flag documents connected to the pivot, and list each one's shingles that the pivot lacks."""
    roots, shingle_sets = _find_local_components(block, scheme)
    is_pivot = block["doc_id"].to_numpy() == block["pivot"].to_numpy()
    (pivot,) = np.flatnonzero(is_pivot)
    extras = [
        np.setdiff1d(s, shingle_sets[pivot], assume_unique=True).view(np.int64)
        for s in shingle_sets
    ]
    # Emit the pivot's shingles once, instead of once for every document that shares them.
    extras[pivot] = shingle_sets[pivot].view(np.int64)
    screened = pa.table(
        {
            "doc_id": block["doc_id"],
            "pivot": block["pivot"],
            "settled": roots == roots[pivot],
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "extras": pa.array(extras, pa.list_(pa.int64())),
        }
    )
    return screened.filter(~is_pivot | (block["block"].to_numpy() == 0))


def _link(tile: pa.Table, scheme: MinHash) -> pa.Table:
    """Return an edge from each non-root document in a tile to the smallest id in its component."""
    tile = tile.sort_by("doc_id")
    roots, _ = _find_local_components(tile, scheme)
    ids = tile["doc_id"].to_numpy()
    is_non_root = roots != np.arange(len(tile))
    return pa.table({"a": ids[is_non_root], "b": ids[roots[is_non_root]]})


def _find_local_components(
    tile: pa.Table, scheme: MinHash
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each row's root (lowest row index connected by verified pairs) and shingle set."""
    bands, signatures = (
        tile[name]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(len(tile), -1)
        for name in ("bands", "signature")
    )
    shingle_sets = [
        s
        for _, texts in iter_text_chunks(tile["text"])
        for s in scheme.shingle_sets(texts)
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    starts = np.cumsum(sizes) - sizes
    vocabulary, codes = np.unique(np.concatenate(shingle_sets), return_inverse=True)
    in_row = np.zeros(len(vocabulary), bool)
    threshold = scheme.exact_threshold

    roots = np.arange(len(tile))
    for row in range(len(tile) - 1):
        later_rows = slice(row + 1, None)
        is_candidate = (roots[later_rows] != roots[row]) & (
            bands[later_rows] == bands[row]
        ).any(axis=1)
        candidates = row + 1 + np.flatnonzero(is_candidate)
        estimates = scheme.estimate(signatures[row], signatures[candidates])
        candidates = candidates[estimates >= scheme.least_estimate]
        if not len(candidates):
            continue
        row_codes = codes[starts[row] : starts[row] + sizes[row]]
        candidate_sizes = sizes[candidates]
        in_row[row_codes] = True
        is_shared = in_row[codes[concat_ranges(starts[candidates], candidate_sizes)]]
        in_row[row_codes] = False
        overlap = np.add.reduceat(
            is_shared, np.cumsum(candidate_sizes) - candidate_sizes, dtype=np.int64
        )
        is_match = (
            overlap * threshold.denominator
            >= (sizes[row] + candidate_sizes - overlap) * threshold.numerator
        )
        merged_roots = np.append(roots[candidates[is_match]], roots[row])
        roots[np.isin(roots, merged_roots)] = merged_roots.min()
    return roots, shingle_sets
