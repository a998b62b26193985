"""Detect exact and approximate copies of benchmark text in a corpus using q-gram lemma filtering.

A passage of m characters that occurs with at most k edits shares at least m - q + 1 - kq of its
q-grams with the text, all on k + 1 adjacent diagonals. An item's shared q-grams are counted in a
sliding window over overlapping bands of diagonals, and only passages that reach this threshold are
aligned. The filter has no false negatives, wherever in the item a match starts. See Rasmussen, Stoye
and Myers, "Efficient q-gram filters for finding all epsilon-matches over a given length" (2006).

Short items must match exactly. They are looked up by prefix and then compared in full.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import batched
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tunelens.functions.columns import alias_expressions
from tunelens.llm.arrays import (
    iter_text_chunks,
    concat_ranges,
    run_start_mask,
    rolling_hashes,
)
from tunelens.llm.frames import join_metadata, columns, stored
from tunelens.operators.joins import union_all
from tunelens.operators.ordered import with_running_sums
from tunelens.session import fits_broadcast

log = logging.getLogger(__name__)

_MATCH_SCHEMA = "doc_id long, item_id long, start long, end long, edits long"
_PASSAGE_SCHEMA = pa.schema({"item_id": pa.int64(), "passage": pa.string()})
_SPACE = ord(" ")
# Separates the texts in a chunk. It is outside the Unicode range, so it matches no character.
_SENTINEL_CODE_POINT = 0x110000
# Per-task limits on the q-gram hits held in memory and the passages aligned in one batch.
_MAX_HITS = 2**20
_ALIGNMENT_BATCH_SIZE = 2048
# Long items are indexed in segments whose length is this multiple of the passage length.
_SEGMENT_LENGTH_FACTOR = 8


@dataclass(frozen=True)
class MatchConfig:
    """Leak detection settings. Case is ignored; punctuation and whitespace runs become one space.

    Attributes:
        passage_chars: Passage length. For longer items, the passage at every offset is searched
            so that partial quotations are also detected.
        min_chars: Shorter items must match exactly, as fuzzy matching gives many false positives.
        error_rate: The edits allowed per character of a passage.
        gram: The length of the q-grams.
    """

    passage_chars: int = 100
    min_chars: int = 40
    error_rate: float = 0.1
    gram: int = 8

    def __post_init__(self) -> None:
        lengths = np.arange(self.min_chars, self.passage_chars + 1)
        if (
            not len(lengths)
            or self.error_rate < 0
            or self.least_shared(lengths).min() < 1
        ):
            raise ValueError(f"a match might share no q-gram with its passage: {self}")

    def budget(self, lengths: np.ndarray) -> np.ndarray:
        return np.floor(lengths * self.error_rate + 1e-9).astype(np.int64)

    def least_shared(self, lengths: np.ndarray) -> np.ndarray:
        return lengths - self.gram + 1 - self.budget(lengths) * self.gram

    @property
    def strip(self) -> int:
        """The number of diagonals in a strip (half a band), enough to span any match."""
        return int(self.budget(np.array(self.passage_chars))) + 1


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    *,
    slice_chars: int = 2**21,
) -> DataFrame:
    """Return one row per document and benchmark item (item_id, text) with a matching passage.

    `start` and `end` are code point offsets spanning all matches, and `edits` is the lowest edit
    distance. Texts and items that are null or have no alphanumeric characters never match. All
    others are searched in full, regardless of length. A match may start or end inside a word, so a
    warning reports the number of items shorter than a q-gram, which are prone to false positives.
    Rows with a null doc_id are dropped, and rows with the same doc_id are aggregated. The result is
    empty if either input is empty.

    Args:
        slice_chars: Maximum characters per broadcast index slice, regardless of item length. The
            corpus is scanned once per slice. Does not affect the results.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").dropna(subset="doc_id")

    def search_slice(passages: pa.Table) -> DataFrame:
        index = docs.sparkSession.sparkContext.broadcast(
            _build_index(passages, matching)
        )
        return texts.mapInArrow(
            partial(_search_batches, index=index, matching=matching), _MATCH_SCHEMA
        )

    matches = union_all(
        map(search_slice, iter_passage_slices(benchmark, matching, slice_chars))
    )
    return matches.groupBy("doc_id", "item_id").agg(
        *alias_expressions(start="min(start)", end="max(end)", edits="min(edits)")
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows whose doc_id is null or flagged by `find_leaks`, preserving all columns."""
    contaminated_ids = stored(find_leaks(docs, benchmark, matching).select("doc_id"))
    valid_docs = docs.dropna(subset="doc_id")
    # There are usually few enough leaks to broadcast, which avoids shuffling the texts.
    if fits_broadcast(contaminated_ids):
        return valid_docs.join(contaminated_ids, "doc_id", "left_anti").select(
            columns(docs)
        )
    return join_metadata(valid_docs, contaminated_ids, how="left_anti").select(
        columns(docs)
    )


def iter_passage_slices(
    benchmark: DataFrame, matching: MatchConfig, slice_chars: int
) -> Iterator[pa.Table]:
    """Yield distinct (item_id, passage) rows in one or more tables of at most `slice_chars` each.

    Each row is a whole item or a segment of a long one, and represents all the passages within it.
    Items are segmented and numbered on the executors, so a long item can span many slices.
    """
    if slice_chars < matching.passage_chars:
        raise ValueError(f"a slice of {slice_chars} characters cannot hold a passage")
    longest = min(slice_chars, _SEGMENT_LENGTH_FACTOR * matching.passage_chars)
    items = benchmark.select(F.col("item_id").cast("long"), "text")
    split_items = partial(_segment_batches, matching=matching, longest=longest)
    segments = items.mapInArrow(
        split_items, from_arrow_schema(_PASSAGE_SCHEMA)
    ).distinct()
    with_offsets = with_running_sums(
        segments, [], _PASSAGE_SCHEMA.names, {"chars": "length(passage)"}
    )
    # Rows are assigned to slices by start offset, so each slice reserves room for its last row.
    slice_id_expr = (
        f"(chars_so_far - length(passage)) div {slice_chars - longest + 1} AS n"
    )
    sliced = stored(with_offsets.selectExpr(*_PASSAGE_SCHEMA.names, slice_id_expr))
    for slice_id in sorted(
        row.n for row in sliced.select("n").distinct().collect()
    ) or [0]:
        yield sliced.where(F.col("n") == slice_id).drop("n").toArrow()


@cache
def _build_normalization_table() -> np.ndarray:
    """Map alphanumerics in the first four Unicode planes to lowercase, and the rest to a space."""
    chars = (chr(code) for code in range(4 * 2**16))
    return np.array(
        [ord(c.lower()[0]) if c.isalnum() else _SPACE for c in chars], np.uint32
    )


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _normalize_text(text: str, normalization_table: np.ndarray) -> np.ndarray:
    return normalization_table.take(_to_code_points(text), mode="clip")


def _collapse_spaces_mask(codes: np.ndarray) -> np.ndarray:
    """Return a mask that collapses each run of spaces to a single space."""
    return (codes != _SPACE) | run_start_mask(codes)


def _qgram_buckets(codes: np.ndarray, gram_size: int, bits: int) -> np.ndarray:
    return rolling_hashes(codes, gram_size) >> (32 - bits)


def _split_into_segments(
    text: str, matching: MatchConfig, longest: int
) -> Iterator[str]:
    """Normalize an item and split it into segments that overlap so every passage fits in one."""
    codes = _normalize_text(f" {text} ", _build_normalization_table())
    normalized = codes[_collapse_spaces_mask(codes)][1:-1].tobytes().decode("utf-32-le")
    if normalized:
        overlap = min(len(normalized), matching.passage_chars) - 1
        for start in range(0, len(normalized) - overlap, longest - overlap):
            yield normalized[start : start + longest]


def _segment_batches(
    batches: Iterator[pa.RecordBatch], matching: MatchConfig, longest: int
) -> Iterator[pa.RecordBatch]:
    segments = (
        {"item_id": item_id, "passage": segment}
        for batch in batches
        for rows, texts in iter_text_chunks(batch["text"])
        for item_id, text in zip(batch["item_id"][rows].to_pylist(), texts)
        for segment in _split_into_segments(
            text.decode(errors="replace"), matching, longest
        )
    )
    for chunk in batched(segments, 4096):
        yield pa.RecordBatch.from_pylist(chunk, _PASSAGE_SCHEMA)


def _build_index(passages: pa.Table, matching: MatchConfig) -> SimpleNamespace:
    """Concatenate a slice's segments and index them by q-gram, or by prefix if they are short."""
    segments = passages["passage"].to_pylist()
    chars = _to_code_points("".join(segments))
    sizes = np.array([len(segment) for segment in segments], np.int64)
    starts = np.cumsum(sizes) - sizes
    lengths = np.minimum(sizes, matching.passage_chars)
    # Mark passage start offsets. Duplicate passages within a segment are searched only once.
    is_passage_start = np.zeros(len(chars), bool)
    for text, start, length in zip(segments, starts.tolist(), lengths.tolist()):
        passage_offsets = {
            text[i : i + length]: start + i for i in range(len(text) - length + 1)
        }
        is_passage_start[list(passage_offsets.values())] = True
    is_short = sizes < matching.min_chars
    if num_too_short := np.count_nonzero(sizes < matching.gram):
        log.warning(
            "%d items of under %d characters may match by chance",
            num_too_short,
            matching.gram,
        )
    # Round prefix lengths down to powers of two to limit the number of hash tables.
    widths = np.where(is_short, 2 ** np.log2(sizes).astype(np.int64), 0)
    prefixes = [
        _build_hash_table(chars, starts[widths == n], n)
        for n in set(widths[is_short].tolist())
    ]
    offsets = concat_ranges(starts[~is_short], sizes[~is_short] - matching.gram + 1)
    grams = _build_hash_table(chars, offsets, matching.gram)
    segment_idx = np.searchsorted(starts, grams.places, "right") - 1
    return SimpleNamespace(
        folding=_build_normalization_table(),
        item_ids=passages["item_id"].combine_chunks(),
        chars=chars,
        begins=starts,
        ends=starts + sizes,
        lengths=lengths,
        least_shared=matching.least_shared(lengths),
        opens=is_passage_start,
        grams=grams,
        prefixes=prefixes,
        # Adding a shift to a text position gives a diagonal that is unique to the segment.
        shifts=(segment_idx * matching.strip << 32)
        + (starts + sizes)[segment_idx]
        - grams.places,
    )


def _build_hash_table(
    chars: np.ndarray, offsets: np.ndarray, width: int
) -> SimpleNamespace:
    """Bucket offsets by a hash of the `width` characters starting at each one."""
    bits = min(len(offsets).bit_length() + 4, 23)
    buckets = _qgram_buckets(chars, width, bits)[offsets]
    counts = np.bincount(buckets, minlength=2**bits).astype(np.int32)
    return SimpleNamespace(
        width=width,
        bits=bits,
        occupied=counts > 0,
        bounds=np.cumulative_sum(counts, dtype=np.int32, include_initial=True),
        places=offsets[np.argsort(buckets)],
    )


def _probe_hash_table(
    codes: np.ndarray, table: SimpleNamespace
) -> tuple[np.ndarray, ...]:
    """Return the text positions that hit the hash table, with each bucket's start and size."""
    buckets = _qgram_buckets(codes, table.width, table.bits)
    positions = np.flatnonzero(table.occupied.take(buckets))
    buckets = buckets.take(positions)
    bucket_starts = table.bounds.take(buckets)
    return positions, bucket_starts, table.bounds.take(buckets + 1) - bucket_starts


def _search_batches(
    batches: Iterator[pa.RecordBatch], index: Broadcast, matching: MatchConfig
) -> Iterator[pa.RecordBatch]:
    local_index = index.value
    for batch in batches:
        for rows, encoded in iter_text_chunks(batch["text"], 2**20, 4096):
            # Crossing the padding exceeds any edit budget, so a match cannot span two texts.
            texts = [
                text.decode(errors="replace") + " " * matching.strip for text in encoded
            ]
            bounds = np.cumsum([0, *map(len, texts)])
            codes = _normalize_text("".join(texts), local_index.folding)
            codes[bounds[1:, None] - 1 - np.arange(matching.strip)] = (
                _SENTINEL_CODE_POINT
            )
            original_positions = np.flatnonzero(_collapse_spaces_mask(codes))
            codes = codes.take(original_positions)

            for segment_idx, start, end, edits in _find_matches(
                codes, local_index, matching
            ):
                start, end = original_positions.take([start, end - 1], mode="clip")
                doc_idx = np.searchsorted(bounds, (start + end) // 2, "right") - 1
                doc_end = bounds[doc_idx + 1] - matching.strip
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(doc_idx),
                        "item_id": local_index.item_ids.take(segment_idx),
                        "start": np.maximum(start - bounds[doc_idx], 0),
                        "end": np.minimum(end + 1, doc_end) - bounds[doc_idx],
                        "edits": edits,
                    }
                )


def _find_matches(
    codes: np.ndarray, index: SimpleNamespace, matching: MatchConfig
) -> Iterator[np.ndarray]:
    """Yield (segment index, start, end, edits) for the passages found in a normalized text."""
    for candidates in _find_candidate_passages(codes, 0, index, matching):
        for start in range(0, candidates.shape[1], _ALIGNMENT_BATCH_SIZE):
            yield _align_passages(
                codes,
                *candidates[:, start : start + _ALIGNMENT_BATCH_SIZE],
                index,
                matching,
            )
    for prefix_table in index.prefixes:
        yield from _find_exact_matches(codes, prefix_table, index)


def _find_exact_matches(
    codes: np.ndarray, prefix_table: SimpleNamespace, index: SimpleNamespace
) -> Iterator[np.ndarray]:
    """Yield (segment index, start, end, 0) for exact matches of a prefix table's short items."""
    hits = np.stack(_probe_hash_table(codes, prefix_table))
    split_points = np.flatnonzero(run_start_mask(np.cumsum(hits[2]) // _MAX_HITS))[1:]
    for positions, bucket_starts, counts in np.split(hits, split_points, axis=1):
        start = positions.repeat(counts)
        offset = prefix_table.places.take(concat_ranges(bucket_starts, counts))
        segment_idx = index.begins.searchsorted(offset)
        lengths = index.lengths.take(segment_idx)
        matched = np.flatnonzero(start + lengths <= len(codes))
        for i in range(lengths.max(initial=0)):
            char_idx = np.minimum(i, lengths[matched] - 1)
            matched = matched[
                codes.take(start[matched] + char_idx)
                == index.chars.take(offset[matched] + char_idx)
            ]
        yield np.stack([segment_idx, start, start + lengths, np.zeros_like(start)])[
            :, matched
        ]


def _find_candidate_passages(
    codes: np.ndarray, text_offset: int, index: SimpleNamespace, matching: MatchConfig
) -> Iterator[np.ndarray]:
    """Yield (segment index, offset, first diagonal) for passages with enough q-gram hits in a band.

    A band is two adjacent strips of diagonals. Hash collisions can only increase its hit count.
    """
    positions, bucket_starts, counts = _probe_hash_table(codes, index.grams)
    max_match_chars = matching.passage_chars + matching.strip
    midpoint = len(codes) // 2
    if counts.sum() > _MAX_HITS and midpoint > 2 * max_match_chars:
        yield from _find_candidate_passages(
            codes[: midpoint + max_match_chars], text_offset, index, matching
        )
        yield from _find_candidate_passages(
            codes[midpoint:], text_offset + midpoint, index, matching
        )
        return

    entries = concat_ranges(bucket_starts, counts)
    strips = (index.shifts.take(entries) + positions.repeat(counts)) // matching.strip
    bands = _filter_candidate_bands(np.sort(strips), index)
    if not len(bands):
        return
    # Bands overlap: each strip is the first half of one band and the second half of another.
    offset_in_band = strips - bands.take(bands.searchsorted(strips - 1), mode="clip")
    in_band = np.flatnonzero((offset_in_band == 0) | (offset_in_band == 1))
    hit_bands = np.concatenate([strips[in_band], strips[in_band] - 1])
    hit_band_idx = bands.searchsorted(hit_bands)
    hits = (hit_band_idx << 32) + np.tile(index.grams.places.take(entries[in_band]), 2)
    hits = np.sort(hits[bands.take(hit_band_idx, mode="clip") == hit_bands])

    band_idx, offset = _find_candidate_windows(
        hits, bands.take(hits >> 32) >> 32, index, matching
    )
    segment_idx, strip = np.divmod(bands.take(band_idx), 2**32)
    yield np.stack(
        [
            segment_idx,
            offset,
            text_offset + strip * matching.strip + offset - index.ends[segment_idx],
        ]
    )


def _filter_candidate_bands(strips: np.ndarray, index: SimpleNamespace) -> np.ndarray:
    """Given the sorted strips of all hits, return those starting a band with enough total hits."""
    starts = np.flatnonzero(run_start_mask(strips))
    # A band has at least n hits if the n-th hit from the start of its first strip is within it.
    nth = starts + index.least_shared.take(strips.take(starts) >> 32) - 1
    has_enough_hits = (nth < len(strips)) & (
        strips.take(nth, mode="clip") <= strips.take(starts) + 1
    )
    return strips[starts[has_enough_hits]]


def _find_candidate_windows(
    hits: np.ndarray,
    segment_idx: np.ndarray,
    index: SimpleNamespace,
    matching: MatchConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return (band, offset) for passages with enough hits, each packed as band * 2**32 + offset."""
    # A passage with a given first hit must start after the previous hit and cover the n-th hit.
    nth = np.arange(len(hits)) + index.least_shared[segment_idx] - 1
    min_covering_start = (
        hits.take(nth, mode="clip") + matching.gram - index.lengths[segment_idx]
    )
    after_previous_hit = np.append(0, hits[:-1] + 1)
    min_start = np.maximum.reduce(
        [
            min_covering_start,
            after_previous_hit,
            (hits >> 32 << 32) + index.begins[segment_idx],
        ]
    )
    counts = np.where(nth < len(hits), np.maximum(hits - min_start + 1, 0), 0)
    band_idx, offset = np.divmod(concat_ranges(min_start, counts), 2**32)
    is_passage_start = index.opens.take(offset)
    return band_idx[is_passage_start], offset[is_passage_start]


def _align_passages(
    codes: np.ndarray,
    segment_idx: np.ndarray,
    offset: np.ndarray,
    diagonal: np.ndarray,
    index: SimpleNamespace,
    matching: MatchConfig,
) -> np.ndarray:
    """Return (segment index, start, end, edits) for passages that align within their edit budget.

    Computes banded edit distance for all passages at once, one character at a time. Each cell is
    packed as edits * width + the diagonal on which its alignment started.
    """
    # A match may also use the strip before its first shared q-gram.
    strip = matching.strip
    lengths = index.lengths[segment_idx]
    width, band_start = 3 * strip, diagonal - strip
    positions = band_start + np.arange(lengths.max() + width)[:, None]
    text = np.where(
        positions >= 0, codes.take(positions, mode="clip"), _SENTINEL_CODE_POINT
    )

    cell_type = np.min_scalar_type(width * (matching.passage_chars + width)).type
    cells = np.tile(np.arange(width, dtype=cell_type)[:, None], len(offset))
    prune_threshold, active = width * strip, np.arange(len(offset))
    final_cells = np.full(cells.shape, prune_threshold, cell_type)
    # Any run of insertions within the edit budget is a sum of these powers of two.
    gap_sizes = [2**power for power in range((strip - 1).bit_length())]
    for i in range(lengths.max()):
        expected_chars = index.chars.take(offset[active] + i, mode="clip")
        next_cells = cells + cell_type(width) * (text[:width] != expected_chars)
        np.minimum(next_cells[:-1], cells[1:] + width, out=next_cells[:-1])
        for gap in gap_sizes:
            np.minimum(
                next_cells[gap:], next_cells[:-gap] + gap * width, out=next_cells[gap:]
            )
        cells, text, is_complete = next_cells, text[1:], lengths[active] == i + 1
        final_cells[:, active[is_complete]] = cells[:, is_complete]
        # Edit distance never decreases, so prune passages that already exceed the largest budget.
        if i > strip and i % strip == 0:
            within_budget = cells.min(axis=0) < prune_threshold
            active, cells, text = (
                array.compress(within_budget, axis=-1)
                for array in (active, cells, text)
            )
            if not len(active):
                break

    edits, start_diagonal = np.divmod(final_cells.min(axis=0), width)
    alignments = np.stack(
        [
            segment_idx,
            band_start + start_diagonal,
            band_start + lengths + final_cells.argmin(axis=0),
            edits,
        ]
    )
    return alignments[:, edits <= matching.budget(lengths)]
