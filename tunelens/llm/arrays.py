"""NumPy helpers for vectorized processing of text batches within a task."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def build_translation_table(*, lower: bool = False, separators: str = "") -> bytes:
    """Build a `WordBatch` translation table mapping whitespace and ASCII `separators` to spaces."""
    delimiters = string.whitespace + separators
    uppercase = string.ascii_uppercase if lower else ""
    return bytes.maketrans(
        (delimiters + uppercase).encode(),
        (" " * len(delimiters) + uppercase.lower()).encode(),
    )


def iter_text_chunks(
    texts: pa.Array, max_bytes: int = 2**19, max_rows: int = 1024
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield (row slice, UTF-8 texts) chunks small enough to fit in the CPU cache.

    Nulls are treated as empty. Texts are never split, so an oversized text gets its own chunk.
    """
    values = texts.cast(pa.large_binary()).fill_null(b"")
    start_row, chunk_bytes, chunk = 0, 0, []
    for row, value in enumerate(values):
        text = value.as_py()
        if chunk and (chunk_bytes + len(text) > max_bytes or len(chunk) == max_rows):
            yield slice(start_row, row), chunk
            start_row, chunk_bytes, chunk = row, 0, []
        chunk.append(text)
        chunk_bytes += len(text)
    if chunk:
        yield slice(start_row, len(values)), chunk


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges [start, start + count) into one array."""
    shifts = np.repeat(starts - (np.cumsum(counts) - counts), counts)
    return shifts + np.arange(len(shifts))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of `width` unsigned values by repeatedly doubling the window."""
    bits = values.itemsize * 8
    hashes = values * (_HASH_MULTIPLIER % 2**bits)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        left = hashes[:-step] >> (bits // 2 - 3)
        left ^= hashes[:-step]
        # Vary the multiplier by level; otherwise, swapping values after a zero could collide.
        left *= pow(_HASH_MULTIPLIER, current_width, 2**bits)
        left += hashes[step:]
        hashes, current_width = left, current_width + step
    return hashes


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


class WordBatch:
    """Tokenized texts: word `starts` and `lengths` in `data`, and word `counts` per text."""

    def __init__(self, texts: Sequence[bytes], table: bytes) -> None:
        joined = b" ".join([b"", *texts, b" " * 8]).translate(table)
        self.data = np.frombuffer(joined, np.uint8)
        boundaries = np.flatnonzero(run_start_mask(self.data == ord(" ")))
        self.starts = boundaries[1::2].copy()
        self.lengths = boundaries[2::2] - self.starts
        text_ends = np.cumsum([len(text) + 1 for text in texts])
        self.counts = np.diff(np.searchsorted(self.starts, text_ends), prepend=0)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or its first `max_bytes`, read in 8-byte blocks."""
        lengths = (
            self.lengths if max_bytes is None else np.minimum(self.lengths, max_bytes)
        )
        blocks = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))

        def hash_blocks(
            positions: np.ndarray, remaining_bytes: np.ndarray
        ) -> np.ndarray:
            block = blocks[positions] & _LOW_BYTE_MASKS.take(
                remaining_bytes, mode="clip"
            )
            return mix64(
                block + remaining_bytes.astype(np.uint64) * np.uint64(_HASH_MULTIPLIER)
            )

        hashes = hash_blocks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_blocks)
        offsets = 8 * concat_ranges(np.ones_like(long_words), extra_blocks)
        np.add.at(
            hashes,
            word_idx,
            hash_blocks(self.starts[word_idx] + offsets, lengths[word_idx] - offsets),
        )
        return hashes
