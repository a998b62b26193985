"""Test the array helpers against pure Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tunelens.llm.arrays import (
    WordBatch,
    iter_text_chunks,
    rolling_hashes,
    build_translation_table,
)


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aAb \t\n\x0b\x00\x1fé\xa0", max_size=40), min_size=1, max_size=6)
)
def test_word_counts_and_hashes_are_consistent_with_python_split(texts):
    encoded = [text.encode() for text in texts]
    batch = WordBatch(encoded, build_translation_table(lower=True))
    expected = [word for text in encoded for word in text.lower().split()]
    assert list(batch.counts) == [len(text.split()) for text in encoded]
    hashes = batch.hashes().tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


def test_long_word_hashes_depend_on_every_byte_and_its_position():
    variants = [b"a" * n + b"b" + b"a" * (39 - n) for n in range(40)]
    assert len(set(WordBatch(variants, build_translation_table()).hashes())) == 40


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 13))
@example([0, 0, 1, 0, 0], 4)
def test_rolling_hashes_match_iff_windows_are_equal(values, width):
    windows = [tuple(values[n : n + width]) for n in range(len(values) - width + 1)]
    hashes = rolling_hashes(np.array(values, np.uint64), width).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_chunks_respect_size_limits_without_splitting_texts():
    chunks = list(
        iter_text_chunks(
            pa.array(["ab", None, "", "cd", "a long one", "e"]), 4, max_rows=3
        )
    )
    assert [texts for _, texts in chunks] == [
        [b"ab", b"", b""],
        [b"cd"],
        [b"a long one"],
        [b"e"],
    ]
    assert [row_range.start for row_range, _ in chunks] == [0, 3, 4, 5]
