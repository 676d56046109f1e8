"""Per-text counts used to compute quality signals."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from tillcast.llm import arrays

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_stutters",
)

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))


def _line_counts(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines and how many of them duplicate an earlier line."""
    data = np.insert(data, offsets[1:], 0x0A)
    offsets = offsets + np.arange(len(offsets))
    line_starts = np.concatenate([[0], np.flatnonzero(data == 0x0A) + 1])
    has_word = np.logical_or.reduceat(~arrays.is_space(data), line_starts[:-1])
    line_codes = (
        arrays.binary_array(data, line_starts)
        .dictionary_encode()
        .indices.to_numpy()[has_word]
    )
    text_ids = arrays.offsets_to_segment_ids(line_starts.searchsorted(offsets))[
        has_word
    ].astype(np.int64)
    n_lines = np.bincount(text_ids, minlength=len(offsets) - 1)
    return n_lines, n_lines - np.bincount(
        np.unique(text_ids << 32 | line_codes) >> 32, minlength=len(n_lines)
    )


def _in_repeated_window(word_codes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return a mask of words covered by an n-gram that repeats within their text. N-grams are compared by 64-bit hash."""
    word_hashes = arrays.splitmix64_mix(
        (text_ids.astype(np.uint64) + 1 << 32) + word_codes.astype(np.uint64)
    )
    ngram_count = max(len(word_codes) - REPEAT_WINDOW + 1, 0)
    ngram_hashes = word_hashes[:ngram_count]
    for offset in range(1, REPEAT_WINDOW):
        ngram_hashes = (
            arrays.splitmix64_mix(ngram_hashes)
            + word_hashes[offset : offset + ngram_count]
        )
    starts = np.flatnonzero(text_ids[:ngram_count] == text_ids[REPEAT_WINDOW - 1 :])
    starts = starts[ngram_hashes[starts].argsort()]
    duplicate_indices = np.flatnonzero(np.diff(ngram_hashes[starts]) == 0)
    is_repeated = np.zeros(len(word_codes), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[starts[duplicate_indices] + offset] = is_repeated[
            starts[duplicate_indices + 1] + offset
        ] = True
    return is_repeated


def count_block(texts: pa.Array) -> pa.StructArray:
    """Compute the ``COUNT_FIELDS`` for each text."""
    words = arrays.WordBuffer.of(texts)
    data = words.data
    byte_offsets = words.starts[words.offsets]
    n_words = np.diff(words.offsets)
    word_codes = words.coded()[0]
    text_ids = arrays.offsets_to_segment_ids(words.offsets)
    n_lines, n_dup_lines = _line_counts(*arrays.to_byte_buffer(texts))
    repeats_previous = (np.diff(word_codes, prepend=-1) == 0) & (
        np.diff(text_ids, prepend=-1) == 0
    )
    counts = {
        "n_words": n_words,
        "word_chars": arrays.sum_segments(data & 0xC0 != 0x80, byte_offsets) - n_words,
        "n_symbols": arrays.sum_segments(_IS_SYMBOL[data], byte_offsets),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": arrays.sum_segments(
            _in_repeated_window(word_codes, text_ids), words.offsets
        ),
        "n_lines": n_lines,
        "n_capitals": arrays.sum_segments(data - np.uint8(ord("A")) < 26, byte_offsets),
        "n_stutters": arrays.sum_segments(repeats_previous, words.offsets),
    }
    return pa.StructArray.from_arrays(
        [counts[name] for name in COUNT_FIELDS], COUNT_FIELDS
    )


def text_counts(spark: SparkSession) -> Column:
    """Return a struct of counts for the ``text`` column. All counts are 0 for a null or empty text.

    ``word_chars`` counts code points in words, ``n_symbols`` those in ``SYMBOLS``, and ``n_capitals`` those in A-Z.
    ``n_lines`` counts non-blank lines and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words``
    counts words covered by a repeated 8-gram, and ``n_stutters`` counts words that repeat the previous word.
    """
    return arrays.map_text_blocks(
        spark, count_block, ", ".join(f"{name} bigint" for name in COUNT_FIELDS)
    )
