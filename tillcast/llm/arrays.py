"""Vectorised Arrow and NumPy helpers that process blocks of texts without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise
from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.corpus import text_or_empty
from tillcast.session import distribute_package

# Intermediate arrays are several times larger than the input text, so tasks process about this many bytes at a time.
BLOCK_BYTES = 1 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def places(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def blocks(sizes: np.ndarray, block_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size exceeds ``block_size`` by at most one element."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // block_size, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as a contiguous byte buffer and their offsets into it."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_strings(texts: pa.Array) -> list[str]:
    """Decode the texts to Python strings, replacing invalid UTF-8 with U+FFFD."""
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    ]


def hash_values(values: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each binary value."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(values),
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flattened(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten numeric lists into values and offsets, treating null lists as empty."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists in each segment into a single list."""
    values, value_offsets = flattened(lists)
    return list_array(values, value_offsets[offsets])


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


class WordBuffer(NamedTuple):
    """The words of a block of texts, stored contiguously in ``data`` with one space after each.

    Word i occupies bytes ``starts[i]:starts[i + 1]``, and text j contains words ``offsets[j]:offsets[j + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordBuffer:
        """Split the texts into words on ASCII whitespace."""
        data, offsets = to_byte_buffer(texts)
        data = np.insert(data, offsets[1:], 0x20)
        offsets = offsets + np.arange(len(offsets))
        keep_mask = ~is_space(data)
        word_ends = np.flatnonzero(keep_mask[:-1] > keep_mask[1:]) + 1
        data[word_ends], keep_mask[word_ends] = 0x20, True
        data = data[keep_mask]
        return cls(
            data,
            np.concatenate([[0], np.flatnonzero(data == 0x20) + 1]),
            word_ends.searchsorted(offsets),
        )

    def coded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning the indices and the dictionary."""
        encoded = binary_array(self.data, self.starts).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield slices of about ``block_bytes`` bytes each, without splitting any text."""
    return blocks(pc.binary_length(texts).to_numpy(), block_bytes)


def map_text_blocks(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to blocks of whole texts in an Arrow UDF. Only the text is sent to Python, and only once."""
    distribute_package(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in text_blocks(texts, block_bytes):
                yield func(texts[block])
        # Python workers are reused, so release the task's freed buffers to make the memory available to other stages.
        pa.default_memory_pool().release_unused()

    # Mark the UDF as nondeterministic so that a filter on its result does not evaluate it a second time.
    return F.arrow_udf(process_batches, result_type).asNondeterministic()(
        text_or_empty()
    )
