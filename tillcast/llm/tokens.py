"""Tokenize text with a ``tokenizers`` file, caching token ids so each distinct word is encoded once.

Most tokenizers never emit a token that spans a word and the whitespace or punctuation after it. Text can then be split
at those boundaries into chunks that repeat so often that nearly all ids are served from the cache.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillcast import workspace
from tillcast.llm import arrays

Encode = Callable[[pa.Array], pa.ListArray]

# Larger blocks contain more duplicate chunks. MAX_CACHED_CHUNKS limits how many chunks a worker caches between blocks.
ENCODE_BYTES = 4 << 20
MAX_CACHED_CHUNKS = 1 << 20

_CHUNKS_PER_CALL = 128

# Whitespace and punctuation characters before which a text may be split.
_GAPS, _MARKS = " \n", '!"#$%&()*,.:;?'
_IS_PUNCTUATION = np.isin(np.arange(256), list(_MARKS.encode()))
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])

# Space and newline as represented in a byte-level vocabulary.
_BYTE_LEVEL_WHITESPACE = ("Ġ", "Ċ")

# The word pattern used by tokenizers that drop whitespace, and the normalisers that are safe to apply per chunk.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_LOCAL_NORMALISERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError("Name the folder of tokenizer files, or set TOKENIZER_DIR")
    return f"{tokenizer_dir}/{name}"


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast a tokenizer file. Its size scales with the vocabulary. A path without a scheme is local to the driver."""
    uri = (
        path
        if "://" in path or path.startswith("file:")
        else f"file://{os.path.abspath(path)}"
    )
    return spark.sparkContext.broadcast(workspace.read_file(spark, uri).decode())


def split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks, and return the chunks and each text's offset into them.

    Splits occur between a visible character and a space or newline, and between a word and punctuation.
    """
    data, offsets = arrays.to_byte_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20)
    # Non-ASCII whitespace starts with UTF-8 lead byte C2, E1, E2 or E3. Skipping a split is always safe.
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= data[:-2] - np.uint8(0xE1) > 2
    punct_candidates = np.flatnonzero(data[1:] - np.uint8(0x21) < 0x40 - 0x21) + 1
    is_boundary[punct_candidates] = (
        _IS_PUNCTUATION[data[punct_candidates]]
        & _IS_ALPHANUMERIC[data[punct_candidates - 1]]
    )
    is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return arrays.binary_array(data, chunk_offsets), chunk_offsets.searchsorted(offsets)


class ChunkEncoder:
    """Encodes texts using a chunk cache of size ``remembered``, passing only cache misses to ``encode_new``."""

    def __init__(self, encode_new: Encode, remembered: int = MAX_CACHED_CHUNKS):
        self._encode_new = encode_new
        self._remembered = remembered
        # Cache rows are indexed by sorted chunk hash. Row 0 is a sentinel whose hash keeps every search in bounds.
        self._chunks = pa.array([b""], pa.large_binary())
        self._ids = pa.array([[]], pa.list_(pa.int32()))
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._rows = np.zeros(1, np.int32)
        self._uses = np.array([np.inf], np.float32)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if len(self._chunks) > self._remembered:
            self._forget_the_least_used()
        chunks, offsets = split_into_chunks(texts)
        dict_encoded = chunks.dictionary_encode()
        return arrays.concat_lists(
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices), offsets
        )

    def _look_up(self, unique_chunks: pa.Array) -> pa.ListArray:
        hashes = arrays.hash_values(unique_chunks)
        hash_order = hashes.argsort()
        rows = np.empty(len(unique_chunks), np.int32)
        positions = self._hashes.searchsorted(hashes[hash_order])
        rows[hash_order] = self._rows[positions]
        is_miss = pc.not_equal(self._chunks.take(rows), unique_chunks).to_numpy(
            zero_copy_only=False
        )[hash_order]
        if len(misses := hash_order[is_miss]):
            ids, rows[misses] = self._encode_new(unique_chunks.take(misses)), len(
                self._chunks
            ) + np.arange(len(misses))
            self._hashes = np.insert(self._hashes, positions[is_miss], hashes[misses])
            self._rows = np.insert(self._rows, positions[is_miss], rows[misses])
            self._chunks = pa.concat_arrays([self._chunks, unique_chunks.take(misses)])
            self._ids, self._uses = pa.concat_arrays([self._ids, ids]), np.pad(
                self._uses, (0, len(misses))
            )
        self._uses[rows] += 1
        return self._ids.take(rows)

    def _forget_the_least_used(self) -> None:
        keep_mask = np.zeros(len(self._chunks), bool)
        keep_mask[
            np.argsort(-self._uses, kind="stable")[: self._remembered * 3 // 4]
        ] = True
        self._chunks, self._ids, self._uses = (
            self._chunks.filter(keep_mask),
            self._ids.filter(keep_mask),
            self._uses[keep_mask] / 2,
        )
        index_mask = keep_mask[self._rows]
        self._hashes, self._rows = (
            self._hashes[index_mask],
            keep_mask.cumsum(dtype=np.int32)[self._rows[index_mask]] - 1,
        )


def _get_stage_steps(stage: dict | None, key: str) -> list[dict]:
    return stage.get(key, [stage]) if stage else []


def _added_tokens_are_chunk_safe(spec: dict) -> bool:
    return not any(
        token["single_word"]
        or token["lstrip"]
        or token["rstrip"]
        or set(_GAPS + _MARKS) & set(token["content"])
        for token in spec["added_tokens"]
    )


def is_plain_byte_level(spec: dict) -> bool:
    """Return whether the tokenizer splits unmodified text with the byte-level regex, which makes chunking safe."""
    pre_tokenizer = spec["pre_tokenizer"] or {}
    uses_byte_regex = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    return (
        uses_byte_regex
        and not pre_tokenizer["add_prefix_space"]
        and not spec["normalizer"]
        and _added_tokens_are_chunk_safe(spec)
    )


def _supports_chunking(spec: dict) -> bool:
    drops_whitespace = _get_stage_steps(spec["pre_tokenizer"], "pretokenizers")[:1] == [
        _WORD_SPLIT
    ]
    normalisers_are_local = all(
        step in _LOCAL_NORMALISERS
        for step in _get_stage_steps(spec["normalizer"], "normalizers")
    )
    return (
        is_plain_byte_level(spec)
        or drops_whitespace
        and normalisers_are_local
        and _added_tokens_are_chunk_safe(spec)
    )


def _encode_separately(tokenizer: Tokenizer, texts: Sequence[str]) -> pa.ListArray:
    encodings = tokenizer.encode_batch_fast(list(texts), add_special_tokens=False)
    return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))


class _LibraryChunkEncoder:
    """Encodes chunks with ``tokenizers``. Alphabetic words are concatenated into one input, which halves their cost.

    The ids are split back into words at end-of-word tokens or, if the vocabulary has none, at whitespace-prefixed tokens.
    """

    def __init__(self, tokenizer: Tokenizer, word_suffix: str | None):
        self._tokenizer = tokenizer
        self._word_end = word_suffix
        vocab = tokenizer.get_vocab().items()
        boundary_ids = [
            i
            for token, i in vocab
            if (
                token.endswith(word_suffix)
                if word_suffix
                else token[:1] in _BYTE_LEVEL_WHITESPACE
            )
        ]
        self._is_border = np.isin(
            np.arange(max(token_id for _, token_id in vocab) + 1), boundary_ids
        )

    def __call__(self, chunks: pa.Array) -> pa.ListArray:
        strings = np.array(arrays.as_strings(chunks), object)
        is_word = np.array(
            [chunk[0] in _GAPS and chunk[1:].isalpha() for chunk in strings]
        )
        ids = [
            _encode_separately(self._tokenizer, batch)
            for batch in batched(strings[~is_word], _CHUNKS_PER_CALL)
        ]
        ids += [
            self._together(batch)
            for batch in batched(strings[is_word], _CHUNKS_PER_CALL)
        ]
        return pa.concat_arrays(ids).take(is_word.argsort(kind="stable").argsort())

    def _together(self, words: Sequence[str]) -> pa.ListArray:
        ids = _encode_separately(self._tokenizer, ["".join(words)]).flatten().to_numpy()
        boundaries = np.flatnonzero(self._is_border[ids])
        if len(boundaries) != len(words):
            return _encode_separately(self._tokenizer, words)
        return arrays.list_array(
            ids,
            (
                np.append(0, boundaries + 1)
                if self._word_end
                else np.append(boundaries, len(ids))
            ),
        )


@lru_cache(maxsize=1)
def library_encoder(definition: str) -> Encode:
    """Return the worker's cached encoder for a tokenizer JSON definition, without special tokens, truncation or padding.

    Falls back to encoding whole texts if tokens could span chunk boundaries.
    """
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _supports_chunking(spec := json.loads(definition)):
        return ChunkEncoder(
            _LibraryChunkEncoder(tokenizer, spec["model"].get("end_of_word_suffix"))
        )
    return lambda texts: _encode_separately(tokenizer, arrays.as_strings(texts))


def encode_with_eos(
    definition: str, texts: pa.Array, eos_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids, with ``eos_id`` appended to each text, and each text's offset into them."""
    ids, offsets = arrays.flattened(library_encoder(definition)(texts))
    return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))
