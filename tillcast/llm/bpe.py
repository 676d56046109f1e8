"""Byte-level BPE encoding and decoding that matches the output of the ``tokenizers`` library.

Merges are vectorized over all uncached words in a block of a partition. An index maps the merge rank of each adjacent
symbol pair to every position where the pair occurs. The lowest active rank is applied at all of its positions at once,
and only the pairs adjacent to those positions are reindexed.
"""

from __future__ import annotations

import heapq
import json
import re
from functools import lru_cache
from itertools import pairwise
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from tillcast.llm import arrays, tokens
from tillcast.llm.corpus import unique_column_name
from tillcast.session import distribute_package

# Pre-tokenization pattern for byte-level BPE. Merges never cross word boundaries.
_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Marks word boundaries and positions that have been merged into the preceding symbol.
_SENTINEL = -1


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if printable, otherwise the next code point from U+0100."""
    fallback_chars = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 0x20 else next(fallback_chars)
        for byte in range(256)
    ]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


class Vocabulary:
    """A parsed byte-level BPE tokenizer file.

    ``merges`` holds the left, right and merged token ids by rank. ``spellings`` holds the bytes of each token id.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        unsupported_options = map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        )
        if (
            model["type"] != "BPE"
            or not tokens.is_plain_byte_level(spec)
            or any(unsupported_options)
        ):
            raise ValueError("Only plain byte-level BPE tokenizers are supported")

        ids = model["vocab"]
        byte_chars = _bytes_to_unicode()
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.merges = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int32
        ).reshape(-1, 3)
        self.byte_ids = np.array([ids[char] for char in byte_chars], np.int32)
        self.added = {token["content"]: token["id"] for token in added_tokens}

        to_bytes = {ord(char): byte for byte, char in enumerate(byte_chars)}
        token_bytes = {
            token_id: token.translate(to_bytes).encode("latin-1", "replace")
            for token, token_id in ids.items()
        }
        token_bytes |= {
            token_id: content.encode() for content, token_id in self.added.items()
        }
        self.spellings = pa.array(
            [
                token_bytes.get(token_id, b"")
                for token_id in range(max(token_bytes) + 1)
            ],
            pa.large_binary(),
        )

        ranks = np.arange(len(self.merges))
        creation_ranks = np.full(len(self.spellings), -1)
        np.maximum.at(creation_ranks, self.merges[:, 2], ranks)
        if (creation_ranks[self.merges[:, :2]] >= ranks[:, None]).any():
            raise ValueError("A merge is ranked before one that makes its parts")
        keys = _pair_keys(self.merges[:, 0], self.merges[:, 1])
        self._ranks = np.append(keys.argsort(), _SENTINEL)
        self._keys = np.append(np.sort(keys), np.iinfo(np.int64).max)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or a negative value if the pair has no merge."""
        keys = _pair_keys(left, right)
        indices = self._keys.searchsorted(keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], _SENTINEL)


class PairIndex:
    """A linked list of symbols with an index of the positions of all mergeable pairs. Index entries may be stale."""

    def __init__(self, vocabulary: Vocabulary, symbols: np.ndarray):
        self._vocabulary = vocabulary
        self._symbols = symbols
        positions = np.arange(len(symbols), dtype=np.int32)
        self._next = positions + 1
        self._previous = positions - 1
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        self._index(positions[:-1])

    def merge_all(self) -> np.ndarray:
        """Apply all merges in ascending rank order and return the symbol array without compacting it."""
        while self._active:
            rank = heapq.heappop(self._active)
            self._merge(
                np.concatenate(self._positions.pop(rank)),
                *self._vocabulary.merges[rank],
            )
        return self._symbols

    def _index(self, positions: np.ndarray) -> None:
        ranks = self._vocabulary.ranks(
            self._symbols[positions], self._symbols[self._next[positions]]
        )
        sort_order = ranks.argsort()
        positions = positions[sort_order]
        ranks = ranks[sort_order]
        starts = np.flatnonzero(np.diff(ranks, prepend=_SENTINEL))
        for rank, (start, end) in zip(
            ranks[starts].tolist(), pairwise([*starts.tolist(), len(ranks)])
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._active, rank)
            self._positions[rank].append(positions[start:end])

    def _merge(self, positions: np.ndarray, left: int, right: int, merged: int) -> None:
        symbols = self._symbols
        positions = positions[
            (symbols[positions] == left) & (symbols[self._next[positions]] == right)
        ]
        if not len(positions):
            return
        if left == right:
            positions = self._every_other(np.sort(positions))
        right_positions = self._next[positions]
        next_positions = self._next[right_positions]
        symbols[positions], symbols[right_positions] = merged, _SENTINEL
        self._next[positions], self._previous[next_positions] = (
            next_positions,
            positions,
        )
        self._index(np.union1d(self._previous[positions], positions))

    def _every_other(self, positions: np.ndarray) -> np.ndarray:
        """Select non-overlapping pairs by taking every other one, from the left, in each run of a repeated symbol."""
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self._next[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]


class Codec:
    """Encodes and decodes blocks of texts."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        longest_first = sorted(vocabulary.added, key=len, reverse=True)
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        # The letter class depends on the Unicode version, so use the regex engine of the tokenizers library.
        self._find_words = pre_tokenizers.Split(
            Regex(_WORD_PATTERN), "isolated"
        ).pre_tokenize_str
        self.encode = tokens.ChunkEncoder(self._encode_chunks)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        token_bytes = self._vocabulary.spellings
        flat_ids = ids.flatten().fill_null(_SENTINEL).to_numpy()
        valid_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(token_bytes))
        )
        data, offsets = arrays.to_byte_buffer(token_bytes.take(valid_ids))
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        return pa.array(
            arrays.as_strings(
                arrays.binary_array(data, offsets[arrays.lengths_to_offsets(lengths)])
            ),
            pa.string(),
        )

    def _split(self, chunk: str) -> list[str]:
        words = []
        for index, part in enumerate(self._added.split(chunk)):
            words += (
                [part] if index % 2 else [word for word, _ in self._find_words(part)]
            )
        return words

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        chunk_words = pa.array(
            [self._split(chunk) for chunk in arrays.as_strings(chunks)],
            pa.list_(pa.large_string()),
        )
        words = chunk_words.flatten().dictionary_encode()
        return arrays.concat_lists(
            self._encode_words(words.dictionary).take(words.indices),
            chunk_words.offsets.to_numpy(),
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = arrays.to_byte_buffer(words)
        symbols = np.insert(self._vocabulary.byte_ids[data], offsets, _SENTINEL)
        boundaries = offsets + np.arange(len(offsets))
        for content, token_id in self._vocabulary.added.items():
            if (index := pc.index(words, content).as_py()) >= 0:
                symbols[boundaries[index] : boundaries[index + 1]] = _SENTINEL
                symbols[boundaries[index] + 1] = token_id
        symbols = PairIndex(self._vocabulary, symbols).merge_all()
        token_positions = np.flatnonzero(symbols != _SENTINEL)
        return arrays.list_array(
            symbols[token_positions], token_positions.searchsorted(boundaries)
        )


@lru_cache(maxsize=1)
def codec_for(definition: str) -> Codec:
    """Return the codec for a tokenizer's JSON definition, cached per process."""
    return Codec(Vocabulary(definition))


def _validate_and_broadcast(spark: SparkSession, tokenizer: str) -> Broadcast[str]:
    """Broadcast and validate the tokenizer file, so an unsupported one fails on the driver rather than in a task."""
    definition = tokens.broadcast_tokenizer(spark, tokenizer)
    codec_for(definition.value)
    return definition


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Add an ``ids`` column by encoding ``text`` with the given tokenizer file. Does not shuffle.

    Null or empty text yields no ids. Special tokens found in the text map to their own ids; none are inserted.
    """
    definition = _validate_and_broadcast(docs.sparkSession, tokenizer)

    def encode_block(texts: pa.Array) -> pa.Array:
        return codec_for(definition.value).encode(texts)

    return docs.withColumn(
        "ids",
        arrays.map_text_blocks(
            docs.sparkSession, encode_block, "array<int>", tokens.ENCODE_BYTES
        ),
    )


def decode(df: DataFrame, tokenizer: str) -> DataFrame:
    """Add a ``decoded`` column by decoding ``ids``, including special tokens. A null list yields an empty string."""
    definition = _validate_and_broadcast(df.sparkSession, tokenizer)
    distribute_package(df.sparkSession)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for block in arrays.blocks(
                ids.value_lengths().fill_null(0).to_numpy(), arrays.BLOCK_BYTES
            ):
                yield codec_for(definition.value).decode(ids[block])

    return df.withColumn("decoded", F.arrow_udf(decode_batches, "string")("ids"))


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``ids`` and ``decoded`` in a single Python pass. Equivalent to :func:`encode` followed by :func:`decode`."""
    definition = _validate_and_broadcast(docs.sparkSession, tokenizer)

    def round_trip_block(texts: pa.Array) -> pa.Array:
        codec = codec_for(definition.value)
        ids = codec.encode(texts)
        return pa.StructArray.from_arrays([ids, codec.decode(ids)], ["ids", "decoded"])

    temp_col = unique_column_name(docs, "both")
    result = arrays.map_text_blocks(
        docs.sparkSession,
        round_trip_block,
        "ids array<int>, decoded string",
        tokens.ENCODE_BYTES,
    )
    return (
        docs.withColumn(temp_col, result)
        .withColumns({name: F.col(temp_col)[name] for name in ("ids", "decoded")})
        .drop(temp_col)
    )
