"""Compute the corpus-wide counts of the n-grams that end at each token.

Documents are stored in blocks of bounded size. Each block pre-aggregates its n-grams and sends each count to the shard
that owns the n-gram's 64-bit hash. The shard sums the counts from all blocks and replies to each with the totals it
requested. An n-gram thus costs one entry per block regardless of frequency, and no count table is collected or broadcast.

Entries are shuffled as compressed arrays, one row per sender-receiver pair. If every block wrote to every shard, the row
count would be quadratic in corpus size, so each sender addresses at most ``FAN_OUT`` hash ranges. With more shards than
that, a relay merges several senders' requests for one range, forwards them to its subranges as a block would, and passes
the totals back. This also bounds the fan-in per receiver, even for the most frequent word. Relays do not affect totals.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from enum import IntEnum
from functools import partial
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm import arrays
from tillcast.session import distribute_package
from tillcast.workspace import materialize

BLOCK_BYTES = 8 << 20
SHARD_TOKENS = 1_500_000
FAN_OUT = 4096

# Sentinel hashes for the end token and for the context of a document's first token.
_END, _START = arrays.splitmix64_mix(np.array([1, 2], np.uint64))

_BLOCKS_SCHEMA = "block bigint, role int, doc_ids array<bigint>, tokens bigint, lengths binary, words binary, codes binary"
_REQUESTS_SCHEMA = "shard bigint, block bigint, role bigint, keys binary, counts binary"
_REPLIES_SCHEMA = (
    "block bigint, shard bigint, distinct bigint, learned binary, retained binary"
)


class DocumentRole(IntEnum):
    """A document's data split. ``DELETED`` documents are training data, but are not counted during weight fitting."""

    RETAINED = 0
    DELETED = 1
    SCORED_ONLY = 2


def compress_integers(values: np.ndarray) -> bytes:
    """Compress non-negative integers with Zstandard after splitting them into byte planes."""
    downcast = values.astype(np.min_scalar_type(values.max(initial=0)))
    byte_planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T
    return bytes([downcast.itemsize]) + zstandard.compress(byte_planes.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of :func:`compress_integers` into the smallest unsigned dtype that fits."""
    byte_planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return np.stack(byte_planes, axis=1).view(f"u{packed[0]}").ravel()


def _rows(table: pa.Table | pa.RecordBatch) -> Iterator[dict]:
    return (table.slice(i, 1).to_pylist()[0] for i in range(len(table)))


def document_offsets(block: dict) -> np.ndarray:
    """Return the token offsets of the documents in a block."""
    return arrays.lengths_to_offsets(unpack(block["lengths"]))


def lag_within_document(
    values: np.ndarray, offsets: np.ndarray, fill_value: object
) -> np.ndarray:
    """Return the previous token's value for each token, using ``fill_value`` at the start of each document."""
    shifted = np.roll(values, 1)
    shifted[offsets[:-1]] = fill_value
    return shifted


def _ngram_keys(block: dict, order: int) -> np.ndarray:
    keys = token_hashes = unpack(block["words"])[unpack(block["codes"])]
    for _ in range(1, order):
        keys = (
            arrays.splitmix64_mix(
                lag_within_document(keys, document_offsets(block), _START)
            )
            + token_hashes
        )
    return keys


def _tokenise(texts: pa.Array) -> dict:
    words = arrays.WordBuffer.of(pc.ascii_lower(texts))
    codes, vocabulary = words.coded()
    hashes = arrays.hash_values(vocabulary)
    codes = np.insert(codes + 1, words.offsets[1:], 0)
    columns = {
        "lengths": np.diff(words.offsets) + 1,
        "words": np.append(_END, hashes),
        "codes": codes,
    }
    return {
        "tokens": len(codes),
        **{name: compress_integers(values) for name, values in columns.items()},
    }


def _to_blocks(
    block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block_ids = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        for role in DocumentRole:
            role_batch = batch.filter(batch["role"].to_numpy() == role)
            for block in arrays.text_blocks(role_batch["text"], block_bytes):
                doc_ids = arrays.list_array(
                    role_batch["doc_id"][block], np.array([0, block.stop - block.start])
                )
                token_columns = {
                    name: [value]
                    for name, value in _tokenise(role_batch["text"][block]).items()
                }
                metadata = {
                    "block": [next(block_ids)],
                    "role": role_batch["role"][:1],
                    "doc_ids": doc_ids,
                }
                yield pa.record_batch(metadata | token_columns)


def build_token_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Tokenise ``doc_id, text, role`` into single-role blocks. Tokens are ASCII-lowercased words plus an end token."""
    distribute_package(docs.sparkSession)
    return materialize(
        docs.mapInArrow(partial(_to_blocks, block_bytes), _BLOCKS_SCHEMA)
    )


def _partition_requests(
    sender_id: int, role: int, keys: np.ndarray, counts: np.ndarray, ranges: int
) -> pa.RecordBatch:
    """Partition the sorted keys into ``ranges`` equal hash ranges and build one request per non-empty range."""
    shard_ids, starts = np.unique((keys >> 32) * ranges >> 32, return_index=True)
    parts = [slice(start, end) for start, end in pairwise([*starts, len(keys)])]
    return pa.record_batch(
        {
            "shard": shard_ids.astype(np.int64),
            "block": [sender_id] * len(parts),
            "role": [role] * len(parts),
            "keys": [
                compress_integers(np.diff(keys[part], prepend=np.uint64(0)))
                for part in parts
            ],
            "counts": [compress_integers(counts[part]) for part in parts],
        }
    )


def _build_requests(
    order: int, ranges: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in (row for batch in batches for row in _rows(batch)):
        keys, counts = np.unique(_ngram_keys(block, order), return_counts=True)
        yield _partition_requests(block["block"], block["role"], keys, counts, ranges)


class _MergedRequests(NamedTuple):
    """A receiver's distinct ``keys``, each entry's key index (``places``) and count, and the request ``sizes``."""

    keys: np.ndarray
    places: np.ndarray
    counts: np.ndarray
    sizes: list[int]

    @classmethod
    def of(cls, requests: pa.Table) -> _MergedRequests:
        request_keys = [
            unpack(packed).cumsum(dtype=np.uint64)
            for packed in requests["keys"].to_pylist()
        ]
        counts = np.concatenate(
            [unpack(packed) for packed in requests["counts"].to_pylist()]
        )
        return cls(
            *np.unique(np.concatenate(request_keys), return_inverse=True),
            counts,
            list(map(len, request_keys)),
        )

    def totals(self, request_mask: np.ndarray) -> np.ndarray:
        """Sum the counts per key over the requests selected by ``request_mask``."""
        return np.bincount(
            self.places, self.counts * request_mask.repeat(self.sizes)
        ).astype(np.int64)


def _build_replies(
    requests: pa.Table,
    merged: _MergedRequests,
    train_counts: np.ndarray,
    retained_counts: np.ndarray,
    num_distinct: int,
) -> pa.Table:
    key_indices = np.split(merged.places, np.cumsum(merged.sizes)[:-1])
    roles = requests["role"].to_pylist()
    return pa.table(
        {
            "block": requests["block"],
            "shard": requests["shard"],
            "distinct": [num_distinct] + [0] * (len(key_indices) - 1),
            "learned": [
                compress_integers(train_counts[indices]) for indices in key_indices
            ],
            "retained": [
                (
                    compress_integers(retained_counts[indices])
                    if role == DocumentRole.DELETED
                    else b""
                )
                for indices, role in zip(key_indices, roles)
            ],
        }
    )


def _unpack_replies(replies: pa.Table, count_column: str) -> np.ndarray:
    """Return a sender's totals in key order, or an empty array if the column does not apply to its role."""
    parts = map(
        unpack, filter(None, replies.sort_by("shard")[count_column].to_pylist())
    )
    return np.concatenate([np.zeros(0, np.uint8), *parts])


def _sum_at_shard(requests: pa.Table) -> pa.Table:
    merged = _MergedRequests.of(requests)
    roles = requests["role"].to_numpy()
    train_counts = merged.totals(roles != DocumentRole.SCORED_ONLY)
    retained_counts = merged.totals(roles == DocumentRole.RETAINED)
    return _build_replies(
        requests, merged, train_counts, retained_counts, np.count_nonzero(train_counts)
    )


def _forward_requests(requests: pa.Table, ranges: int) -> pa.Table:
    merged = _MergedRequests.of(requests)
    relay_id = requests["relay"][0].as_py()
    role = requests["role"][0].as_py()
    return pa.table(
        _partition_requests(
            relay_id,
            role,
            merged.keys,
            merged.totals(np.ones(len(requests), bool)),
            ranges,
        )
    )


def _forward_replies(requests: pa.Table, replies: pa.Table) -> pa.Table:
    train_counts = _unpack_replies(replies, "learned")
    retained_counts = _unpack_replies(replies, "retained")
    return _build_replies(
        requests,
        _MergedRequests.of(requests),
        train_counts,
        retained_counts,
        pc.sum(replies["distinct"]).as_py(),
    )


def plan_shuffle_hops(num_shards: int) -> list[int]:
    """Return the number of hash ranges after each hop.

    Uses the fewest hops of equal fan-out, at most ``FAN_OUT``, needed to reach ``num_shards``.
    """
    num_hops = next(hops for hops in count(1) if FAN_OUT**hops >= num_shards)
    fan_out = next(fan_out for fan_out in count(1) if fan_out**num_hops >= num_shards)
    return [fan_out**hop for hop in range(1, num_hops + 1)]


def _resolve_requests(requests: DataFrame, ranges: Sequence[int]) -> DataFrame:
    """Return the replies to requests addressed to the first hop planned by :func:`plan_shuffle_hops`."""
    if len(ranges) == 1:
        replies = requests.groupBy("shard").applyInArrow(_sum_at_shard, _REPLIES_SCHEMA)
    else:
        # For each role, a range has as many relays as shards, so a relay holds no more data than a shard does.
        shards_per_range = ranges[-1] // ranges[0]
        relay_index = F.col("shard") * shards_per_range + F.pmod(
            F.xxhash64("block"), F.lit(shards_per_range)
        )
        relays = materialize(
            requests.withColumn(
                "relay", relay_index * len(DocumentRole) + F.col("role")
            )
        ).groupBy("relay")
        forwarded = relays.applyInArrow(
            lambda relay_requests: _forward_requests(relay_requests, ranges[1]),
            _REQUESTS_SCHEMA,
        )
        replies = relays.cogroup(
            _resolve_requests(forwarded, ranges[1:]).groupBy("block")
        ).applyInArrow(_forward_replies, _REPLIES_SCHEMA)
    materialized_replies = materialize(replies)
    # The requests' shuffle files dominate disk usage and are no longer needed.
    replies.rdd.cleanShuffleDependencies(blocking=True)
    return materialized_replies


def count_corpus_ngrams(blocks: DataFrame, order: int, num_tokens: int) -> DataFrame:
    """Return corpus-wide counts for each block's n-grams of the given order.

    The ``distinct`` column sums to the number of distinct n-grams in the training data.
    """
    num_shards = max(
        math.ceil(num_tokens / SHARD_TOKENS),
        int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    ranges = plan_shuffle_hops(num_shards)
    return _resolve_requests(
        blocks.drop("doc_ids").mapInArrow(
            partial(_build_requests, order, ranges[0]), _REQUESTS_SCHEMA
        ),
        ranges,
    )


def lookup_ngram_counts(
    block: dict, replies: pa.Table, order: int, count_column: str
) -> np.ndarray:
    """Return the ``learned`` or ``retained`` count of the n-gram that ends at each token of a block."""
    return _unpack_replies(replies, count_column).astype(np.float64)[
        np.unique(_ngram_keys(block, order), return_inverse=True)[1]
    ]
