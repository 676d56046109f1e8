"""Near-duplicate detection using SimHash over word shingles and multi-index hashing.

Fingerprints within a small Hamming distance are even closer in at least one of their segments (Norouzi, Punjani and
Fleet, 2012). Each segment therefore has a hash table, every non-empty bucket probes the Hamming ball around its key,
and candidate pairs are verified over all 64 bits. The search has no false negatives. Fingerprints are deduplicated
first, and each task emits only the edges needed to preserve connectivity, so large groups never expand into all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.llm import arrays, components
from tillcast.llm.buckets import split_bit_blocks, build_bucket_tables, make_bitmask
from tillcast.llm.corpus import non_text_columns_json, row_key, unique_column_name
from tillcast.operators.lookups import broadcast_if_small
from tillcast.workspace import materialize

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)

# Approximate cost of shuffling and joining one probe, measured in fingerprint comparisons.
_PROBE_COST = 40


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash settings. Two fingerprints match if their Hamming distance is at most ``max_distance``.

    ``segments`` and ``part_size`` affect performance only. ``segments`` defaults to :func:`choose_segment_count`, and
    ``part_size`` is the number of a bucket's fingerprints compared at a time.
    """

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    segments: int | None = None
    part_size: int = 512


def fingerprint_block(settings: SimHashSettings, texts: pa.Array) -> pa.Array:
    """Compute each text's SimHash: the bits that are set in more than half of its shingles' XXH64 hashes."""
    words = arrays.WordBuffer.of(pc.ascii_lower(texts))
    word_counts = np.diff(words.offsets)
    widths = np.minimum(word_counts, settings.shingle_words)
    shingle_counts = (word_counts - widths + 1) * (word_counts > 0)
    first_words = np.repeat(words.offsets[:-1], shingle_counts) + arrays.places(
        shingle_counts
    )
    spans = map(
        slice,
        words.starts[first_words].tolist(),
        (words.starts[first_words + np.repeat(widths, shingle_counts)] - 1).tolist(),
    )
    hashes = map(
        xxhash.xxh64_intdigest,
        map(words.data.tobytes().__getitem__, spans),
        repeat(settings.seed),
    )
    hash_bytes = (
        np.fromiter(hashes, "<u8", len(first_words)).view(np.uint8).reshape(-1, 8)
    )

    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    histograms = (
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        for byte in hash_bytes.T
    )
    bit_counts = np.hstack([histogram @ _BITS_OF_BYTE for histogram in histograms])
    return pa.array(
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def fingerprint(
    spark: SparkSession, settings: SimHashSettings = SimHashSettings()
) -> Column:
    """Return the SimHash of ``text`` as a long, or 0 if it has no words. A text shorter than a shingle counts as one."""
    return arrays.map_text_blocks(spark, partial(fingerprint_block, settings), "bigint")


def _segment_radii(num_segments: int, distance: int) -> list[int]:
    """Return each segment's search radius, such that the sum of ``radius + 1`` exceeds ``distance``."""
    return [(distance - i) // num_segments for i in range(num_segments)]


def _hamming_balls(segments: list[range], distance: int) -> list[list[int]]:
    """Return the XOR masks to probe for each segment."""
    return [
        [
            make_bitmask(flipped_bits)
            for num_flips in range(radius + 1)
            for flipped_bits in combinations(segment, num_flips)
        ]
        for segment, radius in zip(segments, _segment_radii(len(segments), distance))
        if radius >= 0
    ]


def choose_segment_count(num_fingerprints: int, distance: int) -> int:
    """Choose two or three segments by estimated cost, assuming uniformly distributed fingerprints.

    Two segments need far more probes, while three give larger buckets to compare. At a distance of 4, three are cheaper
    up to about a billion fingerprints.
    """

    def estimate_table_cost(segment: range, radius: int) -> float:
        num_keys = 2 ** len(segment)
        ball_size = sum(
            math.comb(len(segment), num_flips) for num_flips in range(radius + 1)
        )
        return ball_size * (
            _PROBE_COST * min(num_fingerprints, num_keys)
            + num_fingerprints**2 / num_keys
        )

    return min(
        (3, 2),
        key=lambda n: sum(
            map(estimate_table_cost, split_bit_blocks(n), _segment_radii(n, distance))
        ),
    )


def _verify_candidate_pairs(
    distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    for batch in batches:
        (left, left_offsets), (right, right_offsets) = map(
            arrays.flattened, batch.columns
        )
        row_ids = arrays.offsets_to_segment_ids(left_offsets)
        candidate_counts = np.diff(right_offsets)[row_ids]
        for block in arrays.blocks(candidate_counts, components.BLOCK_LINKS):
            counts = candidate_counts[block]
            candidates = right[
                np.repeat(right_offsets[row_ids[block]], counts) + arrays.places(counts)
            ]
            pairs = np.stack([np.repeat(left[block], counts), candidates])
            yield pairs[
                :, np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64)) <= distance
            ]


def find_spanning_edges(
    distinct_fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``node, root`` edges with the same connected components as the graph of ``fingerprint`` matches."""
    distance = settings.max_distance
    segments = split_bit_blocks(
        settings.segments
        or choose_segment_count(distinct_fingerprints.count(), distance)
    )
    hamming_balls = _hamming_balls(segments, distance)
    segment_masks = [
        make_bitmask(segment) for segment in segments[: len(hamming_balls)]
    ]
    buckets = materialize(
        build_bucket_tables(
            distinct_fingerprints, segment_masks, "fingerprint", settings.part_size
        )
    )

    # Hamming distance is symmetric, so only the bucket with the lower key needs to probe.
    flip_masks = F.array(
        *[F.lit(ball).cast("array<bigint>") for ball in hamming_balls]
    )[F.col("table")]
    probes = buckets.withColumn("flip", F.explode(flip_masks)).withColumn(
        "probe", F.col("key").bitwiseXOR(F.col("flip"))
    )
    probes = probes.filter("probe >= key").selectExpr(
        "table", "probe", "flip", "part", "members"
    )

    def is_near_duplicate(a: Column, b: Column) -> Column:
        return F.bit_count(a.bitwiseXOR(b)).between(1, distance)

    # Replicate probes to each part of a hot bucket, so that the skewed work is spread across tasks.
    hot_buckets = buckets.filter("parts > 1").select(
        "table", F.col("key").alias("probe"), F.col("part").alias("target")
    )
    left = (
        probes.join(broadcast_if_small(hot_buckets), ["table", "probe"], "left")
        .fillna(0, "target")
        .alias("l")
    )
    join_condition = F.expr(
        "l.table = r.table AND l.probe = r.key AND l.target = r.part AND (flip != 0 OR l.part <= r.part)"
    )
    has_match = F.exists(
        "l.members", lambda a: F.exists("r.members", lambda b: is_near_duplicate(a, b))
    )
    matches = left.join(buckets.alias("r"), join_condition & has_match)
    matches = matches.select(
        F.col("l.members").alias("left"), F.col("r.members").alias("right")
    )
    verify = partial(_verify_candidate_pairs, distance)
    return matches.mapInArrow(
        lambda batches: components.contract_edges(verify(batches)), components.LINKS
    )


def _compute_fingerprints(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    return docs.select(
        row_key().alias("key"),
        fingerprint(docs.sparkSession, settings).alias("fingerprint"),
    )


def _assign_components(fingerprints: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return each distinct ``fingerprint`` with its component ``root`` and its ``first`` row by id (nulls last)."""
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("lacks_id"), "key")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots = components.connected_components(
        find_spanning_edges(distinct_fingerprints.select("fingerprint"), settings)
    )
    assignments = distinct_fingerprints.join(
        roots, F.col("fingerprint") == F.col("node"), "left"
    )
    return assignments.select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )


def _select_representatives(assignments: DataFrame) -> DataFrame:
    return assignments.groupBy("root").agg(F.min("first")["key"].alias("leader"))


def group_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Null texts and texts without words have fingerprint 0 and are matched as usual. Duplicate rows are preserved. A row
    with a null id is assigned to a component but is skipped when choosing its id. Other columns are ignored, and empty
    input gives empty output.
    """
    # Materialize both sides of each join so that adaptive query execution can split a skewed root or fingerprint.
    fingerprints = materialize(_compute_fingerprints(docs, settings))
    assignments = materialize(_assign_components(fingerprints, settings))
    labelled = fingerprints.join(
        assignments.join(materialize(_select_representatives(assignments)), "root"),
        "fingerprint",
    )
    return labelled.select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def deduplicate_documents(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, with its columns unchanged.

    Ties on id and text are broken by the JSON encoding of the other columns, in ascending order.
    """
    key_col = unique_column_name(docs, "key")
    row_number_col = unique_column_name(docs, "turn")
    representatives = _select_representatives(
        _assign_components(_compute_fingerprints(docs, settings), settings)
    ).select(F.col("leader").alias(key_col))
    representative_docs = docs.withColumn(key_col, row_key()).join(
        representatives, key_col, "left_semi"
    )
    dedup_window = Window.partitionBy(key_col).orderBy(non_text_columns_json(docs))
    return (
        representative_docs.withColumn(
            row_number_col, F.row_number().over(dedup_window)
        )
        .filter(F.col(row_number_col) == 1)
        .drop(key_col, row_number_col)
    )
