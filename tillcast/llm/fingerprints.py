"""Weighted SimHash document fingerprints and neighbour search within a Hamming radius.

Each term's hash casts a weighted vote on every bit, so the fraction of differing bits estimates the angle between two
documents (Charikar, 2002). The search splits the bits into blocks. Neighbouring fingerprints differ in at most
``radius`` blocks, so one table per combination of leading blocks finds them all (Manku, Jain and Das Sarma, 2007).
Only built-in DataFrame functions are used, so no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.barriers import optimization_barrier
from tillcast.llm.buckets import (
    BITS,
    split_bit_blocks,
    build_bucket_tables,
    make_bitmask,
)
from tillcast.llm.corpus import WORD, text_or_empty
from tillcast.workspace import materialize

# The weight sums for two bits are packed into the lower and upper halves of one long.
_HALF_BITS = BITS // 2


def length_weight(term: Column) -> Column:
    """Weight a term by its length, capped at 12.

    Short words tend to be the most frequent, and unlike corpus frequencies, a term's length never changes.
    """
    return F.least(F.length(term), F.lit(12))


def fingerprints(
    docs: DataFrame, weight: Callable[[Column], Column] = length_weight
) -> DataFrame:
    """Compute ``doc_id, text_hash, fingerprint`` from each text's distinct lowercase words.

    Shuffles one row per document. ``weight`` must return non-negative integers that sum to less than 2^31. A tied vote
    leaves the bit at 0, so null or empty text has fingerprint 0. Texts with a shared or null id keep separate
    fingerprints and are distinguished by ``text_hash``, their XXH64. Repeated rows are deduplicated. Other columns are
    ignored, and empty input yields empty output.
    """
    words = F.array_distinct(
        F.regexp_extract_all(F.lower(text_or_empty()), F.lit(WORD), 0)
    )
    key_cols = ("doc_id", "text_hash")
    doc_words = docs.select(
        "doc_id",
        optimization_barrier(
            F.xxhash64(text_or_empty()).alias("text_hash"), words.alias("words")
        ),
    )
    terms = doc_words.select(*key_cols, F.explode_outer("words").alias("term"))
    term_weight = F.when(F.col("term").isNotNull(), weight(F.col("term")))
    weighted_hashes = terms.select(
        *key_cols,
        F.xxhash64("term").alias("hash"),
        F.coalesce(term_weight, F.lit(0)).alias("weight"),
    )
    packed_sums = [
        F.sum(
            F.shiftrightunsigned("hash", bit).bitwiseAND(1 << _HALF_BITS | 1)
            * F.col("weight")
        ).alias(f"pair_{bit}")
        for bit in range(_HALF_BITS)
    ]
    weight_sums = weighted_hashes.groupBy(*key_cols).agg(
        F.sum("weight").alias("cast"), *packed_sums
    )

    def compute_bit(bit: int) -> Column:
        ones_weight = F.shiftrightunsigned(
            f"pair_{bit % _HALF_BITS}", bit // _HALF_BITS * _HALF_BITS
        ).bitwiseAND((1 << _HALF_BITS) - 1)
        return F.shiftleft(
            (ones_weight > F.col("cast") - ones_weight).cast("bigint"), bit
        )

    return weight_sums.select(
        *key_cols, sum(map(compute_bit, range(BITS))).alias("fingerprint")
    )


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical fingerprints and about 0.5 for unrelated texts."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / BITS


def distinct_fingerprints(fingerprints_df: DataFrame) -> DataFrame:
    """Return each distinct non-null ``fingerprint`` with its row count in ``copies``."""
    return materialize(
        fingerprints_df.dropna(subset="fingerprint")
        .groupBy("fingerprint")
        .agg(F.count("*").alias("copies"))
    )


def find_neighbours(
    distinct_df: DataFrame, radius: int = 3, blocks: int = 6, part_size: int = 512
) -> DataFrame:
    """Return ``fingerprint, near``, listing every other fingerprint within ``radius`` exactly once.

    ``distinct_df`` is the output of :func:`distinct_fingerprints`. A fingerprint's neighbours are split across rows to
    limit each list to about ``part_size``. Increasing ``blocks`` creates more tables with longer keys; the defaults
    give 20 tables with keys of about 32 bits. Neither setting affects which neighbours are found.
    """
    if not 0 <= radius < blocks <= BITS:
        raise ValueError(
            "There must be more blocks than the radius, and no more than bits"
        )
    # Masking out the other blocks produces the same buckets as permuting the selected blocks to the front.
    masks = [
        make_bitmask(list(chain(*leading)))
        for leading in combinations(split_bit_blocks(blocks), blocks - radius)
    ]
    # Each fingerprint is replicated into every table, so repartition the small input before the fan-out.
    num_partitions = int(
        distinct_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    members = distinct_df.repartition(num_partitions, "fingerprint").withColumn(
        "member", F.struct("fingerprint", "copies")
    )
    buckets = materialize(
        build_bucket_tables(members, masks, "member", part_size).filter(
            "parts > 1 OR size(members) > 1"
        )
    )
    probes = buckets.selectExpr(
        "table", "key", "members AS askers", "explode(sequence(0, parts - 1)) AS part"
    )
    candidates = probes.join(buckets, ["table", "key", "part"])
    earlier_masks = F.slice(F.lit(masks).cast("array<bigint>"), 1, F.col("table"))

    def find_matches(probe: Column) -> Column:
        def is_new_match(candidate: Column) -> Column:
            diff_bits = probe["fingerprint"].bitwiseXOR(candidate["fingerprint"])
            in_earlier_table = F.exists(
                earlier_masks, lambda mask: diff_bits.bitwiseAND(mask) == 0
            )
            return (
                (F.bit_count(diff_bits) <= radius)
                & (diff_bits != 0)
                & ~in_earlier_table
            )

        return F.struct(
            probe["fingerprint"].alias("fingerprint"),
            F.filter("members", is_new_match).alias("near"),
        )

    return candidates.select(
        F.inline(
            F.filter(
                F.transform("askers", find_matches),
                lambda result: F.size(result["near"]) > 0,
            )
        )
    )


def count_neighbours(
    fingerprints_df: DataFrame, radius: int = 3, blocks: int = 6
) -> DataFrame:
    """Add ``n_near``, the number of other rows with a ``fingerprint`` within ``radius``, or null for a null fingerprint."""
    distinct_df = distinct_fingerprints(fingerprints_df)
    neighbour_count = F.aggregate(
        "near.copies", F.lit(0).cast("bigint"), lambda acc, copies: acc + copies
    )
    counts = distinct_df.withColumn("copies", F.col("copies") - 1)
    counts = counts.union(
        find_neighbours(distinct_df, radius, blocks).select(
            "fingerprint", neighbour_count
        )
    )
    totals = materialize(
        counts.groupBy("fingerprint").agg(F.sum("copies").alias("n_near"))
    )
    return fingerprints_df.drop("n_near").join(totals, "fingerprint", "left")
