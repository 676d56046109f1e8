"""Fingerprint hash tables, with buckets stored as rows of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.operators.lookups import broadcast_if_small

BITS = 64


def signed(bits: int) -> int:
    """Reinterpret an unsigned 64-bit value as a signed Spark long."""
    return bits - (bits >> BITS - 1 << BITS)


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))


def split_bit_blocks(num_blocks: int) -> list[range]:
    """Split a fingerprint's bit positions into ``num_blocks`` contiguous blocks of nearly equal width."""
    return [
        range(BITS * block // num_blocks, BITS * (block + 1) // num_blocks)
        for block in range(num_blocks)
    ]


def make_bitmask(positions: Sequence[int]) -> int:
    """Return a signed long with only the given bits set."""
    return signed(sum(1 << position for position in positions))


def build_bucket_tables(
    distinct_df: DataFrame, masks: Sequence[int], member_col: str, part_size: int
) -> DataFrame:
    """Build one hash table per mask from rows with distinct ``fingerprint`` values.

    Returns ``table, key, part, parts, members``. Each bucket collects ``member_col`` from the rows whose masked bits
    match. A bucket larger than ``part_size`` is salted by hash into ``parts`` rows of about that size, so no task
    receives an entire hot bucket and no members are dropped.
    """
    keys = F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(mask).cast("bigint")) for mask in masks]
    )
    entries = distinct_df.select("*", F.posexplode(keys).alias("table", "key"))
    part_counts = entries.groupBy("table", "key").agg(
        F.ceil(F.count("*") / part_size).alias("parts")
    )
    with_counts = entries.join(
        broadcast_if_small(part_counts.filter("parts > 1")), ["table", "key"], "left"
    ).fillna(1, "parts")
    salted = with_counts.withColumn("part", F.pmod(F.xxhash64("fingerprint"), "parts"))
    return salted.groupBy("table", "key", "part", "parts").agg(
        F.collect_list(member_col).alias("members")
    )
