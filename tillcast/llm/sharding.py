"""Deterministically shuffle rows into equally sized shards using a Feistel permutation of the row numbers.

Rows are numbered in id order. A keyed permutation maps each row number to a position in the shuffled corpus, and
positions are assigned to shards round-robin. This avoids sorting by a random key, and the mapping is invertible: given
only the seed and row count, a reader can compute which row occupies any slot. The permutation follows Black and
Rogaway ("Ciphers with Arbitrary Finite Domains", 2002). Only built-in DataFrame functions are used; no task runs Python.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast import workspace
from tillcast.functions.amounts import integer_divide
from tillcast.llm.corpus import non_text_columns_json, unique_column_name, text_or_empty
from tillcast.llm.spans import bind_once
from tillcast.operators.ranking import rank_sorted_runs

DEFAULT_NUM_SHARDS = 24

# A document's stored size is its text length in bytes plus this many bytes for the id.
ID_BYTES = 8


@dataclass(frozen=True)
class Permutation:
    """A seeded permutation of the integers in ``[0, size)``.

    Each value is split into two digits in base ``side``. Each Feistel round adds a hash of one digit to the other and
    swaps them, which permutes ``[0, side**2)``. Results are permuted again until they are below ``size`` (cycle walking).
    """

    size: int
    seed: int = 0
    rounds: int = 8

    @property
    def side(self) -> int:
        """The smallest base in which every value fits in two digits."""
        return math.isqrt(max(self.size - 1, 0)) + 1

    def __call__(self, row_no: Column) -> Column:
        def forward_round(value: Column, round_no: Column) -> Column:
            high = integer_divide(value, F.lit(self.side))
            low = value % self.side
            return low * self.side + (high + self._draw(low, round_no)) % self.side

        return self._walk(row_no, forward_round, range(self.rounds))

    def inverse(self, position: Column) -> Column:
        """Return the value that maps to ``position``."""

        def inverse_round(value: Column, round_no: Column) -> Column:
            low = integer_divide(value, F.lit(self.side))
            mixed = value % self.side
            return (
                F.pmod(mixed - self._draw(low, round_no), self.side) * self.side + low
            )

        return self._walk(position, inverse_round, reversed(range(self.rounds)))

    def _draw(self, digit: Column, round_no: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(self.seed).cast("bigint"), round_no, digit), self.side
        )

    def _walk(
        self,
        start: Column,
        round_fn: Callable[[Column, Column], Column],
        round_order: Iterable[int],
    ) -> Column:
        """Cycle-walk from ``start`` to the next in-range value.

        A walk visits each out-of-range value at most once. There are fewer than ``2 * side`` such values, and at most
        that many rows need a walk, so running every walk to its maximum length amortises to a few steps per row.
        """
        round_numbers = F.lit(list(round_order))
        num_out_of_range = self.side**2 - self.size

        def permute(value: Column) -> Column:
            return F.aggregate(round_numbers, value, round_fn)

        def cycle_walk(initial: Column) -> Column:
            steps = F.array_repeat(initial, num_out_of_range)
            return F.aggregate(
                steps,
                initial,
                lambda acc, _: F.when(acc < self.size, acc).otherwise(permute(acc)),
            )

        return bind_once(
            permute(start.cast("bigint")),
            lambda x: F.when(x < self.size, x).otherwise(cycle_walk(x)),
        )


@dataclass(frozen=True)
class ShardPlan:
    """The shard and slot assignment of every document.

    ``index`` has one row per document: ``doc_id, content_key, size, text_crc32, row_no, shard, slot``.
    """

    index: DataFrame
    shards: int
    permutation: Permutation

    def row_no_at(self, shard: Column, slot: Column) -> Column:
        """Compute the row number (in id order) for an occupied slot, without an index lookup."""
        return self.permutation.inverse(slot.cast("bigint") * self.shards + shard)


def _content_key(docs: DataFrame) -> Column:
    """Hash the whole row, to order and distinguish rows with duplicate or null ids."""
    return F.xxhash64("text", non_text_columns_json(docs))


def plan_shards(
    docs: DataFrame, shards: int = DEFAULT_NUM_SHARDS, seed: int = 0
) -> ShardPlan:
    """Assign each row a ``shard`` and a contiguous, zero-based ``slot``. Shard row counts differ by at most one.

    The plan is deterministic for the given rows and seed, regardless of input order or partitioning. Null ids sort
    first, and a row hash breaks ties between equal ids. Duplicate rows each get a slot, and identical texts are not
    colocated. A null text has zero bytes and checksum 0. Empty input produces an empty index. Texts are read once and
    never shuffled.
    """
    if shards < 1:
        raise ValueError("At least one shard is needed")
    metadata_df = docs.select(
        "doc_id",
        _content_key(docs).alias("content_key"),
        (F.octet_length(text_or_empty()).cast("bigint") + ID_BYTES).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        # Salt heavily duplicated rows across range partitions. Duplicates are interchangeable, so any order works.
        F.monotonically_increasing_id().alias("copy"),
    )
    sort_cols = ("doc_id", "content_key", "copy")
    sorted_df = (
        workspace.materialize(metadata_df)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .drop("copy")
    )
    run_cols = {
        "corpus": F.lit(0),
        "run": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    runs_df = workspace.materialize(sorted_df.withColumns(run_cols))
    numbered_df = rank_sorted_runs(
        runs_df, "run", "place", ["corpus"], "rank"
    ).withColumn("row_no", F.col("rank") - 1)

    permutation = Permutation(runs_df.count(), seed)
    permuted_df = numbered_df.withColumn("position", permutation(F.col("row_no")))
    index_df = permuted_df.withColumns(
        {
            "shard": (F.col("position") % shards).cast("int"),
            "slot": integer_divide(F.col("position"), F.lit(shards)),
        }
    )
    return ShardPlan(
        index_df.drop("corpus", "group_size", "rank", "position"), shards, permutation
    )


def write_shards(
    docs: DataFrame,
    output_dir: str,
    shards: int = DEFAULT_NUM_SHARDS,
    seed: int = 0,
    rows_per_file: int = 50_000,
) -> ShardPlan:
    """Write the rows and their ``slot`` as Parquet under ``output_dir/shard=<n>/stretch=<k>``, sorted by slot.

    Each ``stretch`` partition covers ``rows_per_file`` consecutive slots, so no task has to hold a whole shard.
    ``output_dir`` must not exist, and is published only once complete. Rows are assigned by :func:`plan_shards`.
    """
    spark = docs.sparkSession
    plan = plan_shards(docs, shards, seed)
    join_key = unique_column_name(docs, "key")
    deduped_df = docs.withColumn(
        join_key, F.struct("doc_id", _content_key(docs).alias("content_key"))
    ).dropDuplicates([join_key])
    assignments_df = plan.index.select(
        F.struct("doc_id", "content_key").alias(join_key), "shard", "slot"
    )
    # Without the checkpoint, the join would reuse the partitioning by join key, and a skewed key could not be split.
    assigned_df = assignments_df.join(
        workspace.materialize(deduped_df.drop("shard", "slot")), join_key
    ).drop(join_key)
    output_df = assigned_df.withColumn(
        "stretch", integer_divide(F.col("slot"), F.lit(rows_per_file))
    )
    sorted_df = output_df.repartition("shard", "stretch").sortWithinPartitions(
        "shard", "stretch", "slot"
    )
    sorted_df.write.partitionBy("shard", "stretch").parquet(
        staging_path := workspace.make_staging_path(output_dir)
    )
    workspace.publish(spark, staging_path, output_dir)
    return plan
