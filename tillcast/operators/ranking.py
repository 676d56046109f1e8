"""Exact ranks and running totals over groups of any size.

A plain window sends a whole group to one task. These operators instead range-partition rows evenly by group and sort
key, rank or sum each partition independently, and combine only the partition totals to compute offsets. Range
boundaries are sampled, so the partitioned rows are checkpointed: totals and rows must use the same partitioning, even
after a retry.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.amounts import fill_zero
from tillcast.operators.lookups import with_group_values
from tillcast.workspace import materialize

# Placeholder group key used when no grouping columns are given.
_GLOBAL_GROUP_KEY = "_everyone"


def _ensure_group_keys(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    return (
        (df, list(by))
        if by
        else (df.withColumn(_GLOBAL_GROUP_KEY, F.lit(True)), [_GLOBAL_GROUP_KEY])
    )


def _sum_before(
    value_col: str, by: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    window = (
        Window.partitionBy(*by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value_col).over(window) - F.col(value_col)


def rank_sorted_runs(
    df: DataFrame, run: str, position: str, by: Sequence[str], rank: str
) -> DataFrame:
    """Number each group's rows from 1 and add ``group_size``.

    The rows must already form sorted runs: ``run`` orders the runs and ``position`` increments by one within each.
    """
    runs = df.groupBy(*by, run).agg(
        F.min(position).alias("first"), F.count("*").alias("length")
    )
    offsets = runs.select(
        *by,
        run,
        (_sum_before("length", by, [run]) - F.col("first") + 1).alias("_offset"),
        F.sum("length").over(Window.partitionBy(*by)).alias("group_size"),
    )
    ranked = with_group_values(df, offsets, [*by, run]).withColumn(
        rank, F.col(position) + F.col("_offset")
    )
    return ranked.drop(run, position, "_offset")


def _is_single_partition(df: DataFrame) -> bool:
    """Check whether adaptive query execution left at most one partition, so no offsets or shuffle are needed."""
    return df.rdd.getNumPartitions() <= 1


def ordinal_rank(
    df: DataFrame,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    rank: str = "rank",
) -> DataFrame:
    """Number each group's rows 1 to N by ``order_by``, which must break all ties, and add N as ``group_size``."""
    df, by = _ensure_group_keys(df, by)
    sorted_df = df.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    indexed = materialize(sorted_df.withColumns(position_cols))
    if _is_single_partition(indexed):
        window = Window.partitionBy(*by, "_slice")
        first_position = F.min("_position").over(window)
        rank_cols = {
            "group_size": F.count("*").over(window),
            rank: F.col("_position") - first_position + 1,
        }
        return (
            indexed.coalesce(1)
            .withColumns(rank_cols)
            .drop("_slice", "_position", _GLOBAL_GROUP_KEY)
        )
    return rank_sorted_runs(indexed, "_slice", "_position", by, rank).drop(
        _GLOBAL_GROUP_KEY
    )


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``<col>_before``, the sum over the group's preceding rows, and ``<col>_total`` for each value column.

    Values must be non-null. ``order_by`` must be unique within a group, so aggregate ties first.
    """
    df, by = _ensure_group_keys(df, by)
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_keys = [*by, "_slice"]

    def sum_over(value_col: str, keys: Sequence[str]) -> Column:
        return F.sum(value_col).over(Window.partitionBy(*keys))

    local_sums, offset_cols = {}, {}
    for value_col in value_cols:
        local_sums[f"{value_col}_before"] = _sum_before(
            value_col, partition_keys, order_by
        )
        local_sums[f"{value_col}_total"] = sum_over(value_col, partition_keys)
        offset_cols[f"_other_{value_col}_before"] = _sum_before(
            value_col, by, ["_slice"]
        )
        offset_cols[f"_other_{value_col}_total"] = sum_over(value_col, by) - F.col(
            value_col
        )
    if _is_single_partition(partitioned):
        return (
            partitioned.coalesce(1)
            .withColumns(local_sums)
            .drop("_slice", _GLOBAL_GROUP_KEY)
        )

    # Only a partition's first and last groups can span partitions, so at most two rows per partition are joined.
    subtotals = partitioned.groupBy(*partition_keys).agg(
        *[F.sum(name).alias(name) for name in value_cols]
    )
    subtotals = subtotals.withColumns(
        {**offset_cols, "_slices": F.count("*").over(Window.partitionBy(*by))}
    )
    offsets = subtotals.filter("_slices > 1").select(*partition_keys, *offset_cols)
    totals = with_group_values(
        partitioned.withColumns(local_sums), offsets, partition_keys
    )
    totals = totals.withColumns(
        {name: F.col(name) + fill_zero(f"_other_{name}") for name in local_sums}
    )
    return totals.drop("_slice", _GLOBAL_GROUP_KEY, *offset_cols)
