"""Exact quantiles and quantile buckets.

Spark's exact ``percentile`` holds a group's distinct values in one buffer, and a full sort would shuffle every value.
These operators use histogram-based selection instead. A histogram with map-side aggregation identifies the bins that
contain the target positions. Those bins are subdivided recursively until each holds few rows or one distinct value,
and only their values are shuffled and sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.defaults import QUINTILES
from tillcast.functions.amounts import sum_columns, ratio, integer_divide
from tillcast.operators.lookups import BROADCAST_ROWS, with_group_values
from tillcast.workspace import materialize, materialize_with_metrics

# Bins per power of two in the initial histogram, and sub-bins per bin in each refinement pass.
BINS_PER_OCTAVE, FINER_BINS = 64, 1024

# A bin with at most this many rows is small enough to sort without further refinement.
NARROW_ROWS = 10_000


def _coarse_bin(value: Column) -> Column:
    """Return a monotonic log-scale bin index, which does not require knowing the value range."""
    double_value = value.cast("double")
    biased_exponent = F.log2(F.abs(double_value)) + 1075
    return F.coalesce(
        F.signum(double_value) * F.rint(biased_exponent * BINS_PER_OCTAVE), F.lit(0.0)
    )


def _finer_bin(value: Column) -> Column:
    """Return a monotonic linear sub-bin index that separates the parent bin's ``low`` and ``high`` values."""
    return F.rint(
        ratio(value - F.col("low"), F.col("high") - F.col("low")) * FINER_BINS
    )


def _cut_range(num_buckets: int) -> tuple[Column, Column]:
    """Return the first and last cut points that depend on the ``copies`` rows beginning at position ``start``.

    Positions run from 0 to ``last``. The rows occupy positions start to end - 1, so they are adjacent to every cut
    point strictly between start - 1 and end.
    """
    start, last = F.col("start"), F.col("last")
    end = start + F.col("copies")
    first_cut = (
        F.when(start == 0, 0)
        .otherwise(integer_divide((start - 1) * num_buckets, last) + 1)
        .cast("int")
    )
    return first_cut, F.when(end > last, num_buckets).otherwise(
        integer_divide(end * num_buckets - 1, last)
    ).cast("int")


def _filter_adjacent_to_cuts(
    counts: DataFrame, order_col: str, num_buckets: int
) -> DataFrame:
    """Keep the counts adjacent to a cut point, replacing the parent bin's ``start`` with each row's start position."""
    cumulative_count = F.sum("copies").over(
        Window.partitionBy("key", "start").orderBy(order_col)
    )
    first_cut, last_cut = _cut_range(num_buckets)
    return counts.withColumn(
        "start", F.col("start") + cumulative_count - F.col("copies")
    ).filter(first_cut <= last_cut)


def _find_candidate_bins(values: DataFrame, num_buckets: int) -> DataFrame:
    """Return bins adjacent to a cut point, with their row count (``copies``), ``low``, ``high`` and positions."""
    counts = values.groupBy("key", "start", "last", "bin").agg(
        F.count("*").alias("copies"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    last_position = F.coalesce(
        "last", F.sum("copies").over(Window.partitionBy("key")) - 1
    )
    histogram = counts.repartition("key").withColumns(
        {"last": last_position, "outer_start": F.col("start")}
    )
    return _filter_adjacent_to_cuts(histogram, "bin", num_buckets)


def _find_values_near_cuts(values: DataFrame, num_buckets: int) -> DataFrame:
    """Recursively refine the bins around the cut points and return their values.

    The result has columns ``key, start, last, value, copies``, where ``start`` is the bin's start position.
    """
    is_multivalued = F.col("low") != F.col("high")
    needs_split = is_multivalued & (F.col("copies") > NARROW_ROWS)
    bins, metrics = materialize_with_metrics(
        _find_candidate_bins(values, num_buckets),
        mixed=F.count_if(is_multivalued),
        wide=F.count_if(needs_split),
    )
    resolved = bins.filter(~is_multivalued).selectExpr(
        "key", "start", "last", "low AS value", "copies"
    )
    unresolved = (
        F.broadcast(bins.filter(is_multivalued))
        if metrics["mixed"] <= BROADCAST_ROWS
        else bins.filter(is_multivalued)
    )
    candidates = values.selectExpr("key", "start AS outer_start", "bin", "value").join(
        unresolved, ["key", "outer_start", "bin"]
    )
    if not metrics["wide"]:
        return resolved.union(
            candidates.select("key", "start", "last", "value", F.lit(1))
        )
    rebinned = candidates.select(
        "key", "start", "last", "value", _finer_bin(F.col("value")).alias("bin")
    )
    return resolved.union(_find_values_near_cuts(materialize(rebinned), num_buckets))


def exact_quantiles(
    rows: DataFrame, value: str, num_buckets: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact quantiles of each group's non-null values, with one row per ``cut`` from 0 to ``num_buckets``.

    Cut k is interpolated linearly at the 0-based position k * (N - 1) / num_buckets. ``quantile`` is that value as a
    double; ``scaled_quantile`` is that value times ``num_buckets``, which is exact for integers and decimals. ``rows``
    is scanned twice. A value shared by most rows ends up in its own bin and is resolved from the histogram alone.
    """
    values = rows.filter(F.col(value).isNotNull()).select(
        # Wrap the group keys in a struct to make joins null-safe.
        (F.struct(*by) if by else F.lit(0)).alias("key"),
        F.lit(0).cast("bigint").alias("start"),
        F.lit(None).cast("bigint").alias("last"),
        F.col(value).alias("value"),
        _coarse_bin(F.col(value)).alias("bin"),
    )
    candidates = _find_values_near_cuts(values, num_buckets).repartition("key")
    counts = candidates.groupBy("key", "start", "last", "value").agg(
        F.sum("copies").alias("copies")
    )
    neighbours = _filter_adjacent_to_cuts(counts, "value", num_buckets).withColumn(
        "cut", F.explode(F.sequence(*_cut_range(num_buckets)))
    )

    lower, upper = F.min("value"), F.max("value")
    scaled = lower * num_buckets + (upper - lower) * F.max(
        F.col("cut") * F.col("last") % num_buckets
    ).cast("int")
    quantiles = neighbours.groupBy("key", "cut").agg(
        F.when(lower == upper, lower.cast("double"))
        .otherwise(ratio(scaled, F.lit(num_buckets)))
        .alias("quantile"),
        scaled.alias("scaled_quantile"),
    )
    return quantiles.select(
        *[F.col("key")[name].alias(name) for name in by],
        "cut",
        "quantile",
        "scaled_quantile",
    )


def exact_median(rows: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute each group's ``median`` of non-null values, averaging the middle two when the count is even."""
    return (
        exact_quantiles(rows, value, 2, by)
        .filter(F.col("cut") == 1)
        .select(*by, F.col("quantile").alias("median"))
    )


def quantile_edges(
    rows: DataFrame, measures: Sequence[str], num_buckets: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute :func:`exact_quantiles` for several columns in one pass, with the column name in ``measure``."""
    return exact_quantiles(
        rows.unpivot(list(by), list(measures), "measure", "value"),
        "value",
        num_buckets,
        [*by, "measure"],
    )


def apply_edges(
    rows: DataFrame,
    edges: DataFrame,
    measures: Sequence[str],
    buckets: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``<measure>_bucket``: 1 plus the number of inner :func:`quantile_edges` strictly below the value."""
    cuts = range(1, buckets)
    edge_cols = {
        (measure, cut): f"_{measure}_edge_{cut}" for measure in measures for cut in cuts
    }
    pivoted = edges.groupBy(*by).agg(
        *[
            F.max(
                F.when(
                    (F.col("measure") == measure) & (F.col("cut") == cut),
                    F.col("scaled_quantile"),
                )
            ).alias(name)
            for (measure, cut), name in edge_cols.items()
        ]
    )

    def bucketize(measure: str) -> Column:
        return sum_columns(
            [
                (F.col(measure) * buckets > F.col(edge_cols[measure, cut])).cast("int")
                for cut in cuts
            ],
            start=1,
        )

    bucketed = with_group_values(rows, pivoted, by).withColumns(
        {f"{name}_bucket": bucketize(name) for name in measures}
    )
    return bucketed.drop(*edge_cols.values())


def quantile_bucket(
    rows: DataFrame,
    measures: Sequence[str],
    buckets: int = QUINTILES,
    by: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Add ``<measure>_bucket``, using each group's quantiles as bucket edges.

    Equal values share a bucket, so heavy ties leave some buckets empty. With ``strict``, duplicate edges raise
    ``ValueError``.
    """
    if buckets < 2:
        raise ValueError("At least two buckets are needed")
    edges = quantile_edges(rows, measures, buckets, by)
    if strict:
        duplicate = (
            edges.groupBy(*by, "measure", "quantile")
            .count()
            .filter(F.col("count") > 1)
            .first()
        )
        if duplicate:
            raise ValueError(
                f"Quantile edges of {duplicate.measure} coincide at {duplicate.quantile}"
            )
    return apply_edges(rows, edges, measures, buckets, by)


def rank_bucket(rank: Column, group_size: Column, buckets: int = QUINTILES) -> Column:
    """Return the quantile bucket for a rank from 1 to N. The edges follow from N, so no data scan is needed."""
    return sum_columns(
        [
            ((rank - 1) * buckets > (group_size - 1) * cut).cast("int")
            for cut in range(1, buckets)
        ],
        start=1,
    )
