"""Mergeable, bounded-size sketches: HyperLogLog for distinct counts, Greenwald-Khanna for quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions.amounts import fill_zero

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
REGISTER_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000


def distinct_sketch(value_col: str) -> Column:
    """Aggregate non-null values into an HLL sketch. Values are hashed first because the sketch skips empty strings."""
    return F.hll_sketch_agg(
        F.when(F.col(value_col).isNotNull(), F.xxhash64(value_col)), REGISTER_BITS
    )


def estimate_distinct_count(sketch_col: str) -> Column:
    """Merge HLL sketches and estimate the overall distinct count, or return 0 if there are none.

    The self-union makes the estimate depend only on the registers, not on input order.
    """
    merged = F.hll_union_agg(sketch_col)
    return fill_zero(F.hll_sketch_estimate(F.hll_union(merged, merged)))


def quantile_sketch(value_col: Column, probabilities: Sequence[float]) -> Column:
    """Aggregate non-null values into an array of approximate quantiles at the given probabilities."""
    probability_array = F.expr(
        f"array({', '.join(f'{float(p)!r}D' for p in probabilities)})"
    )
    return F.percentile_approx(value_col, probability_array, QUANTILE_ACCURACY)
