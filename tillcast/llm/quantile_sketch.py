"""Mergeable quantile sketches, stored as rows of counts per logarithmic bucket.

Implements DDSketch (Masson, Rim and Lee, 2019). Quantiles are accurate to within ``RELATIVE_ERROR``. Sketches merge by
summing their counts and are independent of row order and partitioning. Sketch size is bounded by the range of the
values rather than their number: about 115 buckets per order of magnitude.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01

_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(df: DataFrame, value: Column, keys: Sequence[str]) -> DataFrame:
    """Build ``bucket, count`` rows per group from non-negative values. Nulls are skipped; zeros go to the null bucket."""
    bucket = F.ceil(F.log(value) / math.log(_GAMMA)).cast("int")
    return df.filter(value.isNotNull()).groupBy(*keys, bucket.alias("bucket")).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches into one per group, for example to roll up finer groups or combine batches."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def blend(
    sketches: DataFrame,
    keys: Sequence[str],
    priors: DataFrame,
    prior_keys: Sequence[str],
    weight: float,
) -> DataFrame:
    """Merge each group's sketch with its parent group's, joined on ``prior_keys`` and scaled to a count of ``weight``."""
    scaled_count = (
        F.col("count") * weight / F.sum("count").over(Window.partitionBy(*prior_keys))
    )
    scaled = priors.select(
        F.struct(*prior_keys).alias("wider"), "bucket", scaled_count.alias("count")
    )
    pseudocounts = (
        sketches.select(*keys)
        .distinct()
        .join(scaled, F.struct(*prior_keys) == F.col("wider"))
        .drop("wider")
    )
    return merge(sketches.unionByName(pseudocounts), keys)


def quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's ``count`` and, for each named probability, the lowest value at which the CDF reaches it."""
    window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(window.orderBy(F.asc_nulls_first("bucket"))) / F.sum(
        "count"
    ).over(window)
    bucket_value = F.coalesce(
        2 * F.pow(F.lit(_GAMMA), "bucket") / (_GAMMA + 1), F.lit(0.0)
    )
    estimates = [
        F.min(F.when(F.col("reached") >= p, bucket_value)).alias(name)
        for name, p in probabilities.items()
    ]
    return (
        sketches.withColumn("reached", cdf)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"), *estimates)
    )
