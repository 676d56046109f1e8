"""Cross-validation folds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.defaults import FOLDS, SEED
from tillcast.operators.ranking import ordinal_rank


def stratified_folds(
    labelled: DataFrame,
    folds: int = FOLDS,
    seeds: Sequence[int] = (SEED,),
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``seed, customer_id, label, fold_no`` for each seed and labelled customer, with folds numbered from 1.

    Each class is ordered by a seeded hash of the customer ID and assigned to folds round-robin, so its fold sizes
    differ by at most one and the result is independent of row order and partitioning. Folds are assigned separately
    within each ``by`` group.
    """
    if folds < 2:
        raise ValueError("Cross-validation needs at least two folds")
    seeded = labelled.select(
        F.explode(F.lit(list(seeds))).alias("seed"), *by, "customer_id", "label"
    )
    hashed = seeded.withColumn("draw", F.xxhash64("seed", "customer_id"))
    ranked = ordinal_rank(hashed, ["draw", "customer_id"], by=["seed", *by, "label"])
    return ranked.select(
        *seeded.columns, ((F.col("rank") - 1) % folds + 1).cast("int").alias("fold_no")
    )
