"""Calibrate ranking scores into probabilities."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.workspace import materialize


def calibrate(calibration_df: DataFrame, scored_df: DataFrame) -> DataFrame:
    """Add ``probability`` to ``scored_df``, calibrated on the ``score`` and 0/1 ``label`` columns of ``calibration_df``.

    Isotonic regression fits a non-decreasing mapping from score to probability. Unseen scores are interpolated between
    their neighbours, or clamped to the nearest endpoint. If ``calibration_df`` is empty, the probability is null.
    """
    score_stats_df = materialize(
        calibration_df.groupBy("score").agg(
            F.avg("label").alias("label"), F.count("*").alias("weight")
        )
    )
    if score_stats_df.isEmpty():
        return scored_df.withColumn("probability", F.lit(None).cast("double"))
    estimator = IsotonicRegression(
        featuresCol="score", weightCol="weight", predictionCol="probability"
    )
    clipped_probability = F.least(F.greatest("probability", F.lit(0.0)), F.lit(1.0))
    return (
        estimator.fit(score_stats_df)
        .transform(scored_df)
        .withColumn("probability", clipped_probability)
    )
