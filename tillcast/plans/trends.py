"""Trend jobs computed at each monthly cutoff from ``first_month`` through ``last_month``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillcast.defaults import FIRST_BACKFILL_MONTH, SPEND_THRESHOLD, TARGET_MONTH
from tillcast.functions.amounts import Amount
from tillcast.functions.months import shift_month
from tillcast.operators import timeline
from tillcast.sources.outputs import overwrite_month_partitions
from tillcast.sources.tables import ORDER_LINES
from tillcast.workspace import resolve_job_folder


def rolling_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: str = FIRST_BACKFILL_MONTH,
    last_month: str = TARGET_MONTH,
    threshold: Amount = SPEND_THRESHOLD,
    output_dir: str | None = None,
) -> DataFrame:
    """Build a multi-month training table of point-in-time features and labels, partitioned by ``year_month``.

    To backfill specific months, rerun with that range and the same ``output_dir``. Other partitions are unchanged.
    """
    snapshots = timeline.rolling_snapshots(
        ORDER_LINES.read(spark, data_dir), first_month, last_month, threshold
    )
    return overwrite_month_partitions(
        snapshots,
        f"{resolve_job_folder(spark, 'rolling-snapshots', output_dir)}/snapshots",
    )


def repeat_churn_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: str = FIRST_BACKFILL_MONTH,
    last_month: str = TARGET_MONTH,
) -> DataFrame:
    """Compute repeat and churn rates for lifetime value at each cutoff, over expanding and 12-month windows."""
    return timeline.repeat_churn_trend(
        ORDER_LINES.read(spark, data_dir), first_month, last_month
    )


def label_rate_by_threshold(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: str = FIRST_BACKFILL_MONTH,
    last_month: str = TARGET_MONTH,
    thresholds: Sequence[int] = (0, 100, 200, 300, 500, 1000),
) -> DataFrame:
    """Compute the class balance of the spend label for each month and threshold."""
    return timeline.label_rates(
        ORDER_LINES.read(spark, data_dir), first_month, last_month, thresholds
    )


def seasonal_label_persistence(
    spark: SparkSession,
    data_dir: str,
    *,
    last_month: str = TARGET_MONTH,
    threshold: Amount = SPEND_THRESHOLD,
) -> DataFrame:
    """Measure how well high spend at lags of 1 to 12 months predicts high spend in each of the last 13 months."""
    lines = ORDER_LINES.read(spark, data_dir)
    return timeline.label_persistence(
        lines, shift_month(last_month, -12), last_month, threshold
    )
