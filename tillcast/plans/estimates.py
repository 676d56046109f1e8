"""Jobs that compute approximate metrics from sketches, for dashboards over very large datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillcast.defaults import FIRST_BACKFILL_MONTH, SPEND_THRESHOLD, TARGET_MONTH
from tillcast.functions.amounts import Amount
from tillcast.operators import approximate
from tillcast.operators.history import Snapshot
from tillcast.operators.labels import with_outcomes
from tillcast.operators.rfm import rfm_base
from tillcast.operators.scores import logged_predictions
from tillcast.sources.outputs import write_table
from tillcast.sources.tables import EPOCH_SCORES, ORDER_LINES
from tillcast.workspace import resolve_job_folder


def approx_rfm_scores(
    spark: SparkSession, data_dir: str, *, target_month: str = TARGET_MONTH
) -> DataFrame:
    """Assign RFM segments using exact measures and approximate quintile boundaries."""
    return approximate.approx_rfm_scores(
        rfm_base(ORDER_LINES.read(spark, data_dir), Snapshot(target_month))
    )


def approx_cohort_retention(
    spark: SparkSession, data_dir: str, *, target_month: str = TARGET_MONTH
) -> DataFrame:
    """Return customer count, retention and approximate distinct order count by cohort and age."""
    return approximate.approx_cohort_retention(
        ORDER_LINES.read(spark, data_dir), Snapshot(target_month)
    )


def approx_trailing_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: str = FIRST_BACKFILL_MONTH,
    last_month: str = TARGET_MONTH,
    lookbacks: Sequence[int] = (1, 3, 6, 12, 24),
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate eligible customer counts for each cutoff and lookback window from one stored sketch per month."""
    sketches = approximate.monthly_customer_sketches(ORDER_LINES.read(spark, data_dir))
    stored_sketches = write_table(
        sketches,
        f"{resolve_job_folder(spark, 'customer-sketches', output_dir)}/sketches",
    )
    return approximate.trailing_customers(
        stored_sketches, first_month, last_month, lookbacks
    )


def approx_spend_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (10, 20, 40, 50, 60, 80, 90, 99),
    threshold: Amount = SPEND_THRESHOLD,
) -> DataFrame:
    """Estimate customer spend quantiles and the threshold's percentile rank for each month."""
    return approximate.approx_spend_quantiles(
        ORDER_LINES.read(spark, data_dir), percents, threshold
    )


def approx_roc_auc(
    spark: SparkSession, data_dir: str, *, threshold: Amount = SPEND_THRESHOLD
) -> DataFrame:
    """Estimate validation ROC AUC for each fold and epoch in the prediction log."""
    validation_predictions = logged_predictions(
        EPOCH_SCORES.read(spark, data_dir), "valid"
    )
    labelled_predictions = with_outcomes(
        validation_predictions, ORDER_LINES.read(spark, data_dir), threshold
    )
    return approximate.approx_roc_auc(
        labelled_predictions, ["target_month", "fold_no", "epoch_no"]
    )
