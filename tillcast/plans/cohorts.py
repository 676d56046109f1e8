"""Jobs for acquisition cohort analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.defaults import (
    PROFIT_MARGIN,
    SPEND_THRESHOLD,
    TARGET_MONTH,
    TRAILING_MONTHS,
)
from tillcast.functions.amounts import Amount, ratio
from tillcast.operators import cohorts
from tillcast.operators.history import Snapshot
from tillcast.sources.tables import ORDER_LINES
from tillcast.workspace import materialize


def cohort_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    target_month: str = TARGET_MONTH,
    lookback: int | None = None,
) -> DataFrame:
    """Return cohort, months since first purchase and spend for each customer and active month."""
    return cohorts.cohort_activity(
        ORDER_LINES.read(spark, data_dir), Snapshot(target_month, lookback)
    )


def cohort_features(
    spark: SparkSession, data_dir: str, *, target_month: str = TARGET_MONTH
) -> DataFrame:
    """Return each customer's cohort and the mean offset of their active months from the cohort month."""
    return cohorts.cohort_features(
        cohort_activity(spark, data_dir, target_month=target_month)
    )


def cohort_customer_table(
    spark: SparkSession,
    data_dir: str,
    *,
    target_month: str = TARGET_MONTH,
    lookback: int = TRAILING_MONTHS,
) -> DataFrame:
    """Pivot active customer counts by cohort and months since first purchase, over the last 12 months by default."""
    activity = cohort_activity(
        spark, data_dir, target_month=target_month, lookback=lookback
    )
    return cohorts.cohort_table(activity, lookback)


def cohort_spend_table(
    spark: SparkSession,
    data_dir: str,
    *,
    target_month: str = TARGET_MONTH,
    lookback: int = TRAILING_MONTHS,
    how: cohorts.Aggregate = "mean",
) -> DataFrame:
    """Pivot active customers' monthly spend (mean by default) by cohort and months since first purchase."""
    activity = cohort_activity(
        spark, data_dir, target_month=target_month, lookback=lookback
    )
    return cohorts.cohort_table(activity, lookback, "total_month", how)


def cohort_retention(
    spark: SparkSession, data_dir: str, *, target_month: str = TARGET_MONTH
) -> DataFrame:
    """Return the share of each cohort that purchases again in each subsequent month."""
    return cohorts.cohort_retention(
        cohort_activity(spark, data_dir, target_month=target_month)
    )


def cohort_relative_spend(
    spark: SparkSession,
    data_dir: str,
    *,
    target_month: str = TARGET_MONTH,
    value: str = "total_month",
    aggregates: tuple[str, ...] = ("mean", "median"),
) -> DataFrame:
    """Return mean and median monthly spend by cohort and age, absolute and relative to the cohort's first month."""
    activity = materialize(
        cohort_activity(spark, data_dir, target_month=target_month).select(
            *cohorts.CELL_KEYS, value
        )
    )
    cells = cohorts.cohort_cells(
        activity, **{f"{how}_spend": (value, how) for how in aggregates}
    )
    relative_cols = {
        f"relative_{how}": ratio(
            f"{how}_spend", cohorts.first_month_value(f"{how}_spend")
        )
        for how in aggregates
    }
    return cells.withColumns(relative_cols)


def cohort_cumulative_value(
    spark: SparkSession,
    data_dir: str,
    *,
    target_month: str = TARGET_MONTH,
    margin: float = PROFIT_MARGIN,
) -> DataFrame:
    """Return cumulative spend and cumulative margin per acquired customer, by cohort and age."""
    activity = cohort_activity(spark, data_dir, target_month=target_month)
    return cohorts.cohort_cumulative_value(activity, Snapshot(target_month), margin)


def customer_lifecycle_by_month(
    spark: SparkSession, data_dir: str, *, threshold: Amount = SPEND_THRESHOLD
) -> DataFrame:
    """Summarize each month's active customers by lifecycle status: new, retained, returned or revived.

    This shows which high spenders have the prior history a model needs to score them.
    """
    return cohorts.lifecycle_by_month(ORDER_LINES.read(spark, data_dir), threshold)
