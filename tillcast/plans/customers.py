"""Jobs that compute customer metrics as of a target month: labels, spend, RFM segments and lifetime value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillcast.defaults import (
    PROFIT_MARGIN,
    SPEND_THRESHOLD,
    TARGET_MONTH,
    TRAILING_MONTHS,
)
from tillcast.functions.amounts import Amount
from tillcast.functions.months import month_key
from tillcast.operators import history, labels, lifetime, panel, rfm, spend, splits
from tillcast.operators.history import Snapshot, Split
from tillcast.sources.tables import ORDER_LINES, TRANSACTION_SCHEMA
from tillcast.workspace import materialize


def _build_splits(target_month: str) -> list[Split]:
    return [Split.month_ahead(target_month), Split.year_over_year(target_month)]


def temporal_split(
    spark: SparkSession, data_dir: str, *, target_month: str = TARGET_MONTH
) -> DataFrame:
    """Summarize the size and overlap of the training and scoring histories, both expanding and trailing."""
    return splits.split_summary(
        ORDER_LINES.read(spark, data_dir), _build_splits(target_month)
    )


def split_histories(
    spark: SparkSession, data_dir: str, *, target_month: str = TARGET_MONTH
) -> DataFrame:
    """Return the order lines of the four training and scoring histories, tagged with scheme and snapshot."""
    lines = ORDER_LINES.read(spark, data_dir).select(*TRANSACTION_SCHEMA.names)
    return splits.temporal_split(lines, _build_splits(target_month))


def eligible_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    target_month: str = TARGET_MONTH,
    lookback: int | None = TRAILING_MONTHS,
) -> DataFrame:
    """Return the customers with at least one order line in the lookback window."""
    return history.eligible_customers(
        ORDER_LINES.read(spark, data_dir), Snapshot(target_month, lookback)
    )


def monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net spend for each customer and month with at least one order line."""
    monthly = spend.monthly_spend(ORDER_LINES.read(spark, data_dir))
    return monthly.select(
        "customer_id", month_key("month").alias("year_month"), "spend"
    )


def spend_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    target_month: str = TARGET_MONTH,
    threshold: Amount = SPEND_THRESHOLD,
) -> DataFrame:
    """Label whether each existing customer spent above the threshold, for both snapshots of each history scheme."""
    snapshots = [
        snapshot for split in _build_splits(target_month) for snapshot in split
    ]
    return labels.spend_label(ORDER_LINES.read(spark, data_dir), snapshots, threshold)


def spend_stats(
    spark: SparkSession, data_dir: str, *, target_month: str = TARGET_MONTH
) -> DataFrame:
    """Return the max, min and sum of line total and unit price for each customer before the target month."""
    return spend.spend_stats(ORDER_LINES.read(spark, data_dir), Snapshot(target_month))


def seasonal_spend(
    spark: SparkSession,
    data_dir: str,
    *,
    target_month: str = TARGET_MONTH,
    months: Sequence[str] = (),
) -> DataFrame:
    """Return each customer's net spend in ``months``, by default the target calendar month in the two prior years."""
    months = months or spend.same_month_in_prior_years(target_month)
    return spend.seasonal_spend(
        ORDER_LINES.read(spark, data_dir), Snapshot(target_month), months
    )


def prior_year_spend(
    spark: SparkSession, data_dir: str, *, target_month: str = TARGET_MONTH
) -> DataFrame:
    """Return spend one year before the target month for each customer active in the last 12 months."""
    return spend.prior_year_spend(
        ORDER_LINES.read(spark, data_dir), Snapshot(target_month, TRAILING_MONTHS)
    )


def tenure_means(
    spark: SparkSession, data_dir: str, *, target_month: str = TARGET_MONTH
) -> DataFrame:
    """Return each customer's first and last purchase, and mean monthly spend over their active span and full tenure."""
    return spend.tenure_means(ORDER_LINES.read(spark, data_dir), Snapshot(target_month))


def over_threshold_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    target_month: str = TARGET_MONTH,
    threshold: Amount = SPEND_THRESHOLD,
) -> DataFrame:
    """Return how often each customer's monthly spend exceeded the threshold in the last 12 months."""
    snapshot = Snapshot(target_month, TRAILING_MONTHS)
    return spend.over_threshold_rate(
        ORDER_LINES.read(spark, data_dir), snapshot, threshold
    )


def monthly_line_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics of line totals, prices and quantities for each customer and month."""
    monthly = panel.monthly_stats(ORDER_LINES.read(spark, data_dir))
    return monthly.select(
        "customer_id", month_key("month").alias("year_month"), *panel.MONTHLY_STATS
    )


def rfm_scores(
    spark: SparkSession, data_dir: str, *, target_month: str = TARGET_MONTH
) -> DataFrame:
    """Return each customer's exact recency, frequency and monetary quintiles, and the resulting three-digit segment."""
    return rfm.rfm_scores(
        rfm.rfm_base(ORDER_LINES.read(spark, data_dir), Snapshot(target_month))
    )


def rfm_quintile_edges(
    spark: SparkSession, data_dir: str, *, target_month: str = TARGET_MONTH
) -> DataFrame:
    """Return exact RFM quintile boundaries for the last 12 months, flagging buckets collapsed by ties."""
    return rfm.quintile_edges(
        rfm.rfm_base(
            ORDER_LINES.read(spark, data_dir), Snapshot(target_month, TRAILING_MONTHS)
        )
    )


def rfm_segment_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    target_month: str = TARGET_MONTH,
    threshold: Amount = SPEND_THRESHOLD,
) -> DataFrame:
    """Return each RFM segment's size, historical value and count of above-threshold customers in the target month."""
    return rfm.segment_summary(
        ORDER_LINES.read(spark, data_dir), Snapshot(target_month), threshold
    )


def rfm_segment_migration(
    spark: SparkSession, data_dir: str, *, target_month: str = TARGET_MONTH
) -> DataFrame:
    """Return year-over-year transitions between RFM segments, including customers present in only one snapshot."""
    return rfm.segment_migration(
        ORDER_LINES.read(spark, data_dir), Split.year_over_year(target_month)
    )


def snapshot_shift(
    spark: SparkSession, data_dir: str, *, target_month: str = TARGET_MONTH
) -> DataFrame:
    """Return each RFM measure's distribution drift from the prior-year training snapshot to the scoring snapshot."""
    return rfm.snapshot_shift(
        ORDER_LINES.read(spark, data_dir), Split.year_over_year(target_month)
    )


def customer_lifetime_value(
    spark: SparkSession,
    data_dir: str,
    *,
    target_month: str = TARGET_MONTH,
    margin: float = PROFIT_MARGIN,
) -> DataFrame:
    """Compute each customer's lifetime value from order value, purchase frequency, margin and overall churn rate."""
    customers = rfm.rfm_base(
        ORDER_LINES.read(spark, data_dir), Snapshot(target_month)
    ).drop("recency")
    return lifetime.customer_lifetime_value(materialize(customers), margin)


def lifetime_value_tiers(
    spark: SparkSession,
    data_dir: str,
    *,
    target_month: str = TARGET_MONTH,
    margin: float = PROFIT_MARGIN,
) -> DataFrame:
    """Summarize the distribution of lifetime value and target-month spend across five value tiers."""
    customers = rfm.rfm_with_next_spend(
        ORDER_LINES.read(spark, data_dir), Snapshot(target_month)
    )
    return lifetime.lifetime_value_tiers(customers, margin)


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    target_month: str = TARGET_MONTH,
    margin: float = PROFIT_MARGIN,
) -> DataFrame:
    """Return each customer's RFM segment and lifetime value for campaign planning."""
    cltv_df = lifetime.customer_lifetime_value(
        rfm_scores(spark, data_dir, target_month=target_month), margin
    )
    return cltv_df.select(
        "customer_id", *rfm.MEASURES, "rfm_score", "avg_order_value", "cltv"
    )
