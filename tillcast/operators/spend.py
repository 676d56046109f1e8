"""Per-customer spend aggregates: monthly totals, min/max statistics, seasonal spend and tenure averages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.defaults import SPEND_THRESHOLD
from tillcast.functions.amounts import Amount, exceeds, net_sum, ratio
from tillcast.functions.months import in_month, month_diff, month_of, shift_month
from tillcast.operators.history import Snapshot, attributable_lines, history

SPEND_STATS = (
    "total_max",
    "total_min",
    "total_sum",
    "price_max",
    "price_min",
    "price_sum",
)
PURCHASE_SPAN = ("first_purchase", "last_purchase")

# Metric name -> (source column, aggregate function). The same function merges partial aggregates, e.g. across months.
_LINE_AGGREGATES = {
    "total_max": ("total", F.max),
    "total_min": ("total", F.min),
    "total_sum": ("total", net_sum),
    "price_max": ("price", F.max),
    "price_min": ("price", F.min),
    "price_sum": ("price", net_sum),
    "first_purchase": ("order_date", F.min),
    "last_purchase": ("order_date", F.max),
}


def line_aggregates(*metrics: str) -> list[Column]:
    """Return order-line aggregate expressions for the given ``SPEND_STATS`` or ``PURCHASE_SPAN`` metrics."""
    return [
        _LINE_AGGREGATES[name][1](_LINE_AGGREGATES[name][0]).alias(name)
        for name in metrics
    ]


def merge_partial_aggregates(*metrics: str, only: Column | None = None) -> list[Column]:
    """Return expressions that merge :func:`line_aggregates` results, optionally limited to rows matching ``only``."""
    input_cols = {
        name: F.col(name) if only is None else F.when(only, F.col(name))
        for name in metrics
    }
    return [
        _LINE_AGGREGATES[name][1](column).alias(name)
        for name, column in input_cols.items()
    ]


def monthly_spend(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate net ``spend`` and any ``extra_aggs`` by customer and active ``month`` (truncated to its first day)."""
    by_month = attributable_lines(lines).groupBy(
        "customer_id", month_of("order_date").alias("month")
    )
    return by_month.agg(net_sum("total").alias("spend"), *extra_aggs)


def spend_stats(lines: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return the max, min and sum of line total and unit price for each customer."""
    return (
        history(lines, snapshot)
        .groupBy("customer_id")
        .agg(*line_aggregates(*SPEND_STATS))
    )


def season_column(year_month: str) -> str:
    """Return the spend column name for the given month."""
    return f"spend_{year_month.replace('-', '_')}"


def same_month_in_prior_years(target_month: str, years: int = 2) -> list[str]:
    """Return the same calendar month as ``target_month`` in each prior year, oldest first."""
    return [
        shift_month(target_month, -12 * years_ago) for years_ago in range(years, 0, -1)
    ]


def season_sums(months: Sequence[str]) -> list[Column]:
    """Return order-line aggregate expressions for net spend in each of the given months."""
    return [
        net_sum("total", in_month("order_date", month)).alias(season_column(month))
        for month in months
    ]


def seasonal_spend(
    lines: DataFrame, snapshot: Snapshot, months: Sequence[str]
) -> DataFrame:
    """Return each customer's net spend in the given months as ``spend_<yyyy>_<mm>``, with 0 for inactive months."""
    return history(lines, snapshot).groupBy("customer_id").agg(*season_sums(months))


def prior_year_spend(lines: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return each customer's net spend in the month one year before the snapshot month."""
    month = shift_month(snapshot.year_month, -12)
    return seasonal_spend(lines, snapshot, [month]).withColumnRenamed(
        season_column(month), "prior_year_spend"
    )


def first_last_purchase(lines: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return each customer's first and last order timestamps, and their total net spend as ``monetary``."""
    by_customer = history(lines, snapshot).groupBy("customer_id")
    return by_customer.agg(
        *line_aggregates(*PURCHASE_SPAN), net_sum("total").alias("monetary")
    )


def tenure_columns(cutoff: Column, monetary_col: str = "monetary") -> dict[str, Column]:
    """Return expressions for tenure in months and mean monthly spend.

    Tenure runs from the first purchase to the last purchase (``live``) or to the cutoff (``all``).
    Both denominators include the start and end months, so ``all_mean`` includes the cutoff month.
    """
    live_month = month_diff("last_purchase", "first_purchase")
    all_month = month_diff(cutoff, "first_purchase")
    return {
        "live_month": live_month,
        "all_month": all_month,
        "live_mean": ratio(monetary_col, live_month + 1),
        "all_mean": ratio(monetary_col, all_month + 1),
    }


def tenure_means(lines: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return each customer's first and last purchase with the metrics from :func:`tenure_columns`."""
    return (
        first_last_purchase(lines, snapshot)
        .withColumns(tenure_columns(snapshot.cutoff))
        .drop("monetary")
    )


def over_threshold_months(
    lines: DataFrame, snapshot: Snapshot, threshold: Amount = SPEND_THRESHOLD
) -> DataFrame:
    """Return each customer's count of months with net spend above the threshold, and their active span in months."""
    return (
        monthly_spend(history(lines, snapshot))
        .groupBy("customer_id")
        .agg(
            F.count_if(exceeds("spend", threshold)).cast("int").alias("over_count"),
            month_diff(F.max("month"), F.min("month")).alias("live_month"),
        )
    )


def over_rate() -> Column:
    """Return the share of above-threshold months in the active span; the denominator includes inactive months."""
    return ratio("over_count", F.col("live_month") + 1)


def over_threshold_rate(
    lines: DataFrame, snapshot: Snapshot, threshold: Amount = SPEND_THRESHOLD
) -> DataFrame:
    """Return :func:`over_threshold_months` with an added :func:`over_rate` column."""
    return over_threshold_months(lines, snapshot, threshold).withColumn(
        "over_rate", over_rate()
    )
