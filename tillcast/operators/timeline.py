"""Point-in-time metrics for every monthly cutoff in a range, computed in one pass over the order lines.

A customer's history changes only in their active months, so cumulative metrics are computed for those months and
forward-filled to later cutoffs. This avoids re-aggregating the order lines for each cutoff.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillcast.defaults import SPEND_THRESHOLD, TRAILING_MONTHS
from tillcast.functions.amounts import (
    MONEY,
    Amount,
    exceeds,
    fill_zero,
    ratio,
    threshold_flag,
)
from tillcast.functions.months import (
    elapsed_days,
    month_at,
    month_index,
    month_key,
    month_number,
    month_of,
    shift_month,
)
from tillcast.operators.history import history_expanding
from tillcast.operators.lifetime import with_repeat_rates
from tillcast.operators.lookups import fan_out, join_features
from tillcast.operators.spend import SPEND_STATS, line_aggregates, monthly_spend


def _customer_month_window() -> WindowSpec:
    return Window.partitionBy("customer_id").orderBy("month_no")


def _history_through_month(lines: DataFrame, last: str) -> DataFrame:
    return history_expanding(lines, shift_month(last, 1))


def _with_month_index(monthly: DataFrame) -> DataFrame:
    return monthly.withColumn("month_no", month_index("month"))


def _latest_activity_at_cutoffs(monthly: DataFrame, first: str, last: str) -> DataFrame:
    """Return each customer's latest active month before every ``cutoff_no`` in the range.

    ``target_spend`` is the customer's spend in the cutoff month.
    """
    intervals = monthly.withColumns(
        {
            "next_no": F.lead("month_no").over(_customer_month_window()),
            "next_spend": F.lead("spend").over(_customer_month_window()),
        }
    )
    start = F.greatest(F.col("month_no") + 1, F.lit(month_number(first)))
    end = F.least("next_no", F.lit(month_number(last)))
    forward_filled = intervals.filter(start <= end).withColumn(
        "cutoff_no", F.explode(F.sequence(start, end))
    )
    is_active_in_target = F.col("cutoff_no") == F.col("next_no")
    return forward_filled.withColumn(
        "target_spend", fill_zero(F.when(is_active_in_target, F.col("next_spend")))
    )


def _year_month() -> Column:
    return month_key(month_at("cutoff_no")).alias("year_month")


def rolling_snapshots(
    lines: DataFrame, first: str, last: str, threshold: Amount = SPEND_THRESHOLD
) -> DataFrame:
    """Return spend statistics, recency, frequency and label at each cutoff for every customer with prior history."""
    lines = _history_through_month(lines, last)
    by_order = lines.filter(F.col("order_id").isNotNull()).groupBy(
        "customer_id", "order_id"
    )
    new_order_counts = (
        by_order.agg(month_of(F.min("order_date")).alias("month"))
        .groupBy("customer_id", "month")
        .count()
    )
    monthly = monthly_spend(lines, *line_aggregates(*SPEND_STATS, "last_purchase"))
    monthly = _with_month_index(
        join_features(monthly, new_order_counts, keys=["customer_id", "month"])
    )

    cumulative_window = _customer_month_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative_cols = {"frequency": fill_zero(F.sum("count").over(cumulative_window))}
    for measure in ("total", "price"):
        cumulative_cols[f"{measure}_max"] = F.max(f"{measure}_max").over(
            cumulative_window
        )
        cumulative_cols[f"{measure}_min"] = F.min(f"{measure}_min").over(
            cumulative_window
        )
        cumulative_cols[f"{measure}_sum"] = (
            F.sum(f"{measure}_sum").over(cumulative_window).cast(MONEY)
        )
    return _latest_activity_at_cutoffs(
        monthly.withColumns(cumulative_cols), first, last
    ).select(
        "customer_id",
        _year_month(),
        *SPEND_STATS,
        elapsed_days(
            F.col("last_purchase"), month_at("cutoff_no").cast("timestamp_ntz")
        ).alias("recency"),
        "frequency",
        threshold_flag("target_spend", threshold).alias("label"),
    )


def repeat_churn_trend(
    lines: DataFrame, first: str, last: str, trailing_months: int = TRAILING_MONTHS
) -> DataFrame:
    """Return repeat and churn rates at each cutoff for both expanding and trailing windows.

    A window has at least two distinct orders if and only if its min and max order IDs differ, which avoids a
    distinct count. For each active month, ``repeat_since`` is the latest start month of a window that contains at
    least two of the customer's orders.
    """
    order_id_bounds = [
        F.min("order_id").alias("low_id"),
        F.max("order_id").alias("high_id"),
    ]
    monthly = _with_month_index(
        monthly_spend(history_expanding(lines, last), *order_id_bounds)
    )
    preceding_window = _customer_month_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    month_with_order = F.when(
        F.col("low_id").isNotNull(), F.struct("month_no", "low_id")
    )
    repeat_start_month = F.when(
        F.col("low_id") != F.col("high_id"), F.col("month_no")
    ).when(F.col("low_id") != F.col("previous.low_id"), F.col("previous.month_no"))
    monthly = monthly.withColumn(
        "previous", F.last(month_with_order, ignorenulls=True).over(preceding_window)
    )
    monthly = monthly.withColumn(
        "repeat_since", F.max(repeat_start_month).over(_customer_month_window())
    )

    window_start = F.col("cutoff_no") - trailing_months
    schemes = [
        (
            F.lit(True),
            {"scheme": "expanding", "repeats": F.col("repeat_since").isNotNull()},
        ),
        (
            F.col("month_no") >= window_start,
            {"scheme": "trailing", "repeats": F.col("repeat_since") >= window_start},
        ),
    ]
    counts = (
        fan_out(_latest_activity_at_cutoffs(monthly, first, last), schemes)
        .groupBy("scheme", "cutoff_no")
        .agg(
            F.count("*").alias("customers"),
            F.count_if("repeats").alias("repeat_customers"),
        )
    )
    return with_repeat_rates(
        counts.select("scheme", _year_month(), "customers", "repeat_customers")
    )


def label_rates(
    lines: DataFrame, first: str, last: str, thresholds: Sequence[int]
) -> DataFrame:
    """Return the label's class balance by month and threshold, among customers with prior history."""
    spend = F.col("target_spend")
    threshold_counts = [
        F.struct(
            F.lit(threshold).alias("threshold"),
            F.count("*").alias("customers"),
            F.count_if(exceeds(spend, threshold)).alias("positives"),
            F.count_if(spend == threshold).alias("at_threshold"),
        )
        for threshold in thresholds
    ]
    eligible = _latest_activity_at_cutoffs(
        _with_month_index(monthly_spend(_history_through_month(lines, last))),
        first,
        last,
    )
    monthly_counts = eligible.groupBy("cutoff_no").agg(
        F.array(*threshold_counts).alias("outcomes")
    )
    label_counts = monthly_counts.select(_year_month(), F.inline("outcomes"))
    return label_counts.withColumn("positive_rate", ratio("positives", "customers"))


def label_persistence(
    lines: DataFrame,
    first: str,
    last: str,
    threshold: Amount = SPEND_THRESHOLD,
    max_lag: int = TRAILING_MONTHS,
) -> DataFrame:
    """Cross-tabulate customers by whether spend exceeded the threshold in each month and ``lag_months`` earlier.

    Customers with the same pattern of above-threshold months are pre-aggregated before exploding by lag.
    """
    high_spend_month = F.when(exceeds("spend", threshold), F.col("month_no"))
    monthly = _with_month_index(monthly_spend(_history_through_month(lines, last)))
    monthly = monthly.withColumn(
        "high_months",
        F.collect_list(high_spend_month).over(
            _customer_month_window().rangeBetween(1 - max_lag, 0)
        ),
    )
    pattern_counts = (
        _latest_activity_at_cutoffs(monthly, first, last)
        .groupBy(
            "cutoff_no",
            "high_months",
            exceeds("target_spend", threshold).alias("target_high"),
        )
        .count()
        .withColumn("lag_months", F.explode(F.sequence(F.lit(1), F.lit(max_lag))))
    )
    is_earlier_high = F.array_contains(
        "high_months", F.col("cutoff_no") - F.col("lag_months")
    )
    is_target_high = F.col("target_high")
    cell_conditions = {
        "both_high": is_earlier_high & is_target_high,
        "earlier_only": is_earlier_high & ~is_target_high,
        "target_only": ~is_earlier_high & is_target_high,
        "neither_high": ~is_earlier_high & ~is_target_high,
    }
    counts = [
        fill_zero(F.sum(F.when(condition, F.col("count")))).alias(name)
        for name, condition in cell_conditions.items()
    ]
    persistence = ratio("both_high", F.col("both_high") + F.col("earlier_only")).alias(
        "persistence"
    )
    by_lag = pattern_counts.groupBy("cutoff_no", "lag_months").agg(*counts)
    return by_lag.select(_year_month(), "lag_months", *cell_conditions, persistence)
