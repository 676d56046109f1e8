"""Target labels: whether an existing customer's net spend in a month exceeded the threshold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.defaults import SPEND_THRESHOLD
from tillcast.functions.amounts import (
    Amount,
    exceeds,
    fill_zero,
    net_sum,
    threshold_flag,
)
from tillcast.functions.months import (
    YEAR_MONTH,
    day_of_next_month,
    month_key,
    month_start,
)
from tillcast.operators.history import Snapshot, snapshot_lines
from tillcast.operators.lookups import fan_out
from tillcast.operators.spend import monthly_spend


def spend_label(
    lines: DataFrame, snapshots: Sequence[Snapshot], threshold: Amount = SPEND_THRESHOLD
) -> DataFrame:
    """Compute target-month ``total`` and ``label`` for every customer with history, for all snapshots in one pass."""
    indexed_snapshots = list(enumerate(snapshots))
    customers = (
        snapshot_lines(lines, snapshots)
        .groupBy("customer_id")
        .agg(
            *[
                F.bool_or(snapshot.covers()).alias(f"eligible_{i}")
                for i, snapshot in indexed_snapshots
            ],
            *[
                net_sum("total", snapshot.targets()).alias(f"total_{i}")
                for i, snapshot in indexed_snapshots
            ],
        )
    )
    cases = [
        (
            F.col(f"eligible_{i}"),
            {
                "scheme": s.scheme,
                "year_month": s.year_month,
                "total": F.col(f"total_{i}"),
            },
        )
        for i, s in indexed_snapshots
    ]
    label = threshold_flag("total", threshold).alias("label")
    return fan_out(customers, cases).select(
        "scheme", "year_month", "customer_id", "total", label
    )


def with_outcomes(
    predictions: DataFrame, lines: DataFrame, threshold: Amount = SPEND_THRESHOLD
) -> DataFrame:
    """Join the ground-truth ``label`` to the predictions on ``customer_id`` and ``target_month``.

    Only lines from the first through the last predicted month are aggregated.
    """
    valid_predictions = predictions.filter(
        F.col("target_month").rlike(rf"\A{YEAR_MONTH.pattern}\z")
    )
    first, last = valid_predictions.agg(
        F.min("target_month"), F.max("target_month")
    ).first()
    order_date = F.col("order_date")
    in_range = (
        (order_date >= month_start(first)) & (order_date < month_start(last, 1))
        if first
        else F.lit(False)
    )
    high_spend = monthly_spend(lines.filter(in_range)).filter(
        exceeds("spend", threshold)
    )
    positives = high_spend.select(
        "customer_id", month_key("month").alias("target_month"), F.lit(1).alias("label")
    )
    return predictions.join(
        positives, ["customer_id", "target_month"], "left"
    ).withColumn("label", fill_zero("label"))


def late_label_changes(
    lines: DataFrame, threshold: Amount = SPEND_THRESHOLD, closing_day: int = 2
) -> DataFrame:
    """Return the customer-months where late-arriving lines change the label between the early and final views.

    A month's early view contains the lines loaded before ``closing_day`` of the next month. A view's label is null if
    it has no earlier lines for the customer, who would not have been eligible for labelling.
    """
    is_early = F.col("loaded_at") < day_of_next_month("order_date", closing_day)
    monthly = monthly_spend(
        lines,
        net_sum("total", is_early).alias("early_total"),
        F.count_if(~is_early).alias("late_lines"),
        F.min("loaded_at").alias("first_loaded"),
    )
    earlier_months = (
        Window.partitionBy("customer_id")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history_first_loaded = F.min("first_loaded").over(earlier_months)
    has_early_history = history_first_loaded < day_of_next_month("month", closing_day)
    labelled = monthly.select(
        "customer_id",
        month_key("month").alias("year_month"),
        "early_total",
        F.col("spend").alias("final_total"),
        F.when(has_early_history, threshold_flag("early_total", threshold)).alias(
            "early_label"
        ),
        F.when(
            history_first_loaded.isNotNull(), threshold_flag("spend", threshold)
        ).alias("final_label"),
        "late_lines",
    )
    return labelled.filter(~F.col("early_label").eqNullSafe(F.col("final_label")))
