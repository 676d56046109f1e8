"""Acquisition cohorts: customers grouped by the month of their first purchase and tracked over time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.defaults import PROFIT_MARGIN, SPEND_THRESHOLD, TRAILING_MONTHS
from tillcast.functions.amounts import MONEY, Amount, exceeds, net_sum, ratio
from tillcast.functions.months import month_diff, month_key
from tillcast.operators.history import Snapshot, history
from tillcast.operators.lookups import join_features
from tillcast.operators.quantiles import exact_median
from tillcast.operators.spend import monthly_spend
from tillcast.workspace import materialize

CELL_KEYS = ("cohort", "gap_month")

Aggregate = str | Callable[[Column], Column]

_AGGREGATES: dict[str, Callable[[Column], Column]] = {
    "count": F.count,
    "nunique": F.count_distinct,
    "sum": F.sum,
    "min": F.min,
    "max": F.max,
    "std": F.stddev_samp,
    "mean": lambda value: ratio(F.sum(value), F.count(value)),
}


def first_purchase_cohort(monthly: DataFrame) -> DataFrame:
    """Add ``cohort`` (the customer's first active month) and ``gap_month`` (months since) to customer-month rows."""
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    return monthly.withColumn("cohort", cohort).withColumn(
        "gap_month", month_diff("month", "cohort")
    )


def cohort_activity(lines: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return one row per customer and active month.

    For a trailing snapshot, the cohort is the first active month within the lookback window.
    """
    return first_purchase_cohort(monthly_spend(history(lines, snapshot))).select(
        "customer_id",
        F.col("month").alias("buy_month"),
        "cohort",
        F.col("spend").alias("total_month"),
        "gap_month",
    )


def cohort_features(activity: DataFrame) -> DataFrame:
    """Return each customer's cohort, active month count and mean ``gap_month``, including the first month's 0."""
    return activity.groupBy("customer_id", "cohort").agg(
        F.count("*").cast("int").alias("active_months"),
        F.avg("gap_month").alias("mean_gap_month"),
    )


def _resolve_aggregate(how: Aggregate) -> Callable[[Column], Column]:
    if callable(how):
        return how
    if how not in _AGGREGATES:
        raise ValueError(
            f"Unknown aggregate {how!r}; pass a function or one of {[*_AGGREGATES, 'median']}"
        )
    return _AGGREGATES[how]


def cohort_cells(activity: DataFrame, **metrics: tuple[str, Aggregate]) -> DataFrame:
    """Return one row per non-empty (cohort, gap) cell, with a column for each ``name=(value column, aggregate)``.

    The aggregate is a function of a column, or one of count, nunique, sum, min, max, std, mean and median.
    """
    aggs = [
        _resolve_aggregate(how)(F.col(value)).alias(name)
        for name, (value, how) in metrics.items()
        if how != "median"
    ]
    if len(aggs) < len(metrics):
        # Computing an exact median takes several passes over the input.
        activity = materialize(activity)
    metric_dfs = [activity.groupBy(*CELL_KEYS).agg(*aggs)] if aggs else []
    metric_dfs += [
        exact_median(activity, value, CELL_KEYS).withColumnRenamed("median", name)
        for name, (value, how) in metrics.items()
        if how == "median"
    ]
    return join_features(*metric_dfs, keys=CELL_KEYS).select(*CELL_KEYS, *metrics)


def first_month_value(metric: str) -> Column:
    """Return the value of ``metric`` in the first month of the row's cohort."""
    return F.max(F.when(F.col("gap_month") == 0, F.col(metric))).over(
        Window.partitionBy("cohort")
    )


def cohort_table(
    activity: DataFrame,
    num_gaps: int,
    value: str = "customer_id",
    how: Aggregate = "count",
) -> DataFrame:
    """Pivot cohorts to columns ``gap_00``, ``gap_01``, ..., filling empty cells with 0. Counts customers by default."""
    cells = cohort_cells(activity, cell=(value, how))
    pivoted = (
        cells.groupBy("cohort")
        .pivot("gap_month", list(range(num_gaps)))
        .agg(F.first("cell"))
        .fillna(0)
    )
    return pivoted.toDF("cohort", *[f"gap_{gap:02d}" for gap in range(num_gaps)])


def cohort_retention(
    activity: DataFrame,
    value: str = "customer_id",
    how: Aggregate = "count",
    name: str = "customers",
) -> DataFrame:
    """Return non-empty cells with ``cohort_size`` (the first-month value) and ``retention`` (the ratio to it)."""
    cells = cohort_cells(activity, **{name: (value, how)}).withColumn(
        "cohort_size", first_month_value(name)
    )
    return cells.withColumn("retention", ratio(name, "cohort_size"))


def cohort_cumulative_value(
    activity: DataFrame, snapshot: Snapshot, margin: float = PROFIT_MARGIN
) -> DataFrame:
    """Return cumulative spend and margin per acquired customer by cohort and age, including inactive months."""
    age_window = Window.partitionBy("cohort").orderBy("gap_month")
    cells = cohort_cells(
        activity, customers=("customer_id", "count"), spend=("total_month", "sum")
    ).select(
        "cohort",
        "spend",
        F.col("gap_month").alias("active_gap"),
        F.coalesce(
            F.lead("gap_month").over(age_window), month_diff(snapshot.cutoff, "cohort")
        ).alias("next_gap"),
        first_month_value("customers").alias("cohort_size"),
        F.sum("spend").over(age_window).cast(MONEY).alias("cumulative_spend"),
    )
    return cells.withColumn(
        "gap_month", F.explode(F.sequence("active_gap", F.col("next_gap") - 1))
    ).select(
        *CELL_KEYS,
        "cohort_size",
        F.when(F.col("gap_month") == F.col("active_gap"), F.col("spend"))
        .otherwise(0)
        .cast(MONEY)
        .alias("spend"),
        "cumulative_spend",
        (ratio("cumulative_spend", "cohort_size") * margin).alias(
            "margin_per_customer"
        ),
    )


def lifecycle_by_month(
    lines: DataFrame, threshold: Amount = SPEND_THRESHOLD
) -> DataFrame:
    """Summarise each month's buyers by lifecycle status, based on the time since their previous active month.

    No model can score ``new`` customers, and twelve-month models also miss ``revived`` ones. ``retained`` customers
    bought in the previous month, and ``returned`` customers within the past year.
    """
    months_since_active = month_diff(
        "month", F.lag("month").over(Window.partitionBy("customer_id").orderBy("month"))
    )
    status = (
        F.when(F.col("away").isNull(), "new")
        .when(F.col("away") == 1, "retained")
        .when(F.col("away") <= TRAILING_MONTHS, "returned")
        .otherwise("revived")
    )
    return (
        monthly_spend(lines)
        .withColumn("away", months_since_active)
        .groupBy("month", status.alias("status"))
        .agg(
            F.count("*").alias("customers"),
            net_sum("spend").alias("spend"),
            F.count_if(exceeds("spend", threshold)).alias("high_spenders"),
        )
        .select(
            month_key("month").alias("year_month"),
            "status",
            "customers",
            "spend",
            "high_spenders",
        )
    )
