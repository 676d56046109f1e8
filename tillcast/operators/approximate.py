"""Sketch-based versions of the exact operators, which trade a documented error for fewer and smaller shuffles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.defaults import QUINTILES, SPEND_THRESHOLD
from tillcast.functions.amounts import (
    Amount,
    sum_columns,
    fill_zero,
    ratio,
    threshold_flag,
)
from tillcast.functions.months import (
    month_at,
    month_index,
    month_key,
    month_number,
    month_of,
)
from tillcast.functions.sketches import (
    distinct_sketch,
    estimate_distinct_count,
    quantile_sketch,
)
from tillcast.operators.cohorts import (
    CELL_KEYS,
    first_month_value,
    first_purchase_cohort,
)
from tillcast.operators.history import Snapshot, attributable_lines, history
from tillcast.operators.metrics import auc_from_score_counts
from tillcast.operators.rfm import score_columns
from tillcast.operators.spend import monthly_spend
from tillcast.workspace import materialize

# Number of evenly spaced quantiles used to approximate a distribution. This adds at most 0.1% rank error.
GRID_POINTS = 500
_GRID = [(point + 0.5) / GRID_POINTS for point in range(GRID_POINTS)]


def _refine_edges(
    df: DataFrame, key: Sequence[Column], edges: list[list[int]], ranks: list[float]
) -> list[list[int]]:
    """Append the next composite key component to each edge, taken at its target rank among rows with that prefix."""
    prefix = F.array(*key[: len(edges[0])])
    next_component = key[len(edges[0])]

    def tie_stats(edge: list[int]) -> Column:
        edge_literal = F.lit(edge).cast("array<long>")
        grid = quantile_sketch(F.when(prefix == edge_literal, next_component), _GRID)
        return F.struct(
            F.count_if(prefix < edge_literal), F.count_if(prefix == edge_literal), grid
        )

    refined = []
    for edge, rank, (below_count, tie_count, grid) in zip(
        edges, ranks, df.agg(*map(tie_stats, edges)).first()
    ):
        grid_index = int((rank - below_count) / tie_count * GRID_POINTS)
        refined.append([*edge, grid[min(max(grid_index, 0), GRID_POINTS - 1)]])
    return refined


def approx_rfm_scores(customers: DataFrame) -> DataFrame:
    """Compute RFM scores from approximate quintile edges (rank error within 0.5%), without sorting or ranking.

    Frequency is bucketed on a composite key of frequency and customer ID. Sketches store doubles, so the ID is split
    into two 32-bit halves.
    """
    customers = materialize(customers)
    probabilities = [i / QUINTILES for i in range(1, QUINTILES)]
    recency = F.col("recency")
    monetary = F.col("monetary").cast("double")
    key = [
        F.col("frequency"),
        F.shiftright("customer_id", 32),
        F.col("customer_id").bitwiseAND(2**32 - 1),
    ]
    sketches = [
        quantile_sketch(measure, probabilities)
        for measure in (recency, monetary, key[0])
    ]
    row_count, recency_edges, monetary_edges, frequency_edges = customers.agg(
        F.count("*"), *sketches
    ).first()

    key_edges = [[frequency] for frequency in frequency_edges or []]
    while key_edges and len(key_edges[0]) < len(key):
        key_edges = _refine_edges(
            customers, key, key_edges, [p * row_count for p in probabilities]
        )

    def bucket(value: Column, edges: list | None) -> Column:
        return sum_columns(
            [(value > F.lit(edge)).cast("int") for edge in edges or []], start=1
        )

    buckets = (
        bucket(recency, recency_edges),
        bucket(F.array(*key), key_edges),
        bucket(monetary, monetary_edges),
    )
    return customers.withColumns(score_columns(*buckets))


def approx_cohort_retention(lines: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return the line count, customer count, retention and estimated distinct orders for each cohort cell.

    Orders are sketched per customer and month and merged per cell, which avoids joining lines to their cohort.
    Customer counts come from the same rollup and are exact.
    """
    extra_aggs = [
        F.count("*").alias("line_count"),
        distinct_sketch("order_id").alias("orders"),
    ]
    cells = (
        first_purchase_cohort(monthly_spend(history(lines, snapshot), *extra_aggs))
        .groupBy(*CELL_KEYS)
        .agg(
            F.sum("line_count").alias("line_count"),
            F.count("*").alias("customers"),
            estimate_distinct_count("orders").alias("order_count"),
        )
    )
    return cells.withColumn(
        "retention", ratio("customers", first_month_value("customers"))
    )


def monthly_customer_sketches(lines: DataFrame) -> DataFrame:
    """Return the line count and a distinct-customer sketch for each ``month``."""
    by_month = attributable_lines(lines).groupBy(month_of("order_date").alias("month"))
    return by_month.agg(
        F.count("*").alias("line_count"),
        distinct_sketch("customer_id").alias("customer_sketch"),
    )


def trailing_customers(
    sketches: DataFrame, first_month: str, last_month: str, lookbacks: Sequence[int]
) -> DataFrame:
    """Merge monthly sketches into line counts and estimated distinct customers per cutoff and lookback window."""
    cutoffs = sketches.sparkSession.range(
        month_number(first_month), month_number(last_month) + 1, numPartitions=1
    )
    windows = cutoffs.select(
        F.col("id").cast("int").alias("cutoff_no"),
        F.explode(F.lit(list(lookbacks))).alias("lookback_months"),
    )
    months = F.sequence(
        F.col("cutoff_no") - F.col("lookback_months"), F.col("cutoff_no") - 1
    )
    return (
        windows.withColumn("month_no", F.explode(months))
        .join(sketches.withColumn("month_no", month_index("month")), "month_no", "left")
        .groupBy(
            month_key(month_at("cutoff_no")).alias("year_month"), "lookback_months"
        )
        .agg(
            fill_zero(F.sum("line_count")).alias("line_count"),
            estimate_distinct_count("customer_sketch").alias("customers"),
        )
    )


def approx_spend_quantiles(
    lines: DataFrame, percents: Sequence[int], threshold: Amount = SPEND_THRESHOLD
) -> DataFrame:
    """Return approximate percentiles of customer net spend per month, with the exact share above the threshold."""
    monthly_summary = (
        monthly_spend(lines)
        .groupBy("month")
        .agg(
            F.count("*").alias("customers"),
            F.avg(threshold_flag("spend", threshold)).alias("over_share"),
            quantile_sketch(
                F.col("spend").cast("double"), [percent / 100 for percent in percents]
            ).alias("spends"),
        )
    )
    quantiles = F.explode(F.map_from_arrays(F.lit(list(percents)), "spends")).alias(
        "percent", "spend"
    )
    year_month = month_key("month").alias("year_month")
    return monthly_summary.select("*", quantiles).select(
        year_month, "percent", "customers", "over_share", "spend"
    )


def approx_roc_auc(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate each group's ROC AUC to within 0.003, aggregating the predictions once without sorting them.

    Each class is approximated by a grid of its own quantiles and the two grids are compared exactly. Grid points adapt
    to the distribution, so the error does not grow when probabilities cluster.
    """
    class_grids = predictions.groupBy(*by, "label").agg(
        F.count("*").alias("class_size"),
        quantile_sketch(F.col("probability"), _GRID).alias("grid"),
    )
    points = class_grids.repartition(*by).select(
        *by, "label", "class_size", F.explode("grid").alias("probability")
    )
    is_positive = F.col("label") == 1
    class_size = F.col("class_size")
    score_counts = points.groupBy(*by, "probability").agg(
        F.count_if(is_positive).alias("positives"),
        F.count_if(~is_positive).alias("negatives"),
        F.max(F.when(is_positive, class_size).otherwise(0)).alias("positive_rows"),
        F.max(F.when(~is_positive, class_size).otherwise(0)).alias("negative_rows"),
    )
    negatives_before = F.sum("negatives").over(
        Window.partitionBy(*by).orderBy("probability")
    ) - F.col("negatives")
    return (
        score_counts.withColumn("negatives_before", negatives_before)
        .groupBy(*by)
        .agg(
            (F.max("positive_rows") + F.max("negative_rows")).alias("row_count"),
            F.max("positive_rows").alias("positives"),
            auc_from_score_counts().alias("auc"),
        )
    )
