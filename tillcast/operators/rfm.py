"""Recency, frequency and monetary (RFM) metrics and customer segmentation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.defaults import QUINTILES, SPEND_THRESHOLD
from tillcast.functions.amounts import (
    Amount,
    exceeds,
    fill_zero,
    net_sum,
    ratio,
    segment_code,
)
from tillcast.functions.months import elapsed_days
from tillcast.operators.history import Snapshot, Split, history, snapshot_lines
from tillcast.operators.lookups import union_with_tag, with_group_values
from tillcast.operators.quantiles import (
    apply_edges,
    quantile_bucket,
    quantile_edges,
    rank_bucket,
)
from tillcast.operators.ranking import ordinal_rank
from tillcast.workspace import materialize

MEASURES = ("recency", "frequency", "monetary")
SCORES = ("recency_score", "frequency_score", "monetary_score", "rfm_score")
NO_SEGMENT = "none"


def _rfm_aggregates(snapshot: Snapshot) -> list[Column]:
    in_history = snapshot.covers()
    return [
        elapsed_days(
            F.max(F.when(in_history, F.col("order_date"))), snapshot.cutoff
        ).alias("recency"),
        F.count_distinct(F.when(in_history, F.col("order_id"))).alias("frequency"),
        net_sum("total", in_history).alias("monetary"),
    ]


def rfm_base(lines: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Compute each customer's whole days since the last order, distinct order count and net spend."""
    return (
        history(lines, snapshot).groupBy("customer_id").agg(*_rfm_aggregates(snapshot))
    )


def rfm_with_next_spend(lines: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Compute :func:`rfm_base` and ``next_spend``, the net spend in the snapshot's target month, in one pass."""
    next_spend = net_sum("total", snapshot.targets()).alias("next_spend")
    customers = (
        snapshot_lines(lines, [snapshot])
        .groupBy("customer_id")
        .agg(*_rfm_aggregates(snapshot), next_spend)
    )
    return customers.filter(F.col("recency").isNotNull())


def score_columns(
    recency_bucket: Column, frequency_bucket: Column, monetary_bucket: Column
) -> dict[str, Column]:
    """Build the three RFM scores and the segment code. 5 is always best, so the recency buckets are reversed."""
    scores = [QUINTILES + 1 - recency_bucket, frequency_bucket, monetary_bucket]
    return dict(zip(SCORES, [*scores, segment_code(*scores)]))


def rfm_scores(
    customers: DataFrame, by: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Add exact quintile scores and the segment code to the result of :func:`rfm_base`, within each ``by`` group.

    Frequency is heavily tied, so it is bucketed by ``frequency_rank``, with ties broken by ``customer_id``.
    """
    ranked = ordinal_rank(
        customers, ["frequency", "customer_id"], by, rank="frequency_rank"
    )
    bucketed = quantile_bucket(ranked, ["recency", "monetary"], QUINTILES, by, strict)
    frequency_bucket = rank_bucket(F.col("frequency_rank"), F.col("group_size"))
    scores = score_columns(
        F.col("recency_bucket"), frequency_bucket, F.col("monetary_bucket")
    )
    return bucketed.withColumns(scores).drop(
        "group_size", "recency_bucket", "monetary_bucket"
    )


def _bucket_counts(
    customers: DataFrame, edges: DataFrame, *aggs: Column, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the lower edge, upper edge and ``aggs`` for each measure and bucket, including empty buckets."""
    bucketed = apply_edges(customers, edges, MEASURES, QUINTILES)
    bucketed = bucketed.select(
        *keep, *[F.col(f"{measure}_bucket").alias(measure) for measure in MEASURES]
    )
    unpivoted = bucketed.unpivot(list(keep), list(MEASURES), "measure", "bucket")
    counts = unpivoted.groupBy("measure", "bucket").agg(*aggs)
    buckets = edges.select(
        "measure",
        F.col("cut").alias("bucket"),
        F.lag("quantile")
        .over(Window.partitionBy("measure").orderBy("cut"))
        .alias("lower_edge"),
        F.col("quantile").alias("upper_edge"),
    )
    return (
        buckets.filter(F.col("bucket") > 0)
        .join(counts, ["measure", "bucket"], "left")
        .fillna(0)
    )


def quintile_edges(customers: DataFrame) -> DataFrame:
    """Return the edges and size of each measure's five buckets. ``is_collapsed`` marks buckets with equal edges."""
    customers = materialize(customers.select(*MEASURES))
    edges = materialize(quantile_edges(customers, MEASURES, QUINTILES))
    buckets = _bucket_counts(customers, edges, F.count("*").alias("customers"))
    return buckets.withColumn(
        "is_collapsed", F.col("lower_edge") == F.col("upper_edge")
    )


def _rfm_by_snapshot(lines: DataFrame, split: Split) -> DataFrame:
    return union_with_tag(
        {role: rfm_base(lines, snapshot) for role, snapshot in split._asdict().items()},
        "snapshot",
    )


def snapshot_shift(lines: DataFrame, split: Split) -> DataFrame:
    """Measure drift by comparing each snapshot's customer distribution over the training quintiles.

    The result is empty if either snapshot is empty.
    """
    customers = materialize(_rfm_by_snapshot(lines, split).drop("customer_id"))
    edges = materialize(
        quantile_edges(
            customers.filter(F.col("snapshot") == "train"), MEASURES, QUINTILES
        )
    )
    counts = [
        F.count_if(F.col("snapshot") == role).alias(f"{role}_customers")
        for role in Split._fields
    ]
    shares = {
        f"{role}_share": ratio(
            f"{role}_customers",
            F.sum(f"{role}_customers").over(Window.partitionBy("measure")),
        )
        for role in Split._fields
    }
    buckets = _bucket_counts(customers, edges, *counts, keep=["snapshot"]).drop(
        "lower_edge", "upper_edge"
    )
    return buckets.withColumns(shares).dropna(subset=list(shares))


def segment_summary(
    lines: DataFrame, snapshot: Snapshot, threshold: Amount = SPEND_THRESHOLD
) -> DataFrame:
    """Summarize each segment's size, historical RFM metrics and spend in the snapshot's target month."""
    scored = rfm_scores(rfm_with_next_spend(lines, snapshot))
    segments = materialize(
        scored.groupBy("rfm_score").agg(
            F.count("*").alias("customers"),
            F.avg("recency").alias("mean_recency"),
            F.avg("frequency").alias("mean_frequency"),
            net_sum("monetary").alias("monetary"),
            net_sum("next_spend").alias("next_spend"),
            F.count_if(exceeds("next_spend", threshold)).alias("positives"),
        )
    )
    return with_group_values(
        segments, segments.agg(F.sum("customers").alias("population")), by=()
    ).select(
        "rfm_score",
        "customers",
        ratio("customers", "population").alias("customer_share"),
        "mean_recency",
        "mean_frequency",
        "monetary",
        "next_spend",
        "positives",
        ratio("positives", "customers").alias("positive_rate"),
    )


def segment_migration(lines: DataFrame, split: Split) -> DataFrame:
    """Count customer segment transitions between the two snapshots. ``none`` means absent from that snapshot."""
    scored = rfm_scores(_rfm_by_snapshot(lines, split), by=["snapshot"])

    def get_snapshot_value(role: str, col_name: str) -> Column:
        return F.max(F.when(F.col("snapshot") == role, F.col(col_name)))

    transitions = scored.groupBy("customer_id").agg(
        F.coalesce(get_snapshot_value("train", "rfm_score"), F.lit(NO_SEGMENT)).alias(
            "from_segment"
        ),
        F.coalesce(get_snapshot_value("score", "rfm_score"), F.lit(NO_SEGMENT)).alias(
            "to_segment"
        ),
        (
            fill_zero(get_snapshot_value("score", "monetary"))
            - fill_zero(get_snapshot_value("train", "monetary"))
        ).alias("change"),
    )
    transition_totals = transitions.groupBy("from_segment", "to_segment").agg(
        F.count("*").alias("customers"), net_sum("change").alias("monetary_change")
    )
    share = ratio(
        "customers", F.sum("customers").over(Window.partitionBy("from_segment"))
    )
    return transition_totals.select(
        "from_segment",
        "to_segment",
        "customers",
        share.alias("share"),
        "monetary_change",
    )
