"""Out-of-time splits of order lines into training and scoring histories."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.amounts import fill_zero, net_sum
from tillcast.operators.history import Snapshot, Split, any_of, attributable_lines
from tillcast.operators.lookups import fan_out, join_features
from tillcast.operators.spend import PURCHASE_SPAN, line_aggregates, monthly_spend
from tillcast.session import create_small_dataframe

_TAG_COLUMNS = ("scheme", "snapshot", "year_month")


class _SplitSide(NamedTuple):
    role: str
    own: Snapshot
    other: Snapshot

    @property
    def tags(self) -> dict[str, str]:
        return dict(
            zip(_TAG_COLUMNS, (self.own.scheme, self.role, self.own.year_month))
        )


def _get_split_sides(splits: Sequence[Split]) -> list[_SplitSide]:
    return [
        side
        for train, score in splits
        for side in (
            _SplitSide("train", train, score),
            _SplitSide("score", score, train),
        )
    ]


def _filter_history_lines(lines: DataFrame, splits: Sequence[Split]) -> DataFrame:
    return attributable_lines(lines).filter(
        any_of(snapshot.covers() for split in splits for snapshot in split)
    )


def temporal_split(lines: DataFrame, splits: Sequence[Split]) -> DataFrame:
    """Return each line once per history that covers it, tagged with ``scheme``, ``snapshot`` and ``year_month``."""
    return fan_out(
        _filter_history_lines(lines, splits),
        [(side.own.covers(), side.tags) for side in _get_split_sides(splits)],
    )


def _customer_metrics(lines: DataFrame, sides: Sequence[_SplitSide]) -> DataFrame:
    """Aggregate customer metrics per history, counting each customer once, in their first active month."""

    def first_active_month(snapshot: Snapshot) -> Column:
        return F.min(F.when(snapshot.covers("month"), F.col("month"))).over(
            Window.partitionBy("customer_id")
        )

    first_month_cols = {side.own: f"first_{i}" for i, side in enumerate(sides)}
    monthly = monthly_spend(
        lines, F.count("*").alias("line_count"), *line_aggregates(*PURCHASE_SPAN)
    )
    monthly = monthly.withColumns(
        {
            name: first_active_month(snapshot)
            for snapshot, name in first_month_cols.items()
        }
    )
    cases = [
        (
            side.own.covers("month"),
            {
                **side.tags,
                "own": F.col(first_month_cols[side.own]),
                "other": F.col(first_month_cols[side.other]),
            },
        )
        for side in sides
    ]
    is_first_month = F.col("month") == F.col("own")
    return (
        fan_out(monthly, cases)
        .groupBy(*_TAG_COLUMNS)
        .agg(
            F.sum("line_count").alias("line_count"),
            F.count_if(is_first_month).alias("customers"),
            net_sum("spend").alias("spend"),
            F.min("first_purchase").alias("first_date"),
            F.max("last_purchase").alias("last_date"),
            F.count_if(is_first_month & F.col("other").isNotNull()).alias(
                "shared_customers"
            ),
        )
    )


def _order_counts(lines: DataFrame, sides: Sequence[_SplitSide]) -> DataFrame:
    membership_flags = [
        F.bool_or(side.own.covers()).alias(f"in_{i}") for i, side in enumerate(sides)
    ]
    orders = (
        lines.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(*membership_flags)
    )
    tagged_orders = fan_out(
        orders, [(F.col(f"in_{i}"), side.tags) for i, side in enumerate(sides)]
    )
    return tagged_orders.groupBy(*_TAG_COLUMNS).agg(F.count("*").alias("order_count"))


def split_summary(lines: DataFrame, splits: Sequence[Split]) -> DataFrame:
    """Return counts, spend, date range and train/score customer overlap for each :func:`temporal_split` history.

    Lines are pre-aggregated by customer-month and by order before being replicated across the histories.
    """
    sides = _get_split_sides(splits)
    lines = _filter_history_lines(lines, splits)
    schema = "scheme string, snapshot string, year_month string"
    side_keys = create_small_dataframe(
        lines.sparkSession, [tuple(side.tags.values()) for side in sides], schema
    )
    return join_features(
        side_keys,
        _customer_metrics(lines, sides),
        _order_counts(lines, sides),
        keys=_TAG_COLUMNS,
    ).select(
        *_TAG_COLUMNS,
        *[
            fill_zero(name).alias(name)
            for name in ("line_count", "customers", "order_count", "spend")
        ],
        "first_date",
        "last_date",
        fill_zero("shared_customers").alias("shared_customers"),
    )
