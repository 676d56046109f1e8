"""Point-in-time views of the transaction log.

Filters use the raw ``order_date`` so that scans can skip row groups. For a log marked with
:func:`mark_month_partitioned`, a partition filter is also derived from the cutoff, so other months are pruned before
their files are listed.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.defaults import TRAILING_MONTHS
from tillcast.functions.months import in_month, month_start, shift_month
from tillcast.operators.lookups import fan_out

# Order lines: a single DataFrame, or several with disjoint sets of customers.
Log = DataFrame | Sequence[DataFrame]

_MONTH_PARTITION = {"month_of": "order_date"}


@dataclass(frozen=True)
class Snapshot:
    """The history as of the start of a month: all earlier lines, or those of the last ``lookback_months``."""

    year_month: str
    lookback_months: int | None = None

    @property
    def scheme(self) -> str:
        """The window type: ``expanding`` for all history, ``trailing`` for a fixed window."""
        return "expanding" if self.lookback_months is None else "trailing"

    @property
    def first_month(self) -> str | None:
        """The first month of the history window, or ``None`` if it is unbounded."""
        return (
            None
            if self.lookback_months is None
            else shift_month(self.year_month, -self.lookback_months)
        )

    @property
    def cutoff(self) -> Column:
        """The exclusive upper bound of the history window: midnight on the month's first day."""
        return month_start(self.year_month)

    def covers(self, time_col: str = "order_date") -> Column:
        """Return whether ``time_col`` falls in the history window."""
        before_cutoff = F.col(time_col) < self.cutoff
        if self.lookback_months is None:
            return before_cutoff
        return before_cutoff & (
            F.col(time_col) >= month_start(self.year_month, -self.lookback_months)
        )

    def targets(self, time_col: str = "order_date") -> Column:
        """Return whether ``time_col`` falls in the target month."""
        return in_month(time_col, self.year_month)

    def needs(self, time_col: str = "order_date") -> Column:
        """Return whether ``time_col`` falls in the history window (features) or the target month (label)."""
        return self.covers(time_col) | self.targets(time_col)


class Split(NamedTuple):
    """An out-of-time pair of snapshots: train on an observed month, then score the target month."""

    train: Snapshot
    score: Snapshot

    @classmethod
    def month_ahead(cls, target_month: str) -> Split:
        """Create a split that trains on the previous month, using all history."""
        return cls(Snapshot(shift_month(target_month, -1)), Snapshot(target_month))

    @classmethod
    def year_over_year(cls, target_month: str) -> Split:
        """Create a split that trains on the same month of the prior year, using twelve-month windows."""
        return cls(
            Snapshot(shift_month(target_month, -12), TRAILING_MONTHS),
            Snapshot(target_month, TRAILING_MONTHS),
        )


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical OR."""
    return reduce(operator.or_, conditions)


def is_attributable() -> Column:
    """Return whether a line has both a customer and a date, as required to attribute it to a customer's history."""
    return F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()


def attributable_lines(lines: DataFrame) -> DataFrame:
    """Return the lines with a non-null ``customer_id`` and ``order_date``."""
    return lines.filter(is_attributable())


def mark_month_partitioned(lines: DataFrame, partition_col: str) -> DataFrame:
    """Add metadata declaring that the partition column holds the month of ``order_date`` as ``yyyy-MM``."""
    return lines.withMetadata(partition_col, _MONTH_PARTITION)


def _prune_month_partitions(
    lines: DataFrame, *month_ranges: tuple[str | None, str]
) -> DataFrame:
    """Return the attributable lines, pruning month partitions outside all inclusive ``(first, last)`` ranges."""
    for month in [
        F.col(field.name)
        for field in lines.schema
        if field.metadata == _MONTH_PARTITION
    ]:
        lines = lines.filter(
            any_of(month.between(first or "", last) for first, last in month_ranges)
        )
    return attributable_lines(lines)


def apply_per_customer(
    log: Log, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a per-customer transform to each table of the log, using its own partitioning, and union the results."""
    return (
        transform(log)
        if isinstance(log, DataFrame)
        else reduce(DataFrame.union, map(transform, log))
    )


def history(lines: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return the lines in the snapshot's history window."""
    return _prune_month_partitions(
        lines, (snapshot.first_month, shift_month(snapshot.year_month, -1))
    ).filter(snapshot.covers())


def history_expanding(lines: DataFrame, year_month: str) -> DataFrame:
    """Return all lines dated before ``year_month``."""
    return history(lines, Snapshot(year_month))


def history_trailing(
    lines: DataFrame, year_month: str, lookback_months: int = TRAILING_MONTHS
) -> DataFrame:
    """Return the lines in the ``lookback_months`` calendar months before ``year_month``."""
    return history(lines, Snapshot(year_month, lookback_months))


def filter_to_month(lines: DataFrame, year_month: str) -> DataFrame:
    """Return the lines dated in the given calendar month."""
    return _prune_month_partitions(lines, (year_month, year_month)).filter(
        in_month("order_date", year_month)
    )


def snapshot_lines(lines: DataFrame, snapshots: Sequence[Snapshot]) -> DataFrame:
    """Return the lines in any snapshot's history window or target month."""
    month_ranges = [
        (snapshot.first_month, snapshot.year_month) for snapshot in snapshots
    ]
    return _prune_month_partitions(lines, *month_ranges).filter(
        any_of(snapshot.needs() for snapshot in snapshots)
    )


def eligible_customers(lines: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return the distinct customers with history. Customers first seen in the target month cannot be scored."""
    return history(lines, snapshot).select("customer_id").distinct()


def stack_snapshots(monthly: DataFrame, snapshots: Iterable[Snapshot]) -> DataFrame:
    """Replicate rows for each snapshot that needs their ``month``, adding ``year_month, cutoff, in_history``."""
    return fan_out(
        monthly,
        [
            (
                s.needs("month"),
                {
                    "year_month": s.year_month,
                    "cutoff": s.cutoff,
                    "in_history": s.covers("month"),
                },
            )
            for s in snapshots
        ],
    )
