"""Column expressions for monetary amounts and ratios.

Amounts are summed as decimals, so that totals and threshold comparisons never depend on row order. They are cast to
double only for derived metrics.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(28,2)"

Amount = int | float | Decimal


def column(col: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def fill_zero(col: Column | str) -> Column:
    """Replace nulls with 0."""
    return F.coalesce(col, F.lit(0))


def net_sum(amount: Column | str, only: Column | None = None) -> Column:
    """Return the exact sum net of refunds, optionally filtered by ``only``, or 0 if there are no values."""
    filtered_amount = amount if only is None else F.when(only, column(amount))
    return fill_zero(F.sum(filtered_amount)).cast(MONEY)


def exceeds(amount: Column | str, threshold: Amount) -> Column:
    """Check whether the amount is strictly greater than the threshold, using decimal comparison."""
    return column(amount) > F.lit(Decimal(str(threshold)))


def threshold_flag(amount: Column | str, threshold: Amount) -> Column:
    """Return :func:`exceeds` as a 1/0 flag."""
    return exceeds(amount, threshold).cast("int")


def ratio(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide as doubles, returning null when the divisor is 0."""
    return F.try_divide(column(dividend).cast("double"), column(divisor).cast("double"))


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform exact integer division, avoiding the precision loss of doubles."""
    return F.call_function("div", dividend, divisor)


def sum_columns(columns: Iterable[Column], start: int | float = 0) -> Column:
    """Add the columns to ``start``, from left to right."""
    return reduce(operator.add, columns, F.lit(start))


def segment_code(*scores: Column | str) -> Column:
    """Concatenate scores into a string, e.g. 5, 3 and 1 become ``531``."""
    return F.concat(*[column(score).cast("string") for score in scores])
