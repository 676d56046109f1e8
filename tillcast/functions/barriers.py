"""Optimizer barrier that prevents repeated evaluation of expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def optimization_barrier(*columns: Column) -> Column:
    """Wrap the columns in a generator so that Spark neither inlines them nor pushes down filters on them."""
    return F.inline(F.array(F.struct(*columns)))
