"""Helpers for joining group-level aggregates to rows and replicating rows across a fixed list of cases."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.workspace import materialize_with_metrics

# Summary tables are narrow, so this row limit keeps a broadcast within tens of megabytes.
BROADCAST_ROWS = 250_000


def broadcast_if_small(summary: DataFrame) -> DataFrame:
    """Materialize the summary and broadcast it if it is small. Otherwise adaptive execution plans a shuffle join."""
    summary, metrics = materialize_with_metrics(summary, rows=F.count("*"))
    return F.broadcast(summary) if metrics["rows"] <= BROADCAST_ROWS else summary


def with_group_values(
    rows: DataFrame, summary: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Left-join the non-key columns of ``summary``, which has one row per group, onto ``rows``.

    The join is null-safe. If ``by`` is empty, the summary is a single row of numbers, which are added as literals.
    """
    fields = [field for field in summary.schema if field.name not in by]
    if not by:
        row = summary.first()
        return rows.withColumns(
            {
                f.name: F.lit(row[f.name] if row else None).cast(f.dataType)
                for f in fields
            }
        )
    key_aliases = {key: f"_group_{key}" for key in by}
    summary = broadcast_if_small(summary.withColumnsRenamed(key_aliases))
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(summary, join_conditions, "left").drop(*key_aliases.values())


def fan_out(
    rows: DataFrame, cases: Iterable[tuple[Column, Mapping[str, object]]]
) -> DataFrame:
    """Emit each row once for every case whose condition it meets, adding that case's columns.

    Unlike a union of filters, this scans ``rows`` only once.
    """
    structs = [
        F.struct(
            condition.alias("_applies"),
            *[F.lit(value).alias(name) for name, value in extra_columns.items()],
        )
        for condition, extra_columns in cases
    ]
    return (
        rows.select("*", F.inline(F.array(*structs)))
        .filter("_applies")
        .drop("_applies")
    )


def union_with_tag(
    tables: Mapping[str, DataFrame] | Mapping[int, DataFrame], tag_col: str
) -> DataFrame:
    """Union tables with the same columns by name, adding each table's key as the leading column ``tag_col``."""
    return reduce(
        DataFrame.unionByName,
        [df.select(F.lit(key).alias(tag_col), "*") for key, df in tables.items()],
    )


def join_features(
    base: DataFrame, *blocks: DataFrame, keys: Sequence[str] = ("customer_id",)
) -> DataFrame:
    """Left-join each feature DataFrame in ``blocks`` onto ``base``, which determines the keys in the result."""
    return reduce(
        lambda joined, block: joined.join(block, list(keys), "left"), blocks, base
    )
