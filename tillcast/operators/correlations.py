"""Pairwise Spearman rank correlations between the columns of a DataFrame."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.amounts import sum_columns, fill_zero
from tillcast.functions.moments import correlation
from tillcast.operators.lookups import fan_out
from tillcast.operators.preprocess import assemble_vector
from tillcast.operators.ranking import running_totals
from tillcast.session import create_small_dataframe
from tillcast.workspace import materialize

# Values tie if they agree to this many significant digits, and a correlation this close to 0 is floating-point noise.
SIGNIFICANT_DIGITS, NOISE = 12, 1e-9

Pair = tuple[int, int]


def _group_pairs_by_population(
    masks: Sequence[int], pairs: Sequence[Pair]
) -> dict[tuple[int, ...], list[Pair]]:
    """Group pairs by the non-null bitmasks that include both variables. Pairs in a group share rows and ranks."""
    pairs_by_population = defaultdict(list)
    for a, b in pairs:
        pairs_by_population[
            tuple(mask for mask in masks if mask >> a & mask >> b & 1)
        ].append((a, b))
    return pairs_by_population


def _lookup_by_population(indices_by_population: Sequence[Sequence[int]]) -> Column:
    arrays = ", ".join(
        f"array({', '.join(map(str, indices))})" for indices in indices_by_population
    )
    return F.expr(f"array({arrays})[population]")


def rank_correlations(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Return ``variable_a, variable_b, customers, correlation`` for each pair of up to 63 variables.

    Expects one row per ``customer_id``. Each pair is ranked over only the customers with both values non-null, and ties
    get their average rank. The correlation is null if either variable is constant across those customers.
    """
    variables = sorted(variables)
    pairs = list(combinations(range(len(variables)), 2))
    non_null_mask = sum_columns(
        F.col(name).isNotNull().cast("bigint") * 2**i
        for i, name in enumerate(variables)
    )
    rounded = F.transform(
        assemble_vector(variables),
        lambda x: F.format_string(f"%.{SIGNIFICANT_DIGITS - 1}e", x),
    )
    df = df.select(
        "customer_id", non_null_mask.alias("pattern"), rounded.alias("values")
    )
    populations = _group_pairs_by_population(
        df.agg(F.collect_set("pattern")).first()[0], pairs
    )

    cases = [
        (F.col("pattern").isin(*masks), {"population": i})
        for i, masks in enumerate(populations)
    ]
    required_variables = _lookup_by_population(
        [sorted(set(chain(*group))) for group in populations.values()]
    )
    values = fan_out(df, cases).withColumn("variable", F.explode(required_variables))
    by = ["population", "variable"]
    values = materialize(
        values.select(
            "customer_id",
            *by,
            F.expr("CAST(values[variable] AS DOUBLE) + 0").alias("value"),
        )
    )
    running_counts = running_totals(
        values.groupBy(*by, "value").count(), ["value"], ["count"], by
    )
    ranks = materialize(
        running_counts.select(
            *by, "value", F.expr("count_before + (count + 1) / 2").alias("rank")
        )
    )

    rank_map = F.map_from_entries(F.collect_list(F.struct("variable", "rank"))).alias(
        "ranks"
    )
    ranked = (
        values.join(ranks, [*by, "value"])
        .groupBy("population", "customer_id")
        .agg(rank_map)
    )
    sides = [
        _lookup_by_population(
            [[pair[i] for pair in group] for group in populations.values()]
        )
        for i in (0, 1)
    ]
    paired = ranked.select("ranks", F.inline(F.arrays_zip(*sides)).alias("a", "b"))
    pair_stats = paired.groupBy("a", "b").agg(
        F.count("*").alias("customers"),
        correlation(F.expr("ranks[a]"), F.expr("ranks[b]")).alias("r"),
    )

    names = [(a, b, variables[a], variables[b]) for a, b in pairs]
    all_pairs = create_small_dataframe(
        df.sparkSession, names, "a int, b int, variable_a string, variable_b string"
    )
    cleaned = (
        F.when(F.abs("r") <= NOISE, 0.0)
        .when(F.abs("r") > 1, F.signum("r"))
        .otherwise(F.col("r"))
    )
    return all_pairs.join(pair_stats, ["a", "b"], "left").select(
        "variable_a",
        "variable_b",
        fill_zero("customers").alias("customers"),
        cleaned.alias("correlation"),
    )
