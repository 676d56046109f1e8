"""Test distributed ranks, running totals and quantiles against pandas, with single and multiple partitions."""

import random
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import collect_by_key
from tests.jobs import recorded_plans, count_shuffled_rows
from tillcast.operators import lookups, quantiles
from tillcast.operators.quantiles import (
    exact_median,
    exact_quantiles,
    quantile_bucket,
    rank_bucket,
)
from tillcast.operators.ranking import ordinal_rank, running_totals
from tillcast.session import create_small_dataframe

_draw = random.Random(3)
ROWS = pd.DataFrame(
    [
        (
            n,
            _draw.choice(["hot"] * 8 + ["a", None]),
            _draw.choice([0, 0, _draw.randint(-50, 50)]),
        )
        for n in range(600)
    ]
    + [(600, "single", 9), (601, "pair", 1), (602, "pair", 4)],
    columns=["id", "group", "value"],
)
SORTED_ROWS = ROWS.sort_values(["value", "id"], ascending=[False, True]).set_index("id")


@pytest.fixture(params=["spark", "spread_out"])
def rows(request):
    return create_small_dataframe(
        request.getfixturevalue(request.param),
        ROWS.values,
        "id bigint, group string, value bigint",
    )


def expected_groups(by):
    return SORTED_ROWS.groupby(by or (lambda _: 0), dropna=False)["value"]


@pytest.mark.parametrize("by", [[], ["group"]])
def test_ordinal_rank(rows, by):
    actual = collect_by_key(
        ordinal_rank(rows, [F.desc("value"), "id"], by), "id", "rank", "group_size"
    )
    groups = expected_groups(by)
    assert actual == dict(
        zip(SORTED_ROWS.index, zip(groups.cumcount() + 1, groups.transform("size")))
    )


@pytest.mark.parametrize("by", [[], ["group"]])
def test_running_totals(rows, by):
    actual = collect_by_key(
        running_totals(rows, [F.desc("value"), "id"], ["value"], by),
        "id",
        "value_before",
        "value_total",
    )
    groups = expected_groups(by)
    assert actual == dict(
        zip(
            SORTED_ROWS.index,
            zip(groups.cumsum() - SORTED_ROWS["value"], groups.transform("sum")),
        )
    )


@pytest.mark.parametrize("parts", [2, 31])
def test_exact_quantiles(rows, parts):
    actual = {
        (row.group, row.cut): row.quantile
        for row in exact_quantiles(rows, "value", parts, ["group"]).collect()
    }
    expected = {
        (None if pd.isna(group) else group, cut): np.quantile(values, cut / parts)
        for group, values in expected_groups("group")
        for cut in range(parts + 1)
    }
    assert actual == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("bigint", [2**58 + n * n % 4099 for n in range(300)] + [-(2**58), 0, 0]),
        (
            "decimal(28,2)",
            [Decimal(10**24 + n * n % 211) / 100 for n in range(300)]
            + [Decimal("-0.01")] * 100,
        ),
        (
            "double",
            [1 + 2.0**-n for n in range(53)] * 3
            + [0.0, -0.0, 5e-324, -5e-324, -1e300, 1e300] * 9,
        ),
    ],
    ids=["whole", "decimal", "double"],
)
def test_dense_bins_are_refined_until_quantiles_are_exact(
    spread_out, monkeypatch, kind, values
):
    monkeypatch.setattr(quantiles, "NARROW_ROWS", 40)
    quantiles_df = exact_quantiles(
        create_small_dataframe(spread_out, zip(values), f"x {kind}").repartition(3),
        "x",
        7,
    )
    sorted_values = [*map(Fraction, sorted(values)), 0]
    expected = {}
    for cut in range(8):
        index, remainder = divmod(cut * (len(values) - 1), 7)
        expected[cut] = (
            sorted_values[index] * (7 - remainder)
            + sorted_values[index + 1] * remainder
        )
    actual = {
        cut: Fraction(scaled)
        for cut, scaled in collect_by_key(
            quantiles_df, "cut", "scaled_quantile"
        ).items()
    }
    assert actual == (
        pytest.approx(expected, rel=1e-15, abs=0) if kind == "double" else expected
    )


def test_median_shuffles_few_rows_and_avoids_range_partitioning(spark):
    values_df = spark.range(0, 1_000_001, numPartitions=2).selectExpr(
        "IF(id % 3 = 0, 0, id + 1e9) AS x"
    )
    spark.sparkContext.setJobGroup("median", "")
    with recorded_plans(spark) as plans:
        (median,) = exact_median(values_df, "x").toArrow()["median"].to_pylist()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    ids = np.arange(1_000_001)
    assert median == np.median(np.where(ids % 3, ids + 1e9, 0))
    assert count_shuffled_rows(
        spark, "median"
    ) < 10_000 and "rangepartitioning" not in str(plans)


def test_skewed_group_is_ranked_across_partitions(spread_out):
    ranked_df = ordinal_rank(
        spread_out.range(20_000).withColumn("group", F.lit(1)), ["id"], ["group"]
    )
    assert (
        max(
            row["count"]
            for row in ranked_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 7_000
    )


def test_large_summary_uses_shuffle_join(spread_out, monkeypatch, capsys):
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", 2)
    ranked_df = ordinal_rank(
        spread_out.range(100).withColumn("group", F.col("id") % 10), ["id"], ["group"]
    )
    assert collect_by_key(ranked_df, "id", "rank") == {
        n: n // 10 + 1 for n in range(100)
    }
    ranked_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_quantile_buckets_match_pandas(spread_out):
    values = [_draw.randint(0, 40) for _ in range(103)]
    df = create_small_dataframe(spread_out, enumerate(values), "id int, x bigint")
    expected = dict(enumerate(pd.qcut(values, 5, labels=False) + 1))
    assert (
        collect_by_key(quantile_bucket(df, ["x"], strict=True), "id", "x_bucket")
        == expected
    )


def test_ties_leave_buckets_empty_unless_strict(spark):
    df = create_small_dataframe(
        spark, enumerate([1, 1, 1, 1, 2, None]), "id int, x bigint"
    )
    assert collect_by_key(quantile_bucket(df, ["x"]), "id", "x_bucket") == dict(
        enumerate([1, 1, 1, 1, 5, None])
    )
    with pytest.raises(ValueError, match="coincide"):
        quantile_bucket(df, ["x"], strict=True)


@pytest.mark.parametrize(
    "expected", [[1], [1, 5], [1, 1, 2, 3, 4, 5], [1, 1, 2, 3, 4, 5, 5]]
)
def test_ranks_are_bucketed_by_quantile(spark, expected):
    buckets_df = spark.range(1, len(expected) + 1).select(
        rank_bucket(F.col("id"), F.lit(len(expected)))
    )
    assert [bucket for (bucket,) in buckets_df.collect()] == expected
