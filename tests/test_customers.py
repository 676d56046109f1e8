"""Test customer metrics against hand-computed values for eight customers."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_by_key
from tests.tables import EIGHT_CUSTOMERS, make_dataframe
from tillcast.operators import cohorts, history, lifetime, rfm, spend
from tillcast.operators.history import Snapshot, Split
from tillcast.operators.labels import spend_label
from tillcast.operators.splits import temporal_split
from tillcast.session import create_small_dataframe

ALL_HISTORY = Snapshot("2011-12")
ONE_YEAR = Snapshot("2011-12", 12)


@pytest.fixture(scope="module")
def lines(spark):
    return make_dataframe(spark, "order_lines", EIGHT_CUSTOMERS)


def orders(lines_df):
    return {row.order_id for row in lines_df.collect()}


def test_windows_include_start_and_exclude_end(lines):
    assert orders(lines) - orders(history.history_expanding(lines, "2011-12")) == {
        "c2",
        "h1",
    }
    assert orders(lines) - orders(history.history_trailing(lines, "2011-12")) == {
        "a1",
        "b1",
        "c2",
        "h1",
    }
    assert orders(history.filter_to_month(lines, "2011-11")) == {"f2", "g1", "a3"}


def test_temporal_split_assigns_line_to_every_matching_snapshot(lines):
    tagged_df = temporal_split(
        lines, [Split.month_ahead("2011-12"), Split.year_over_year("2011-12")]
    )
    actual = sorted(
        (row.order_id, row.scheme, row.snapshot)
        for row in tagged_df.collect()
        if row.order_id in ("a1", "a3")
    )
    assert actual == [
        ("a1", "expanding", "score"),
        ("a1", "expanding", "train"),
        ("a1", "trailing", "train"),
        ("a3", "expanding", "score"),
        ("a3", "trailing", "score"),
    ]


@pytest.mark.parametrize(
    ("snapshot", "threshold", "eligible", "positive"),
    [
        (Snapshot("2011-11"), 300, [1, 2, 3, 4, 5, 6], [1]),
        (Snapshot("2011-11"), 299.99, [1, 2, 3, 4, 5, 6], [1, 6]),
        (ALL_HISTORY, 300, [1, 2, 3, 4, 5, 6, 7], [3]),
        (ONE_YEAR, 300, [1, 3, 4, 5, 6, 7], [3]),
    ],
)
def test_labels(lines, snapshot, threshold, eligible, positive):
    labels = collect_by_key(
        spend_label(lines, [snapshot], threshold), "customer_id", "label"
    )
    assert labels == {customer: int(customer in positive) for customer in eligible}


def test_segments_and_lifetime_value(lines):
    cltv_df = lifetime.customer_lifetime_value(
        rfm.rfm_scores(rfm.rfm_base(lines, ALL_HISTORY))
    )
    assert collect_by_key(
        cltv_df, "customer_id", "recency", "frequency", "monetary", "rfm_score", "cltv"
    ) == {
        1: (0, 3, 1051, "555", pytest.approx(13807.5125)),
        2: (630, 1, 50, "111", pytest.approx(31.25)),
        3: (350, 1, 300, "113", pytest.approx(1125)),
        4: (302, 2, -100, "241", pytest.approx(125)),
        5: (173, 1, 130, "322", pytest.approx(211.25)),
        6: (25, 2, 380, "454", pytest.approx(1805)),
        7: (16, 1, 900, "535", pytest.approx(10125)),
    }


def test_repeat_and_churn_rate(lines):
    rates_df = lifetime.repeat_churn_rate(rfm.rfm_base(lines, ALL_HISTORY))
    assert tuple(rates_df.first()) == pytest.approx((7, 3, 3 / 7, 4 / 7))


def test_lifetime_value_is_null_when_churn_rate_is_zero(spark):
    repeat_customers_df = create_small_dataframe(
        spark,
        [(1, 2, 10.0), (2, 3, 20.0)],
        "customer_id int, frequency int, monetary double",
    )
    assert collect_by_key(
        lifetime.customer_lifetime_value(repeat_customers_df), "customer_id", "cltv"
    ) == {1: None, 2: None}


def test_tenure_means(lines):
    means = collect_by_key(
        spend.tenure_means(lines, ALL_HISTORY), "customer_id", "all_mean", "live_mean"
    )
    assert (means[1], means[4], means[7]) == (
        (1051 / 25, 1051 / 24),
        (-100 / 12, -50),
        (450, 900),
    )


def test_seasonal_spend_accepts_arbitrary_months(lines):
    seasonal_df = spend.seasonal_spend(lines, ALL_HISTORY, ["2010-12", "2011-02"])
    actual = collect_by_key(
        seasonal_df, "customer_id", "spend_2010_12", "spend_2011_02"
    )
    assert actual == dict.fromkeys(range(1, 8), (0, 0)) | {
        1: (350, 0),
        3: (300, 0),
        4: (0, -600),
    }


def test_over_threshold_rate_uses_active_span(lines):
    actual = collect_by_key(
        spend.over_threshold_rate(lines, ONE_YEAR),
        "customer_id",
        "over_count",
        "over_rate",
    )
    assert actual == {
        1: (2, 2 / 12),
        3: (0, 0),
        4: (1, 0.5),
        5: (0, 0),
        6: (0, 0),
        7: (1, 1),
    }


@pytest.mark.parametrize(
    ("value", "how", "first", "last"),
    [
        ("customer_id", "nunique", 2, 1),
        ("total_month", "mean", 325, 301),
        ("total_month", "median", 325, 301),
        ("total_month", lambda total: F.max(total) - 1, 349, 300),
    ],
)
def test_cohort_retention_supports_custom_aggregates(lines, value, how, first, last):
    retention_df = cohorts.cohort_retention(
        cohorts.cohort_activity(lines, ONE_YEAR), value, how, name="cell"
    )
    actual = collect_by_key(
        retention_df.filter(F.col("cohort") == date(2010, 12, 1)),
        "gap_month",
        "cell",
        "retention",
    )
    assert actual == {0: (first, 1), 11: (last, last / first)}


def test_rejects_unknown_cohort_aggregate(lines):
    with pytest.raises(ValueError, match="Unknown aggregate"):
        cohorts.cohort_table(cohorts.cohort_activity(lines, ONE_YEAR), 12, how="mode")
