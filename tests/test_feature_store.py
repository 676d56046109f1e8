"""Tests for the stored order log: partition pruning, idempotent writes and atomic replacement."""

import re
from pathlib import Path

import pandas as pd
import pytest

from tests.compare import assert_tables_equal
from tests.faults import SimulatedCrash, stop_before_publishing
from tests.tables import make_dataframe, line
from tillcast.feature_store import FeatureStore
from tillcast.functions.months import month_range
from tillcast.operators import features, history
from tillcast.plans.features import feature_store_refresh
from tillcast.sources.archive import OrderArchive
from tillcast.sources.order_log import OrderLog

MONTHS = month_range("2009-01", "2011-12")
HOT_CUSTOMER_ID = 0

# Skew the data so that one customer has a third of the order lines.
LINES = [
    line(
        max(n, HOT_CUSTOMER_ID),
        f"{n // 3}-{month}",
        f"{month}-{1 + n % 28:02d}",
        n * month_index % 500,
    )
    for month_index, month in enumerate(MONTHS)
    for n in range(-29, 61)
]


def corrupt_other_months(root_dir, months):
    """Make the data files of every partition outside ``months`` unreadable."""
    for path in Path(root_dir).glob("**/year_month=*/part-*"):
        if path.parent.name.removeprefix("year_month=") not in months:
            path.write_bytes(b"made up for the test, and no Parquet")


@pytest.fixture
def store(spark, tmp_path):
    store = FeatureStore(spark, str(tmp_path))
    store.log.store(
        make_dataframe(
            spark, "order_lines", [*LINES, line(None, "guest", "2011-01-02", 5)]
        ),
        buckets=4,
    )
    return store


def test_history_filters_prune_archive_partitions(spark, tmp_path):
    archive = OrderArchive(spark, str(tmp_path))
    lines_df = make_dataframe(spark, "order_lines", LINES)
    archive.load(lines_df)
    cases = [
        (("2009-01", "2011-06"), lambda df: history.history_expanding(df, "2011-07")),
        (
            ("2009-03", "2011-03"),
            lambda df: features.features_year_over_year(df, "2011-03").rows,
        ),
        (("2010-02", "2011-01"), lambda df: history.history_trailing(df, "2011-02")),
        (("2010-05", "2010-05"), lambda df: history.filter_to_month(df, "2010-05")),
    ]
    for month_bounds, transform in cases:
        corrupt_other_months(tmp_path, month_range(*month_bounds))
        expected_df = transform(lines_df)
        assert_tables_equal(
            transform(archive.read()).select(expected_df.columns).toArrow(),
            expected_df.toArrow(),
        )


def test_new_session_builds_features_from_only_required_log_partitions(
    spread_out, store, tmp_path
):
    corrupt_other_months(tmp_path, month_range("2009-01", "2011-03"))
    assert (
        feature_store_refresh(spread_out, str(tmp_path), target_month="2011-03").count()
        == 600
    )
    corrupt_other_months(tmp_path, month_range("2009-03", "2011-03"))
    store.build("2011-03", threshold=100, models=["year_over_year"])
    expected = features.features_year_over_year(
        make_dataframe(spread_out, "order_lines", LINES), "2011-03", threshold=100
    )
    assert_tables_equal(
        store.table("year_over_year", "2011-03").toArrow(), expected.rows.toArrow()
    )


def test_order_log_store_is_idempotent_and_overwrites_atomically(spark, tmp_path):
    log = OrderLog(spark, str(tmp_path))
    sample_lines = [line(1, "a", "2011-01-02", 5), line(2, "b", "2011-02-02", 5)]

    def read_order_ids():
        return sorted(row.order_id for df in log.read() for row in df.collect())

    with pytest.raises(FileNotFoundError):
        log.read()
    for lines in (sample_lines, sample_lines[::-1]):
        log.store(make_dataframe(spark, "order_lines", lines))
    with stop_before_publishing("000002"), pytest.raises(SimulatedCrash):
        log.store(make_dataframe(spark, "order_lines", sample_lines[:1] * 2))
    assert read_order_ids() == ["a", "b"] and [
        path.name for path in tmp_path.glob("0*")
    ] == ["000001"]
    log.store(make_dataframe(spark, "order_lines", sample_lines[:1] * 2))
    assert read_order_ids() == ["a", "a"]
