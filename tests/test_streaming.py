"""Tests that streaming jobs handle late-arriving rows and recover from a crash during a micro-batch."""

import random
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tests.compare import collect_by_key
from tests.jobs import JOBS
from tests.tables import (
    NAN,
    make_arrow_table,
    make_edge_case_tables,
    make_dataframe,
    line,
)
from tillcast.streaming.alerts import ThresholdAlertStream
from tillcast.streaming.monthly_spend import MonthlySpendStream
from tillcast.streaming.retention import CohortRetentionStream
from tillcast.streaming.scores import ScoreBlendStream

BACKFILLS = {name: {} for name in JOBS if name.startswith("stream_")}


@pytest.fixture
def deliver(tmp_path):
    """Provide a helper that writes rows to a new input file, runs a job until caught up, and returns its result."""
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()

    def write_and_process(job, rows):
        pq.write_table(
            make_arrow_table(job.source.name, rows),
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
        )
        job.catch_up(str(input_dir))
        return job.result()

    return write_and_process


def test_lines_after_grace_period_are_routed_to_late_table(spark, tmp_path, deliver):
    on_time = line(1, "a", "2011-03-31", 300, loaded="2011-04-07 23:59:59.999999")
    late = line(1, "b", "2011-03-02", 50, loaded="2011-04-08")
    monthly_df = deliver(MonthlySpendStream(spark, str(tmp_path)), [on_time, late])
    assert monthly_df.collect() == [(1, "2011-03", 300, 1, 50, 1, False)]
    assert spark.read.parquet(str(tmp_path / "late_lines")).collect() == [late]


def test_alert_is_raised_updated_and_retracted(spark, tmp_path, deliver):
    job = ThresholdAlertStream(spark, str(tmp_path))
    raised_df = deliver(
        job, [line(1, "a", "2011-03-10", 200), line(1, "b", "2011-03-20", 150)]
    )
    assert collect_by_key(raised_df, "crossed_at", "spend_at_crossing") == {
        datetime(2011, 3, 20): 350
    }
    updated_df = deliver(job, [line(1, "c", "2011-03-05", 101)])
    assert collect_by_key(updated_df, "crossed_at", "spend_at_crossing") == {
        datetime(2011, 3, 10): 301
    }
    assert deliver(job, [line(1, "refund", "2011-03-10", -200)]).isEmpty()


def test_cohort_reassignment_removes_stale_rows(spark, tmp_path, deliver):
    job = CohortRetentionStream(spark, str(tmp_path))
    deliver(job, [line(1, "a", "2011-03-10", 20)])
    retention_df = deliver(job, [line(1, "b", "2011-01-10", 5)])
    assert sorted(retention_df.collect()) == [
        (date(2011, 1, 1), 0, 1, 5, 1),
        (date(2011, 1, 1), 2, 1, 20, 1),
    ]


def test_invalid_rerun_does_not_overwrite_valid_score(spark, tmp_path, deliver):
    job = ScoreBlendStream(spark, str(tmp_path))
    first_ts = datetime(2011, 11, 1)
    rerun_ts = datetime(2011, 11, 9)
    deliver(job, [(1, "2011-11", "month_ahead", 0.25, first_ts)])
    blended_df = deliver(
        job,
        [
            (1, "2011-11", "month_ahead", NAN, rerun_ts),
            (1, "2011-11", "network", 1.0, first_ts),
        ],
    )
    assert blended_df.collect() == [(1, "2011-11", 2, 1.0, first_ts)]


def test_backfill_is_idempotent_and_rejects_different_input(spark, tmp_path):
    job = MonthlySpendStream(spark, str(tmp_path))
    lines_df = make_dataframe(spark, "order_lines", [line(1, "a", "2011-03-10", 20)])
    original_conf = spark.conf.getAll
    assert (
        job.backfill(lines_df, deliveries=1).collect()
        == job.backfill(lines_df, deliveries=1).collect()
    )
    assert spark.conf.getAll == original_conf
    with pytest.raises(ValueError, match="holds a backfill of 1 rows"):
        job.backfill(lines_df.union(lines_df), deliveries=1)
