"""Tests for upserts with duplicate, out-of-order and interrupted batches."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, run_sql
from tests.faults import SimulatedCrash, stop_at_commit
from tillcast.plans import loads, loads_sql
from tillcast.sources.tables import SAVED_SCORES
from tillcast.sources.upserts import CurrentScoreTable, split_by_arrival_month

SCHEMA = "key int, amount bigint"


def sum_aggregations():
    return [F.sum("amount").alias("amount")]


def test_load_resumes_after_mid_batch_crash_without_double_counting(
    spark, awkward_dir, tmp_path
):
    with stop_at_commit(str(tmp_path), "2011-12"), pytest.raises(SimulatedCrash):
        loads.monthly_spend_upsert(spark, awkward_dir, output_dir=str(tmp_path))
    resumed_df = loads.monthly_spend_upsert(
        spark, awkward_dir, output_dir=str(tmp_path)
    )
    assert_matches_sql(resumed_df, loads_sql.MONTHLY_SPEND_UPSERT, awkward_dir)


def test_score_upsert_is_idempotent_and_order_independent(spark, awkward_dir, tmp_path):
    table = CurrentScoreTable(spark, str(tmp_path))
    batches = list(
        split_by_arrival_month(
            SAVED_SCORES.read(spark, awkward_dir), "saved_at"
        ).items()
    )
    for month, batch_df in [*reversed(batches), *batches]:
        table.load(month, batch_df)
    assert table.applied_batches() == ["2011-12", "2011-11", "2011-09"]
    assert_matches_sql(table.read(), loads_sql.SCORE_TABLE_UPSERT, awkward_dir)
    invalid_scores = run_sql(
        "SELECT * FROM saved_scores WHERE (probability BETWEEN 0 AND 1) IS NOT TRUE",
        awkward_dir,
    )
    assert spark.read.parquet(table.quarantine).count() == invalid_scores.num_rows
