"""Test that sketch-based jobs stay within their stated error bounds."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_tables_equal, collect_by_key, run_sql
from tillcast.functions.months import shift_month
from tillcast.functions.sketches import distinct_sketch, estimate_distinct_count
from tillcast.operators import approximate
from tillcast.operators.metrics import roc_auc
from tillcast.plans import customers_sql, estimates, evaluation_sql
from tillcast.plans.shared_sql import VALID_ORDER_LINES, monthly_activity, history_lines
from tillcast.session import create_small_dataframe


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_approx_count(estimate, exact):
    assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def assert_approx_quintiles(rows):
    """Assert that scores are monotonic, equal values share a score, and each boundary is near its exact rank."""
    sorted_measures = [
        sorted((row.recency, 6 - row.recency_score) for row in rows),
        sorted(((row.frequency, row.customer_id), row.frequency_score) for row in rows),
        sorted((row.monetary, row.monetary_score) for row in rows),
    ]
    tolerance = 0.005 * len(rows) + 2
    for pairs in filter(None, sorted_measures):
        values, buckets = zip(*pairs)
        assert list(buckets) == sorted(buckets) and len(set(pairs)) == len(set(values))
        for cut in range(1, 5):
            boundary = max(value for value, bucket in pairs if bucket <= cut)
            rank = cut * len(rows) / 5
            min_rank = max(math.floor(rank - tolerance), 1)
            max_rank = min(math.ceil(rank + tolerance), len(rows))
            assert values[min_rank - 1] <= boundary <= values[max_rank - 1]


def test_rfm_measures_are_exact_and_quintiles_within_tolerance(spark, data_dir):
    scores_df = estimates.approx_rfm_scores(spark, data_dir)
    exact_columns = ["customer_id", "recency", "frequency", "monetary"]
    assert_tables_equal(
        scores_df.select(*exact_columns).toArrow(),
        run_sql(customers_sql.RFM_SCORES, data_dir).select(exact_columns),
    )
    assert_approx_quintiles(scores_df.collect())


def test_frequency_tie_breaking_handles_ids_beyond_double_precision(spread_out):
    customers_df = spread_out.range(3000).selectExpr(
        f"IF(id % 2 = 0, {2**63 - 1} - id, {1 - 2**63} + id) AS customer_id",
        "id % 700 AS recency",
        "CAST(IF(id % 10 = 3, 2, 1) AS BIGINT) AS frequency",
        "CAST(id * id AS DECIMAL(28,2)) AS monetary",
    )
    assert_approx_quintiles(approximate.approx_rfm_scores(customers_df).collect())


def test_approx_cohort_retention(spark, data_dir):
    sql = f"""
    SELECT cohort, gap_month, count(*) AS lines, count(DISTINCT customer_id) AS buyers,
        count(DISTINCT order_id) AS orders
    FROM {history_lines('2011-12')} JOIN {monthly_activity(history_lines('2011-12'))} USING (customer_id, buy_month) GROUP BY ALL"""
    exact = {
        (cell["cohort"], cell["gap_month"]): cell
        for cell in run_sql(sql, data_dir).to_pylist()
    }
    actual = estimates.approx_cohort_retention(spark, data_dir).collect()
    assert len(actual) == len(exact)
    for row in actual:
        cell = exact[row.cohort, row.gap_month]
        assert (row.line_count, row.customers) == (cell["lines"], cell["buyers"])
        assert row.retention == cell["buyers"] / exact[row.cohort, 0]["buyers"]
        assert_approx_count(row.order_count, cell["orders"])


def test_approx_trailing_customers(spark, data_dir):
    lines_pdf = run_sql(
        f"SELECT customer_id, strftime(buy_month, '%Y-%m') AS sold FROM {VALID_ORDER_LINES}",
        data_dir,
    ).to_pandas()
    actual = estimates.approx_trailing_customers(spark, data_dir).collect()
    assert len(actual) == 120
    for row in actual:
        first_month = shift_month(row.year_month, -row.lookback_months)
        window_pdf = lines_pdf[
            lines_pdf["sold"].between(first_month, row.year_month, inclusive="left")
        ]
        assert row.line_count == len(window_pdf)
        assert_approx_count(row.customers, window_pdf["customer_id"].nunique())


@pytest.mark.parametrize("parts", [1, 7, 5000])
def test_large_distinct_count_ignores_duplicates_and_row_order(spread_out, parts):
    unique_df = spread_out.range(60_000, numPartitions=1).withColumn(
        "part", F.col("id") % parts
    )
    duplicated_df = unique_df.union(unique_df.where("id % 3 = 0")).orderBy(F.hash("id"))
    unique_estimate, duplicated_estimate = (
        df.groupBy("part")
        .agg(distinct_sketch("id").alias("sketch"))
        .agg(estimate_distinct_count("sketch"))
        .first()[0]
        for df in (unique_df, duplicated_df)
    )
    assert unique_estimate == duplicated_estimate == pytest.approx(60_000, rel=0.03)


def test_approx_spend_quantiles(spark, data_dir):
    spend_by_month = defaultdict(list)
    for row in run_sql(customers_sql.MONTHLY_SPEND, data_dir).to_pylist():
        spend_by_month[row["year_month"]].append(float(row["spend"]))
    actual = estimates.approx_spend_quantiles(spark, data_dir).collect()
    assert len(actual) == 8 * len(spend_by_month)
    for row in actual:
        totals = np.array(spend_by_month[row.year_month])
        assert (row.customers, row.over_share) == (
            len(totals),
            pytest.approx((totals > 300).mean()),
        )
        assert (totals < row.spend).sum() <= len(totals) * (row.percent + 0.5) / 100 + 1
        assert (totals <= row.spend).sum() >= len(totals) * (
            row.percent - 0.5
        ) / 100 - 1


def test_approx_auc_of_logged_predictions(spark, data_dir):
    exact = run_sql(
        f"SELECT * FROM ({evaluation_sql.EPOCH_METRICS}) WHERE row_role = 'valid'",
        data_dir,
    ).to_pylist()
    actual = {
        tuple(row[:3]): tuple(row[3:])
        for row in estimates.approx_roc_auc(spark, data_dir).collect()
    }
    assert actual == {
        (row["target_month"], row["fold_no"], row["epoch_no"]): pytest.approx(
            (row["row_count"], row["positives"], row["auc"]), abs=0.003
        )
        for row in exact
    }


def test_approx_auc_is_within_tolerance_across_score_distributions(spread_out):
    rng = random.Random(5)
    distributions = {
        "spread": lambda label: rng.random() ** (2 - label),
        "narrow": lambda label: 0.5 + 1e-12 * (rng.random() + 0.3 * label),
        "tiny": lambda label: 10 ** -(200 * rng.random() + 50 * (1 - label)),
        "tied": lambda label: rng.choice([0.2, 0.2, 0.2 + 0.1 * label, rng.random()]),
    }
    labels = [int(n % 9 == 0) for n in range(20_000)]
    rows = [
        (name, label, sampler(label))
        for name, sampler in distributions.items()
        for label in labels
    ]
    predictions_df = create_small_dataframe(
        spread_out, rows, "shape string, label int, probability double"
    )
    exact = collect_by_key(roc_auc(predictions_df, ["shape"]), "shape", "auc")
    assert collect_by_key(
        approximate.approx_roc_auc(predictions_df, ["shape"]), "shape", "auc"
    ) == pytest.approx(exact, abs=0.003)
