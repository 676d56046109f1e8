"""Test evaluation metrics and score blending against hand-computed values."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import collect_by_key
from tillcast.operators import metrics, scores
from tillcast.session import create_small_dataframe


@pytest.fixture(scope="module")
def predictions(spread_out):
    rows = [(0, 0.1), (0, 0.5), (1, 0.5), (0, 0.7), (1, 0.8), (1, 0.9)]
    return create_small_dataframe(spread_out, rows, "label int, probability double")


@pytest.mark.parametrize(
    ("decision", "expected"),
    [(0.5, [2 / 3] * 4), (0.75, [1, 2 / 3, 0.8, 5 / 6]), (0.9, [0, 0, 0, 0.5])],
)
def test_decision_threshold_is_exclusive_and_auc_counts_ties_as_half(
    predictions, decision, expected
):
    actual = metrics.classification_metrics(predictions, decision=decision).first()
    assert [
        actual.precision,
        actual.recall,
        actual.f1,
        actual.accuracy,
        actual.auc,
    ] == pytest.approx([*expected, 5 / 6])
    assert metrics.accuracy(
        predictions, decision=decision
    ).first().accuracy == pytest.approx(actual.accuracy)


def test_auc_is_null_for_single_class(predictions):
    assert tuple(metrics.roc_auc(predictions.filter(F.col("label") == 1)).first()) == (
        3,
        3,
        None,
    )


def test_auc_handles_pair_counts_beyond_int64(spark):
    scale = 10**12
    score_counts = [(scale, 3 * scale, 0), (3 * scale, scale, 3 * scale)]
    counts_df = create_small_dataframe(
        spark,
        score_counts,
        "positives bigint, negatives bigint, negatives_before bigint",
    )
    assert counts_df.agg(metrics.auc_from_score_counts()).first()[0] == pytest.approx(
        0.75
    )


@pytest.mark.parametrize(
    ("patience", "ties_improve", "expected"),
    [
        (2, True, (3, 0.7, 5, True)),
        (2, False, (2, 0.7, 4, True)),
        (3, True, (6, 0.9, 6, False)),
    ],
)
def test_best_iteration_ignores_steps_after_early_stop(
    spark, patience, ties_improve, expected
):
    aucs = [None, 0.6, 0.7, 0.7, 0.65, 0.68, 0.9]
    curve_df = create_small_dataframe(
        spark,
        [(1, *point) for point in enumerate(aucs)],
        "fold int, step int, auc double",
    )
    best_df = metrics.select_best_iteration(
        curve_df, ["fold"], "step", patience, ties_improve
    )
    assert best_df.collect() == [(1, *expected)]


def test_blend_aligns_scores_by_customer_and_fills_missing_with_zero(spark):
    rows = [
        (9, "network", 0.5),
        (2, "month_ahead", 0.81),
        (2, "trial", 1.0),
        *[(3, model, 1.0) for model in ("network", "year_over_year", "month_ahead")],
        *[(1, "year_over_year", 0.64), (1, "month_ahead", 0.25), (1, "network", 0.04)],
    ]
    scores_df = create_small_dataframe(
        spark, rows, "customer_id bigint, model_name string, probability double"
    )
    filled_df = scores.fill_roster(
        spark.range(1, 5).toDF("customer_id"), scores.align_scores(scores_df)
    )
    blended_df = filled_df.withColumn("score", scores.power_blend())
    assert collect_by_key(blended_df, "customer_id", "score") == pytest.approx(
        {1: 1.0, 2: 0.9, 3: 2.0, 4: 0.0}
    )


def test_auc_difference_standard_errors_match_pairwise_reference(spread_out):
    rng = np.random.default_rng(6)
    labels = rng.integers(0, 2, 80)
    strong_scores, weak_scores = np.round(
        labels + rng.normal(size=(2, 80)) * [[0.7], [2]], 1
    )
    rows = [
        ("both", *row) for row in zip(range(80), labels, strong_scores, weak_scores)
    ]
    rows += [("one positive", n, int(n == 0), 1 - n, n) for n in range(3)] + [
        ("one class", 0, 0, 0.5, 0.5)
    ]
    customers_df = create_small_dataframe(
        spread_out,
        rows,
        "month string, customer_id int, label int, sharp double, blunt double",
    )
    score_columns = {
        "sharp": F.col("sharp"),
        "twin": F.col("sharp") * 2,
        "blunt": F.col("blunt"),
    }
    actual = {
        row[:3]: row[5:]
        for row in metrics.auc_differences(
            customers_df, score_columns, ["month"]
        ).collect()
    }

    pairwise_wins = [
        np.sign(values[labels == 1, None] - values[labels == 0]) / 2 + 0.5
        for values in (weak_scores, strong_scores)
    ]
    differences = [
        (pairwise_wins[0] - pairwise_wins[1]).mean(axis=axis) for axis in (0, 1)
    ]
    standard_error = sum(diff.var(ddof=1) / len(diff) for diff in differences) ** 0.5
    assert actual["both", "blunt", "sharp"] == pytest.approx(
        (pairwise_wins[0].mean(), pairwise_wins[1].mean(), standard_error)
    )
    assert actual["both", "sharp", "twin"][2] == 0 and len(actual) == 9
    assert actual["one positive", "blunt", "sharp"] == (0, 1, None)
    assert actual["one class", "blunt", "sharp"] == (None, None, None)
