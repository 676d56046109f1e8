"""Test a tree job and a network job with default settings against a baseline that ranks customers by past spend."""

import pytest

from tests.compare import rank_auc, run_sql
from tests.jobs import JOBS, run_concurrently
from tillcast.plans.shared_sql import rfm_measures


@pytest.fixture(scope="module")
def data_dir(sample_data):
    return str(sample_data / "sf0.1")


@pytest.fixture(scope="module")
def results(spark, data_dir):
    job_names = ["tree_out_of_fold_scores", "network_training_curve"]
    return run_concurrently(
        lambda name: JOBS[name](spark, data_dir).toArrow().to_pandas(), job_names
    )


def compute_baseline_auc(data_dir, month, trailing):
    sql = f"SELECT monetary::DOUBLE AS spend, next_spend > 300 AS high FROM {rfm_measures(month, trailing)}"
    labeled_pdf = run_sql(sql, data_dir).to_pandas()
    assert labeled_pdf["high"].value_counts().min() >= 500
    return rank_auc(labeled_pdf["high"], labeled_pdf["spend"])


def test_tree_out_of_fold_auc_is_near_or_above_baseline(results, data_dir):
    folds = results["tree_out_of_fold_scores"].result().groupby("fold_no")
    aucs = [rank_auc(fold["label"] == 1, fold["probability"]) for _, fold in folds]
    assert (
        len(aucs) == 10
        and sum(aucs) / 10 >= compute_baseline_auc(data_dir, "2011-11", False) - 0.03
    )


def test_networks_stop_early_with_auc_near_or_above_baseline(results, data_dir):
    curve_pdf = results["network_training_curve"].result()
    best_epochs_pdf = curve_pdf[curve_pdf["is_best"]].set_index("fold_no").sort_index()
    assert (
        list(
            curve_pdf.groupby("fold_no")["epoch_no"].max() - best_epochs_pdf["epoch_no"]
        )
        == [50] * 10
    )
    assert (
        best_epochs_pdf["valid_auc"].mean()
        >= compute_baseline_auc(data_dir, "2010-12", True) - 0.1
    )
