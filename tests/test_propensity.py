"""End-to-end tests of the training jobs, from order lines to published scores, on customers with predictable spend."""

from dataclasses import replace
from inspect import signature

import pandas as pd
import pytest

from tests.compare import pairwise_auc, run_sql
from tests.jobs import JOBS
from tests.tables import make_predictable_tables
from tillcast.models.settings import (
    GbtSettings,
    MlpSettings,
    NetworkSettings,
    TreeSettings,
)
from tillcast.plans.shared_sql import rfm_measures

FAST_SETTINGS = {
    "trees": TreeSettings(folds=3, max_rounds=6, patience=3, depth=2),
    "network": NetworkSettings(
        folds=3,
        seeds=(42, 7),
        hidden_layers=(16,),
        max_epochs=6,
        patience=3,
        learning_rate=0.01,
    ),
    "gbt": GbtSettings(rounds=20, depth=3, min_leaf_rows=1),
    "mlp": MlpSettings(hidden_layers=(16,), iterations=10),
}
STUDIES = [
    "rolling_tree_backtest",
    "feature_subset_comparison",
    "feature_subset_search",
    "tree_out_of_fold_scores",
    "tree_feature_importance",
    "tree_stopping_curve",
    "network_out_of_fold_scores",
    "network_training_curve",
    "resumed_training_scores",
    "tree_settings_search",
]


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("output")


@pytest.fixture(scope="module")
def truth(predictable_dir):
    sql = f"SELECT *, next_spend > 300 AS label FROM {rfm_measures('2011-12')}"
    return (
        run_sql(sql, predictable_dir).to_pandas().set_index("customer_id").sort_index()
    )


def index_by_customer(pdf):
    return pdf.set_index("customer_id").sort_index()


def test_categorical_fit_outputs_out_of_fold_scores_forecasts_and_importances(
    spark, predictable_dir, tmp_path
):
    tree_settings = replace(FAST_SETTINGS["trees"], categorical=("rfm_score", "cohort"))
    scores_pdf = JOBS["categorical_tree_fit"](
        spark, predictable_dir, trees=tree_settings, output_dir=str(tmp_path)
    ).toPandas()
    assert list(scores_pdf) == [
        "customer_id",
        "year_month",
        "label",
        "rfm_score",
        "cohort",
        "fold_no",
        "probability",
    ]
    for month, month_pdf in scores_pdf.groupby("year_month"):
        assert (
            len(month_pdf) == 240
            and pairwise_auc(month_pdf["label"], month_pdf["probability"]) > 0.8
        )
        assert set(month_pdf["fold_no"].dropna()) == (
            {1, 2, 3} if month == "2011-11" else set()
        )
    assert len(pd.read_parquet(tmp_path / "reports/feature_importance")) == 24 * 3
    assert len(pd.read_parquet(tmp_path / "reports/month_ahead_auc")) == 3
