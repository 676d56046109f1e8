"""Tests for cross-validated tree and neural network models on synthetic data with a known signal."""

from dataclasses import replace

import numpy as np
import pytest

from tests.compare import collect_by_key
from tests.planted import (
    LABELS,
    make_synthetic_df,
)
from tillcast.models import shards
from tillcast.models.settings import NetworkSettings, TreeSettings
from tillcast.models.stopping import SCORE_BINS
from tillcast.operators.history import Split


@pytest.fixture(scope="module")
def train(spark):
    return make_synthetic_df(spark)


@pytest.fixture(scope="module")
def state_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("states"))


@pytest.fixture(params=["boosted", "networks"])
def fitted(request):
    return request.getfixturevalue(request.param)


def get_holdout_mask(cv_result, member):
    folds = collect_by_key(cv_result.table, "customer_id", "folds")
    return np.array(
        [
            folds[n][cv_result.fold_columns[member.variant_no]] == member.fold_no
            for n in range(len(LABELS))
        ]
    )


def fit_brute_force_tree(bins, gradients, weights, settings, depth):
    """Fit a tree by exhaustive split search and return each row's leaf value in units of ``1 / SCORE_BINS``."""

    def score_node(mask):
        return gradients[mask].sum() ** 2 / (weights[mask].sum() + settings.l2)

    thresholds = range(settings.bins)
    splits = [
        (feature_bins > threshold) | (feature_bins == 0) & missing_right
        for missing_right in (False, True)
        for feature_bins in bins.T
        for threshold in thresholds
    ]
    valid_splits = [
        mask
        for mask in splits
        if min(weights[mask].sum(), weights[~mask].sum()) >= settings.min_leaf_weight
    ]
    best_split = max(
        valid_splits,
        key=lambda mask: score_node(~mask) + score_node(mask),
        default=None,
    )
    newton_step = -gradients.sum() / (weights.sum() + settings.l2)
    leaf_values = np.full(
        len(bins), round(newton_step * settings.learning_rate * SCORE_BINS)
    )
    if (
        depth
        and best_split is not None
        and score_node(~best_split) + score_node(best_split) > score_node(slice(None))
    ):
        for mask in (best_split, ~best_split):
            leaf_values[mask] = fit_brute_force_tree(
                bins[mask], gradients[mask], weights[mask], settings, depth - 1
            )
    return leaf_values


@pytest.mark.parametrize(
    "make",
    [
        lambda: TreeSettings(bins=2),
        lambda: TreeSettings(row_share=0),
        lambda: NetworkSettings(seeds=(1, 1)),
    ],
)
def test_rejects_invalid_settings(make):
    with pytest.raises(ValueError):
        make()
