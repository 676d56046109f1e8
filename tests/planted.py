"""Synthetic customers with labels derived from a known signal, and lightweight model settings for training on them."""

from dataclasses import replace

import numpy as np

from tests.compare import pairwise_auc
from tillcast.models.settings import NetworkSettings, TreeSettings
from tillcast.models.stopping import probability
from tillcast.session import create_small_dataframe

FEATURES = ("signal", "gappy", "code", "noise", "constant", "absent")
FEATURE_SUBSETS = {1: FEATURES, 2: ("noise",), 3: FEATURES}
TREE_SETTINGS = TreeSettings(folds=3, max_rounds=25, patience=8, depth=3)
CATEGORICAL_TREE_SETTINGS = replace(TREE_SETTINGS, categorical=("code",))
NETWORK_SETTINGS = NetworkSettings(
    folds=3,
    seeds=(42, 7),
    hidden_layers=(16, 8),
    max_epochs=14,
    patience=4,
    learning_rate=0.02,
)


def _generate_synthetic_data():
    """Generate data whose label depends on ``signal``, whether ``gappy`` is missing and whether ``code`` is odd."""
    rng = np.random.default_rng(1)
    signal, nullable_feature, noise = rng.normal(size=(3, 900))
    code = rng.integers(0, 12, 900)
    is_missing = rng.random(900) < 0.2
    true_log_odds = 2 * signal + 3 * is_missing + 2 * (code % 2) - 3
    labels = true_log_odds + rng.logistic(size=900) > 0
    matrix = np.stack(
        [
            signal,
            np.where(is_missing, np.nan, nullable_feature),
            code,
            noise,
            np.ones(900),
            np.full(900, np.nan),
        ],
        1,
    )
    return labels.astype(int), matrix, pairwise_auc(labels, true_log_odds.tolist())


LABELS, MATRIX, BEST_POSSIBLE_AUC = _generate_synthetic_data()


def make_synthetic_df(spark):
    rows = [
        (n, LABELS[n], *[None if np.isnan(value) else value for value in MATRIX[n]])
        for n in range(len(LABELS))
    ]
    feature_columns = ", ".join(f"{name} double" for name in FEATURES)
    return create_small_dataframe(
        spark, rows, f"customer_id bigint, label int, {feature_columns}"
    )


def predict_all(fitted):
    """Return each ensemble member's predicted probabilities for all rows."""
    inputs = fitted.ensemble.encode(
        MATRIX[:, [FEATURES.index(name) for name in fitted.ensemble.features]]
    )
    return {
        member: probability(model.log_odds(inputs))
        for member, model in fitted.ensemble.models.items()
    }
