"""Test logistic regression gradient and loss aggregation on synthetic sparse rows."""

import numpy as np
import pytest

from tests.traffic import traffic
from tillcast.llm import logistic
from tillcast.session import distribute_package, create_small_dataframe
from tillcast.workspace import materialize


def test_driver_receives_one_gradient_vector_regardless_of_task_count(spark):
    distribute_package(spark)
    rng = np.random.default_rng(6)
    n_features = 1 << logistic.COLUMN_BITS
    labels = np.arange(12) % 2
    features = rng.integers(1, 8192, (len(labels), n_features)) / 2048
    weights = rng.normal(0, 1e-3, n_features)
    entries = logistic.pack_sparse_rows(
        np.arange(13) * n_features, np.tile(np.arange(n_features), 12), features.ravel()
    ).to_pylist()
    df = create_small_dataframe(
        spark,
        zip(labels, [1.0] * 12, entries),
        "label int, weight double, entries binary",
    )
    train_df = materialize(df.repartition(8))
    with traffic(spark) as transfer_metrics:
        gradient, error_sum, loss = logistic._compute_gradient_and_loss(
            train_df, weights, 0.5
        )
    log_odds = features @ weights + 0.5
    errors = 1 / (1 + np.exp(-log_odds)) - labels
    assert np.allclose(gradient, errors @ features, atol=1e-3)
    assert (error_sum, loss) == pytest.approx(
        (errors.sum(), sum(np.logaddexp(0, log_odds) - labels * log_odds)), abs=1e-3
    )
    assert transfer_metrics["to_driver"] < 1.1 * gradient.nbytes
