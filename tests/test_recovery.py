"""Tests for resuming interrupted training runs from checkpoints."""

from dataclasses import replace
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.faults import SimulatedCrash
from tests.planted import (
    CATEGORICAL_TREE_SETTINGS,
    FEATURES,
    NETWORK_SETTINGS,
    make_synthetic_df,
    predict_all,
)
from tillcast import workspace
from tillcast.models.progress import CheckpointSettings
from tillcast.models.shards import build_training_table

RECOVERY_TREE_SETTINGS = replace(
    CATEGORICAL_TREE_SETTINGS, depth=2, max_rounds=14, patience=4
)
RECOVERY_NETWORK_SETTINGS = replace(
    NETWORK_SETTINGS, seeds=(42,), group_rows=200, max_epochs=14, patience=12
)


def crash_after(max_steps):
    def on_step(steps):
        if steps >= max_steps:
            raise SimulatedCrash

    return on_step


def assert_models_equal(actual, expected):
    assert actual.curves == expected.curves
    assert all(
        np.array_equal(predictions, predict_all(expected)[member])
        for member, predictions in predict_all(actual).items()
    )


def test_rejects_checkpoint_with_different_settings_or_input(spark, tmp_path):
    checkpoint = CheckpointSettings(str(tmp_path))
    train_df = build_training_table(make_synthetic_df(spark), FEATURES, 3, [42])
    checkpoint.claim(train_df, FEATURES, RECOVERY_TREE_SETTINGS)
    with pytest.raises(ValueError, match="other settings: features, learning_rate"):
        checkpoint.claim(
            train_df, FEATURES[::-1], replace(RECOVERY_TREE_SETTINGS, learning_rate=0.2)
        )

    def modify_one_row(column, expression):
        return train_df.withColumn(
            column,
            F.when(F.col("customer_id") == 7, F.expr(expression)).otherwise(
                F.col(column)
            ),
        )

    changes = [
        ("label", "1 - label"),
        ("features", "transform(features, x -> x + 1e-6)"),
    ]
    changes += [
        ("features", "transform(features, x -> coalesce(x, 0))"),
        ("customer_id", "-7"),
    ]
    for modified_df in [
        train_df.filter("customer_id != 7"),
        *[modify_one_row(*change) for change in changes],
    ]:
        with pytest.raises(ValueError, match="other input"):
            checkpoint.claim(modified_df, FEATURES, RECOVERY_TREE_SETTINGS)
    within_tolerance_df = modify_one_row(
        "features", "transform(features, x -> x * (1 + 1e-14))"
    )
    assert sorted(
        checkpoint.claim(
            within_tolerance_df, FEATURES, RECOVERY_TREE_SETTINGS
        ).collect()
    ) == sorted(train_df.collect())


def test_unchanged_input_skips_elementwise_comparison(spark, tmp_path):
    checkpoint = CheckpointSettings(str(tmp_path))
    train_df = build_training_table(make_synthetic_df(spark), FEATURES, 3, [42])
    checkpoint.claim(train_df, FEATURES, RECOVERY_TREE_SETTINGS)
    with mock.patch(
        "tillcast.models.progress._is_close",
        lambda left, right: F.raise_error("compared").cast("boolean"),
    ):
        assert (
            checkpoint.claim(train_df, FEATURES, RECOVERY_TREE_SETTINGS).count()
            == train_df.count()
        )


def test_multi_chunk_state_file_round_trips(spark, tmp_path):
    content = np.random.default_rng(0).bytes(2_500_000)
    workspace.publish_file(spark, str(tmp_path / "state"), content)
    assert workspace.read_file(spark, str(tmp_path / "state")) == content
