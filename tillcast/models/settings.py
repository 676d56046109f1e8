"""Training settings, with the production values as defaults."""

from __future__ import annotations

from dataclasses import dataclass

from tillcast.defaults import (
    ENSEMBLE_SEEDS,
    FOLDS,
    NETWORK_PATIENCE,
    SEED,
    TREE_PATIENCE,
)


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class TreeSettings:
    """Boosted-tree settings. Each tree samples ``row_share`` of the rows and ``feature_share`` of the features.

    Features listed in ``categorical`` are unordered codes with one bin per value; other features use ``bins`` bins.
    ``min_leaf_weight`` is the minimum sum of Hessians, p * (1 - p), in a leaf. ``shard_rows`` limits the rows a task
    processes at once and does not affect the trained trees.
    """

    folds: int = FOLDS
    seed: int = SEED
    max_rounds: int = 10_000
    patience: int = TREE_PATIENCE
    row_share: float = 0.8
    feature_share: float = 0.8
    learning_rate: float = 0.1
    depth: int = 4
    bins: int = 32
    categorical: tuple[str, ...] = ()
    min_leaf_weight: float = 1.0
    l2: float = 1.0
    shard_rows: int = 200_000

    def __post_init__(self) -> None:
        counts = (self.max_rounds, self.patience, self.depth, self.shard_rows)
        _require(min(counts) >= 1, "Counts must be at least 1")
        _require(self.seed >= 0, "The seed must not be negative")
        _require(
            0 < self.row_share <= 1 and 0 < self.feature_share <= 1,
            "Sampling shares must lie in (0, 1]",
        )
        _require(
            min(self.learning_rate, self.min_leaf_weight, self.l2) > 0,
            "Rates and weights must be positive",
        )
        _require(
            self.bins >= 3,
            "A feature needs a bin for missing values and at least two more",
        )


@dataclass(frozen=True)
class NetworkSettings:
    """Settings for a feed-forward network, cross-validated once per seed.

    An epoch must improve validation AUC by ``min_gain`` to count as the best. The learning rate is multiplied by
    ``rate_decay`` each epoch, down to ``min_rate_share`` of its initial value. Groups of about ``group_rows`` customers
    train independently for an epoch. Their mean update is applied with a momentum that grows with the number of groups,
    up to ``momentum``. ``shard_rows`` is the number of rows per task and does not affect the trained networks.
    """

    folds: int = FOLDS
    seeds: tuple[int, ...] = ENSEMBLE_SEEDS
    hidden_layers: tuple[int, ...] = (512, 256, 128, 64)
    max_epochs: int = 1_000
    patience: int = NETWORK_PATIENCE
    min_gain: float = 0.0
    batch_size: int = 128
    learning_rate: float = 1e-3
    rate_decay: float = 0.95
    min_rate_share: float = 0.2
    weight_decay: float = 0.04
    momentum: float = 0.9
    group_rows: int = 4096
    shard_rows: int = 50_000

    def __post_init__(self) -> None:
        counts = (
            self.max_epochs,
            self.patience,
            self.batch_size,
            self.group_rows,
            self.shard_rows,
        )
        _require(min(*counts, *self.hidden_layers) >= 1, "Counts must be at least 1")
        _require(
            min(self.learning_rate, self.min_rate_share) > 0,
            "The learning rate must stay positive",
        )
        _require(0 <= self.momentum < 1, "The momentum must lie in [0, 1)")
        _require(
            0 < len(self.seeds) == len(set(self.seeds)),
            "Give at least one seed, and none twice",
        )
        _require(min(self.seeds) >= 0, "Seeds must not be negative")

    def rate(self, epoch: int) -> float:
        """Return the learning rate for a 0-based epoch."""
        return self.learning_rate * max(self.rate_decay**epoch, self.min_rate_share)


@dataclass(frozen=True)
class GbtSettings:
    """Settings for a single MLlib gradient-boosted model with ``rounds`` trees."""

    rounds: int = 100
    depth: int = 4
    learning_rate: float = 0.1
    row_share: float = 0.8
    feature_share: float = 0.8
    min_leaf_rows: int = 20
    seed: int = SEED


@dataclass(frozen=True)
class MlpSettings:
    """Settings for a single MLlib multilayer perceptron, fitted by L-BFGS in at most ``iterations`` steps."""

    hidden_layers: tuple[int, ...] = (128, 64)
    iterations: int = 50
    seed: int = SEED
