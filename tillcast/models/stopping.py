"""Validation metrics and early stopping.

Models output fixed-point log-odds in ticks of 1/4096 within +-16. This quantization is far finer than any model's
accuracy and bounds the number of distinct scores. Each shard can therefore count labels per score, the counts merge
into a histogram of bounded size, and the AUC computed from it is exact.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property
from statistics import fmean
from typing import NamedTuple

import numpy as np

SCORE_BINS = 4096
MAX_SCORE_BINS = 16 * SCORE_BINS

# Maximum number of histograms buffered before a merge. This bounds the size of a sum regardless of row count.
_MAX_PENDING_HISTOGRAMS = 64


def probability(ticks: np.ndarray) -> np.ndarray:
    """Convert fixed-point log-odds to probabilities."""
    return 1 / (1 + np.exp(ticks.clip(-MAX_SCORE_BINS, MAX_SCORE_BINS) / -SCORE_BINS))


def prior_log_odds(num_positives: int, num_rows: int) -> float:
    """Return the log-odds of a positive label, smoothed to stay finite for single-class or empty data."""
    return math.log((num_positives + 0.5) / (num_rows - num_positives + 0.5))


class _BinCounts(NamedTuple):
    ticks: np.ndarray
    negatives: np.ndarray
    positives: np.ndarray


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def _build_bin_counts(
    ticks: np.ndarray, negatives: np.ndarray, positives: np.ndarray
) -> _BinCounts:
    min_tick = ticks.min(initial=MAX_SCORE_BINS)
    bin_indices = (ticks - min_tick).astype(np.intp)
    negatives = np.bincount(bin_indices, negatives)
    positives = np.bincount(bin_indices, positives)
    nonempty_bins = np.flatnonzero(negatives + positives > 0)
    return _BinCounts(
        (nonempty_bins + min_tick).astype(np.int32),
        _downcast_counts(negatives[nonempty_bins]),
        _downcast_counts(positives[nonempty_bins]),
    )


class ScoreHistogram:
    """Negative and positive label counts for each distinct score, in ascending score order.

    A merge scans the full score range, so added histograms are merged lazily: on read, on serialization, or when too
    many are pending.
    """

    def __init__(self, *parts: _BinCounts):
        self._parts = parts

    @classmethod
    def of(cls, ticks: np.ndarray, labels: np.ndarray) -> ScoreHistogram:
        """Build a histogram from per-row scores and labels."""
        return cls(
            _build_bin_counts(
                ticks.clip(-MAX_SCORE_BINS, MAX_SCORE_BINS), 1 - labels, labels
            )
        )

    def __add__(self, other: ScoreHistogram) -> ScoreHistogram:
        total = ScoreHistogram(*self._parts, *other._parts)
        return (
            ScoreHistogram(total._merged)
            if len(total._parts) > _MAX_PENDING_HISTOGRAMS
            else total
        )

    def __reduce__(self) -> tuple:
        return ScoreHistogram, (self._merged,)

    @cached_property
    def _merged(self) -> _BinCounts:
        return (
            _build_bin_counts(*map(np.concatenate, zip(*self._parts)))
            if len(self._parts) > 1
            else self._parts[0]
        )

    @property
    def ticks(self) -> np.ndarray:
        """The distinct scores."""
        return self._merged.ticks

    @property
    def negatives(self) -> np.ndarray:
        """The number of rows with label 0 at each score."""
        return self._merged.negatives

    @property
    def positives(self) -> np.ndarray:
        """The number of rows with label 1 at each score."""
        return self._merged.positives

    def auc(self) -> float | None:
        """Return the ROC AUC, counting tied pairs as half, or None if either class is missing."""
        negatives = self.negatives.astype(float)
        positives = self.positives.astype(float)
        num_pairs = positives.sum() * negatives.sum()
        return (
            float(positives @ (negatives.cumsum() - negatives / 2) / num_pairs)
            if num_pairs
            else None
        )

    def accuracy(self) -> float | None:
        """Return the accuracy when probabilities above 0.5 predict positive, or None if there are no rows."""
        num_rows = self.positives.sum() + self.negatives.sum()
        return (
            float(
                np.where(self.ticks > 0, self.positives, self.negatives).sum()
                / num_rows
            )
            if num_rows
            else None
        )


class CurvePoint(NamedTuple):
    """A model's metrics after one training step."""

    train_accuracy: float | None
    valid_accuracy: float | None
    valid_auc: float | None

    @classmethod
    def of(
        cls, valid_hist: ScoreHistogram, train_hist: ScoreHistogram | None = None
    ) -> CurvePoint:
        """Compute the metrics from score histograms aggregated over all rows."""
        return cls(
            train_hist and train_hist.accuracy(),
            valid_hist.accuracy(),
            valid_hist.auc(),
        )


@dataclass
class LearningCurve:
    """A model's metric history. ``best`` is the last 0-based step that improved validation AUC by ``min_gain``."""

    patience: int
    max_steps: int
    ties_improve: bool
    min_gain: float = 0.0
    points: list[CurvePoint] = field(default_factory=list)
    best: int = 0

    def record(
        self, valid_hist: ScoreHistogram, train_hist: ScoreHistogram | None = None
    ) -> bool:
        """Compute a step's metrics from its score histograms and :meth:`add` them."""
        return self.add(CurvePoint.of(valid_hist, train_hist))

    def add(self, point: CurvePoint) -> bool:
        """Append a step and return whether it is the new best."""
        best_auc = self.points[self.best].valid_auc if self.points else None
        is_better = operator.ge if self.ties_improve else operator.gt
        is_best = best_auc is None or is_better(
            point.valid_auc, best_auc + self.min_gain
        )
        if is_best:
            self.best = len(self.points)
        self.points.append(point)
        return is_best

    def ends_with(self, point: CurvePoint) -> bool:
        """Return whether training would stop if this step were added."""
        extended_curve = replace(self, points=[*self.points])
        extended_curve.add(point)
        return extended_curve.is_over

    def state(self) -> dict[str, np.ndarray]:
        """Return the points, with NaN for missing metrics, and the best step. Later steps count against patience."""
        return {"points": np.array(self.points, float), "best": np.array(self.best)}

    def restore(self, state: Mapping[str, np.ndarray]) -> None:
        """Restore the curve from a saved :meth:`state`."""
        rows = state["points"].tolist()
        self.points = [
            CurvePoint(*[None if math.isnan(metric) else metric for metric in row])
            for row in rows
        ]
        self.best = int(state["best"])

    @property
    def steps(self) -> int:
        """The number of recorded steps."""
        return len(self.points)

    @property
    def is_nearly_over(self) -> bool:
        """Whether the next step could exhaust ``patience`` or reach ``max_steps``."""
        return (
            self.steps - self.best >= self.patience or self.steps + 1 >= self.max_steps
        )

    @property
    def is_over(self) -> bool:
        """Whether ``patience`` or ``max_steps`` is reached. A fold missing a class has no AUC and stops after one step."""
        if not self.points:
            return False
        steps_since_best = len(self.points) - 1 - self.best
        return (
            steps_since_best >= self.patience
            or len(self.points) >= self.max_steps
            or self.points[0].valid_auc is None
        )


def mean_best_auc(curves: Iterable[LearningCurve]) -> float | None:
    """Return the mean of the best validation AUCs, skipping curves without one."""
    best_aucs = [curve.points[curve.best].valid_auc for curve in curves if curve.points]
    return (
        fmean(defined_aucs)
        if (defined_aucs := [auc for auc in best_aucs if auc is not None])
        else None
    )
