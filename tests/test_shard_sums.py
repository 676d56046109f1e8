"""Tests for executor-side aggregation across shards."""

import operator
import pickle
import tracemalloc
from functools import reduce
from unittest import mock

import numpy as np
import pytest
from tillcast.models import shards
from tillcast.models.stopping import ScoreHistogram


def test_summed_histogram_counts_do_not_overflow():
    histogram = ScoreHistogram.of(np.repeat([-3, 5, 5], 200), np.repeat([0, 0, 1], 200))
    total = sum([histogram] * 399, histogram)
    assert (total.negatives.tolist(), total.positives.tolist()) == (
        [80_000, 80_000],
        [0, 80_000],
    )
    assert (total.auc(), total.accuracy()) == (0.75, 2 / 3)


def test_histograms_are_merged_once_and_serialized_as_one():
    histogram = ScoreHistogram.of(np.arange(1000), np.arange(1000) % 2)
    with mock.patch.object(np, "bincount", wraps=np.bincount) as bincount_spy:
        serialized = pickle.dumps(sum([histogram] * 59, histogram))
    assert bincount_spy.call_count == 2
    assert len(serialized) == len(pickle.dumps(histogram))
    assert pickle.loads(serialized).positives.tolist() == [0, 60] * 500


def test_running_histogram_sum_uses_bounded_memory():
    score_bins = np.arange(5000)
    tracemalloc.start()
    try:
        total = reduce(
            operator.add,
            (ScoreHistogram.of(score_bins, score_bins % 2) for _ in range(1000)),
        )
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert retained_bytes < 3_000_000
    assert (total.negatives.tolist(), total.positives.tolist()) == (
        [1000, 0] * 2500,
        [0, 1000] * 2500,
    )
