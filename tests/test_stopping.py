"""Tests for validation score histograms and early stopping."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import pairwise_auc
from tillcast.models.stopping import LearningCurve, ScoreHistogram


def make_tally(predictions):
    scores, labels = np.array(predictions, np.int32).reshape(-1, 2).T
    return ScoreHistogram.of(scores, labels)


def make_tally_with_auc(auc_tenths):
    return make_tally([(0, 1), *[(-1 if n < auc_tenths else 1, 0) for n in range(10)]])


@settings(database=None, deadline=None)
@given(
    st.lists(st.tuples(st.integers(-4, 4), st.integers(0, 1)), min_size=1),
    st.integers(0, 20),
)
def test_merged_histograms_match_overall_auc_and_accuracy(predictions, split):
    merged, (scores, labels) = make_tally(predictions[:split]) + make_tally(
        predictions[split:]
    ), zip(*predictions)
    assert merged.auc() == pytest.approx(pairwise_auc(labels, scores))
    assert merged.accuracy() == pytest.approx(
        np.mean([(score > 0) == label for score, label in predictions])
    )


@pytest.mark.parametrize(
    ("ties_improve", "min_gain", "max_steps", "steps", "best"),
    [
        (True, 0, 9, 5, 2),
        (False, 0, 9, 4, 1),
        (True, 0, 2, 2, 1),
        (True, 0.15, 9, 3, 0),
    ],
)
def test_training_stops_at_patience_or_max_steps(
    ties_improve, min_gain, max_steps, steps, best
):
    curve = LearningCurve(2, max_steps, ties_improve, min_gain)
    auc_tenths = iter([6, 7, 7, 5, 6, 9])
    while not curve.is_over:
        curve.record(make_tally_with_auc(next(auc_tenths)))
    assert (len(curve.points), curve.best) == (steps, best)


def test_single_class_fold_stops_after_one_step():
    curve = LearningCurve(5, 9, ties_improve=True)
    assert curve.record(make_tally([(3, 1)])) and curve.is_over
