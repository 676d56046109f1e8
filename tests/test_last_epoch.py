"""Test the early-stopping lookahead used to validate a network before training it further."""

from dataclasses import replace

import numpy as np
import pytest
from tillcast.models.stopping import CurvePoint, LearningCurve


@pytest.mark.parametrize(("auc", "ends"), [(0.7, True), (0.8, False), (0.9, False)])
def test_ends_with_predicts_early_stop_without_mutating_curve(auc, ends):
    curve = LearningCurve(patience=2, max_steps=9, ties_improve=True)
    for previous_auc in (0.8, 0.6):
        assert not curve.is_nearly_over
        curve.add(CurvePoint(None, None, previous_auc))
    assert curve.is_nearly_over and curve.ends_with(CurvePoint(None, None, auc)) == ends
    assert (curve.steps, curve.best) == (2, 0)
