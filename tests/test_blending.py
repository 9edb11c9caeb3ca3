"""Tests for the grid search over blend weights."""

import pytest

from dawncast.operators import blending
from tests.support import make_df, values

SCHEMA = "key int, split string, target string, actual double, pred_1 double, pred_2 double, pred_3 double"


def test_weight_grid_has_63_triples_including_default():
    assert len(blending.WEIGHT_GRID) == 63
    assert (
        blending.DEFAULT_WEIGHTS in blending.WEIGHT_GRID
        and (4, 4, 12) not in blending.WEIGHT_GRID
    )


def test_selects_first_weights_on_tie_and_default_on_zero_accuracy(spark):
    predictions_df = make_df(
        spark,
        SCHEMA,
        (1, None, "high", 1.0, 1.0, 5.0, 9.0),
        (2, None, "high", 1.0, 0.1, 0.1, 0.1),
        (3, None, "direction", 1.0, 0.0, 1.0, 0.0),
        (4, None, "direction", 1.0, 0.5, 0.5, 0.5),
    )
    assert values(
        blending.find_best_weights(predictions_df, ["key"]),
        "w1",
        "w2",
        "w3",
        "score",
        order="key",
    ) == [
        (0.65, 0.25, 0.1, pytest.approx(1.8)),
        (0.2, 0.25, 0.55, pytest.approx(0.9)),
        (0.2, 0.55, 0.25, 1),
        (0.4, 0.35, 0.25, 0),
    ]


def test_holdout_rows_are_used_for_evaluation_but_not_weight_selection(spark):
    predictions_df = make_df(
        spark,
        SCHEMA,
        (1, "validate", "low", 0.0, 0.0, 4.0, 8.0),
        *[(1, "test", "low", 0.0, 2.0, 0.0, 0.0)] * 5,
        (1, "validate", "direction", 1.0, 0.9, 0.9, 0.9),
        (1, "test", "direction", 1.0, 0.5, 0.9, 0.9),
    )
    lift_df = blending.compute_lift_over_first_member(
        blending.evaluate_holdout_blends(predictions_df, ["key"]), keys=()
    )
    assert values(
        lift_df, "mean_w1", "base_score", "blend_score", "lift_pct", order="target"
    ) == [
        (0.2, 0, 1, None),
        pytest.approx((0.65, 2, 1.3, 35)),
    ]
