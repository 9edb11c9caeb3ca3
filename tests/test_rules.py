"""Tests for heuristic rules, published forecasts, voting and the bulletin, using hand-calculated cases."""

from datetime import date

import pytest

from dawncast.operators import forecast, signals
from dawncast.sources.forecast_log import CURRENT_FIELDS
from tests.support import BASELINE_FEATURES, make_df, values


def days(spark, *row_overrides: dict):
    schema = "no int, " + ", ".join(f"{column} double" for column in BASELINE_FEATURES)
    return make_df(
        spark,
        schema,
        *(
            BASELINE_FEATURES | overrides | {"no": i}
            for i, overrides in enumerate(row_overrides)
        ),
    )


def make_log_df(spark, *entries: dict):
    schema = "no int, forecast_date date, " + ", ".join(
        f"{name} {sql_type}" for name, sql_type in CURRENT_FIELDS.items()
    )
    return make_df(
        spark, schema, *(entry | {"no": i} for i, entry in enumerate(entries))
    )


def test_gap_rules_apply_in_order(spark):
    selloff = {
        "fxi_change_pct": -0.02,
        "spx_change_pct": -0.01,
        "ndx_change_pct": -0.01,
        "vix_change_pct": 0.05,
    }
    features_df = days(
        spark,
        {"fxi_change_pct": 0.005},
        selloff | {"vix": 30.0},
        {"fxi_change_pct": 0.01},
        {"vix": 24.5},
        {"fxi_change_pct": None, "spx_change_pct": None, "vix_change_pct": 0.5},
    )
    assert values(
        signals.with_gap_adjustment(features_df),
        "gap_high_adj",
        "gap_low_adj",
        "gap_adjustment",
        order="no",
    ) == [
        (0, 0, "Normal"),
        pytest.approx((-0.0176, -0.0495, "FXI -2.0% → gap down | VIX↑ + US↓ | VIX 30")),
        pytest.approx((0.012, 0.005, "FXI +1.0% → gap up")),
        (0, 0, "VIX 24"),
        (0, 0, "Normal"),
    ]


def test_factors_invert_usdcnh_and_vix_and_skip_missing_inputs(spark):
    moves = {
        "usdcnh_change_pct": 0.002,
        "vix": 17.0,
        "vix_change_pct": -0.03,
        "spx_change_pct": 0.001,
    }
    features_df = days(
        spark,
        moves
        | {
            "idx_ema20": 0.0,
            "idx_ma5": 1100.0,
            "fxi_change_pct": None,
            "ndx_change_pct": 0.0009,
        },
    )
    assert values(
        signals.with_factor_rows(features_df),
        "factor",
        "side",
        "label",
        order="factor_no",
    ) == [
        ("MA5", "bearish", "<MA5"),
        ("Momentum", "neutral", None),
        ("SPX", "bullish", "SPX+0.1%"),
        ("NDX", "neutral", None),
        ("CNH", "bearish", "CNH-0.2%"),
        ("VIX_Level", "bullish", "VIX=17"),
        ("VIX_Chg", "bullish", "VIX-3.0%"),
    ]


def test_diffusion_cancels_equal_weights_exactly_and_is_neutral_on_flat_days(spark):
    balanced_moves = {
        "fxi_change_pct": -0.002,
        "spx_change_pct": 0.002,
        "idx_change_pct": 0.002,
    }
    columns = (
        "diffusion",
        "diffusion_direction",
        "weighted_diffusion",
        "strength",
        "bearish_factors",
    )
    assert values(
        signals.with_diffusion(days(spark, {}, balanced_moves)), *columns, order="no"
    ) == [
        (0, "NEUTRAL", 0, 0, []),
        (1, "UP", 0, pytest.approx(0.2), ["FXI-0.2%"]),
    ]


def test_confidence_reflects_factor_agreement_with_model(spark):
    bullish, bearish = (
        dict.fromkeys(("idx_change_pct", "spx_change_pct", "ndx_change_pct"), x)
        for x in (0.01, -0.01)
    )
    forecast_df = forecast.apply_forecast_rules(
        days(spark, bullish, {}, bearish, bearish | {"model_prob": 0.5})
    )
    assert values(
        forecast_df, "direction", "model_diffusion_agree", "confidence", order="no"
    ) == [
        ("UP", True, 0.667),
        ("UP", True, 0.5),
        ("UP", False, 0.333),
        ("DOWN", True, 0.667),
    ]


def test_range_is_scaled_then_shifted_then_rounded(spark):
    high_volatility = {
        "pred_high_pct": 2.0,
        "pred_low_pct": 0.0,
        "volatility_multiplier": 1.5,
    }
    narrow_range = {"pred_high_pct": 0.04, "pred_low_pct": -0.04, "model_prob": 0.5001}
    forecast_df = forecast.apply_forecast_rules(
        days(spark, high_volatility, narrow_range, {"fxi_change_pct": 0.01}),
        gap_scale=100,
    )
    columns = (
        "predicted_high",
        "predicted_low",
        "predicted_range",
        "model_prob",
        "direction",
    )
    assert values(forecast_df, *columns, order="no") == [
        (1025, 995, 30, 0.6, "UP"),
        (1000, 1000, 1, 0.5, "UP"),
        (1022, 995, 27, 0.6, "UP"),
    ]


def test_price_levels_are_derived_from_previous_close(spark):
    scores = {
        "idx_prev_close": 27387.109375,
        "pred_high_pct": 0.88,
        "pred_low_pct": -0.943,
    }
    forecast_df = forecast.apply_forecast_rules(days(spark, scores))
    columns = (
        "predicted_high",
        "predicted_low",
        "predicted_range",
        "predicted_range_pct",
    )
    assert values(forecast_df, *columns, order="no") == [(27628, 27129, 499, 1.823)]
