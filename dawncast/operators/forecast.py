"""Build the published daily forecast from model scores on the serving data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from dawncast.functions.direction import direction_label, predicts_rise
from dawncast.functions.numeric import ratio_or_zero, round_half_even, round_to_bigint
from dawncast.market import RANGE_TARGETS
from dawncast.operators.signals import with_diffusion, with_gap_adjustment

# Decimal places for published percentages, probabilities and confidence.
PUBLISHED_PLACES = 3

# The direction shown when the ARIMA model could not be fitted.
NOT_AVAILABLE = "N/A"

# The columns included in a forecast summary.
SHORT_FORECAST = (
    "series_id",
    "as_of",
    "reference_price",
    "predicted_high_pct",
    "predicted_low_pct",
    "predicted_high",
    "predicted_low",
    "model_prob",
    "direction",
    "confidence",
    "diffusion",
    "volatility_regime",
    "gap_adjustment",
)


def _round_for_publication(value: Column) -> Column:
    return round_half_even(value, PUBLISHED_PLACES)


def with_direction_model(scored: DataFrame, use_legacy: Column) -> DataFrame:
    """Add ``model_prob`` and ``model_type``. Use the base model if ``use_legacy`` or the hybrid score is null."""
    use_hybrid = ~use_legacy & isnotnull("hybrid_direction_prob")
    return scored.withColumns(
        {
            "model_prob": when(use_hybrid, col("hybrid_direction_prob")).otherwise(
                col("pred_direction_prob")
            ),
            "model_type": when(use_hybrid, "hybrid").otherwise("legacy"),
        }
    )


def adjusted_range(multiplier: Column | float, gap_scale: float) -> list[Column]:
    """Scale the predicted high and low percentages around their midpoint and add the scaled gap offsets."""
    midpoint = (col("pred_high_pct") + col("pred_low_pct")) / 2
    return [
        midpoint
        + (col(f"pred_{bound}_pct") - midpoint) * multiplier
        + col(f"gap_{bound}_adj") * gap_scale
        for bound in RANGE_TARGETS
    ]


def apply_forecast_rules(scored: DataFrame, gap_scale: float = 1.0) -> DataFrame:
    """Convert scores into price levels, a direction and a confidence, rounded for publication.

    ``scored`` must contain the features, ``volatility_multiplier``, ``pred_high_pct``, ``pred_low_pct`` and
    ``model_prob``, from any model or blend. The high is not guaranteed to exceed the low. The gap offsets are
    fractions added to percentages, so their effect is very small; ``gap_scale=100`` puts both in the same unit.
    Confidence moves above or below 0.5 in proportion to how strongly the factors agree or disagree with the model.
    """
    high_pct, low_pct = adjusted_range(col("volatility_multiplier"), gap_scale)
    close = col("idx_prev_close")
    high = close * (1 + high_pct / 100)
    low = close * (1 + low_pct / 100)
    is_rise = predicts_rise(col("model_prob"))
    agreement = when(is_rise, col("diffusion")).otherwise(-col("diffusion"))
    return with_diffusion(with_gap_adjustment(scored)).withColumns(
        {
            "reference_price": close,
            "predicted_high_pct": _round_for_publication(high_pct),
            "predicted_low_pct": _round_for_publication(low_pct),
            "predicted_range_pct": _round_for_publication(high_pct - low_pct),
            "predicted_high": round_to_bigint(high),
            "predicted_low": round_to_bigint(low),
            "predicted_range": round_to_bigint(high - low),
            "direction": direction_label(is_rise),
            "model_diffusion_agree": agreement >= 0,
            "confidence": _round_for_publication(
                0.5 + ratio_or_zero(0.5 * agreement, col("total_factors"))
            ),
            "model_prob": _round_for_publication(col("model_prob")),
        }
    )


def with_second_opinions(
    forecasts: DataFrame, secondary_predictions: DataFrame
) -> DataFrame:
    """Join the optional GRU and ARIMA predictions (at most one row per series). A null probability is unavailable."""
    return forecasts.join(secondary_predictions, "series_id", "left").withColumns(
        {
            "gru_prob": _round_for_publication(col("gru_prob")),
            "gru_available": isnotnull("gru_prob"),
            "arima_prob": _round_for_publication(col("arima_prob")),
            "arima_direction": coalesce("arima_direction", lit(NOT_AVAILABLE)),
            "arima_available": isnotnull("arima_prob"),
        }
    )
