"""Rule-based signals on the 16 features: the expected opening gap, nine factors and their diffusion index.

All rules are row-level projections, so they add no shuffle to the upstream feature plan.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    least,
    lit,
    try_divide,
    when,
    year,
)

from dawncast.functions.direction import sign_label
from dawncast.functions.numeric import ratio_or_zero, relative_change, total
from dawncast.functions.rows import alias_columns, stack_cases
from dawncast.functions.text import format_signed_percent, format_integer
from dawncast.market import SERIES_DAY_KEY

BULLISH = "bullish"
BEARISH = "bearish"
NEUTRAL = "neutral"

# Absolute signals below NEUTRAL_BAND are neutral; strength saturates when their mean hits FULL_STRENGTH_THRESHOLD.
NEUTRAL_BAND = 0.001
FULL_STRENGTH_THRESHOLD = 0.01

# VIX threshold between the low- and high-volatility regimes.
CALM_VIX_LEVEL = 20

# Gap rule: the proxy return threshold for a gap, and the multipliers that give the (high, low) offsets.
GAP_MOVE_THRESHOLD = 0.005
GAP_DOWN_MULTIPLIERS = (0.8, 1.5)
GAP_UP_MULTIPLIERS = (1.2, 0.5)

# Risk-off rule: the VIX change and overseas return thresholds, and the multiplier applied to that return.
RISK_OFF_VIX_RISE = 0.02
RISK_OFF_OVERSEAS_FALL = -0.003
RISK_OFF_MULTIPLIER = 1.5


class Factor(NamedTuple):
    """A weighted factor rule. A positive ``signal`` is bullish; ``label`` formats a signal for display."""

    name: str
    weight_pct: int
    signal: Column
    label: Callable[[Column], Column]


def trend_signal(close: Column, average: Column) -> Column:
    """Return the relative deviation of the close from an average, or null if the average is not positive."""
    return when(average > 0, relative_change(close, average))


def signal_side(signal: Column) -> Column:
    """Classify a signal as ``bullish``, ``bearish`` or ``neutral``, propagating nulls."""
    return (
        when(F.abs(signal) < NEUTRAL_BAND, NEUTRAL)
        .when(signal > 0, BULLISH)
        .when(signal < 0, BEARISH)
    )


def _build_factors() -> list[Factor]:
    """Build the nine factors in reporting order. Weights are integer percentages, so equal sides cancel exactly."""
    close, vix = col("idx_prev_close"), col("vix")

    def trend_label(average_name: str) -> Callable[[Column], Column]:
        return lambda signal: when(signal > 0, f">{average_name}").otherwise(
            f"<{average_name}"
        )

    def change_label(prefix: str) -> Callable[[Column], Column]:
        return lambda signal: concat(lit(prefix), format_signed_percent(signal))

    return [
        Factor(
            "EMA20", 12, trend_signal(close, col("idx_ema20")), trend_label("EMA20")
        ),
        Factor("MA5", 8, trend_signal(close, col("idx_ma5")), trend_label("MA5")),
        Factor("Momentum", 8, col("idx_change_pct"), change_label("IDX")),
        Factor("FXI", 20, col("fxi_change_pct"), change_label("FXI")),
        Factor("SPX", 12, col("spx_change_pct"), change_label("SPX")),
        Factor("NDX", 10, col("ndx_change_pct"), change_label("NDX")),
        Factor("CNH", 10, -col("usdcnh_change_pct"), change_label("CNH")),
        Factor(
            "VIX_Level",
            10,
            (CALM_VIX_LEVEL - vix) / CALM_VIX_LEVEL,
            lambda _: concat(lit("VIX="), format_integer(vix)),
        ),
        Factor(
            "VIX_Chg",
            10,
            -col("vix_change_pct"),
            lambda signal: change_label("VIX")(-signal),
        ),
    ]


def with_factor_rows(df: DataFrame) -> DataFrame:
    """Explode each row into one row per non-null factor, adding its number, signal, weight, side and label."""
    factors = dict(enumerate(_build_factors(), start=1))
    cases = {
        factor.name: {
            "factor_no": lit(factor_no),
            "signal": factor.signal,
            "weight": lit(factor.weight_pct / 100),
        }
        for factor_no, factor in factors.items()
    }
    signal = col("signal")
    label = coalesce(
        *(
            when(col("factor_no") == i, factor.label(signal))
            for i, factor in factors.items()
        )
    )
    return (
        df.select("*", stack_cases("factor", cases))
        .filter(signal.isNotNull())
        .withColumn("side", signal_side(signal))
        .withColumn("label", when(col("side") != NEUTRAL, label))
    )


def with_diffusion(df: DataFrame) -> DataFrame:
    """Add the diffusion index of the nine factors, its strength, and the factor counts and labels by side."""
    factors = {f"_signal_{i}": factor for i, factor in enumerate(_build_factors())}
    signals = [(factor, col(column)) for column, factor in factors.items()]
    bullish = [(factor, signal, signal >= NEUTRAL_BAND) for factor, signal in signals]
    bearish = [(factor, signal, signal <= -NEUTRAL_BAND) for factor, signal in signals]
    non_null = [(factor, signal, signal.isNotNull()) for factor, signal in signals]

    def count_factors(side: list) -> Column:
        return total(when(cond, 1).otherwise(0) for _, _, cond in side).cast("bigint")

    def sum_weights(side: list) -> Column:
        return total(
            when(cond, factor.weight_pct).otherwise(0) for factor, _, cond in side
        )

    def collect_labels(side: list) -> Column:
        return array_compact(
            array(*(when(cond, factor.label(signal)) for factor, signal, cond in side))
        )

    n_bullish = col("bullish_count")
    n_bearish = col("bearish_count")
    abs_sum = total(
        when(F.abs(signal) >= NEUTRAL_BAND, F.abs(signal)).otherwise(0)
        for _, signal in signals
    )
    return (
        df.withColumns({column: factor.signal for column, factor in factors.items()})
        .withColumns(
            {
                "bullish_count": count_factors(bullish),
                "bearish_count": count_factors(bearish),
            }
        )
        .withColumn("total_factors", count_factors(non_null))
        .withColumns(
            {
                "neutral_count": col("total_factors") - n_bullish - n_bearish,
                "diffusion": n_bullish - n_bearish,
                "diffusion_direction": sign_label(n_bullish - n_bearish).otherwise(
                    "NEUTRAL"
                ),
                "weighted_diffusion": ratio_or_zero(
                    sum_weights(bullish) - sum_weights(bearish), sum_weights(non_null)
                ),
                "strength": least(
                    ratio_or_zero(abs_sum, n_bullish + n_bearish)
                    / FULL_STRENGTH_THRESHOLD,
                    lit(1.0),
                ),
                "bullish_factors": collect_labels(bullish),
                "bearish_factors": collect_labels(bearish),
            }
        )
        .drop(*factors)
    )


def with_gap_adjustment(df: DataFrame) -> DataFrame:
    """Add the fractional high and low offsets implied by overnight moves, and a description of the triggered rules."""
    proxy_return = col("fxi_change_pct")
    vix = col("vix")
    overseas_return = (col("spx_change_pct") + col("ndx_change_pct")) / 2
    is_gap_down = proxy_return < -GAP_MOVE_THRESHOLD
    is_gap_up = proxy_return > GAP_MOVE_THRESHOLD
    is_high_vix = vix > CALM_VIX_LEVEL
    is_risk_off = (col("vix_change_pct") > RISK_OFF_VIX_RISE) & (
        overseas_return < RISK_OFF_OVERSEAS_FALL
    )

    high_offset, low_offset = (
        when(is_gap_down, down_mult * proxy_return)
        .when(is_gap_up, up_mult * proxy_return)
        .otherwise(0.0)
        for down_mult, up_mult in zip(GAP_DOWN_MULTIPLIERS, GAP_UP_MULTIPLIERS)
    )
    low_offset += when(is_risk_off, RISK_OFF_MULTIPLIER * overseas_return).otherwise(
        0.0
    )
    vix_multiplier = when(is_high_vix, 1 + (vix - CALM_VIX_LEVEL) / 100).otherwise(1.0)

    gap_label = when(is_gap_down, " → gap down").otherwise(" → gap up")
    reasons = concat_ws(
        " | ",
        when(
            is_gap_down | is_gap_up,
            concat(lit("FXI "), format_signed_percent(proxy_return), gap_label),
        ),
        when(is_risk_off, "VIX↑ + US↓"),
        when(is_high_vix, concat(lit("VIX "), format_integer(vix))),
    )
    return df.withColumns(
        {
            "gap_high_adj": high_offset * vix_multiplier,
            "gap_low_adj": low_offset * vix_multiplier,
            "gap_adjustment": when(
                is_gap_down | is_gap_up | is_risk_off | is_high_vix, reasons
            ).otherwise("Normal"),
        }
    )


def factor_hit_rates(training_df: DataFrame) -> DataFrame:
    """Compute how often each factor's side matched the actual daily direction, per year."""
    side = col("side")
    is_up = col("direction") == 1
    return (
        with_factor_rows(training_df.withColumn("trade_year", year("trade_date")))
        .groupBy("factor", "trade_year")
        .agg(
            *(
                count_if(side == name).alias(f"n_{name}")
                for name in (BULLISH, BEARISH, NEUTRAL)
            ),
            count_if(side == when(is_up, BULLISH).otherwise(BEARISH)).alias("n_hits"),
        )
        .withColumn(
            "hit_rate", try_divide("n_hits", col("n_bullish") + col("n_bearish"))
        )
    )


def compute_ema_serving_skew(
    training_df: DataFrame, serving_df: DataFrame
) -> DataFrame:
    """Measure the training-serving skew of the exponential moving average, per series."""

    def select_ema(df: DataFrame, date_col: str, prefix: str) -> DataFrame:
        ema = col("idx_ema20")
        side = signal_side(trend_signal(col("idx_prev_close"), ema))
        return df.select(
            "series_id",
            col(date_col).alias("trade_date"),
            *alias_columns({"ema": ema, "side": side}, f"{prefix}_"),
        )

    served_ema = col("served_ema")
    trained_ema = col("trained_ema")
    relative_diff = F.abs(served_ema / trained_ema - 1)
    return (
        select_ema(training_df, "trade_date", "trained")
        .join(select_ema(serving_df, "as_of", "served"), list(SERIES_DAY_KEY))
        .filter(least(served_ema, trained_ema) > 0)
        .groupBy("series_id")
        .agg(
            count("*").alias("n_days"),
            avg(relative_diff).alias("mean_gap"),
            F.max(relative_diff).alias("max_gap"),
            count_if(col("served_side") != col("trained_side")).alias("n_side_changes"),
        )
    )
