"""Rule-based signals computed over the full history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dawncast.market import DEFAULT_AS_OF, SERIES_DAY_KEY
from dawncast.operators import signals
from dawncast.plans.inputs import Market


def gap_adjustment(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Derive each day's expected opening-gap offsets, with their reason, from the overnight moves."""
    adjustments_df = signals.with_gap_adjustment(
        Market(spark, data_dir, as_of).training_rows()
    )
    return adjustments_df.select(
        *SERIES_DAY_KEY, "gap_high_adj", "gap_low_adj", "gap_adjustment"
    )


def signal_factors(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the nine weighted directional factors per series and day, in long format."""
    factors_df = signals.with_factor_rows(
        Market(spark, data_dir, as_of).training_rows()
    )
    return factors_df.select(
        *SERIES_DAY_KEY, "factor", "factor_no", "signal", "weight", "side", "label"
    )


def diffusion_index(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the factor diffusion index, with its direction and strength, per series and day."""
    return signals.with_diffusion(
        Market(spark, data_dir, as_of).training_rows()
    ).select(
        *SERIES_DAY_KEY,
        "bullish_count",
        "bearish_count",
        "neutral_count",
        "total_factors",
        "diffusion",
        "diffusion_direction",
        "weighted_diffusion",
        "strength",
        "bullish_factors",
        "bearish_factors",
    )


def factor_hit_rates(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each factor's hit rate against the actual daily direction, per year."""
    return signals.factor_hit_rates(Market(spark, data_dir, as_of).training_rows())
