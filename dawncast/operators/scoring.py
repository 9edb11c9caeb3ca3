"""Build *scored rows*: predictions paired with actuals, the model-agnostic input to metrics and diagnostics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from dawncast.functions.direction import predicts_rise, probability_confidence
from dawncast.functions.numeric import all_of, finite_or_null, percent_change
from dawncast.functions.rows import stack_cases
from dawncast.market import RANGE_TARGETS, SERIES_DAY_KEY, TARGET_COLUMNS
from dawncast.operators.bars import with_target_bar
from dawncast.operators.relational import deduplicate_by_version

ACTUAL_COLUMNS = ("actual_high_pct", "actual_low_pct", "actual_direction")
PREDICTION_COLUMNS = ("pred_high_pct", "pred_low_pct", "pred_direction_prob")
SERIES_MEMBER_KEY = ("series_id", "member_no")


def is_correct() -> Column:
    """Return whether the predicted direction matches the actual direction."""
    return col("pred_direction") == col("actual_direction")


def explode_range_targets() -> Column:
    """Return a generator column unpivoting high and low to ``target``, ``actual``, ``predicted`` and ``residual``."""
    cases = {
        target: {
            "actual": f"actual_{target}_pct",
            "predicted": f"pred_{target}_pct",
            "residual": f"{target}_error",
        }
        for target in RANGE_TARGETS
    }
    return stack_cases("target", cases)


def with_errors(rows: DataFrame) -> DataFrame:
    """Add the predicted direction, the residuals (actual minus predicted), ``correct`` and ``confidence``."""
    probability = col("pred_direction_prob")
    residuals = {
        f"{t}_error": col(f"actual_{t}_pct") - col(f"pred_{t}_pct")
        for t in RANGE_TARGETS
    }
    return rows.withColumn(
        "pred_direction", predicts_rise(probability).cast("int")
    ).withColumns(
        residuals
        | {"correct": is_correct(), "confidence": probability_confidence(probability)}
    )


def scored_training_rows(predictions: DataFrame) -> DataFrame:
    """Build scored rows from training rows that include the :data:`PREDICTION_COLUMNS`."""
    return with_errors(
        predictions.withColumnsRenamed(
            dict(zip(TARGET_COLUMNS.values(), ACTUAL_COLUMNS))
        )
    )


def get_latest_valid_scores(member_scores: DataFrame) -> DataFrame:
    """Return each external member's latest score per series and day if valid, with no fallback to earlier scores."""
    latest = deduplicate_by_version(
        member_scores, [*SERIES_DAY_KEY, "member_no"], "scored_at"
    )
    all_finite = all_of(
        finite_or_null(col(column)).isNotNull() for column in PREDICTION_COLUMNS
    )
    return latest.filter(all_finite & col("pred_direction_prob").between(0, 1)).drop(
        "scored_at"
    )


def scored_member_rows(
    member_scores: DataFrame, bars: DataFrame, setup: DataFrame
) -> DataFrame:
    """Build scored rows for external members on the days when the target has a bar. Missing bars are not filled."""
    open_price = col("open_price")
    return with_errors(
        with_target_bar(get_latest_valid_scores(member_scores), bars, setup).select(
            *SERIES_DAY_KEY,
            "member_no",
            percent_change(col("high_price"), open_price).alias("actual_high_pct"),
            percent_change(col("low_price"), open_price).alias("actual_low_pct"),
            (col("close_price") > open_price).cast("int").alias("actual_direction"),
            *PREDICTION_COLUMNS,
        )
    )
