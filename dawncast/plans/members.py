"""Metrics, diagnostics and blends for the three external ensemble members, whose predictions are delivered daily."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dawncast.functions.dates import month_start
from dawncast.jobs import evaluate
from dawncast.market import DEFAULT_AS_OF, RANGE_TARGETS
from dawncast.operators import blending, diagnostics, metrics, ranking
from dawncast.operators.scoring import SERIES_MEMBER_KEY, get_latest_valid_scores
from dawncast.plans.inputs import Market
from dawncast.sources import tables


def scored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the members' predictions to actuals, adding errors, hits and confidence per day."""
    return Market(spark, data_dir).scored_members()


def range_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics and hit rates for each member's high and low predictions, per series."""
    return metrics.range_error_metrics(
        scored_history(spark, data_dir), SERIES_MEMBER_KEY
    )


def direction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's confusion matrix, accuracy, precision and recall, per series."""
    return metrics.direction_metrics(scored_history(spark, data_dir), SERIES_MEMBER_KEY)


def direction_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's exact ROC AUC, pooled across all series."""
    return ranking.pooled_auc(scored_history(spark, data_dir), ["member_no"])


def approx_direction_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each member's monthly ROC AUC, cheaply enough for monitoring."""
    scored_df = scored_history(spark, data_dir).withColumn(
        "month_start", month_start("trade_date")
    )
    return ranking.approximate_auc(scored_df, ["member_no", "month_start"])


def accuracy_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute direction accuracy for the predictions that meet each confidence threshold."""
    return metrics.accuracy_by_threshold(
        scored_history(spark, data_dir), SERIES_MEMBER_KEY
    )


def accuracy_by_confidence_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute direction accuracy in ten confidence bins to check calibration."""
    return metrics.accuracy_by_confidence_bin(
        scored_history(spark, data_dir), SERIES_MEMBER_KEY
    )


def cumulative_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's cumulative direction accuracy over time, per series."""
    return metrics.cumulative_accuracy(
        scored_history(spark, data_dir), SERIES_MEMBER_KEY
    )


def monthly_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each member's stability by the mean and spread of its monthly metrics."""
    return metrics.monthly_metric_summary(
        scored_history(spark, data_dir), SERIES_MEMBER_KEY
    )


def probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of predicted probabilities for up and down days to show class separation."""
    return diagnostics.probability_histogram(
        scored_history(spark, data_dir), ["member_no"]
    )


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of the high and low residuals to reveal bias and heavy tails."""
    return diagnostics.residual_histogram(
        scored_history(spark, data_dir), ["member_no"]
    )


def recent_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted highs and lows for the latest 100 days."""
    return diagnostics.recent_fit(scored_history(spark, data_dir), SERIES_MEMBER_KEY)


def diagnostics_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Write the tables for the fit, direction, correlation and residual charts, and return their row counts."""
    market = Market(spark, data_dir, as_of)
    store = market.training_store(output_dir)
    store.write(tables.SCORED_MEMBER_ROWS, market.scored_members())
    return evaluate.write_diagnostics_report(store)


def blend_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend the members' daily predictions with the default weights."""
    return blending.blend_predictions(
        get_latest_valid_scores(Market(spark, data_dir).read(tables.MEMBER_SCORES))
    )


def _best_series_weights(
    spark: SparkSession, data_dir: str, targets: tuple[str, ...], score_as: str
) -> DataFrame:
    targets_df = blending.filter_complete_days(scored_history(spark, data_dir)).select(
        "series_id", blending.explode_targets()
    )
    best_weights_df = blending.find_best_weights(
        targets_df.filter(col("target").isin(*targets)), ["series_id"]
    )
    return best_weights_df.withColumnsRenamed({"n_rows": "n_days", "score": score_as})


def blend_weights_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the blend weights that minimise MAE, per series and range target."""
    return _best_series_weights(spark, data_dir, RANGE_TARGETS, "mae")


def blend_weights_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the blend weights that maximise direction accuracy, per series."""
    return _best_series_weights(spark, data_dir, ("direction",), "accuracy").drop(
        "target"
    )


def walk_forward_blend_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select weights each month using only earlier dates, and report the blend's lift over the first member."""
    folds_df = blending.build_monthly_folds(
        blending.filter_complete_days(scored_history(spark, data_dir))
    )
    return blending.compute_lift_over_first_member(
        blending.evaluate_holdout_blends(folds_df, ["series_id", "fold"]), ["series_id"]
    )
