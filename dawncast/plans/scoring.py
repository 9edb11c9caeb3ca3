"""Batch scoring of the full history with stored and statistical models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dawncast.jobs import comparison, evaluate
from dawncast.jobs.train import production_models
from dawncast.jobs.versions import ModelRegistry
from dawncast.market import DEFAULT_AS_OF
from dawncast.models import autoregression, sequence
from dawncast.plans.inputs import Market
from dawncast.sources import tables
from dawncast.sources.store import Store


def score_stored_models(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    model_dir: str | None = None,
    feature_dir: str | None = None,
) -> DataFrame:
    """Score the full history with the stored high, low and direction models."""
    market = Market(spark, data_dir, as_of)
    return evaluate.score_rows(
        market.training_rows(feature_dir), production_models(market.models(model_dir))
    )


def run_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    model_dir: str | None = None,
    from_stored: bool = False,
) -> DataFrame:
    """Score the full history with the stored models and report range and direction metrics per series."""
    market = Market(spark, data_dir, as_of)
    forests = production_models(market.models(model_dir))
    return evaluate.run_backtest(
        market.training_store(output_dir, from_stored), forests
    )


def compare_model_versions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    model_dir: str | None = None,
    feature_dir: str | None = None,
    version_no: int | None = None,
    base_no: int | None = None,
    first_day: date | None = None,
    roll_back: bool = False,
) -> DataFrame:
    """Report a version's lift over an earlier one, per series. Without ``model_dir``, evaluate the hybrid model."""
    market = Market(spark, data_dir, as_of)
    output_store = Store(spark, output_dir)
    registry = ModelRegistry(
        spark, model_dir or output_store.inner("compared_models").folder
    )
    if not model_dir:
        comparison.publish_hybrid_last(market, registry)
    training_df = market.training_rows(feature_dir)
    return comparison.compare_versions(
        registry,
        training_df,
        market.setup(),
        output_store,
        version_no,
        base_no,
        first_day,
        roll_back,
    )


def sequence_windows(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    model_dir: str | None = None,
    feature_dir: str | None = None,
) -> DataFrame:
    """Build the scaled ten-day input windows for the stored sequence model, per series."""
    market = Market(spark, data_dir, as_of)
    model = sequence.load_latest_model(
        market.models(model_dir).read_or_empty(tables.SEQUENCE_MODELS)
    )
    return sequence.sequence_windows(market.feature_rows(feature_dir), model)


def score_sequences(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    model_dir: str | None = None,
    feature_dir: str | None = None,
) -> DataFrame:
    """Score every ten-day window with the stored sequence model, as an additional direction prediction."""
    market = Market(spark, data_dir, as_of)
    model = sequence.load_latest_model(
        market.models(model_dir).read_or_empty(tables.SEQUENCE_MODELS)
    )
    return sequence.score_windows(
        sequence.sequence_windows(market.feature_rows(feature_dir), model), model
    )


def autoregressive_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    feature_dir: str | None = None,
) -> DataFrame:
    """Forecast each series' next return with an AR(1) model."""
    market = Market(spark, data_dir, as_of)
    return autoregression.first_order_forecasts(
        market.feature_rows(feature_dir), market.setup()
    )


def autoregressive_backtest(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    feature_dir: str | None = None,
) -> DataFrame:
    """Backtest the AR(1) model out of sample over the full history, against a no-change baseline."""
    return autoregression.first_order_track_record(
        Market(spark, data_dir, as_of).feature_rows(feature_dir)
    )


def arima_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    model_dir: str | None = None,
    feature_dir: str | None = None,
) -> DataFrame:
    """Forecast each series' next return with its configured ARIMA order, or the one selected in ``model_dir``."""
    market = Market(spark, data_dir, as_of)
    return autoregression.arima_forecasts(
        market.feature_rows(feature_dir), market.setup_with_orders(model_dir)
    )
