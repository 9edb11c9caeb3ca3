"""Issued forecasts: log ingestion, consensus voting, bulletins and evaluation."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from dawncast.jobs import forecast, grade, ingest
from dawncast.market import DEFAULT_AS_OF
from dawncast.operators import voting
from dawncast.plans.inputs import Market
from dawncast.sources import tables
from dawncast.sources.forecast_log import FORECAST_DAY_KEY, initialise_log
from dawncast.sources.store import Store


def read_forecast_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Ingest log lines of both formats into one typed table, flagging each day's latest run."""
    lines_df = Store(spark, log_dir or data_dir).read(tables.FORECAST_LOG)
    return ingest.ingest_forecast_log(lines_df, Store(spark, output_dir))


def consensus_vote(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Compute the consensus of the tree, sequence, autoregressive and factor diffusion models per logged forecast."""
    return voting.with_votes(Market(spark, data_dir).logged_forecasts(log_dir)).select(
        "log_id",
        *FORECAST_DAY_KEY,
        *voting.VOTE_COLUMNS,
        "up_votes",
        "down_votes",
        "consensus",
        "strength",
        *voting.CERTAINTY_COLUMNS,
    )


def forecast_bulletin(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Format each logged forecast as a human-readable bulletin for the next session."""
    votes_df = voting.with_votes(Market(spark, data_dir).logged_forecasts(log_dir))
    return voting.with_bulletin(votes_df).select(
        "log_id", "series_id", *voting.BULLETIN_COLUMNS
    )


def live_forecast_accuracy(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Compute monthly accuracy using the latest forecast issued for each day."""
    market = Market(spark, data_dir)
    return grade.accuracy_by_month(
        market.logged_forecasts(log_dir), market.bars(), market.setup()
    )


def judge_scorecard(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Compare the four direction models and their consensus on issued forecasts, by vote strength."""
    market = Market(spark, data_dir)
    return grade.build_scorecard(
        market.logged_forecasts(log_dir), market.bars(), market.setup()
    )


def issue_and_grade_forecasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    run_time: time = time(9),
    issue: bool = True,
    model_dir: str | None = None,
    feature_dir: str | None = None,
) -> DataFrame:
    """Append the day's forecasts to the log in ``output_dir`` if ``issue`` is set, then evaluate the full log."""
    market = Market(spark, data_dir, as_of)
    store = Store(spark, output_dir)
    run_id = forecast.new_run_id(as_of)
    if issue:
        inputs = (
            market.models(model_dir),
            market.bars(),
            market.setup(),
            market.feature_rows(feature_dir),
        )
        initialise_log(store, market.read_or_empty(tables.FORECAST_LOG))
        run_timestamp = datetime.combine(as_of, run_time)
        forecast.forecast_with_models(
            *inputs, store, as_of, run_id=run_id, run_time=run_timestamp
        )
    return grade.grade_log(store, market.bars_by_instrument(), market.setup(), run_id)
