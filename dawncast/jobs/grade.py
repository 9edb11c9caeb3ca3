"""Evaluate a stored forecast log against actual market outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    max_by,
    struct,
)

from dawncast.jobs.ingest import ingest_forecast_log
from dawncast.market import BAR_KEY, PRICE_COLUMNS
from dawncast.operators import outcomes, voting
from dawncast.operators.relational import series_partition_count
from dawncast.session import spooled
from dawncast.sources.forecast_log import (
    FORECAST_DAY_KEY,
    RUN_ORDER,
    STORED_LOG,
    get_latest_runs,
    with_line_numbers,
)
from dawncast.sources.store import Store

_FORECAST_COLUMNS = (
    "model_type",
    "model_prob",
    "direction",
    "predicted_high",
    "predicted_low",
    "consensus",
)
_GRADE_COLUMNS = ("graded", "actual_direction", "correct", "high_held", "low_held")


def accuracy_by_month(
    entries: DataFrame, bars: DataFrame, setup: DataFrame
) -> DataFrame:
    """Compute accuracy per series and month, using each day's latest forecast."""
    latest = get_latest_runs(entries, "direction", "predicted_high", "predicted_low")
    return outcomes.results_by_month(outcomes.grade_forecasts(latest, bars, setup))


def build_scorecard(entries: DataFrame, bars: DataFrame, setup: DataFrame) -> DataFrame:
    """Evaluate the four voting models and their consensus on each day's latest forecast, grouped by vote strength."""
    latest = get_latest_runs(
        voting.with_votes(entries), *voting.VOTE_COLUMNS, "consensus", "strength"
    )
    return outcomes.results_by_judge(latest, bars, setup)


def _get_outcome_bars(
    entries: DataFrame, bars: DataFrame, setup: DataFrame
) -> DataFrame:
    """Return each target instrument's prices on its forecast dates. The collected sets are bounded by the calendar."""
    forecast_dates = (
        entries.join(
            setup.select("series_id", col("idx_id").alias("instrument_id")), "series_id"
        )
        .repartition(
            series_partition_count(setup.sparkSession, setup.count()), "instrument_id"
        )
        .groupBy("instrument_id")
        .agg(collect_set("forecast_date").alias("days"))
    )
    matched_bars = bars.join(forecast_dates, "instrument_id").filter(
        array_contains("days", col("trade_date"))
    )
    return matched_bars.select(*BAR_KEY, *PRICE_COLUMNS)


def grade_log(
    store: Store, bars: DataFrame, setup: DataFrame, run_id: str | None = None
) -> DataFrame:
    """Write and return ``graded_log``: the latest forecast per series and day, graded where that day's bar exists.

    ``issued`` flags the log lines from run ``run_id``. Also writes ``live_forecast_accuracy``, ``judge_scorecard``,
    ``logged_forecasts`` and ``quarantined_log_lines``.
    """
    log_lines = store.read(STORED_LOG)
    entries = ingest_forecast_log(log_lines, store)
    latest = (
        voting.with_votes(entries)
        .groupBy(*FORECAST_DAY_KEY)
        .agg(
            count("*").alias("n_runs"),
            max_by(struct("log_id", *_FORECAST_COLUMNS), struct(*RUN_ORDER)).alias(
                "last"
            ),
        )
        .select(*FORECAST_DAY_KEY, "n_runs", "last.*")
    )
    is_issued = coalesce(col("run_id") == lit(run_id), lit(False)).alias("issued")
    line_numbers = with_line_numbers(
        log_lines.select("series_id", "log_id", is_issued)
    ).drop("series_id")
    with spooled(_get_outcome_bars(entries, bars, setup)) as outcome_bars:
        graded = outcomes.grade_forecasts(
            latest.join(line_numbers, "log_id"), outcome_bars, setup, how="left"
        )
        reports = {
            "graded_log": graded.select(
                *FORECAST_DAY_KEY,
                "n_runs",
                "line_no",
                "issued",
                *_FORECAST_COLUMNS,
                *_GRADE_COLUMNS
            ),
            "live_forecast_accuracy": accuracy_by_month(entries, outcome_bars, setup),
            "judge_scorecard": build_scorecard(entries, outcome_bars, setup),
        }
        return store.report_all(reports)["graded_log"]
