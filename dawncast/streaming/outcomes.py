"""Grade issued forecasts against the bar for their forecast date, regardless of which arrives first."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, struct

from dawncast.functions.dates import month_start
from dawncast.jobs.bar_store import stored_bars, upsert_bars
from dawncast.operators.outcomes import grade_forecasts
from dawncast.session import cached
from dawncast.sources.forecast_log import (
    FORECAST_DAY_KEY,
    filter_valid_entries,
    get_latest_runs,
    parse_log_lines,
)
from dawncast.sources.ledger import add_revision, current_rows
from dawncast.sources.store import Store
from dawncast.sources.tables import GRADED_FORECASTS, LATEST_CALLS

_CALL_COLUMNS = ("direction", "predicted_high", "predicted_low")


def union_streams(log_lines: DataFrame, new_bars: DataFrame) -> DataFrame:
    """Union both streams so that they share a checkpoint. Each row holds either a ``line`` or a ``bar`` struct."""
    lines = log_lines.select(struct("*").alias("line"))
    bars = new_bars.select(struct("*").alias("bar"))
    return lines.unionByName(bars, allowMissingColumns=True)


def update_grades(store: Store, setup: DataFrame, batch_df: DataFrame) -> None:
    """Upsert a micro-batch from :func:`union_streams`, then regrade the days with a new forecast or target bar."""
    new_bars, lines = (
        batch_df.filter(isnotnull(column)).select(f"{column}.*")
        for column in ("bar", "line")
    )
    upsert_bars(store, new_bars)
    targets = setup.select("series_id", col("idx_id").alias("instrument_id"))
    bar_days = new_bars.select(
        "instrument_id", col("trade_date").alias("forecast_date")
    ).distinct()
    with cached(
        get_latest_runs(filter_valid_entries(parse_log_lines(lines)), *_CALL_COLUMNS)
    ) as new_forecasts:
        month = month_start("forecast_date").alias("month_start")
        add_revision(store, LATEST_CALLS, new_forecasts.select("*", month))
        bar_months = targets.join(
            bar_days.select("instrument_id", month).distinct(), "instrument_id"
        )
        affected_months = bar_months.select("series_id", "month_start").union(
            new_forecasts.select("series_id", month)
        )
        affected_forecasts = (
            current_rows(store, LATEST_CALLS, affected_months)
            .join(targets, "series_id", "left")
            .join(
                new_forecasts.select(*FORECAST_DAY_KEY, lit(True).alias("new_call")),
                list(FORECAST_DAY_KEY),
                "left",
            )
            .join(bar_days.withColumn("new_bar", lit(True)), bar_days.columns, "left")
            .filter(col("new_call") | col("new_bar"))
        )
        with cached(affected_forecasts) as forecasts:
            bars = stored_bars(
                store,
                forecasts.select(
                    "instrument_id", col("forecast_date").alias("trade_date")
                ),
            )
            add_revision(
                store,
                GRADED_FORECASTS,
                grade_forecasts(forecasts, bars, setup, how="left"),
            )
