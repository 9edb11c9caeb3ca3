"""Deduplicate overlapping downloads into one bar per instrument and day."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    struct,
    when,
)

from dawncast.functions.dates import in_lookback_window
from dawncast.functions.numeric import all_of, finite_or_null, relative_change
from dawncast.functions.windows import date_window
from dawncast.market import BAR_COLUMNS, BAR_KEY, HISTORY_YEARS, PRICE_COLUMNS
from dawncast.operators.relational import deduplicate_by_version

# Extra days of history needed to warm up the moving averages before the first complete row.
WARM_UP_DAYS = 30

# A close that rises or falls by this factor overnight is more likely a data error than a real price move.
JUMP_FACTOR = 2

# An instrument with more duplicate bars than this is a hot key that would skew its partition.
HOT_KEY_REPEAT_THRESHOLD = 5_000


def value_columns(bars: DataFrame) -> list[str]:
    """Return the price and volume columns present in ``bars``."""
    return [column for column in BAR_COLUMNS.values() if column in bars.columns]


def deduplicate_bars(downloads: DataFrame, keys: Sequence[str] = BAR_KEY) -> DataFrame:
    """Keep the latest download per instrument and date, replacing non-finite values with null.

    The entire latest row is kept, even if an earlier download was more complete.
    """
    latest_df = deduplicate_by_version(downloads, keys, "fetched_at")
    return latest_df.withColumns(
        {column: finite_or_null(col(column)) for column in value_columns(latest_df)}
    )


def deduplicate_hot_instruments(downloads: DataFrame) -> DataFrame:
    """Keep only the latest bars of heavily duplicated instruments to avoid skew when partitioning by instrument.

    Only the IDs of those instruments are collected to the driver, at most one per ``HOT_KEY_REPEAT_THRESHOLD`` rows.
    """
    # Double the distinct date count to allow for approximation error.
    n_duplicates = count("*") - 2 * approx_count_distinct("trade_date", 0.2)
    counts_df = (
        downloads.groupBy("instrument_id").agg(n_duplicates.alias("n_repeats")).dropna()
    )
    hot_ids = [
        row.instrument_id
        for row in counts_df.filter(
            col("n_repeats") > HOT_KEY_REPEAT_THRESHOLD
        ).collect()
    ]
    if not hot_ids:
        return downloads
    is_hot = col("instrument_id").isin(hot_ids)
    non_hot_df = downloads.filter(~is_hot | isnull("instrument_id"))
    return non_hot_df.unionByName(
        deduplicate_by_version(downloads.filter(is_hot), BAR_KEY, "fetched_at")
    )


def filter_bars_before(bars: DataFrame, as_of: date, n_days: int) -> DataFrame:
    """Filter bars to the ``n_days`` days before ``as_of``. The predicate is pushed down to the scan."""
    return bars.filter(in_lookback_window(col("trade_date"), as_of, n_days))


def history_days(years: int = HISTORY_YEARS) -> int:
    """Return the length of the training history in calendar days."""
    return years * 365 + WARM_UP_DAYS


def filter_training_history(
    bars: DataFrame, as_of: date, years: int = HISTORY_YEARS
) -> DataFrame:
    """Filter bars to the training history available on ``as_of``."""
    return filter_bars_before(bars, as_of, history_days(years))


def select_closes(bars: DataFrame) -> DataFrame:
    """Select the key columns and close price of bars with a non-null close."""
    return bars.filter(isnotnull("close_price")).select(*BAR_KEY, "close_price")


def audit_bars(downloads: DataFrame) -> DataFrame:
    """Count, per instrument, restated closes and the data quality issues that propagate into features and targets."""
    close = finite_or_null(col("close_price"))
    daily_df = downloads.groupBy(*BAR_KEY).agg(
        count("*").alias("n_rows"),
        (F.min(close) < F.max(close)).alias("restated"),
        *(
            finite_or_null(max_by(price, "fetched_at")).alias(price)
            for price in PRICE_COLUMNS
        ),
    )
    preceding_window = date_window("instrument_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    positive_close = when(close > 0, close)
    growth = col("growth")
    return (
        daily_df.withColumn(
            "growth",
            positive_close
            / last(positive_close, ignorenulls=True).over(preceding_window),
        )
        .groupBy("instrument_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_bars"),
            count_if("restated").alias("n_restated"),
            count_if(~all_of(map(isnotnull, PRICE_COLUMNS))).alias("n_incomplete"),
            count_if(least(*PRICE_COLUMNS) <= 0).alias("n_non_positive"),
            count_if(col("high_price") < col("low_price")).alias("n_inverted"),
            count_if((growth >= JUMP_FACTOR) | (growth <= 1 / JUMP_FACTOR)).alias(
                "n_jumps"
            ),
        )
    )


def get_latest_snapshot(bars: DataFrame, as_of: date) -> DataFrame:
    """Return each instrument's last close before ``as_of`` and its change. A single bar is compared with itself."""
    instrument_window = date_window("instrument_id")
    return (
        select_closes(bars)
        .filter(col("trade_date") < as_of)
        .select(
            "instrument_id",
            col("trade_date").alias("last_date"),
            col("close_price").alias("last_close"),
            coalesce(lag("trade_date").over(instrument_window), "trade_date").alias(
                "prev_date"
            ),
            coalesce(lag("close_price").over(instrument_window), "close_price").alias(
                "prev_close"
            ),
            lead("trade_date").over(instrument_window).alias("next_date"),
        )
        .filter(isnull("next_date"))
        .drop("next_date")
        .withColumns(
            {
                "change_pct": relative_change(col("last_close"), col("prev_close")),
                "age_days": datediff(lit(as_of), "last_date"),
            }
        )
    )


def with_target_bar(
    df: DataFrame,
    bars: DataFrame,
    setup: DataFrame,
    date_col: str = "trade_date",
    price_cols: Sequence[str] = PRICE_COLUMNS,
    how: str = "inner",
) -> DataFrame:
    """Join each series' target index bar on ``date_col``, using only bars with all ``price_cols`` and a non-zero open.

    The date is part of the join key, so an index shared by many series is spread across partitions by date.
    """
    valid_bars = (
        bars.dropna(subset=list(price_cols))
        .filter(col("open_price") != 0)
        .select(
            col("instrument_id").alias("idx_id"),
            col("trade_date").alias(date_col),
            *price_cols,
        )
    )
    targets = setup.select("series_id", "idx_id")
    return (
        df.join(targets, "series_id", how)
        .join(valid_bars, ["idx_id", date_col], how)
        .drop("idx_id")
    )


def classify_merge_actions(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Classify new or more recently fetched incoming bars as ``inserted``, ``updated`` or ``confirmed`` (unchanged)."""
    bar = struct(*BAR_COLUMNS.values(), "fetched_at")
    is_unchanged = all_of(
        col("arriving")[c].eqNullSafe(col("stored")[c]) for c in BAR_COLUMNS.values()
    )
    action = (
        when(isnull("stored"), "inserted")
        .when(is_unchanged, "confirmed")
        .otherwise("updated")
    )
    return (
        incoming_df.select(*BAR_KEY, bar.alias("arriving"))
        .join(existing_df.select(*BAR_KEY, bar.alias("stored")), list(BAR_KEY), "left")
        .filter(
            isnull("stored") | (col("arriving.fetched_at") > col("stored.fetched_at"))
        )
        .select(*BAR_KEY, action.alias("action"))
    )
