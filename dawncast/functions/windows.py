"""Trailing window expressions. Frames count rows, not calendar days, and never look ahead.

Intended for tables with one row per key and day, so partition size is bounded by the number of days.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    isnotnull,
    lag,
    last,
    row_number,
    stddev_samp,
    when,
)


def date_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ``trade_date``."""
    return Window.partitionBy(*keys).orderBy("trade_date")


def expanding_window(window: WindowSpec) -> WindowSpec:
    """Return a frame of all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def unbounded_window(window: WindowSpec) -> WindowSpec:
    """Return a frame over the whole partition, keeping the ordering so it shares a sort with other frames."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def rolling_window(window: WindowSpec, n_rows: int) -> WindowSpec:
    """Return a frame of the last ``n_rows`` rows, including the current row."""
    return window.rowsBetween(1 - n_rows, Window.currentRow)


def recency_rank(*keys: str) -> Column:
    """Number each key's rows by descending date, starting at 1 for the latest."""
    return row_number().over(Window.partitionBy(*keys).orderBy(desc("trade_date")))


def forward_fill(value: Column | str, window: WindowSpec) -> Column:
    """Forward-fill nulls with the last non-null value, with no limit on its age."""
    return last(value, ignorenulls=True).over(expanding_window(window))


def last_non_null_date(column: str, window: WindowSpec) -> Column:
    """Return the date of the last non-null value of ``column``, which is the value :func:`forward_fill` uses."""
    return forward_fill(when(isnotnull(column), col("trade_date")), window)


def last_values(column: str, window: WindowSpec, n_rows: int) -> Column:
    """Return the last ``n_rows`` values as an array, oldest first, padded with nulls at the start of the partition.

    ``lag`` is cheaper than ``collect_list``, which is recomputed for every row of a sliding frame.
    """
    return array(
        *(lag(column, offset).over(window) for offset in range(n_rows - 1, 0, -1)),
        column
    )


def moving_average(value: Column | str, window: WindowSpec, n_rows: int) -> Column:
    """Return the mean of the last ``n_rows`` values, or null if any are missing."""
    frame = rolling_window(window, n_rows)
    return when(count(value).over(frame) == n_rows, avg(value).over(frame))


def moving_stddev(value: Column | str, window: WindowSpec, n_rows: int) -> Column:
    """Return the sample standard deviation of the last ``n_rows`` values, or null if any are missing."""
    frame = rolling_window(window, n_rows)
    return when(count(value).over(frame) == n_rows, stddev_samp(value).over(frame))
