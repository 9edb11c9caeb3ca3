"""Calendar expressions. Trading days are Monday to Friday; holidays are not accounted for."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, trunc, when

MONDAY, FRIDAY, SATURDAY, SUNDAY = 0, 4, 5, 6

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"\d{2}:\d{2}:\d{2}(\.\d+)?"


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null for invalid input."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp with no time zone and optional fractional seconds, returning null for invalid input."""
    return when(
        text.rlike(rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def in_lookback_window(day: Column, as_of: date, n_days: int) -> Column:
    """Return true for the ``n_days`` days before ``as_of``, which is excluded because forecasts run before the open."""
    return (day >= as_of - timedelta(days=n_days)) & (day < as_of)


def is_weekday(day: Column) -> Column:
    """Return true for Monday to Friday."""
    return F.weekday(day) <= FRIDAY


def next_weekday(day: Column) -> Column:
    """Return the first weekday after ``day``."""
    weekday = F.weekday(day)
    return date_add(
        day, when(weekday == FRIDAY, 3).when(weekday == SATURDAY, 2).otherwise(1)
    )


def month_start(day: Column | str) -> Column:
    """Truncate ``day`` to the first day of its month."""
    return trunc(day, "month")
