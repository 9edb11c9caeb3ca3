"""Lossless compact encodings that reduce the size of widely replicated history arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_max,
    array_min,
    coalesce,
    concat,
    date_from_unix_date,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from dawncast.functions.dates import FRIDAY, MONDAY


def _week_start(epoch_day: Column) -> Column:
    return epoch_day - F.weekday(date_from_unix_date(epoch_day))


def _weekdays_between(start: Column, end: Column) -> Column:
    """Return the unsorted weekdays of the weeks ``start`` through ``end`` (both Mondays); empty if either is null."""
    days = (
        sequence(start + weekday, end + weekday, lit(7))
        for weekday in range(MONDAY, FRIDAY + 1)
    )
    return coalesce(concat(*days), array())


def compact_days(days: Column) -> Column:
    """Encode sorted epoch days as the weekdays of weeks ``first`` to ``last``, minus ``closed`` plus ``listed`` days.

    Arrays that are sparse or contain duplicates are stored entirely in ``listed``.
    """
    first_week = _week_start(array_min(days))
    last_week = _week_start(array_max(days))
    is_compressible = (last_week - first_week < 2 * size(days)) & (
        size(array_distinct(days)) == size(days)
    )
    weekdays = _weekdays_between(first_week, last_week)

    def build_struct(*fields: Column) -> Column:
        return struct(
            *(
                field.alias(name)
                for field, name in zip(fields, ("first", "last", "closed", "listed"))
            )
        )

    encoded = build_struct(
        first_week,
        last_week,
        array_except(weekdays, days),
        array_except(days, weekdays),
    )
    return when(is_compressible, encoded).otherwise(
        build_struct(lit(None), lit(None), array(), days)
    )


def expand_days(encoded: Column) -> Column:
    """Decode the output of :func:`compact_days` into the original array."""
    trading_days = array_except(
        _weekdays_between(encoded["first"], encoded["last"]), encoded["closed"]
    )
    return sort_array(concat(trading_days, encoded["listed"]))


def compact_doubles(values: Column) -> Column:
    """Encode doubles as floats in ``single`` if lossless, as for many vendors' quotes; otherwise use ``full``."""
    floats = values.cast("array<float>")
    is_lossless = floats.cast("array<double>") == values
    return struct(
        when(is_lossless, floats).alias("single"),
        when(~is_lossless, values).alias("full"),
    )


def expand_doubles(encoded: Column) -> Column:
    """Decode the output of :func:`compact_doubles` into the original array."""
    return coalesce(encoded["full"], encoded["single"].cast("array<double>"))
