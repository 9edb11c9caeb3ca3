"""Safe arithmetic for dirty price data: zero denominators and non-finite values yield null instead of raising."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, exp, lit, rint, try_divide, when


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Spark sorts NaN above infinity, so one comparison covers both."""
    return when(F.abs(value) < math.inf, value)


def total(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, columns)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions)


def zero_if_null(value: Column) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 where it is undefined."""
    return zero_if_null(try_divide(numerator, denominator))


def simple_return(value: Column, previous: Column) -> Column:
    """Compute the fractional change from ``previous`` to ``value``."""
    return try_divide(value, previous) - 1


def relative_change(value: Column, base: Column) -> Column:
    """Compute the change from ``base`` to ``value`` as a fraction of ``base``."""
    return try_divide(value - base, base)


def percent_change(value: Column, base: Column) -> Column:
    """Compute the percentage change from ``base`` to ``value``."""
    return relative_change(value, base) * 100


def sigmoid(score: Column) -> Column:
    """Convert a log-odds score to a probability."""
    return 1 / (1 + exp(-score))


def round_half_even(value: Column, decimals: int) -> Column:
    """Apply banker's rounding in double arithmetic, avoiding the per-row decimal conversion of ``bround``."""
    scale = 10.0**decimals
    return rint(value * scale) / scale


def round_to_bigint(value: Column) -> Column:
    """Round half to even and cast to bigint, returning null on overflow."""
    return rint(value).try_cast("bigint")


def fraction_where(condition: Column) -> Column:
    """Return an aggregate expression for the fraction of rows where ``condition`` is true."""
    return avg(condition.cast("double"))
