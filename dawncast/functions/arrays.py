"""Per-row statistics over short arrays of doubles, ordered oldest first."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    get,
    lit,
    size,
    sqrt,
    try_divide,
    when,
    zip_with,
)

from dawncast.functions.numeric import simple_return


def last_elements(values: Column, n: int) -> Column:
    """Return the last ``n`` elements, or the whole array if it is shorter."""
    return when(size(values) > n, F.slice(values, -n, n)).otherwise(values)


def successive_returns(values: Column) -> Column:
    """Compute returns between consecutive elements; null where the earlier one is 0. ``values`` must not be empty."""
    n_returns = size(values) - 1
    return zip_with(
        F.slice(values, 2, n_returns), F.slice(values, 1, n_returns), simple_return
    )


def array_mean(values: Column) -> Column:
    """Return the mean, or null if the array is empty or contains a null."""
    return try_divide(
        aggregate(values, lit(0.0), lambda acc, value: acc + value), size(values)
    )


def array_stddev(values: Column) -> Column:
    """Return the sample standard deviation, or null if the array has fewer than two elements or contains a null.

    Values are shifted by the first element for numerical stability, which also gives exactly 0 for a constant array.
    """
    n, shift = size(values), get(values, 0)
    shifted_sum = aggregate(values, lit(0.0), lambda acc, value: acc + (value - shift))
    shifted_sum_sq = aggregate(
        values, lit(0.0), lambda acc, value: acc + (value - shift) * (value - shift)
    )
    return when(n > 1, sqrt((shifted_sum_sq - F.pow(shifted_sum, 2) / n) / (n - 1)))


def array_ema(values: Column, span: int) -> Column:
    """Return the final value of the exponential moving average, seeded with the first element."""
    return aggregate(
        values, get(values, 0), lambda ema, value: ema + (value - ema) * 2 / (span + 1)
    )
