"""Number parsing and formatting. Formatted numbers are rounded half to even."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    lit,
    replace,
    rint,
    trim,
    when,
)

from dawncast.functions.numeric import finite_or_null, round_half_even

_DECIMAL_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"

# Below this magnitude, casting a double to string avoids an exponent and is several times faster than format_string.
_PLAIN_CAST_LIMIT = 1e7


def is_decimal_number(text: Column) -> Column:
    """Return true only for a decimal number with optional sign and exponent. This is stricter than a cast."""
    return text.rlike(_DECIMAL_PATTERN)


def parse_decimal_number(text: Column) -> Column:
    """Parse ``text`` as a finite double, returning null for invalid input."""
    return when(is_decimal_number(text), finite_or_null(text.try_cast("double")))


def parse_amount(text: Column) -> Column:
    """Parse an amount like ``1,234.50``, returning 0 for an empty string and null for other non-numeric input."""
    cleaned = replace(text, lit(","))
    return when(cleaned == "", 0.0).otherwise(parse_decimal_number(trim(cleaned)))


def format_signed_percent(fraction: Column) -> Column:
    """Format a fraction as a signed percentage, such as ``+0.4%`` or ``-12.0%``."""
    abs_pct = round_half_even(F.abs(fraction * 100), 1)
    digits = when(abs_pct < _PLAIN_CAST_LIMIT, abs_pct.cast("string")).otherwise(
        format_string("%.1f", abs_pct)
    )
    return concat(when(fraction < 0, "-").otherwise("+"), digits, lit("%"))


def format_integer(value: Column) -> Column:
    """Format a number rounded to the nearest integer."""
    rounded = rint(value)
    return coalesce(rounded.try_cast("bigint").cast("string"), rounded.cast("string"))


def format_or_null(pattern: str, value: Column) -> Column:
    """Format ``value`` with a printf pattern, preserving nulls instead of rendering them as text."""
    return when(value.isNotNull(), format_string(pattern, value))
