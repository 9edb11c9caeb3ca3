"""Naming columns, and generators that reshape a single row."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, col, inline, lit, struct


def alias_columns(
    columns: Mapping[str, Column | str], prefix: str = ""
) -> list[Column]:
    """The columns under their keys' names, for ``select`` and ``agg``."""
    return [
        (col(value) if isinstance(value, str) else value).alias(prefix + key)
        for key, value in columns.items()
    ]


def stack_cases(
    label: str, cases: Mapping[str | int, Mapping[str, Column | str]]
) -> Column:
    """Generator: one row per case, with the case's name in ``label`` and then its columns."""
    rows = (
        struct(lit(name).alias(label), *alias_columns(columns))
        for name, columns in cases.items()
    )
    return inline(array(*rows))


def pushdown_barrier(*columns: Column) -> Column:
    """Generator: the named ``columns`` as they are, but out of reach of later filters.

    A filter on a plain projection is pushed into it, which repeats a costly expression for every mention.
    """
    return inline(array(struct(*columns)))
