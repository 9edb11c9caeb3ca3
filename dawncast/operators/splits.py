"""Time-ordered splits for validation. Training dates always precede test dates.

Splits are computed on each key's distinct dates, whose count is bounded by the calendar. With ``series_id`` as the
key, splits are per series. With no key, all series share the same cutoff dates, as a pooled model requires: otherwise
future data from one series would leak into a model that is tested on earlier dates of another.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_append,
    array_max,
    array_min,
    array_repeat,
    col,
    collect_set,
    count,
    element_at,
    explode,
    floor,
    get,
    inline,
    lit,
    months_between,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from dawncast.functions.rows import alias_columns
from dawncast.functions.windows import date_window, unbounded_window

FIT, VALIDATE, TEST = "fit", "validate", "test"

# The fraction of training dates used for fitting, the initial training window, and the number of tuning splits.
FIT_FRACTION = 0.8
INITIAL_MONTHS = 18
N_CV_SPLITS = 5


class Period(NamedTuple):
    """A half-open date range ``[start, end)`` assigned to one split of a fold."""

    fold: int
    split: str
    start: date
    end: date


def fit_size(n: Column) -> Column:
    """Return the size of the fit split for ``n`` time-ordered rows or dates."""
    return floor(FIT_FRACTION * n)


def _collect_sorted_dates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(sort_array(collect_set("trade_date")).alias("dates"))


def _date_at(position: Column) -> Column:
    return get("dates", position.cast("int"))


def _build_folds(
    df: DataFrame, keys: Sequence[str], initial_months: int, test_months: int
) -> DataFrame:
    """Build one row per key and fold with a non-empty test set, retaining the key's ``dates`` array."""
    first_train_end = add_months(array_min("dates"), initial_months)
    last_date = array_max("dates")
    n_steps = (months_between(last_date, first_train_end) / test_months + 1).cast("int")
    # Months are added iteratively, so a day of month clamped by a short month stays clamped in later folds.
    boundaries = aggregate(
        array_repeat(lit(test_months), n_steps),
        array(first_train_end),
        lambda acc, months: array_append(acc, add_months(element_at(acc, -1), months)),
    )
    train_end = col("train_end")
    test_end = col("test_end")
    return (
        _collect_sorted_dates(df, keys)
        .withColumn("ends", boundaries)
        .select("*", posexplode("ends").alias("fold", "test_end"))
        .filter((col("fold") > 0) & (test_end <= last_date))
        .withColumn("train_end", get("ends", col("fold") - 1))
        .withColumns(
            {
                "n_train": size(F.filter("dates", lambda day: day < train_end)).cast(
                    "bigint"
                ),
                "n_test": size(
                    F.filter("dates", lambda day: (day >= train_end) & (day < test_end))
                ).cast("bigint"),
            }
        )
        .filter(col("n_test") > 0)
    )


def walk_forward_folds(
    df: DataFrame,
    keys: Sequence[str],
    initial_months: int = INITIAL_MONTHS,
    test_months: int = 1,
) -> DataFrame:
    """Build expanding-window folds that train on dates before ``train_end`` and test on ``[train_end, test_end)``.

    Sizes are date counts. Folds without test dates are dropped, leaving gaps in the numbering, and a trailing partial
    month is never tested. ``validate_first`` is the first training date held out for validation.
    """
    n_train = col("n_train")
    n_test = col("n_test")
    positions = {
        "train_first": lit(0),
        "train_last": n_train - 1,
        "test_first": n_train,
        "test_last": n_train + n_test - 1,
        "validate_first": fit_size(n_train),
    }
    return _build_folds(df, keys, initial_months, test_months).select(
        *keys,
        "fold",
        "train_end",
        "test_end",
        n_train,
        n_test,
        *alias_columns({k: _date_at(pos) for k, pos in positions.items()}),
    )


def assign_folds(
    df: DataFrame,
    keys: Sequence[str],
    initial_months: int = INITIAL_MONTHS,
    test_months: int = 1,
) -> DataFrame:
    """Assign each date to a split in each of its key's :func:`walk_forward_folds`, without a join."""
    n_train = col("n_train")
    row_no = col("position") + 1
    split = (
        when(row_no <= fit_size(n_train), FIT)
        .when(row_no <= n_train, VALIDATE)
        .otherwise(TEST)
    )
    fold_dates = F.slice("dates", 1, (n_train + col("n_test")).cast("int"))
    return (
        _build_folds(df, keys, initial_months, test_months)
        .select(
            *keys,
            "fold",
            n_train,
            posexplode(fold_dates).alias("position", "trade_date"),
        )
        .select(
            *keys, "fold", "trade_date", row_no.alias("row_no"), split.alias("split")
        )
    )


def expanding_splits(
    df: DataFrame, keys: Sequence[str], n_splits: int = N_CV_SPLITS
) -> DataFrame:
    """Build expanding-window splits with equal-sized, contiguous test sets ending on the key's last date."""
    n_train = col("n_train")
    n_test = col("n_test")
    return (
        _collect_sorted_dates(df, keys)
        .withColumn("n_test", floor(size("dates") / (n_splits + 1)))
        .filter(n_test > 0)
        .withColumn("split_no", explode(sequence(lit(0), lit(n_splits - 1))))
        .withColumn("n_train", size("dates") - (n_splits - col("split_no")) * n_test)
        .select(
            *keys,
            "split_no",
            n_train,
            n_test,
            _date_at(n_train - 1).alias("train_last"),
            _date_at(n_train).alias("test_first"),
            _date_at(n_train + n_test - 1).alias("test_last"),
        )
    )


def get_holdout_start(df: DataFrame) -> DataFrame:
    """Return a single row with ``validate_first``, the first holdout date when all series are pooled."""
    return _collect_sorted_dates(df, ()).select(
        _date_at(fit_size(size("dates"))).alias("validate_first")
    )


def with_holdout_split(df: DataFrame) -> DataFrame:
    """Add ``n_fit`` and ``split``, holding out each series' latest rows. Series with no fit rows are dropped."""
    window = date_window("series_id")
    n_fit = fit_size(count("*").over(unbounded_window(window)))
    split = when(row_number().over(window) <= n_fit, FIT).otherwise(VALIDATE)
    return df.withColumns({"n_fit": n_fit, "split": split}).filter(col("n_fit") > 0)


def explode_by_period(df: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Explode each row into one row per period containing its date, adding the period's ``fold`` and ``split``."""
    period_array = array(
        *(struct(*(lit(str(field)) for field in period)) for period in periods)
    )
    period_array = period_array.cast(
        "array<struct<fold int, split string, start date, end date>>"
    )
    day = col("trade_date")
    matching_periods = F.filter(
        period_array, lambda period: (day >= period["start"]) & (day < period["end"])
    )
    return df.select("*", inline(matching_periods)).drop("start", "end")
