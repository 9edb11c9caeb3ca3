"""Tests for the compact, lossless encoding used to shuffle price histories by series."""

import math

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dawncast.functions.compact import (
    compact_days,
    compact_doubles,
    expand_days,
    expand_doubles,
)
from dawncast.market import PRICE_COLUMNS, ROLES
from dawncast.plans import scoring, signals
from dawncast.sources import tables
from dawncast.sources.store import Store
from tests.support import make_bar, downloads, make_df, series, settings, make_setup_df

N_SERIES, N_DAYS = 8, 500

# Nine float32 prices per day, plus about 10% overhead for dates and keys.
BYTES_PER_DAY = 40


def test_compact_days_round_trip(spark):
    weekdays = [epoch_day for epoch_day in range(-30, 400) if (epoch_day + 3) % 7 < 5]
    edge_cases = (
        [],
        [2],
        [None],
        [None, 4, 5],
        [4, 4, 5],
        [-700_000, 2_900_000],
        list(range(-9, 30)),
    )
    cases = [weekdays[2:50] + weekdays[51:], *edge_cases]
    df = make_df(spark, "days array<int>", *zip(cases)).select(
        compact_days(col("days")).alias("short")
    )
    rows = df.withColumn("days", expand_days(col("short"))).collect()
    assert [row.days for row in rows] == cases
    assert max(len(row.short.closed + row.short.listed) for row in rows) < 20


def test_doubles_are_downcast_only_when_lossless(spark):
    exact = [[], [1.5, None, -0.0, math.nan, math.inf]]
    inexact = [[1.5, 0.1], [None, 1e300], [1e-300]]
    df = make_df(spark, "prices array<double>", *zip(exact + inexact))
    df = df.select(compact_doubles(col("prices")).alias("short"))
    rows = df.withColumn("prices", expand_doubles(col("short"))).collect()
    assert repr([row.prices for row in rows]) == repr(exact + inexact)
    assert [row.short.full is None for row in rows] == [True] * len(exact) + [
        False
    ] * len(inexact)


@pytest.fixture(scope="module")
def unshared_dir(spark, tmp_path_factory) -> str:
    """Write synthetic prices for series with disjoint instruments, so compression cannot exploit repeated histories."""
    store = Store(spark, str(tmp_path_factory.mktemp("unshared")))
    rng = np.random.default_rng(0)
    weekdays = [offset for offset in range(-721, 0) if offset % 7 < 5]
    bars = (
        make_bar(
            instrument_id,
            offset,
            None,
            **dict(
                zip(PRICE_COLUMNS, rng.uniform(90, 110, 4).astype(np.float32).tolist())
            ),
        )
        for instrument_id in range(N_SERIES * len(ROLES))
        for offset in rng.choice(weekdays, N_DAYS, replace=False).tolist()
    )
    role_mappings = (
        {f"{role}_id": series_id * len(ROLES) + i for i, role in enumerate(ROLES)}
        for series_id in range(N_SERIES)
    )
    store.write(tables.DAILY_BARS, downloads(spark, *bars))
    store.write(
        tables.SERIES_SETUP,
        make_setup_df(
            spark,
            *(
                series(series_id, **role_ids)
                for series_id, role_ids in enumerate(role_mappings)
            ),
        ),
    )
    return store.folder


def shuffle_bytes_per_series_day(df: DataFrame) -> float:
    """Return the bytes written per series and day by the last shuffle in the plan of ``df``, from Spark metrics."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        execution = df.select("*")._jdf.queryExecution()
        assert execution.toRdd().count() > 0
    node = execution.executedPlan()
    while node.nodeName() != "Exchange":
        node = node.children().head()
    return node.metrics().apply("shuffleBytesWritten").value() / (N_SERIES * N_DAYS)


def test_factor_shuffle_size_is_near_raw_price_size(spark, unshared_dir):
    assert (
        shuffle_bytes_per_series_day(signals.signal_factors(spark, unshared_dir))
        < BYTES_PER_DAY
    )


def test_scoring_shuffle_size_is_near_raw_price_size(spark, unshared_dir, small_dir):
    assert (
        shuffle_bytes_per_series_day(
            scoring.score_stored_models(spark, unshared_dir, model_dir=small_dir)
        )
        < BYTES_PER_DAY
    )


def test_sequence_shuffle_size_is_near_raw_price_size(spark, unshared_dir, small_dir):
    assert (
        shuffle_bytes_per_series_day(
            scoring.sequence_windows(spark, unshared_dir, model_dir=small_dir)
        )
        < BYTES_PER_DAY
    )
