"""Tests for indicators, features and targets."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dawncast.market import FEATURES, FLOW_FEATURES
from dawncast.operators import features, indicators
from dawncast.operators.alignment import TRAINING_FIELDS, align_series
from dawncast.operators.bars import select_closes
from dawncast.sources import tables
from tests.support import (
    make_bar,
    day,
    downloads,
    make_df,
    series,
    make_setup_df,
    values,
)


def random_walk(n_days: int, seed: int = 0) -> np.ndarray:
    return 100 * np.cumprod(1 + np.random.default_rng(seed).normal(0, 0.01, n_days))


def make_bars_df(spark, *histories):
    """Build daily bars with one instrument per price history, assigning instrument IDs from 1."""
    numbered_histories = enumerate(histories, start=1)
    return downloads(
        spark,
        *(
            make_bar(instrument_id, offset, close)
            for instrument_id, history in numbered_histories
            for offset, close in enumerate(history)
        )
    )


def make_aligned_df(spark, *histories, **overrides):
    return align_series(
        make_bars_df(spark, *histories),
        make_setup_df(spark, series(**overrides)),
        TRAINING_FIELDS,
    )


@pytest.mark.parametrize(("span", "n_days"), [(3, 900), (20, 8000)])
def test_ema_matches_recursive_formula_on_long_histories_without_overflow(
    spark, span, n_days
):
    history = random_walk(n_days)
    ema_df = indicators.with_ema(
        make_bars_df(spark, history), "instrument_id", "close_price", "ema", span
    )
    expected = pd.Series(history).ewm(span=span, adjust=False).mean()
    np.testing.assert_allclose(values(ema_df, "ema"), expected, rtol=1e-13)


def test_ema_of_constant_prices_is_exactly_constant(spark):
    ema_df = indicators.with_ema(
        make_bars_df(spark, [0.1] * 50), "instrument_id", "close_price", "ema"
    )
    assert set(values(ema_df, "ema")) == {0.1}


def test_rolling_indicators_match_pandas_and_handle_zero_close(spark):
    history = pd.Series(random_walk(40)).mask(lambda closes: closes.index == 20, 0.0)
    returns = history.pct_change().replace(np.inf, np.nan)
    expected = np.column_stack(
        [returns, history.rolling(5).mean(), returns.rolling(10).std()]
    )
    result = values(
        indicators.rolling_indicators(select_closes(make_bars_df(spark, history))),
        "change_pct",
        "ma5",
        "volatility",
    )
    np.testing.assert_allclose(np.array(result, float), expected)


def test_latest_indicators_from_monthly_aggregates_match_full_computation(spark):
    history_with_gap = [
        None if 29 <= offset < 60 else close
        for offset, close in enumerate(random_walk(63))
    ]
    bars_df = make_bars_df(spark, history_with_gap, random_walk(3), [None])
    full_df = indicators.with_ema(
        indicators.rolling_indicators(select_closes(bars_df)),
        "instrument_id",
        "close_price",
        "ema20",
    )
    columns = ["close_price", "change_pct", "ma5", "volatility", "ema20"]
    expected = (
        full_df.toPandas()
        .sort_values(["instrument_id", "trade_date"])
        .groupby("instrument_id")
        .tail(1)[columns]
    )
    result = values(
        indicators.compute_latest_indicators(
            indicators.compute_monthly_aggregates(bars_df)
        ),
        *columns,
        order="instrument_id"
    )
    np.testing.assert_allclose(np.array(result, float), expected)


def test_training_rows_start_at_twelfth_row_and_use_defaults_for_missing_roles(spark):
    target = random_walk(30)
    rows = features.training_rows(
        make_aligned_df(spark, target, random_walk(30, 1), vix_id=None, fxi_id=None)
    )
    rows = rows.orderBy("trade_date").collect()
    assert [row.trade_date for row in rows] == [day(offset) for offset in range(11, 30)]
    first = rows[0]
    assert (first.idx_prev_close, first.idx_open, first.day_of_week) == (
        target[10],
        target[11],
        4,
    )
    assert (first.vix, first.vix_change_pct, first.fxi_close, first.fxi_change_pct) == (
        20,
        0,
        40,
        0,
    )
    assert first.direction == 0


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(changed_from=st.integers(11, 24), factor=st.floats(1.5, 10))
def test_features_do_not_leak_same_day_or_future_data(spark, changed_from, factor):
    def collect_features(scale):
        training_df = features.training_rows(
            make_aligned_df(spark, random_walk(25) * scale, random_walk(25, 1) * scale)
        )
        return values(
            training_df.where(training_df.trade_date <= day(changed_from)), *FEATURES
        )

    assert collect_features(
        np.where(np.arange(25) >= changed_from, factor, 1)
    ) == collect_features(1)


def test_net_flow_is_forward_filled_but_flow_ratio_is_not(spark):
    def make_flow(offset, buy, sell):
        totals = {
            "total_southbound_buy": buy,
            "total_southbound_sell": sell,
            "southbound_net": buy - sell,
        }
        return {"link_id": 7, "trade_date": day(offset)} | totals

    flows_df = make_df(
        spark,
        tables.EXCHANGE_FLOWS.schema,
        make_flow(-1, 9.0, 0.0),
        make_flow(11, 30.0, 10.0),
        make_flow(13, 0.0, 0.0),
    )
    aligned_df = make_aligned_df(spark, random_walk(14), random_walk(14, 1))
    training_df = features.build_flow_training_rows(
        aligned_df, flows_df, make_setup_df(spark, series(link_id=7))
    )
    assert values(training_df, *FLOW_FEATURES) == [
        (0, 0, 0, 0, 0),
        (20, 0.5, 4, 20, 1),
        (20, 0, 8, 0, 1),
        (0, 0, 8, -20, 0),
    ]
    lagged = values(
        features.with_lagged_features(training_df),
        "day_of_week",
        "southbound_net",
        "idx_prev_close",
    )
    assert lagged == list(zip([4, 5, 6], [0, 20, 20], random_walk(14)[10:13]))
