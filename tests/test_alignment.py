"""Tests for aligning downloaded bars to a single calendar per series."""

import math

from dawncast.operators import alignment
from dawncast.operators.bars import (
    deduplicate_bars,
    get_latest_snapshot,
    filter_training_history,
)
from tests.support import make_bar, day, downloads, series, make_setup_df, values


def test_deduplication_keeps_entire_latest_row(spark):
    latest_bar = make_bar(
        1, 0, math.nan, fetched=2, open_price=math.inf, high_price=12.0
    )
    bars = deduplicate_bars(
        downloads(spark, latest_bar, latest_bar, make_bar(1, 0, 10.0, fetched=1))
    )
    assert values(bars, "open_price", "high_price", "close_price") == [
        (None, 12.0, None)
    ]


def test_history_includes_start_date_and_excludes_forecast_date(spark):
    bars = downloads(
        spark, *(make_bar(1, offset, 1.0) for offset in (-396, -395, -1, 0))
    )
    assert values(filter_training_history(bars, day(0), years=1), "trade_date") == [
        day(-395),
        day(-1),
    ]


def test_target_holiday_is_forward_filled_unless_traded_only(spark):
    bars = downloads(
        spark,
        make_bar(1, 0, 10.0),
        make_bar(1, 2, 12.0),
        *(make_bar(2, offset, 5.0 + offset) for offset in range(-1, 3))
    )
    setup = make_setup_df(spark, series())
    aligned_df = alignment.align_series(bars, setup)
    expected = [(day(0), 10, 5), (day(1), 10, 6), (day(2), 12, 7)]
    assert values(aligned_df, "trade_date", "idx_close", "spx_close") == expected
    assert values(
        alignment.align_series(bars, setup, traded_only=True), "trade_date"
    ) == [day(0), day(2)]


def test_forward_fill_is_per_column_and_preserves_zero_prices(spark):
    bars = downloads(
        spark,
        make_bar(1, 0, 10.0),
        make_bar(1, 1, 11.0, open_price=None, low_price=0.0),
        make_bar(2, 1, 5.0),
    )
    aligned_df = alignment.align_series(bars, make_setup_df(spark, series(vix_id=None)))
    assert values(
        aligned_df, "idx_open", "idx_low", "idx_close", "spx_close", "vix_close"
    ) == [
        (10, 10, 10, None, None),
        (10, 0, 11, 5, None),
    ]


def test_rejects_series_referencing_instrument_without_bars(spark):
    bars = downloads(spark, make_bar(1, 0, 10.0), make_bar(2, 0, None))
    setup = make_setup_df(
        spark, series(1, fxi_id=None), series(2, fxi_id=99, ndx_id=98)
    )
    assert values(alignment.align_series(bars, setup), "series_id") == [1]
    assert [tuple(row) for row in alignment.rejected_series(bars, setup).collect()] == [
        (2, ["fxi", "ndx"])
    ]
    coverage_df = alignment.role_coverage(bars, setup).filter("role IN ('fxi', 'spx')")
    assert values(
        coverage_df, "status", "n_bars", "n_incomplete", order=["series_id", "role"]
    ) == [
        ("not_used", 0, 0),
        ("ok", 1, 1),
        ("empty", 0, 0),
        ("ok", 1, 1),
    ]


def test_asof_join_has_unbounded_lookback_and_no_lookahead(spark):
    bars = downloads(
        spark,
        make_bar(1, -900, 9.0),
        make_bar(1, 0, 10.0),
        make_bar(2, -800, 5.0),
        make_bar(2, 0, None),
        make_bar(2, 1, 6.0),
    )
    joined_df = alignment.asof_join_context(
        bars, make_setup_df(spark, series(ndx_id=99))
    )
    assert values(joined_df, "spx_close", "spx_date", "ndx_close") == [
        (None, None, None),
        (5, day(-800), None),
    ]


def test_staleness_counts_rows_and_measures_age_in_days(spark):
    target_bars = (make_bar(1, offset, 10.0) for offset in (0, 1, 4, 5, 6))
    staleness_df = alignment.compute_staleness(
        downloads(spark, *target_bars, make_bar(2, 0, 5.0), make_bar(2, 5, 5.0)),
        make_setup_df(spark, series()),
    )
    assert values(
        staleness_df.filter("role IN ('idx', 'spx')"),
        *staleness_df.columns[2:],
        order="role"
    ) == [
        (5, 0, 0, 0, 0),
        (5, 3, 2, 4, 1),
    ]


def test_snapshot_uses_single_bar_as_its_own_previous_bar(spark):
    bars = downloads(
        spark,
        make_bar(1, 0, 10.0),
        make_bar(1, 3, 99.0),
        make_bar(2, 0, 0.0),
        make_bar(2, 1, 4.0),
        make_bar(2, 2, None),
    )
    snapshot_df = get_latest_snapshot(bars, as_of=day(3))
    assert values(
        snapshot_df, "prev_date", "change_pct", "age_days", order="instrument_id"
    ) == [
        (day(0), 0, 3),
        (day(0), None, 2),
    ]
