"""Tests for time series splits."""

from datetime import date, timedelta

from dawncast.operators import splits
from tests.support import make_df, values


def make_series_dates_df(spark, *histories: list[date]):
    rows = (
        (series_id, trade_date)
        for series_id, history in enumerate(histories, start=1)
        for trade_date in history
    )
    return make_df(spark, "series_id bigint, trade_date date", *rows)


def consecutive_dates(start_date: date, n_days: int) -> list[date]:
    return [start_date + timedelta(days=offset) for offset in range(n_days)]


def test_month_end_clamping_carries_over_to_later_folds(spark):
    dates_df = make_series_dates_df(
        spark,
        consecutive_dates(date(2023, 7, 31), 625),
        consecutive_dates(date(2023, 7, 31), 30),
    )
    assert values(
        splits.walk_forward_folds(dates_df, ["series_id"]),
        "train_end",
        "test_end",
        order="fold",
    ) == [
        (date(2025, 1, 31), date(2025, 2, 28)),
        (date(2025, 2, 28), date(2025, 3, 28)),
    ]


def test_empty_fold_leaves_numbering_gap_and_test_sets_exclude_last_date(spark):
    dates_df = make_series_dates_df(
        spark,
        [date(2020, 1, 1), date(2021, 7, 5)],
        [date(2021, 7, 5), date(2021, 9, 9), date(2021, 10, 1)],
    )
    folds_df = splits.walk_forward_folds(dates_df, keys=())
    assert values(folds_df, "fold", "n_train", "test_last", order="fold") == [
        (1, 1, date(2021, 7, 5)),
        (3, 2, date(2021, 9, 9)),
    ]


def test_fit_validation_and_test_splits_are_chronological(spark):
    assigned_df = splits.assign_folds(
        make_series_dates_df(spark, consecutive_dates(date(2025, 1, 1), 60)),
        ["series_id"],
        initial_months=1,
    )
    assert (
        values(assigned_df, "split") == ["fit"] * 24 + ["validate"] * 7 + ["test"] * 28
    )


def test_expanding_and_holdout_split_sizes(spark):
    dates_df = make_series_dates_df(
        spark,
        consecutive_dates(date(2020, 1, 1), 784),
        consecutive_dates(date(2020, 1, 1), 5),
        [date(2020, 1, 1)],
    )
    tuning_splits_df = splits.expanding_splits(dates_df, ["series_id"])
    assert values(tuning_splits_df, "n_train", "n_test", order="split_no") == [
        (n, 130) for n in (134, 264, 394, 524, 654)
    ]
    split_counts_df = (
        splits.with_holdout_split(dates_df).groupBy("series_id", "split").count()
    )
    assert values(split_counts_df, "count", order=["series_id", "split"]) == [
        627,
        157,
        4,
        1,
    ]
    assert splits.get_holdout_start(dates_df).first().validate_first == date(
        2020, 1, 1
    ) + timedelta(days=627)
