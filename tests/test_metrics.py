"""Tests for evaluation metrics and chart data computed from scored rows."""

import math

import numpy as np
import pytest

from dawncast.operators import diagnostics, scoring
from dawncast.plans import members
from dawncast.sources import tables
from tests.support import day, make_df, fetch_time, run_sql, values


def make_scored_df(spark, pairs_by_series: dict):
    """Build a scored DataFrame from each series' (actual direction, probability) pairs."""
    schema = "series_id bigint, actual_direction int, pred_direction_prob double"
    df = make_df(
        spark,
        schema,
        *(
            (series_id, int(actual), p)
            for series_id, pairs in pairs_by_series.items()
            for actual, p in pairs
        ),
    )
    range_exprs = (
        f"0D AS {prefix}_{target}_pct"
        for prefix in ("actual", "pred")
        for target in ("high", "low")
    )
    return scoring.with_errors(df.selectExpr("*", *range_exprs))


def pairwise_auc(pairs) -> float:
    actual, score = np.array(pairs).T
    comparisons = np.sign(score[actual == 1][:, None] - score[actual == 0])
    return (comparisons.mean() + 1) / 2 if comparisons.size else 0.5


def test_approximate_monthly_auc_is_close_to_exact_auc(spark, medium_dir):
    scored_pdf = run_sql(medium_dir, "scored_history").to_pandas()
    monthly_groups = scored_pdf.groupby(
        [scored_pdf.member_no, scored_pdf.trade_date.map(lambda d: d.replace(day=1))]
    )
    estimates = {
        row[:2]: row
        for row in members.approx_direction_auc(spark, medium_dir).collect()
    }
    assert len(estimates) == monthly_groups.ngroups
    for key, month_pdf in monthly_groups:
        exact_auc = pairwise_auc(month_pdf[["actual_direction", "pred_direction_prob"]])
        n_up = month_pdf.actual_direction.sum()
        assert estimates[key][2:] == (
            n_up,
            len(month_pdf) - n_up,
            pytest.approx(exact_auc, abs=0.0022),
        )


def test_histogram_matches_numpy_including_constant_samples(spark):
    samples = {
        1: np.random.default_rng(4).standard_cauchy(500),
        2: np.array([3.0, 3.0]),
    }
    df = make_df(
        spark,
        "key int, x double",
        *((key, x) for key, sample in samples.items() for x in sample),
    )
    bins = values(
        diagnostics.histogram(df, ["key"], "x", 7),
        "n_rows",
        "bin_low",
        order=["key", "bin_no"],
    )
    np.testing.assert_allclose(
        bins,
        [pair for sample in samples.values() for pair in zip(*np.histogram(sample, 7))],
    )


def test_invalid_latest_score_does_not_fall_back_to_earlier_score(spark):
    latest_scores = [
        (1.0, 1.0),
        (1.0, 1.01),
        (1.0, math.nan),
        (math.inf, 0.5),
        (None, 0.5),
    ]
    latest_rows = [
        (1, day(0), member_no, high, -1.0, p, fetch_time(1))
        for member_no, (high, p) in enumerate(latest_scores)
    ]
    earlier_rows = [
        (1, day(0), member_no, 1.0, -1.0, 0.5, fetch_time(0))
        for member_no in range(len(latest_scores))
    ]
    valid_df = scoring.get_latest_valid_scores(
        make_df(
            spark,
            tables.MEMBER_SCORES.schema,
            *latest_rows,
            *latest_rows,
            *earlier_rows,
        )
    )
    assert values(valid_df, "member_no", "pred_direction_prob") == [(0, 1.0)]
