"""Tests for training jobs with full default settings: training protocol, stored artefacts and holdout performance."""

import json
import subprocess
import sys
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from dawncast.jobs import prepare, train
from dawncast.market import FEATURES
from dawncast.models.sequence import load_latest_model
from dawncast.operators.blending import WEIGHT_GRID
from dawncast.sources import tables
from tests.support import TRAINING_SCHEMA, day, make_df, report, values


def auc(actual: pd.Series, score: pd.Series) -> float:
    n_up = actual.sum()
    return (score.rank()[actual == 1].sum() - n_up * (n_up + 1) / 2) / (
        n_up * (len(actual) - n_up)
    )


def read_json_record(store, name: str) -> dict:
    return json.loads(
        "".join(
            part.read_text()
            for part in Path(store.folder, f"{name}.json").glob("part-*")
        )
    )


def first_holdout_date(dates: pd.Series):
    distinct_dates = sorted(set(dates))
    return distinct_dates[len(distinct_dates) * 4 // 5]


def test_model_trained_on_constant_target_predicts_that_constant(spark, store):
    def make_row(series_id, offset, **target_overrides):
        base_fields = {
            "series_id": series_id,
            "trade_date": day(offset),
            "idx_open": 1.0,
        }
        default_targets = {"high_pct": 0.1, "low_pct": -0.3, "direction": series_id}
        return (
            base_fields
            | dict.fromkeys(FEATURES, offset)
            | default_targets
            | target_overrides
        )

    rows = [make_row(i, offset) for i in (0, 1) for offset in range(4)] + [
        make_row(i, 4, high_pct=9.0) for i in (0, 1, 2)
    ]
    prepare.write_training_rows(store, make_df(spark, TRAINING_SCHEMA, *rows))
    predictions_df = train.train_per_series_models(store)
    columns = ("pred_high_pct", "pred_low_pct", "pred_direction_prob")
    assert values(predictions_df, *columns, order="series_id") == [
        (0.1, -0.3, 0),
        (0.1, -0.3, 1),
    ]


@pytest.mark.parametrize(
    "job",
    [train.fit_final_models, train.train_per_series_models, train.train_sequence_model],
)
def test_out_of_range_row_is_reported_in_error_and_no_model_is_saved(spark, store, job):
    def make_row(offset):
        value = 1e300 if offset == 30 else offset % 7
        numeric_fields = dict.fromkeys(
            [*FEATURES, "idx_open", "high_pct", "low_pct"], value
        )
        return numeric_fields | {
            "series_id": 1,
            "trade_date": day(offset),
            "day_of_week": offset % 7,
            "direction": offset % 2,
        }

    prepare.write_training_rows(
        store, make_df(spark, TRAINING_SCHEMA, *map(make_row, range(100)))
    )
    with pytest.raises(
        Exception, match=rf"Cannot train on series 1: its \w+ on {day(30)} is 1.0E300"
    ):
        job(store)
    assert not any(
        map(
            store.has,
            (tables.STORED_TREES, tables.SERIES_TREES, tables.SEQUENCE_MODELS),
        )
    )


@pytest.mark.parametrize(
    "job",
    [
        train.train_walk_forward,
        train.train_ensemble_walk_forward,
        train.tune_range_model,
        train.train_per_series_models,
        train.train_sequence_model,
    ],
)
def test_training_on_empty_input_returns_empty_result(spark, store, job):
    prepare.write_training_rows(store, make_df(spark, TRAINING_SCHEMA))
    assert job(store).isEmpty()
