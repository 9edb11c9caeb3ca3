"""Tests for batch job outputs, idempotency and handling of missing inputs."""

import json
import shutil
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from dawncast import cli
from dawncast.jobs import prepare
from dawncast.market import DEFAULT_AS_OF, FLOW_FEATURES, ROLES
from dawncast.plans import prices, scoring
from dawncast.plans.issued import issue_and_grade_forecasts, live_forecast_accuracy
from dawncast.sources import forecast_log, tables
from dawncast.sources.store import Store
from tests.support import assert_same_rows, report, values


def read_json_lines(store: Store, name: str) -> list[dict]:
    parts = Path(store.folder, f"{name}.json").rglob("part-*")
    return [
        json.loads(line)
        for part in parts
        for line in part.read_text(encoding="utf-8").splitlines()
    ]


def read_forecast_log(store: Store) -> list[dict]:
    return list(
        map(
            json.loads,
            values(store.read(tables.FORECAST_LOG), "log_line", order="log_id"),
        )
    )


def test_alignment_writes_sorted_series_and_is_idempotent(spark, medium_dir, store):
    first_run = prices.align_market_history(
        spark, medium_dir, store.folder, years=1
    ).toArrow()
    assert_same_rows(
        prices.align_market_history(spark, medium_dir, store.folder, years=1).toArrow(),
        first_run,
    )
    for part in Path(store.path(tables.ALIGNED)).glob("part-*"):
        keys = pq.read_table(part, columns=["series_id", "trade_date"]).to_pandas()
        assert keys.set_index(["series_id", "trade_date"]).index.is_monotonic_increasing
    rejected_ids = {
        series_id for (series_id,) in report(store, "rejected_series", "series_id")
    }
    assert rejected_ids and not rejected_ids & set(first_run["series_id"].to_pylist())
    used_bars = report(store, "bars_used", "role", "instrument_id", "trade_date")
    assert len(used_bars) == len(set(used_bars)) and {
        role for role, _, _ in used_bars
    } == set(ROLES)


def test_missing_flow_table_is_treated_as_empty_and_logs_warning(
    spark, small_dir, store, caplog
):
    input_store = Store(spark, small_dir)
    prepare.align_market_history(input_store, store, DEFAULT_AS_OF)
    training_df = prepare.build_flow_training_table(input_store, store)
    assert (
        set(values(training_df, *FLOW_FEATURES)) == {(0, 0, 0, 0, 0)}
        and "exchange_flows" in caplog.text
    )
    assert set(
        report(store, "net_flow_summary", "mean_net", "inflow_days", "outflow_days")
    ) == {(0, 0, 0)}


def test_bar_upsert_is_idempotent(spark, small_dir, store):
    first_run = prices.upsert_bar_store(spark, small_dir, store.folder).toArrow()
    second_run = prices.upsert_bar_store(spark, small_dir, store.folder).toArrow()
    assert (
        set(second_run["action"].to_pylist())
        == {"kept"}
        != set(first_run["action"].to_pylist())
    )
    assert_same_rows(
        second_run.drop_columns("action"), first_run.drop_columns("action")
    )


def test_backtest_writes_metrics_by_model_and_confidence(spark, small_dir, store):
    results = {
        row.series_id: row
        for row in scoring.run_backtest(spark, small_dir, store.folder).collect()
    }
    lines = read_json_lines(store, "backtest_metrics")
    written_metrics = {
        line["series_id"]: (line["range_low"]["mae"], line["direction"]["tp"])
        for line in lines
    }
    assert written_metrics == {
        series_id: (row.low_mae, row.tp) for series_id, row in results.items()
    }
    n_confident = sum(
        n
        for threshold, n in report(store, "backtest_confidence", "threshold", "n_rows")
        if threshold == 0.3
    )
    assert (
        n_confident
        == store.read(tables.SCORED_ROWS).where("confidence >= 0.3D").count()
        > 0
    )


def test_cli_passes_typed_options_and_writes_result(spark, small_dir, tmp_path):
    cli.main(
        [
            "latest_bar_snapshot",
            small_dir,
            "--as-of",
            "2024-01-10",
            "--result",
            str(tmp_path / "result"),
        ]
    )
    assert (
        str(max(pq.read_table(tmp_path / "result")["last_date"].to_pylist()))
        == "2024-01-09"
    )


@pytest.fixture
def own_inputs(small_dir, tmp_path) -> str:
    """Copy the market tables to a temporary directory that a test can modify."""
    (input_dir := tmp_path / "inputs").mkdir()
    for name in (
        "daily_bars",
        "series_setup",
        "stored_trees",
        "sequence_models",
        "forecast_log",
    ):
        shutil.copyfile(f"{small_dir}/{name}.parquet", input_dir / f"{name}.parquet")
    return str(input_dir)
