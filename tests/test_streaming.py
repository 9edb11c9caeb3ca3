"""Tests that streaming results match batch results regardless of micro-batch boundaries, duplicates or restarts."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from dawncast.jobs.versions import Judges, ModelRegistry
from dawncast.plans import streams
from dawncast.sources import tables
from dawncast.sources.store import Store
from dawncast.streaming.runner import run_stream
from tests.support import (
    assert_same_rows,
    make_bar,
    day,
    downloads,
    list_data_files,
    make_df,
    log_line,
    run_sql,
    series,
    make_setup_df,
    values,
)

CASES = {
    "bars": (streams.stream_bar_store, ["daily_bars"]),
    "current_indicators": (streams.stream_indicators, ["daily_bars"]),
    "next_session_forecasts": (streams.stream_daily_forecast, ["daily_bars"]),
    "monthly_exchange_flows": (streams.stream_exchange_flows, ["exchange_payloads"]),
    "graded_forecasts": (
        streams.stream_forecast_outcomes,
        ["forecast_log", "daily_bars"],
    ),
}


@pytest.fixture
def landing(spark, small_dir, tmp_path) -> Store:
    """Create an input store containing only the static tables."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name in ("series_setup", "stored_trees"):
        shutil.copyfile(f"{small_dir}/{name}.parquet", landing_dir / f"{name}.parquet")
    return Store(spark, str(landing_dir))


def stop_before_commit(rows, handle, *arguments):
    """Wrap ``run_stream`` to fail after processing a batch but before committing it, so a restart replays it."""

    def handle_and_fail(batch_df, batch_id):
        handle(batch_df, batch_id)
        raise InterruptedError

    run_stream(rows, handle_and_fail, *arguments)


@pytest.mark.parametrize("statement", CASES)
def test_out_of_order_overlapping_and_replayed_batches_match_batch_result(
    spark, small_dir, landing, store, statement
):
    stream, table_names = CASES[statement]

    def write_input_slice(start: float, end: float) -> None:
        for name in table_names:
            table = pq.read_table(f"{small_dir}/{name}.parquet")
            table_dir = Path(landing.folder, f"{name}.parquet")
            random_values = np.random.default_rng(9).random(len(table))
            table_dir.mkdir(exist_ok=True)
            pq.write_table(
                table.filter((random_values >= start) & (random_values < end)),
                table_dir / f"{start}.parquet",
            )

    write_input_slice(0, 0.5)
    stream(spark, landing.folder, store.folder)
    write_input_slice(0.4, 0.8)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(streams, "run_stream", stop_before_commit)
        stream(spark, landing.folder, store.folder)
    write_input_slice(0.8, 1)
    assert_same_rows(
        stream(spark, landing.folder, store.folder).toArrow(),
        run_sql(small_dir, statement),
    )
    if stream is streams.stream_daily_forecast:
        entries = values(
            store.read(tables.STREAMED_FORECASTS),
            "batch_id",
            "series_id",
            order="batch_id",
        )
        assert len(entries) == len(set(entries)) and {
            batch_id for batch_id, _ in entries
        } == {0, 1, 2}


def test_null_correction_removes_close_from_indicators(spark, landing, store):
    landing.append(
        tables.DAILY_BARS,
        downloads(
            spark, make_bar(1, 0, 10.0), make_bar(1, 40, 20.0), make_bar(2, 40, 5.0)
        ),
    )
    streams.stream_indicators(spark, landing.folder, store.folder)
    landing.append(
        tables.DAILY_BARS,
        downloads(
            spark, make_bar(1, 40, None, fetched=1), make_bar(2, 40, None, fetched=1)
        ),
    )
    indicators_df = streams.stream_indicators(spark, landing.folder, store.folder)
    assert values(
        indicators_df,
        "instrument_id",
        "n_closes",
        "last_date",
        "ema20",
        order="last_date",
    ) == [(1, 1, day(0), 10)]


def test_new_bars_invalidate_forecast_without_affecting_other_series(
    spark, landing, store
):
    landing.write(
        tables.SERIES_SETUP, make_setup_df(spark, series(1, 1, 2), series(2, 3, 3))
    )
    landing.append(
        tables.DAILY_BARS,
        downloads(
            spark, make_bar(1, 0, 10.0), make_bar(2, 0, 20.0), make_bar(3, 4, 30.0)
        ),
    )
    active_forecasts_df = streams.stream_daily_forecast(
        spark, landing.folder, store.folder
    )
    assert values(active_forecasts_df, "as_of", order="series_id") == [day(1), day(7)]

    landing.append(tables.DAILY_BARS, downloads(spark, make_bar(2, 60, 20.0)))
    assert values(
        streams.stream_daily_forecast(spark, landing.folder, store.folder),
        "series_id",
        order="as_of",
    ) == [2]
    entries = values(
        store.read(tables.STREAMED_FORECASTS),
        "series_id",
        "as_of",
        order=["batch_id", "series_id"],
    )
    assert entries == [(1, day(1)), (2, day(7)), (1, None)]


def test_running_stream_picks_up_new_model_versions_and_rollbacks(
    spark, landing, store, monkeypatch
):
    registry = ModelRegistry(spark, store.inner("models").folder)
    registry.publish(Judges.found_in(landing))
    landing.write(
        tables.SERIES_SETUP, make_setup_df(spark, series(1, 1, 1), series(2, 2, 2))
    )
    for new_bars in (
        [make_bar(1, 0, 10.0), make_bar(2, 0, 20.0)],
        [make_bar(1, 1, 11.0)],
        [make_bar(1, 2, 12.0)],
    ):
        landing.append(tables.DAILY_BARS, downloads(spark, *new_bars).coalesce(1))
    biased_trees_df = make_df(
        spark, tables.STORED_TREES.schema, (0, "range_high", [{"leaf": 50.0}])
    )

    def raise_interrupted() -> None:
        raise InterruptedError

    def run_with_post_batch_hooks(rows, handle, *arguments):
        hooks = [
            lambda: registry.publish(Judges(biased_trees_df)),
            registry.roll_back,
            raise_interrupted,
        ]
        run_stream(
            rows,
            lambda batch_df, batch_id: (handle(batch_df, batch_id), hooks[batch_id]()),
            *arguments,
        )

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(streams, "run_stream", run_with_post_batch_hooks)
        streams.stream_daily_forecast(
            spark,
            landing.folder,
            store.folder,
            batch_bytes=1,
            model_dir=registry.folder,
        )
    landing.append(
        tables.DAILY_BARS, downloads(spark, make_bar(1, 3, 13.0)).coalesce(1)
    )
    streams.stream_daily_forecast(
        spark, landing.folder, store.folder, model_dir=registry.folder
    )

    log_df = store.read(tables.STREAMED_FORECASTS)
    assert values(log_df.filter("series_id = 1"), "version_no", order="batch_id") == [
        1,
        2,
        1,
        1,
    ]
    idle_series_rows = values(
        log_df.filter("series_id = 2"),
        "version_no",
        "predicted_high_pct",
        order="batch_id",
    )
    assert [version_no for version_no, _ in idle_series_rows] == [1, 2, 1]
    assert (
        idle_series_rows[0] == idle_series_rows[2]
        and idle_series_rows[0][1] < 10 < idle_series_rows[1][1]
    )


@pytest.mark.parametrize(
    ("stream", "derived"),
    [
        (streams.stream_indicators, [tables.CLOSE_DIGESTS, tables.CURRENT_INDICATORS]),
        (streams.stream_daily_forecast, [tables.RECENT_BARS]),
        (streams.stream_forecast_outcomes, [tables.GRADED_FORECASTS]),
    ],
)
def test_late_bar_appends_one_row_per_table_without_rewriting_files(
    spark, landing, store, stream, derived
):
    log_rows = [
        (10 * i + offset, i, log_line(date=str(day(offset))))
        for i in range(5)
        for offset in range(5)
    ]
    landing.write(
        tables.SERIES_SETUP, make_setup_df(spark, *(series(i, i, i) for i in range(5)))
    )
    landing.append(
        tables.FORECAST_LOG, make_df(spark, tables.FORECAST_LOG.schema, *log_rows)
    )
    landing.append(
        tables.DAILY_BARS,
        downloads(
            spark,
            *(make_bar(i, offset, 10.0) for i in range(5) for offset in range(70)),
        ),
    )
    stream(spark, landing.folder, store.folder)
    target_tables = [target.table for target in (tables.BAR_STORE, *derived)]
    initial_state = {
        table: (list_data_files(store, table), store.read(table).count())
        for table in target_tables
    }
    landing.append(tables.DAILY_BARS, downloads(spark, make_bar(3, 2, 11.0, fetched=1)))
    stream(spark, landing.folder, store.folder)
    for table, (files, n_rows) in initial_state.items():
        assert (
            files < list_data_files(store, table)
            and store.read(table).count() == n_rows + 1
        )


def test_backlog_is_processed_in_bounded_batches(spark, landing, store):
    for offset in range(3):
        landing.append(tables.DAILY_BARS, downloads(spark, make_bar(1, offset, 10.0)))
    assert (
        streams.stream_bar_store(
            spark, landing.folder, store.folder, batch_bytes=1
        ).count()
        == 3
    )
    assert len(store.partitions(tables.BAR_STORE.table)) == 3
