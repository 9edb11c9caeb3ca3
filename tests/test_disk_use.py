"""Tests that job disk usage and per-task memory stay bounded."""

import time
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count_distinct, spark_partition_id

from dawncast import session
from dawncast.jobs import prepare, train
from dawncast.models import ensemble
from dawncast.operators import alignment, relational
from dawncast.sources import tables
from tests.support import (
    BASELINE_FEATURES,
    TRAINING_SCHEMA,
    make_bar,
    day,
    downloads,
    list_data_files,
    make_df,
    series,
    make_setup_df,
)


def make_baseline_training_df(spark, n_series: int = 3, n_days: int = 30):
    targets = {"day_of_week": 0, "idx_open": 1000.0, "high_pct": 1.0, "low_pct": -1.0}
    rows = (
        BASELINE_FEATURES
        | targets
        | {
            "series_id": series_id,
            "trade_date": day(offset),
            "vix": 20.0 + offset + series_id,
            "direction": offset % 2,
        }
        for series_id in range(n_series)
        for offset in range(n_days)
    )
    return make_df(spark, TRAINING_SCHEMA, *rows)


def test_partition_size_stays_bounded_as_series_count_grows(spark):
    setup = make_setup_df(spark, *map(series, range(5000)))
    aligned_df = alignment.align_series(
        downloads(spark, make_bar(1, 0, 10.0), make_bar(2, 0, 5.0)), setup
    )
    partition_sizes = (
        aligned_df.select(spark_partition_id().alias("task"))
        .toPandas()
        .task.value_counts()
    )
    assert (
        partition_sizes.sum() == 5000
        and partition_sizes.max() < 1.3 * relational.SERIES_PER_TASK
    )


def test_spooled_deletes_files_and_restores_config_on_exit(spark):
    original_conf = spark.conf.get(session._SHUFFLE_CLEANUP_CONF)
    with session.spooled(spark.range(100).repartition(3)) as df:
        spool_dir = Path(urlparse(df.inputFiles()[0]).path).parent
        assert spool_dir.exists() and sorted(row.id for row in df.collect()) == list(
            range(100)
        )
    assert (
        not spool_dir.exists()
        and spark.conf.get(session._SHUFFLE_CLEANUP_CONF) == original_conf
    )


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_context_exits(spark):
    first = session.enable_shuffle_cleanup(spark)
    second = session.enable_shuffle_cleanup(spark)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(session._SHUFFLE_CLEANUP_CONF) == "true"
    assert spark.conf.get(session._SHUFFLE_CLEANUP_CONF) == "false"


def test_training_tables_get_one_compressed_file_per_bucket(spark, store):
    prepare.write_training_rows(
        store,
        relational.repartition_by_series(make_baseline_training_df(spark, 64, 2), 64),
    )
    part_files = [path for path, _ in list_data_files(store, tables.FEATURE_TABLE)]
    assert len(part_files) == len(store.buckets(tables.FEATURE_TABLE))
    assert {
        pq.read_metadata(path).row_group(0).column(0).compression for path in part_files
    } == {"ZSTD"}


def test_csv_exports_are_gzipped_and_round_trip(spark, store):
    prepare.write_training_rows(
        store, df := make_baseline_training_df(spark), prepare.TRAINING_CSV
    )
    assert {
        path.suffix
        for table in prepare.TRAINING_CSV
        for path, _ in list_data_files(store, table)
    } == {".gz"}
    assert sorted(
        prepare.read_training_rows(store, prepare.TRAINING_CSV).collect()
    ) == sorted(df.collect())


def test_reports_clean_up_shuffle_files(spark, store):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir.toString()).rglob("shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    df = spark.range(1000)
    reports = store.report_all(
        {"spread": df.repartition(3), "counted": df.groupBy("id").count()}
    )
    deadline = time.monotonic() + 10
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - existing_files and [
        len(report_df.collect()) for report_df in reports.values()
    ] == [1000, 1000]


def assert_fits_on_spooled_rows(store, monkeypatch, module, fit_name: str, job) -> None:
    """Run ``job`` until it calls ``fit_name``, and assert the input is neither cached nor a join of stored tables."""

    def assert_spooled_and_abort(*args):
        df = next(arg for arg in args if hasattr(arg, "inputFiles"))
        assert (
            not df.is_cached
            and df.inputFiles()
            and not any(store.folder in path for path in df.inputFiles())
        )
        raise InterruptedError

    prepare.write_training_rows(store, make_baseline_training_df(store.spark))
    monkeypatch.setattr(module, fit_name, assert_spooled_and_abort)
    with pytest.raises(InterruptedError):
        job(store)


def test_final_models_are_fitted_on_spooled_rows(store, monkeypatch):
    assert_fits_on_spooled_rows(
        store, monkeypatch, train, "fit_set", train.fit_final_models
    )


def test_final_ensembles_are_fitted_on_spooled_rows(store, monkeypatch):
    assert_fits_on_spooled_rows(
        store, monkeypatch, train, "fit_set", train.fit_final_ensembles
    )


def test_estimators_are_fitted_sequentially_to_limit_data_copies(spark, monkeypatch):
    events = []

    def fake_fit(df, target, estimator):
        events.append("start")
        time.sleep(0.2)
        events.append("end")
        return estimator

    monkeypatch.setattr(ensemble, "fit_member", fake_fit)
    fitted = ensemble.fit_estimators(
        make_baseline_training_df(spark),
        {("high", 2): "forest", ("low", 3): "line"},
        day(9),
    )
    assert (
        fitted == {"range_high_member_2": "forest", "range_low_member_3": "line"}
        and events == ["start", "end"] * 2
    )


def test_walk_forward_ensembles_are_fitted_on_spooled_rows(store, monkeypatch):
    assert_fits_on_spooled_rows(
        store, monkeypatch, train, "fit_sets", train.train_ensemble_walk_forward
    )


def test_walk_forward_models_are_fitted_on_spooled_rows(store, monkeypatch):
    assert_fits_on_spooled_rows(
        store, monkeypatch, train, "fit_sets", train.train_walk_forward
    )


def test_only_widely_shared_instruments_are_replicated(spark):
    setup = make_setup_df(
        spark,
        *(series(series_id, idx_id=10 + series_id % 20) for series_id in range(1000)),
    )
    roles_df = alignment.explode_series_roles(setup).where("role IN ('idx', 'spx')")
    replica_counts_df = (
        alignment._with_replica_number(roles_df)
        .groupBy("instrument_id")
        .agg(count_distinct("copy_no"))
    )
    assert dict(replica_counts_df.collect()) == {2: 4} | dict.fromkeys(range(10, 30), 1)


def test_staleness_for_many_series_is_computed_in_bounded_partitions(spark):
    bars = downloads(spark, make_bar(1, 0, 10.0), make_bar(2, 0, 5.0))
    setup = make_setup_df(spark, *map(series, range(5000)))
    partition_ids = (
        alignment.compute_staleness(bars, setup)
        .select(spark_partition_id().alias("task"))
        .toPandas()
        .task
    )
    assert (
        len(partition_ids) == 6 * 5000
        and partition_ids.value_counts().max() < 6 * 1.3 * relational.SERIES_PER_TASK
    )
