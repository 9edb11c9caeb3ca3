"""Tests for the number of shuffles in each job and the amount of data it keeps on disk."""

import numpy as np
import pytest
from pyspark.sql import DataFrame
from dawncast.jobs import grade, prepare
from dawncast.operators import alignment
from dawncast.operators.bars import (
    HOT_KEY_REPEAT_THRESHOLD,
    deduplicate_bars,
    deduplicate_hot_instruments,
)
from dawncast.plans import prices, scoring, signals
from dawncast.session import RollingCheckpoint
from dawncast.sources import tables
from dawncast.sources.buckets import bucket_of
from dawncast.sources.forecast_log import initialise_log
from dawncast.sources.store import Store
from tests.support import (
    make_bar,
    day,
    downloads,
    make_df,
    log_line,
    series,
    settings,
    make_setup_df,
)
from tests.test_disk_use import make_baseline_training_df


@pytest.fixture(autouse=True)
def large_table_plans(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def written(monkeypatch) -> dict[str, str]:
    """Capture the physical plan of each table the test writes, keyed by table name."""
    plans, original_writer = {}, Store._writer

    def capture_plan(store, table, df, n_buckets):
        plans[table.name] = get_executed_plan(df)
        return original_writer(store, table, df, n_buckets)

    monkeypatch.setattr(Store, "_writer", capture_plan)
    return plans


def get_executed_plan(df: DataFrame) -> str:
    return df.select("*")._jdf.queryExecution().executedPlan().toString()


def test_series_is_read_in_one_task_regardless_of_file_layout(spark, store):
    store, table, df = (
        store.inner("it's here"),
        tables.TARGET_TABLE,
        make_baseline_training_df(spark, 8, 3),
    )

    def count_by_series() -> list[tuple]:
        return sorted(
            map(tuple, store.read_grouped(table).groupBy("series_id").count().collect())
        )

    store.write(table, df, 4)
    store.replace_buckets(table, df, store.buckets(table)[:1])
    assert count_by_series() == [
        (series_id, 3) for series_id in range(8)
    ] and "Exchange" not in get_executed_plan(store.read_grouped(table))
    df.withColumn("bucket", bucket_of("series_id", 4)).write.parquet(
        store.path(table), "append", "bucket"
    )
    assert count_by_series() == [(series_id, 6) for series_id in range(8)]


def test_rdds_are_not_persisted_while_two_checkpoints_exist(spark, monkeypatch):
    sc = spark.sparkContext
    use_disk_flags = []
    original_discard = RollingCheckpoint._discard
    n_computed = sc.accumulator(0)

    def capture_storage_levels(checkpoint):
        use_disk_flags.append(
            [rdd.getStorageLevel().useDisk for rdd in (first_rdd, second_rdd)]
        )
        original_discard(checkpoint)

    with RollingCheckpoint(spark) as checkpoint:
        first_rdd = checkpoint.save(sc.range(4, numSlices=2).map(abs))
        second_rdd = first_rdd.map(lambda value: n_computed.add(1) or value + 1)
        monkeypatch.setattr(RollingCheckpoint, "_discard", capture_storage_levels)
        assert checkpoint.save(second_rdd).collect() == [1, 2, 3, 4]
    assert use_disk_flags == [[False, False], [False, True]] and n_computed.value == 4


def test_feature_scaling_reuses_existing_partitioning(spark, store, written):
    prepare.write_training_rows(store, make_baseline_training_df(spark))
    scaled_df = prepare.scale_features(store)
    assert (
        "Exchange" not in written["feature_scalers"]
        and get_executed_plan(scaled_df).count("Exchange") == 1
    )
    assert scaled_df.count() == 90


def get_bar_shuffles(df: DataFrame) -> list[list[str]]:
    """Return the origins of the shuffles downstream of each scan of the downloads, in execution order."""

    def collect_shuffle_origins(node) -> list[list[str]]:
        children = node.children()
        if children.isEmpty():
            return [[]] if "fetched_at" in node.output().toString() else []
        node_origins = (
            [node.shuffleOrigin().toString()] if node.nodeName() == "Exchange" else []
        )
        return [
            path + node_origins
            for i in range(children.size())
            for path in collect_shuffle_origins(children.apply(i))
        ]

    return collect_shuffle_origins(
        df.select("*")._jdf.queryExecution().executedPlan().executedPlan()
    )


# Both shuffles derive their partition count from the number of series.
TWO_REPARTITIONS_BY_NUM = ["REPARTITION_BY_NUM"] * 2


def test_bars_are_deduplicated_and_packed_in_bounded_partitions(spark, medium_dir):
    staleness_df = prices.fill_staleness(spark, medium_dir)
    assert get_bar_shuffles(staleness_df) == [TWO_REPARTITIONS_BY_NUM]
    assert (
        "partial_max_by"
        not in get_executed_plan(staleness_df).rsplit("REPARTITION_BY_NUM", 1)[1]
    )


def test_routed_and_deduplicated_bars_align_identically(spark):
    target_bars = (
        make_bar(1, 0, 10.0),
        make_bar(1, 0, 10.0),
        make_bar(1, 1, 11.0),
        make_bar(1, 1, None, fetched=1),
    )
    bars = downloads(
        spark,
        *target_bars,
        make_bar(2, 0, 5.0),
        make_bar(2, 2, 6.0),
        make_bar(2, 2, 7.0, fetched=1),
        make_bar(3, 1, 1.0)
    )
    edge_case_series = series(600, idx_id=3, vix_id=None), series(601, fxi_id=99)
    setup = make_setup_df(spark, *map(series, range(600)), *edge_case_series)
    actual, expected = (
        sorted(
            alignment.align_series(input_df, setup, alignment.CLOSE_FIELDS).collect()
        )
        for input_df in (alignment.routed_bars(bars, setup), deduplicate_bars(bars))
    )
    assert actual == expected and len(actual) == 600 * 3 + 2


def test_only_hot_instruments_are_deduplicated_early(spark):
    base_df = downloads(
        spark,
        make_bar(1, 0, 1.0),
        make_bar(1, 0, 2.0, fetched=1),
        make_bar(2, 0, None, fetched=1),
        make_bar(None, 0, 3.0),
    )
    duplicates_df = (
        spark.range(2 * HOT_KEY_REPEAT_THRESHOLD)
        .crossJoin(downloads(spark, make_bar(2, 0, 5.0)))
        .drop("id")
    )
    assert sorted(
        map(str, deduplicate_hot_instruments(base_df.union(duplicates_df)).collect())
    ) == sorted(map(str, base_df.collect()))


def test_factors_shuffle_bars_only_twice(spark, medium_dir):
    assert get_bar_shuffles(signals.signal_factors(spark, medium_dir)) == [
        TWO_REPARTITIONS_BY_NUM
    ]


def test_scoring_shuffles_bars_only_twice(spark, medium_dir):
    assert get_bar_shuffles(scoring.score_stored_models(spark, medium_dir)) == [
        TWO_REPARTITIONS_BY_NUM
    ]


def test_sequences_shuffle_bars_only_twice(spark, medium_dir):
    assert get_bar_shuffles(scoring.sequence_windows(spark, medium_dir)) == [
        TWO_REPARTITIONS_BY_NUM
    ]


def test_reports_only_use_bars_from_forecast_dates(spark, store, monkeypatch):
    def assert_bars_and_abort(entries, bars, setup):
        assert [(row.instrument_id, row.trade_date) for row in bars.collect()] == [
            (1, day(0))
        ]
        raise InterruptedError

    monkeypatch.setattr(grade, "accuracy_by_month", assert_bars_and_abort)
    initialise_log(
        store,
        make_df(spark, tables.FORECAST_LOG.schema, (1, 1, log_line(direction="UP"))),
    )
    bars = downloads(
        spark,
        *(
            make_bar(instrument_id, offset, 10.0)
            for instrument_id in (1, 2)
            for offset in range(3)
        )
    )
    with pytest.raises(InterruptedError):
        grade.grade_log(store, bars, make_setup_df(spark, series()))
