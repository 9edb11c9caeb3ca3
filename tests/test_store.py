"""Tests for table storage and the shared checkpoint directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from dawncast import session
from dawncast.sources import forecast_log
from dawncast.sources.store import MissingTableError, Store
from dawncast.sources.tables import (
    BAR_STORE,
    CURRENT_INDICATORS,
    DAILY_BARS,
    FORECAST_LOG,
    Table,
)
from tests.support import FETCHED_AT, make_bar, day, downloads, make_df, values


def test_failed_write_leaves_table_missing_rather_than_empty(spark, store):
    bars_df = downloads(spark, make_bar(1, 0, 10.0))
    assert store.write(DAILY_BARS, bars_df.limit(0)).isEmpty()
    with pytest.raises(PySparkException, match="disk full"):
        store.write(
            DAILY_BARS,
            bars_df.repartition(1).withColumn(
                "volume", raise_error("disk full").cast("double")
            ),
        )
    assert Path(store.path(DAILY_BARS)).is_dir()
    with pytest.raises(MissingTableError):
        store.read(DAILY_BARS)


def test_records_append_to_json_table_and_last_record_returns_latest(store):
    table = Table("notes", "number int, noted date", "json")
    assert store.last_record(table) is None
    for number in range(10):
        store.add_record(table, {"number": number, "noted": day(number)})
        assert store.last_record(table) == {"number": number, "noted": str(day(number))}
    assert values(store.read(table), "noted", order="number") == list(
        map(day, range(10))
    )


def test_append_run_does_not_read_log_or_reuse_ids(spark, store, monkeypatch):
    def append_run(run_id: str, n_series: int) -> None:
        fields = ", ".join(
            f"{name} {sql_type}"
            for name, sql_type in forecast_log.CURRENT_FIELDS.items()
        )
        schema = f"series_id bigint, forecast_date date, prediction_time timestamp_ntz, {fields}"
        forecast_log.append_run(
            store,
            make_df(
                spark,
                schema,
                *((series_id, day(0), FETCHED_AT) for series_id in range(n_series)),
            ),
            run_id,
        )

    def raise_interrupted(*_):
        raise InterruptedError

    forecast_log.initialise_log(
        store, make_df(spark, FORECAST_LOG.schema, (70, 1, "{}"))
    )
    append_run("first", 2)
    with monkeypatch.context() as patch:
        patch.setattr(Store, "read", raise_interrupted)
        append_run("second", 2)
        patch.setattr(Store, "append", raise_interrupted)
        with pytest.raises(InterruptedError):
            append_run("third", 1)
    append_run("second", 3)
    append_run("third", 1)
    log_ids, *other_columns = zip(
        *values(
            store.read(forecast_log.STORED_LOG),
            "log_id",
            "run_id",
            "series_id",
            order="log_id",
        )
    )
    assert (
        other_columns
        == [(None, *["first"] * 2, *["second"] * 3, "third"), (1, 0, 1, 0, 1, 2, 0)]
        and len(set(log_ids)) == 7
    )


def test_checkpointed_state_survives_unpersist_and_source_overwrite(spark, store):
    source_df = store.report("source", spark.range(3))
    with session.RollingCheckpoint(spark) as checkpoint:
        state_rdd = checkpoint.save(
            checkpoint.save(source_df.rdd.map(sum)).map(lambda x: x + 10)
        )
        materialized_df = session.materialize(source_df)
        store.report("source", spark.range(0))
        assert sorted(state_rdd.unpersist(blocking=True).collect()) == [10, 11, 12]
        assert values(materialized_df, "id", order="id") == [0, 1, 2]


def test_temporary_store_uses_configured_checkpoint_dir(spark):
    assert Store(spark).folder.startswith(spark.conf.get(session.CHECKPOINT_DIR_CONF))


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR_CONF):
        session.get_checkpoint_dir(cluster_session)
