"""Micro-batch handlers that update indicators and forecasts from downloaded bars."""

from collections.abc import Callable, Mapping
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    datediff,
    inline,
    isnotnull,
    lit,
    struct,
)

from dawncast.functions.dates import month_start
from dawncast.jobs.bar_store import stored_bars, upsert_bars
from dawncast.jobs.train import production_models
from dawncast.jobs.versions import get_active_model_store
from dawncast.market import SERVING_DAYS
from dawncast.models.forecaster import forecast_frames
from dawncast.models.forest import Forest
from dawncast.operators.alignment import explode_series_roles
from dawncast.operators.bars import deduplicate_bars
from dawncast.operators.indicators import (
    compute_latest_indicators,
    compute_monthly_aggregates,
)
from dawncast.operators.relational import get_last_row_per_key
from dawncast.operators.serving import frames_for_next_session
from dawncast.sources.ledger import add_revision, current_rows
from dawncast.sources.store import Store, get_column_names
from dawncast.sources.tables import (
    CLOSE_DIGESTS,
    CURRENT_INDICATORS,
    DAILY_BARS,
    RECENT_BARS,
    STREAMED_FORECASTS,
    STREAMED_VERSIONS,
    VERSION_RECORDS,
)


class ServedModels(NamedTuple):
    """Loaded tree models and their version, which is None for an unversioned model store."""

    forests: Mapping[str, Forest]
    version_no: int | None


def make_model_loader(model_store: Store) -> Callable[[], ServedModels]:
    """Return a loader for the active models. They are loaded eagerly and cached until the active version changes."""

    @lru_cache(maxsize=1)
    def load(folder: str) -> ServedModels:
        store = Store(model_store.spark, folder)
        return ServedModels(
            production_models(store),
            (store.last_record(VERSION_RECORDS) or {}).get("version_no"),
        )

    load(get_active_model_store(model_store).folder)
    return lambda: load(get_active_model_store(model_store).folder)


def update_indicators(store: Store, new_bars: DataFrame) -> None:
    """Upsert the bars, then recompute the affected monthly aggregates and the affected instruments' indicators.

    An instrument whose closes were all retracted gets a tombstone row of nulls that supersedes its earlier rows.
    """
    upsert_bars(store, new_bars)
    affected_months = new_bars.select(
        "instrument_id", month_start("trade_date").alias("month_start")
    )
    add_revision(
        store,
        CLOSE_DIGESTS,
        compute_monthly_aggregates(stored_bars(store, affected_months)),
    )
    affected_instruments = new_bars.select("instrument_id").distinct()
    indicators = compute_latest_indicators(
        current_rows(store, CLOSE_DIGESTS, affected_instruments)
    )
    add_revision(
        store,
        CURRENT_INDICATORS,
        affected_instruments.join(indicators, "instrument_id", "left"),
    )


def read_current_indicators(store: Store) -> DataFrame:
    """Read the current indicators for every instrument with at least one close."""
    return current_rows(store, CURRENT_INDICATORS).filter(isnotnull("n_closes"))


def _read_recent_bars(store: Store, instruments: DataFrame) -> DataFrame:
    return current_rows(store, RECENT_BARS, instruments).select(inline("bars"))


def _filter_recent_bars(bars: DataFrame) -> DataFrame:
    """Keep the bars in the serving window. Forecast dates only advance past the latest bar, so older bars are unused."""
    age = datediff(
        F.max("trade_date").over(Window.partitionBy("instrument_id")), "trade_date"
    )
    return bars.withColumn("age", age).filter(col("age") < SERVING_DAYS).drop("age")


def _is_first_batch_of_version(
    store: Store, version_no: int | None, batch_id: int
) -> bool:
    """Record any model version change and return whether this is the first batch after one. Idempotent on replay."""
    version_record = store.last_record(STREAMED_VERSIONS)
    if version_record is None or version_record["version_no"] != version_no:
        version_record = {"version_no": version_no, "first_batch": batch_id}
        store.add_record(STREAMED_VERSIONS, version_record)
    return version_record["first_batch"] == batch_id > 0


def update_forecasts(
    store: Store,
    setup: DataFrame,
    models: ServedModels,
    new_bars: DataFrame,
    batch_id: int,
) -> None:
    """Upsert the bars and log a forecast, tagged with the model version, for every affected series.

    Forecasts read only ``recent_bars``, each instrument's last 30 days, never the full history. An affected series
    that cannot be forecast gets a tombstone entry that supersedes its earlier forecasts. The first batch after a model
    publish or rollback recomputes all series, so that no current forecast comes from an inactive model version.
    """
    upsert_bars(store, new_bars)
    instruments = new_bars.select("instrument_id").distinct()
    recent = _filter_recent_bars(
        deduplicate_bars(_read_recent_bars(store, instruments).unionByName(new_bars))
    )
    bar_arrays = recent.groupBy("instrument_id").agg(
        collect_list(struct(*get_column_names(DAILY_BARS))).alias("bars")
    )
    add_revision(store, RECENT_BARS, bar_arrays)

    affected_roles = explode_series_roles(setup).join(
        instruments, "instrument_id", "left_semi"
    )
    version_changed = _is_first_batch_of_version(store, models.version_no, batch_id)
    affected_series = (
        setup
        if version_changed
        else setup.join(affected_roles, "series_id", "left_semi")
    )
    bars = _read_recent_bars(
        store, explode_series_roles(affected_series).select("instrument_id").dropna()
    )
    forecasts = forecast_frames(
        frames_for_next_session(bars, affected_series), models.forests
    )
    entries = affected_series.select("series_id").join(forecasts, "series_id", "left")
    lineage_columns = {
        "version_no": lit(models.version_no).cast("int"),
        "batch_id": lit(batch_id).cast("bigint"),
    }
    store.replace_partitions(STREAMED_FORECASTS, entries.withColumns(lineage_columns))


def read_current_forecasts(store: Store) -> DataFrame:
    """Read the latest streamed forecast for each series, excluding series whose latest entry is a tombstone."""
    latest = get_last_row_per_key(
        store.read_or_empty(STREAMED_FORECASTS, warn=False), ["series_id"], ["batch_id"]
    )
    return latest.filter(isnotnull("as_of")).drop("version_no", "batch_id")
