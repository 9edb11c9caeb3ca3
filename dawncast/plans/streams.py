"""Streaming jobs. Each call processes the files that arrived since the last call with the same ``output_dir``.

Set ``every`` to a trigger interval such as ``"1 minute"`` to keep the stream running. Each micro-batch reads at most
``batch_bytes`` of input files. Concurrent streams need separate ``output_dir`` values, because each table supports
only one writer.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dawncast.jobs.bar_store import stored_bars, upsert_bars
from dawncast.plans import prices
from dawncast.sources import ledger, tables
from dawncast.sources.store import BATCH_BYTES, Store, create_small_dataframe
from dawncast.streaming import bars, flows, outcomes
from dawncast.streaming.runner import run_stream


def stream_bar_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Upsert incoming bars into the price history, handling duplicates, corrections and late-arriving data."""
    bar_stream = Store(spark, data_dir).stream(tables.DAILY_BARS, batch_bytes)
    store = Store(spark, output_dir)
    run_stream(
        bar_stream,
        lambda batch_df, _: upsert_bars(store, batch_df),
        store,
        "bar_store",
        every,
    )
    return stored_bars(store)


def stream_indicators(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Update each instrument's latest return, averages and volatility as bars arrive."""
    bar_stream = Store(spark, data_dir).stream(tables.DAILY_BARS, batch_bytes)
    store = Store(spark, output_dir)
    run_stream(
        bar_stream,
        lambda batch_df, _: bars.update_indicators(store, batch_df),
        store,
        "indicators",
        every,
    )
    return bars.read_current_indicators(store)


def stream_daily_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    model_dir: str | None = None,
) -> DataFrame:
    """Log a new forecast for the next trading session whenever a series receives new or late-arriving bars.

    Each micro-batch uses the current series setup and model version, so changing either requires no restart.
    """
    input_store = Store(spark, data_dir)
    store = Store(spark, output_dir)
    load_model = bars.make_model_loader(Store(spark, model_dir or data_dir))
    input_store.require(tables.SERIES_SETUP)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        bars.update_forecasts(
            store,
            input_store.read(tables.SERIES_SETUP),
            load_model(),
            batch_df,
            batch_id,
        )

    run_stream(
        input_store.stream(tables.DAILY_BARS, batch_bytes),
        process_batch,
        store,
        "forecasts",
        every,
    )
    return bars.read_current_forecasts(store)


def stream_exchange_flows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Update monthly flow totals as exchange reports arrive. Corrections overwrite earlier values."""
    payloads = Store(spark, data_dir).stream(tables.EXCHANGE_PAYLOADS, batch_bytes)
    store = Store(spark, output_dir)
    run_stream(
        payloads, partial(flows.update_flows, store), store, "exchange_flows", every
    )
    return ledger.current_rows(store, tables.FLOW_MONTHS)


def stream_forecast_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    log_dir: str | None = None,
) -> DataFrame:
    """Grade each logged forecast when the bar for its date arrives, and regrade it when either is corrected."""
    input_store = Store(spark, data_dir)
    store = Store(spark, output_dir)
    log_stream = Store(spark, log_dir or data_dir).stream(
        tables.FORECAST_LOG, batch_bytes
    )
    events = outcomes.union_streams(
        log_stream, input_store.stream(tables.DAILY_BARS, batch_bytes)
    )
    setup_df = input_store.read(tables.SERIES_SETUP)
    run_stream(
        events,
        lambda batch_df, _: outcomes.update_grades(store, setup_df, batch_df),
        store,
        "outcomes",
        every,
    )
    return ledger.current_rows(store, tables.GRADED_FORECASTS)


def compact_merged_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact merged tables to remove superseded rows, and return each table's row count before and after."""
    store = Store(spark, output_dir)
    if not any(store.has(spec.table) for spec in tables.LEDGERS):
        prices.upsert_bar_store(spark, data_dir, store.folder)
    stats = []
    for spec in tables.LEDGERS:
        if ledger.Snapshot(store, spec).live and (
            revisions := store.partitions(spec.table)
        ):
            stats_before = {
                "n_revisions": len(revisions),
                "n_rows_before": store.read(spec.table).count(),
            }
            ledger.compact(store, spec)
            stats.append(
                {
                    "table_name": spec.name,
                    **stats_before,
                    "n_rows": store.read(spec.table).count(),
                }
            )
    return create_small_dataframe(
        spark,
        stats,
        "table_name string, n_revisions int, n_rows_before bigint, n_rows bigint",
    )
