"""Price bars: ingestion, storage, data quality checks, alignment and per-instrument indicators."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dawncast.jobs import bar_store, ingest, prepare
from dawncast.market import DEFAULT_AS_OF, HISTORY_YEARS
from dawncast.operators import alignment, indicators
from dawncast.operators.bars import audit_bars, select_closes, get_latest_snapshot
from dawncast.plans.inputs import Market
from dawncast.sources import tables
from dawncast.sources.store import Store


def ingest_bar_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load downloaded CSV price files into one typed bar table, quarantining invalid files and lines."""
    return ingest.ingest_bar_files(
        Store(spark, data_dir).read(tables.BAR_FILES), Store(spark, output_dir)
    )


def upsert_bar_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert downloaded files into the stored price history. Only the first run performs a full load."""
    input_store = Store(spark, data_dir)
    output_store = Store(spark, output_dir)
    bar_store.seed_bar_store(output_store, input_store.read(tables.DAILY_BARS))
    return bar_store.merge_file_bars(
        output_store,
        ingest.ingest_bar_files(input_store.read(tables.BAR_FILES), output_store),
    )


def bar_change_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: int = 1,
    until: int | None = None,
    from_stored: bool = False,
) -> DataFrame:
    """Return old and new values of bars inserted or updated after revision ``since`` (default: the initial load)."""
    input_store = Store(spark, data_dir)
    output_store = Store(spark, output_dir)
    if not from_stored:
        bar_store.seed_bar_store(output_store, input_store.read(tables.DAILY_BARS))
        bar_store.upsert_bars(
            output_store,
            ingest.ingest_bar_files(input_store.read(tables.BAR_FILES), output_store),
        )
    return bar_store.bar_changes(output_store, since, until)


def bar_coverage(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report history coverage per series and role, as a check before training."""
    market = Market(spark, data_dir, as_of)
    return alignment.role_coverage(market.history(), market.setup())


def bar_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each instrument's restated, incomplete and implausible bars to identify what to download again."""
    return audit_bars(Store(spark, data_dir).read(tables.DAILY_BARS))


def align_market_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    years: int = HISTORY_YEARS,
    traded_only: bool = False,
) -> DataFrame:
    """Align each series' six instruments to a common calendar, forward-fill gaps and write the result."""
    aligned_df = prepare.align_market_history(
        Store(spark, data_dir), Store(spark, output_dir), as_of, years, traded_only
    )
    return aligned_df.drop(*alignment.ROLE_FLAGS)


def fill_staleness(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report how much of the aligned history is forward-filled and how stale the filled closes are."""
    market = Market(spark, data_dir, as_of)
    return alignment.compute_staleness(market.routed_history(["close"]), market.setup())


def align_traded_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each context instrument's latest close to the target's trading days."""
    market = Market(spark, data_dir)
    return alignment.asof_join_context(market.bars(), market.setup())


def rolling_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily change, five-day moving average and ten-day volatility per instrument."""
    return indicators.rolling_indicators(select_closes(Market(spark, data_dir).bars()))


def exponential_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-day exponential moving average per instrument."""
    return indicators.with_ema(
        select_closes(Market(spark, data_dir).bars()),
        "instrument_id",
        "close_price",
        "ema20",
    )


def latest_bar_snapshot(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each instrument's latest close before the forecast date, with its change and age."""
    return get_latest_snapshot(Market(spark, data_dir).bars(), as_of)
