"""Shared inputs for the entry points, derived lazily from the raw tables."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from dawncast.jobs.prepare import read_training_rows, write_training_rows
from dawncast.jobs.versions import get_active_model_store, with_arima_orders
from dawncast.market import BAR_COLUMNS, BAR_KEY, DEFAULT_AS_OF, PRICE_FIELDS
from dawncast.operators import alignment, features, flows
from dawncast.operators.bars import (
    filter_bars_before,
    deduplicate_bars,
    history_days,
    deduplicate_hot_instruments,
    filter_training_history,
)
from dawncast.operators.relational import series_partition_count
from dawncast.operators.scoring import scored_member_rows
from dawncast.sources import flow_pages, forecast_log, tables
from dawncast.sources.exchange_payloads import parse_payloads
from dawncast.sources.store import Store


class Market(Store):
    """A directory of raw tables, viewed as of the morning of ``as_of``."""

    def __init__(self, spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF):
        super().__init__(spark, data_dir)
        self.as_of = as_of
        self.backfill_start = as_of - timedelta(days=flows.BACKFILL_DAYS)

    def setup(self) -> DataFrame:
        """Read the configuration of the series to forecast."""
        return self.read(tables.SERIES_SETUP)

    def bars(self) -> DataFrame:
        """Return the latest bar for each instrument and date."""
        return deduplicate_bars(self.read(tables.DAILY_BARS))

    def bars_by_instrument(self) -> DataFrame:
        """Return :meth:`bars` for full scans, deduplicated after a shuffle into partitions of bounded size."""
        n_partitions = series_partition_count(self.spark, self.setup().count())
        return deduplicate_bars(
            deduplicate_hot_instruments(self.read(tables.DAILY_BARS)).repartition(
                n_partitions, "instrument_id"
            )
        )

    def history(self) -> DataFrame:
        """Return the deduplicated bars within the training window."""
        return filter_training_history(self.bars(), self.as_of)

    def downloads(
        self, fields: Sequence[str] = PRICE_FIELDS, n_days: int | None = None
    ) -> DataFrame:
        """Select ``fields`` from the raw bars, optionally limited to the ``n_days`` days before ``as_of``."""
        bars_df = self.read(tables.DAILY_BARS).select(
            *BAR_KEY, "fetched_at", *(BAR_COLUMNS[field] for field in fields)
        )
        return (
            bars_df
            if n_days is None
            else filter_bars_before(bars_df, self.as_of, n_days)
        )

    def routed_bars(
        self, fields: Sequence[str] = PRICE_FIELDS, n_days: int | None = None
    ) -> DataFrame:
        """Deduplicate the :meth:`downloads` and route them to their series for alignment."""
        return alignment.routed_bars(self.downloads(fields, n_days), self.setup())

    def routed_history(self, fields: Sequence[str] = tuple(BAR_COLUMNS)) -> DataFrame:
        """Return the :meth:`routed_bars` within the training window."""
        return self.routed_bars(fields, history_days())

    def aligned(self) -> DataFrame:
        """Return the aligned history, with only the fields required for features and targets."""
        return alignment.align_series(
            self.routed_history(PRICE_FIELDS), self.setup(), alignment.TRAINING_FIELDS
        )

    def training_rows(self, feature_dir: str | None = None) -> DataFrame:
        """Read features and targets per series and day from ``feature_dir`` if given, or derive them from the bars."""
        if feature_dir:
            return read_training_rows(Store(self.spark, feature_dir))
        return features.training_rows(self.aligned())

    def feature_rows(self, feature_dir: str | None = None) -> DataFrame:
        """Return features like :meth:`training_rows`, but without targets."""
        if feature_dir:
            return Store(self.spark, feature_dir).read(tables.FEATURE_TABLE)
        return features.feature_rows(
            self.downloads(n_days=history_days()), self.setup()
        )

    def training_store(
        self, output_dir: str | None, from_stored: bool = False
    ) -> Store:
        """Return an output store with feature and target tables, rewriting them unless ``from_stored`` is set."""
        output_store = Store(self.spark, output_dir)
        if not from_stored:
            write_training_rows(output_store, self.training_rows())
        return output_store

    def models(self, model_dir: str | None) -> Store:
        """Return the model store at ``model_dir`` (default: this directory), or its active version if versioned."""
        return get_active_model_store(Store(self.spark, model_dir or self.folder))

    def setup_with_orders(self, model_dir: str | None) -> DataFrame:
        """Return the series configuration with the ARIMA orders of the active :meth:`models`."""
        return with_arima_orders(self.setup(), self.models(model_dir))

    def scored_members(self) -> DataFrame:
        """Return the external ensemble members' predictions joined to actuals."""
        return scored_member_rows(
            self.read(tables.MEMBER_SCORES), self.bars(), self.setup()
        )

    def reported_flows(self) -> DataFrame:
        """Return the vendor's flows per link and day."""
        return flows.reported_flows(
            flow_pages.explode_page_records(
                flow_pages.parse_pages(self.read(tables.FLOW_PAGES))
            )
        )

    def backfill_payloads(self) -> DataFrame:
        """Return the parsed exchange reports for the weekdays in the backfill window."""
        requests_df = flows.filter_weekday_requests(
            self.read(tables.EXCHANGE_PAYLOADS), self.backfill_start, self.as_of
        )
        return parse_payloads(requests_df)

    def exchange_flows(self) -> DataFrame:
        """Return the exchange's flows per link and day."""
        return flows.exchange_flows(self.backfill_payloads())

    def logged_forecasts(self, log_dir: str | None = None) -> DataFrame:
        """Read the valid forecast log entries from ``log_dir`` (default: this directory)."""
        lines_df = Store(self.spark, log_dir or self.folder).read(tables.FORECAST_LOG)
        return forecast_log.filter_valid_entries(forecast_log.parse_log_lines(lines_df))
