"""Definitions of all external input tables and tables shared between jobs. Schemas are declared, never inferred."""

from collections.abc import Iterable
from dataclasses import dataclass

from dawncast.market import (
    BAR_COLUMNS,
    BAR_KEY,
    FEATURES,
    FLOW_FEATURES,
    LINK_DAY_KEY,
    ROLES,
    SERIES_DAY_KEY,
)


@dataclass(frozen=True)
class Table:
    """The schema and layout of a table, stored as ``<name>.<format>`` inside a directory.

    ``order`` is the sort order within files. Unless the table is partitioned or bucketed, rows are also clustered by
    its first column. There is one directory per ``partition_by`` value and, within that, per hash bucket of
    ``bucket_by``. ``page_rows`` limits the rows per Parquet page, which sets the granularity of data skipping.
    ``made_by`` names the job to run when the table is missing. ``gzip`` enables compression for text formats.
    """

    name: str
    schema: str
    format: str = "parquet"
    order: tuple[str, ...] = ()
    partition_by: str | None = None
    bucket_by: str | None = None
    page_rows: int | None = None
    made_by: str | None = None
    gzip: bool = False


@dataclass(frozen=True)
class Ledger:
    """A merge-on-read table that is upserted by appending revisions; see :mod:`dawncast.sources.ledger`.

    ``keys`` are the leading columns: an id and an optional date. The current row for a key is the one with the highest
    ``version``, or the most recently appended one if there are no version columns.
    """

    name: str
    schema: str
    keys: tuple[str, ...]
    version: tuple[str, ...] = ()
    made_by: str | None = None

    @property
    def table(self) -> Table:
        """The underlying table that stores all revisions."""
        layout = {
            "order": self.keys[::-1],
            "partition_by": "revision",
            "bucket_by": self.keys[0],
            "page_rows": 512,
        }
        return Table(
            self.name,
            f"{self.schema}, added_in bigint, revision bigint",
            made_by=self.made_by,
            **layout,
        )

    @property
    def records(self) -> Table:
        """The commit log, which lists the live revisions after each change."""
        schema = "live array<struct<number bigint, first bigint, n_rows bigint>>, staged_buckets int"
        return Table(f"{self.name}_revisions", schema, "json")


def _numeric_columns_ddl(columns: Iterable[str]) -> str:
    integer_columns = {"day_of_week", "southbound_direction"}
    return ", ".join(
        f"{column} {'int' if column in integer_columns else 'double'}"
        for column in columns
    )


_SERIES_DAY_DDL = "series_id bigint, trade_date date"
_BAR_DDL = f"instrument_id bigint, trade_date date, {_numeric_columns_ddl(BAR_COLUMNS.values())}, fetched_at timestamp_ntz"
_TARGETS_DDL = "high_pct double, low_pct double, direction int"
_EXCHANGE_AMOUNTS_DDL = _numeric_columns_ddl(
    f"{market}_southbound_{side}"
    for market in ("sse", "szse")
    for side in ("buy", "sell")
)

# Input tables.

SERIES_SETUP = Table(
    "series_setup",
    "series_id bigint, series_name string, idx_id bigint, spx_id bigint, ndx_id bigint, usdcnh_id bigint, "
    "vix_id bigint, fxi_id bigint, link_id bigint, legacy_mode boolean, arima_order struct<p int, d int, q int>",
)
DAILY_BARS = Table("daily_bars", _BAR_DDL)
BAR_FILES = Table(
    "bar_files",
    "file_id bigint, instrument_id bigint, fetched_at timestamp_ntz, body string",
)
FLOW_PAGES = Table(
    "flow_pages",
    "link_id bigint, channel_code string, page_no int, fetched_at timestamp_ntz, body string",
)
EXCHANGE_PAYLOADS = Table(
    "exchange_payloads",
    "link_id bigint, request_date date, fetched_at timestamp_ntz, http_status int, body string",
)
MEMBER_SCORES = Table(
    "member_scores",
    f"{_SERIES_DAY_DDL}, member_no int, pred_high_pct double, pred_low_pct double, pred_direction_prob double, "
    "scored_at timestamp_ntz",
)
FORECAST_LOG = Table("forecast_log", "log_id bigint, series_id bigint, log_line string")

# Model tables. Training jobs write the same layout that externally supplied models use.

TREE_NODES = "array<struct<feature string, threshold double, if_less int, if_not_less int, if_null int, leaf double>>"
_TREE = f"tree_id bigint, model_name string, nodes {TREE_NODES}"
STORED_TREES = Table("stored_trees", _TREE, made_by="train_walk_forward")
MODEL_SETTINGS = Table(
    "model_settings",
    "features array<string>, n_trees int, max_depth int, learning_rate double, seed int",
    "json",
    made_by="fit_final_models",
)
FEATURE_IMPORTANCE = Table(
    "feature_importance",
    "feature string, importance_high double, importance_low double, importance_dir double, rank_no int",
    "csv",
    made_by="fit_final_models",
)
ENSEMBLE_TREES = Table("ensemble_trees", _TREE, made_by="fit_final_ensembles")
ENSEMBLE_WEIGHTS = Table(
    "ensemble_weights",
    "target string, w1 double, w2 double, w3 double",
    "json",
    made_by="fit_final_ensembles",
)
SERIES_TREES = Table(
    "series_trees", f"series_id bigint, {_TREE}", made_by="train_per_series_models"
)
BEST_PARAMETERS = Table(
    "best_parameters",
    "n_trees int, max_depth int, learning_rate double",
    "json",
    made_by="tune_range_model",
)
ARIMA_ORDERS = Table(
    "arima_orders",
    "series_id bigint, arima_order struct<p int, d int, q int>",
    made_by="select_arima_orders",
)
ARIMA_MODELS = Table(
    "arima_models",
    "series_id bigint, d int, intercept double, ar array<double>, ma array<double>",
    made_by="validate_judge_panel",
)
VERSION_RECORDS = Table(
    "version",
    "version_no int, finished boolean, based_on int, label string, replaced array<string>, features array<string>",
    "json",
)
VERSION_IN_USE = Table(
    "version_in_use", "version_no int, n_versions int", "json", made_by="publish_models"
)
SEQUENCE_MODELS = Table(
    "sequence_models",
    "model_id bigint, inputs array<struct<feature string, center double, spread double>>, "
    "layers array<struct<w_input array<array<double>>, w_state array<array<double>>, "
    "b_input array<double>, b_state array<double>>>, out_weights array<double>, out_bias double",
    made_by="train_sequence_model",
)

# Intermediate tables shared between batch jobs.

ALIGNED = Table(
    "aligned",
    f"{_SERIES_DAY_DDL}, {_numeric_columns_ddl(f'{role}_{field}' for role in ROLES for field in BAR_COLUMNS)}, "
    "has_vix boolean, has_fxi boolean",
    order=SERIES_DAY_KEY,
    made_by="align_market_history",
)
REPORTED_FLOWS = Table(
    "reported_flows",
    "link_id bigint, trade_date date, "
    + _numeric_columns_ddl(
        f"{channel}_{side}"
        for channel in ("sh", "sz", "southbound")
        for side in ("buy", "sell", "net")
    ),
    order=LINK_DAY_KEY,
    made_by="ingest_reported_flows",
)
EXCHANGE_FLOWS = Table(
    "exchange_flows",
    f"link_id bigint, trade_date date, {_EXCHANGE_AMOUNTS_DDL}, "
    "total_southbound_buy double, total_southbound_sell double, southbound_net double",
    order=LINK_DAY_KEY,
    made_by="ingest_exchange_flows",
)
_SERIES_TABLE_OPTIONS = {
    "order": SERIES_DAY_KEY,
    "bucket_by": "series_id",
    "made_by": "build_training_table",
}
FEATURE_TABLE = Table(
    "features",
    f"{_SERIES_DAY_DDL}, {_numeric_columns_ddl(FEATURES)}",
    **_SERIES_TABLE_OPTIONS,
)
TARGET_TABLE = Table(
    "targets",
    f"{_SERIES_DAY_DDL}, idx_open double, {_TARGETS_DDL}",
    **_SERIES_TABLE_OPTIONS,
)
FLOW_FEATURE_TABLE = Table(
    "flow_features",
    f"{_SERIES_DAY_DDL}, {_numeric_columns_ddl(FEATURES + FLOW_FEATURES)}",
    made_by="build_flow_training_table",
)
FLOW_TARGET_TABLE = Table(
    "flow_targets",
    f"{_SERIES_DAY_DDL}, {_TARGETS_DDL}",
    made_by="build_flow_training_table",
)
_SCORED_COLUMNS = (
    "actual_high_pct double, actual_low_pct double, actual_direction int, "
    "pred_high_pct double, pred_low_pct double, pred_direction_prob double, pred_direction int"
)
SCORED_ROWS = Table(
    "scored_rows",
    f"{_SERIES_DAY_DDL}, {_SCORED_COLUMNS}, hybrid_direction_prob double, high_error double, low_error double, confidence double",
    order=SERIES_DAY_KEY,
    bucket_by="series_id",
    made_by="run_backtest",
)
WALK_FORWARD_ROWS = Table(
    "walk_forward_rows",
    f"{_SERIES_DAY_DDL}, fold int, {_SCORED_COLUMNS}, high_error double, low_error double, confidence double",
    made_by="train_walk_forward",
)
SCORED_MEMBER_ROWS = Table(
    "scored_member_rows",
    f"{_SERIES_DAY_DDL}, member_no int, {_SCORED_COLUMNS}, high_error double, low_error double, correct boolean, confidence double",
)
TRAINING_SNAPSHOT = Table(
    "training_snapshot", f"{FEATURE_TABLE.schema}, idx_open double, {_TARGETS_DDL}"
)
TRAINING_UPDATE = Table(
    "training_update", f"{TRAINING_SNAPSHOT.schema}, action string, changed_from date"
)
TRAINING_SERIES = Table(
    "training_series",
    "series_id bigint, idx_id bigint, spx_id bigint, ndx_id bigint, usdcnh_id bigint, vix_id bigint, fxi_id bigint",
)
TRAINING_STATE = Table(
    "training_state",
    "as_of date, bar_revision bigint, setup_digest bigint, step string, build string, n_buckets int",
    "json",
)
_VOTE_COLUMNS = "consensus string, strength string"
ROLLOUT_FORECASTS = Table(
    "rollout_forecasts",
    "step_no int, series_id bigint, version_no int, gru_model_id bigint, arima_order struct<p int, d int, q int>, "
    "model_type string, reference_price double, predicted_high bigint, predicted_low bigint, model_prob double, "
    "direction string, diffusion bigint, gru_prob double, gru_direction string, gru_available boolean, "
    f"arima_prob double, arima_direction string, arima_available boolean, {_VOTE_COLUMNS}",
)
PANEL_VOTES = Table(
    "panel_votes",
    f"{_SERIES_DAY_DDL}, actual_direction string, model_prob double, gru_prob double, arima_prob double, diffusion bigint, "
    "tree_vote string, gru_vote string, arima_vote string, diffusion_vote string, up_votes int, down_votes int, "
    f"{_VOTE_COLUMNS}, correct boolean",
    made_by="validate_judge_panel",
)
REFRESH_PROGRESS = Table(
    "refresh_progress", "entry_no int, as_of date, n_finished int, ended string", "json"
)

# Tables maintained by upserts.

BAR_STORE = Ledger(
    "bar_store",
    f"{_BAR_DDL}, month_start date",
    BAR_KEY,
    ("fetched_at",),
    made_by="upsert_bar_store",
)
RECENT_BARS = Ledger(
    "recent_bars",
    f"instrument_id bigint, bars array<struct<{_BAR_DDL}>>",
    ("instrument_id",),
)
CLOSE_DIGESTS = Ledger(
    "close_digests",
    "instrument_id bigint, month_start date, last_date date, n_closes int, first_close double, own_ema double, "
    "last_closes array<double>",
    ("instrument_id", "month_start"),
)
CURRENT_INDICATORS = Ledger(
    "current_indicators",
    "instrument_id bigint, n_closes bigint, last_date date, close_price double, change_pct double, ma5 double, "
    "volatility double, ema20 double",
    ("instrument_id",),
)
FLOW_DAYS = Ledger(
    "flow_days",
    f"link_id bigint, trade_date date, request_date date, fetched_at timestamp_ntz, {_EXCHANGE_AMOUNTS_DDL}, "
    "month_start date",
    LINK_DAY_KEY,
    ("fetched_at", "request_date"),
)
FLOW_MONTHS = Ledger(
    "flow_months",
    "link_id bigint, month_start date, n_days bigint, total_buy double, total_sell double, total_net double, "
    "inflow_days bigint, outflow_days bigint",
    ("link_id", "month_start"),
)
_FORECAST_CALL = "series_id bigint, forecast_date date, log_id bigint, direction string, predicted_high bigint, predicted_low bigint"
LATEST_CALLS = Ledger(
    "latest_calls",
    f"{_FORECAST_CALL}, prediction_time timestamp_ntz, month_start date",
    ("series_id", "forecast_date"),
    ("prediction_time", "log_id"),
)
GRADED_FORECASTS = Ledger(
    "graded_forecasts",
    f"{_FORECAST_CALL}, graded boolean, actual_direction string, correct boolean, high_held boolean, low_held boolean",
    ("series_id", "forecast_date"),
)
LEDGERS = (
    BAR_STORE,
    RECENT_BARS,
    CLOSE_DIGESTS,
    CURRENT_INDICATORS,
    FLOW_DAYS,
    FLOW_MONTHS,
    LATEST_CALLS,
    GRADED_FORECASTS,
)

# Streaming logs, tracked by micro-batch id.

REJECTED_PAYLOADS = Table(
    "rejected_payloads",
    "link_id bigint, request_date date, fetched_at timestamp_ntz, status string, batch_id bigint",
    partition_by="batch_id",
)
STREAMED_VERSIONS = Table(
    "streamed_versions", "version_no int, first_batch bigint", "json"
)
STREAMED_FORECASTS = Table(
    "streamed_forecasts",
    "series_id bigint, as_of date, reference_price double, predicted_high_pct double, predicted_low_pct double, "
    "predicted_high bigint, predicted_low bigint, model_prob double, direction string, confidence double, "
    "diffusion bigint, volatility_regime string, version_no int, batch_id bigint",
    partition_by="batch_id",
)
