"""Read and write the forecast log: one JSON line per series and run, in the current or the shorter legacy schema."""

import hashlib
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
)

from dawncast.functions.dates import parse_iso_date, parse_iso_timestamp
from dawncast.functions.rows import alias_columns
from dawncast.functions.strict_json import parse_document, cast_variant
from dawncast.operators.relational import get_last_row_per_key
from dawncast.session import ensure_min_parallelism, materialize
from dawncast.sources.store import Store
from dawncast.sources.tables import FORECAST_LOG, Table

# The fields after ``date`` and ``prediction_time`` across both schema versions, with their SQL types.
LOG_FIELDS = {
    "reference_price": "double",
    "predicted_high_pct": "double",
    "predicted_low_pct": "double",
    "predicted_high": "bigint",
    "predicted_low": "bigint",
    "predicted_range": "bigint",
    "predicted_range_pct": "double",
    "model_prob": "double",
    "direction": "string",
    "confidence": "double",
    "diffusion": "bigint",
    "bullish_count": "bigint",
    "bearish_count": "bigint",
    "total_factors": "bigint",
    "bullish_factors": "array<string>",
    "bearish_factors": "array<string>",
    "model_diffusion_agree": "boolean",
    "volatility_regime": "string",
    "volatility_multiplier": "double",
    "volatility_ratio": "double",
    "gap_adjustment": "string",
    "gap_high_adj": "double",
    "gap_low_adj": "double",
    "model_type": "string",
    "gru_prob": "double",
    "gru_direction": "string",
    "gru_available": "boolean",
    "arima_prob": "double",
    "arima_direction": "string",
    "arima_available": "boolean",
    "direction_prob": "double",
}
LEGACY_ONLY_FIELDS = (
    "direction_prob",
    "volatility_ratio",
    "gap_high_adj",
    "gap_low_adj",
)
CURRENT_FIELDS = {
    name: sql_type
    for name, sql_type in LOG_FIELDS.items()
    if name not in LEGACY_ONLY_FIELDS
}

FORECAST_DAY_KEY = ("series_id", "forecast_date")
RUN_ORDER = ("prediction_time", "log_id")

_LINE_SCHEMA = f"struct<{', '.join(f'{name} variant' for name in ('date', 'prediction_time', *LOG_FIELDS))}>"
_LINE_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_IDS_PER_RANGE = 1 << 16

# The log that jobs append to. It is read-compatible with the input log and adds the ``run_id`` that wrote each line.
STORED_LOG = replace(
    FORECAST_LOG,
    schema=f"{FORECAST_LOG.schema}, run_id string",
    made_by="daily_forecast",
)

# The highest ID reserved by each append. Stored inside the log directory, so overwriting the log resets it.
RESERVED_IDS = Table(
    f"{STORED_LOG.name}.{STORED_LOG.format}/_reserved_ids",
    "run_id string, highest_id bigint",
    "json",
)


def parse_log_lines(log_df: DataFrame) -> DataFrame:
    """Parse each log line into a typed row. ``problem`` holds the validation error, or null for a valid line."""
    entry = col("entry")
    validation_error = (
        when(entry.isNull(), "not_one_json_object")
        .when(isnull("forecast_date"), "bad_date")
        .when(isnull("prediction_time"), "bad_prediction_time")
    )
    fields = {
        name: cast_variant(entry[name], sql_type)
        for name, sql_type in LOG_FIELDS.items()
    }
    legacy_probability = fields.pop("direction_prob")
    layout = when(
        legacy_probability.isNotNull() & fields["model_prob"].isNull(), "old"
    ).otherwise("current")
    fields["model_prob"] = coalesce(fields["model_prob"], legacy_probability)
    return (
        ensure_min_parallelism(log_df)
        .withColumn("entry", parse_document(col("log_line"), _LINE_SCHEMA))
        .withColumns(
            {
                "forecast_date": parse_iso_date(cast_variant(entry["date"], "string")),
                "prediction_time": parse_iso_timestamp(
                    cast_variant(entry["prediction_time"], "string")
                ),
            }
        )
        .select(
            "log_id",
            *FORECAST_DAY_KEY,
            "prediction_time",
            layout.alias("layout"),
            *alias_columns(fields),
            validation_error.alias("problem"),
            "log_line",
        )
    )


def filter_valid_entries(parsed_df: DataFrame) -> DataFrame:
    """Return the valid forecasts from the output of :func:`parse_log_lines`."""
    return parsed_df.filter(isnull("problem")).drop("problem", "log_line")


def filter_invalid_entries(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid log lines with their rejection reason."""
    reason = col("problem").alias("reason")
    return parsed_df.filter(isnotnull("problem")).select(
        "log_id", "series_id", reason, "log_line"
    )


def get_latest_runs(entries_df: DataFrame, *columns: str) -> DataFrame:
    """Return the latest run for each series and forecast date, with the given ``columns``."""
    return get_last_row_per_key(
        entries_df.select(*FORECAST_DAY_KEY, *RUN_ORDER, *columns),
        FORECAST_DAY_KEY,
        RUN_ORDER,
    )


def with_latest_flag(df: DataFrame) -> DataFrame:
    """Add ``is_latest``. Latest runs are joined back on the unique ``log_id`` to avoid skew from often-rerun dates."""
    latest_df = get_latest_runs(df).select("log_id", lit(True).alias("won"))
    leading_cols = ["log_id", *FORECAST_DAY_KEY, "prediction_time", "layout"]
    other_cols = [column for column in df.columns if column not in leading_cols]
    return df.join(latest_df, "log_id", "left").select(
        *leading_cols, isnotnull("won").alias("is_latest"), *other_cols
    )


def with_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add ``line_no``, each line's position in the log for its series.

    To avoid skew from long logs, lines are numbered within ID ranges and offset by the row count of preceding ranges.
    """
    binned_df = lines_df.withColumn("band", expr(f"log_id DIV {_IDS_PER_RANGE}"))
    offset = F.sum("count").over(Window.partitionBy("series_id").orderBy("band")) - col(
        "count"
    )
    offsets_df = (
        binned_df.groupBy("series_id", "band")
        .count()
        .select("series_id", "band", offset.alias("before"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("series_id", "band").orderBy("log_id")
    )
    numbered_df = binned_df.join(offsets_df, ["series_id", "band"]).withColumn(
        "line_no", col("before") + row_number
    )
    return numbered_df.drop("band", "before")


def initialise_log(store: Store, lines_df: DataFrame) -> None:
    """Seed the stored log with the input lines, unless it already exists."""
    if not store.has(STORED_LOG):
        store.write(STORED_LOG, lines_df.withColumn("run_id", lit(None).cast("string")))


def append_run(store: Store, forecasts_df: DataFrame, run_id: str) -> None:
    """Append one log line per forecast, including null fields, with IDs greater than all previous ones.

    The log is append-only. IDs are reserved before the write, so an interrupted run may leave gaps but IDs are never
    reused. The log is scanned only on the first append and on retries, which write just the run's missing lines.
    """
    run_marker = f"RUN_{hashlib.sha256(run_id.encode()).hexdigest()[:32]}"
    if store.is_marked(RESERVED_IDS, run_marker):
        forecasts_df = forecasts_df.join(
            _read_run_lines(store, run_id), "series_id", "left_anti"
        )
    max_id = _get_max_log_id(store)
    entry = struct(
        col("forecast_date").alias("date"), "prediction_time", *CURRENT_FIELDS
    )
    log_cols = {
        "log_id": max_id + 1 + monotonically_increasing_id(),
        "log_line": to_json(entry, _LINE_JSON_OPTIONS),
    }
    lines_df = materialize(
        forecasts_df.select(
            "series_id", *alias_columns(log_cols), lit(run_id).alias("run_id")
        )
    )
    max_reserved_id = lines_df.agg(coalesce(F.max("log_id"), lit(max_id))).first()[0]
    store.add_record(RESERVED_IDS, {"run_id": run_id, "highest_id": max_reserved_id})
    store.mark(RESERVED_IDS, run_marker)
    store.append(STORED_LOG, lines_df)


def _get_max_log_id(store: Store) -> int:
    if reservation := store.last_record(RESERVED_IDS):
        return reservation["highest_id"]
    return (
        (store.read(STORED_LOG).agg(F.max("log_id")).first()[0] or 0)
        if store.has(STORED_LOG)
        else 0
    )


def _read_run_lines(store: Store, run_id: str) -> DataFrame:
    return store.read_or_empty(STORED_LOG, warn=False).filter(col("run_id") == run_id)


def read_run_entries(store: Store, run_id: str) -> DataFrame:
    """Read the valid forecasts logged by ``run_id``."""
    return filter_valid_entries(parse_log_lines(_read_run_lines(store, run_id)))
