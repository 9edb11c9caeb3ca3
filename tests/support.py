"""Helpers for building small test inputs and comparing results against their reference SQL."""

import json
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from dawncast.market import DEFAULT_AS_OF, FEATURES
from dawncast.plans.sql import build_statement
from dawncast.sources import tables
from dawncast.sources.store import Store, create_small_dataframe

MONDAY = date(2025, 6, 2)
FETCHED_AT = datetime(2025, 7, 1)

TRAINING_SCHEMA = f"{tables.FEATURE_TABLE.schema}, idx_open double, high_pct double, low_pct double, direction int"

# Feature values for a day that triggers no rules.
BASELINE_FEATURES = dict.fromkeys(FEATURES, 0.0) | {
    "idx_prev_close": 1000.0,
    "idx_ema20": 1000.0,
    "idx_ma5": 1000.0,
    "vix": 20.0,
    "pred_high_pct": 1.0,
    "pred_low_pct": -1.0,
    "model_prob": 0.6,
    "volatility_multiplier": 1.0,
}


def day(offset: int) -> date:
    return MONDAY + timedelta(days=offset)


def fetch_time(offset: int) -> datetime:
    return FETCHED_AT + timedelta(hours=offset)


def make_df(spark, schema: str, *rows: tuple | dict) -> DataFrame:
    """Create a DataFrame from tuples in schema order, or from dicts whose missing columns default to null."""
    columns = StructType.fromDDL(schema).names
    return create_small_dataframe(
        spark,
        [row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows],
        schema,
    )


def make_bar(
    instrument_id: int, offset: int, close: float | None, fetched: int = 0, **changes
) -> dict:
    """Build a bar with all OHLC prices set to ``close``, then apply the overrides in ``changes``."""
    prices = dict.fromkeys(
        ("open_price", "high_price", "low_price", "close_price"), close
    )
    key = {
        "instrument_id": instrument_id,
        "trade_date": day(offset),
        "fetched_at": fetch_time(fetched),
    }
    return key | prices | {"volume": 1.0} | changes


def downloads(spark, *bars: dict) -> DataFrame:
    return make_df(spark, tables.DAILY_BARS.schema, *bars)


def series(series_id: int = 1, idx_id: int = 1, context_id: int = 2, **changes) -> dict:
    """Build a series with one instrument in all five context roles, then apply the overrides in ``changes``."""
    context = dict.fromkeys(
        ("spx_id", "ndx_id", "usdcnh_id", "vix_id", "fxi_id"), context_id
    )
    return (
        {"series_id": series_id, "idx_id": idx_id, "legacy_mode": False}
        | context
        | changes
    )


def make_setup_df(spark, *rows: dict) -> DataFrame:
    return make_df(spark, tables.SERIES_SETUP.schema, *rows)


def exchange_item(
    *cells,
    market="SSE Southbound",
    labels=("Buy Turnover", "Sell Turnover"),
    offset: int = 0,
) -> dict:
    """Build a synthetic exchange report item with one table row per cell. ``None`` produces a row with no cell."""
    rows = [{} if cell is None else {"td": [[cell]]} for cell in cells]
    return {
        "date": str(day(offset)),
        "market": market,
        "content": [{"table": {"schema": [labels], "tr": rows}}],
    }


def make_payload(*items: dict) -> str:
    return f"tabData = {json.dumps(items)};"


def log_line(**fields) -> str:
    """Build a synthetic JSON line for the forecast log."""
    return json.dumps(
        {"date": str(MONDAY), "prediction_time": f"{MONDAY}T08:00:00"} | fields
    )


def report(store: Store, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a stored report table as sorted tuples."""
    return sorted(
        map(
            tuple,
            store.spark.read.parquet(f"{store.folder}/{name}.parquet")
            .select(*columns)
            .collect(),
        )
    )


def list_data_files(store: Store, table: tables.Table) -> set[tuple[Path, int]]:
    """Return the path and modification time of each data file in a table."""
    return {
        (path, path.stat().st_mtime_ns)
        for path in Path(store.path(table)).rglob("part-*")
    }


def count_result_and_scanned_rows(df: DataFrame) -> tuple[int, int]:
    """Return the result row count and the number of rows output by its Parquet scans, according to Spark metrics."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        execution = df.select("*")._jdf.queryExecution()
        n_rows = execution.toRdd().count()
        leaves = execution.executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]
    return n_rows, sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def values(df: DataFrame, *columns: str, order: str | list[str] = "trade_date") -> list:
    """Collect one column as a list of values, or several as a list of tuples, sorted by ``order``."""
    rows = df.orderBy(order).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


@contextmanager
def settings(spark, changes: dict[str, str]):
    """Override Spark session config for the duration of a ``with`` block."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def run_sql(data_dir: str, name: str, as_of: date = DEFAULT_AS_OF) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{source}'")
        return connection.sql(build_statement(name, as_of)).to_arrow_table()


def _flatten_nested_lists(column: pa.Array) -> pa.Array:
    return (
        _flatten_nested_lists(column.flatten())
        if pa.types.is_list(column.type)
        else column
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Tolerance is 1e-9 for doubles and 1e-6 for floats."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(scalar_fields, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = (
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
        )
        actual_values = _flatten_nested_lists(actual_col)
        expected_values = _flatten_nested_lists(expected_col)
        assert actual_values.type == expected_values.type, name
        if pa.types.is_floating(actual_values.type):
            assert actual_values.is_null().equals(expected_values.is_null()), name
            tolerance = 1e-9 if actual_values.type == pa.float64() else 1e-6
            non_null_values = actual_values.drop_null(), expected_values.drop_null()
            np.testing.assert_allclose(
                *non_null_values, rtol=tolerance, atol=tolerance, err_msg=name
            )
        else:
            assert [
                (a, b)
                for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if a != b
            ][:5] == [], name
