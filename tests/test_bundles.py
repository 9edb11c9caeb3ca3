"""Tests for losslessly packing downloads into bundles for the shuffle that precedes deduplication."""

import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql import DataFrame

from dawncast.market import FEATURES, PRICE_COLUMNS, ROLES, SERIES_DAY_KEY
from dawncast.operators.bars import value_columns
from dawncast.operators.bundles import pack_downloads, unpack_downloads
from dawncast.plans import scoring
from dawncast.plans.inputs import Market
from dawncast.sources import tables
from dawncast.sources.store import Store
from tests.support import make_bar, downloads, series, settings, make_setup_df

N_INSTRUMENTS, N_DAYS = 4 * len(ROLES), 400

# Four float32 prices, plus 20% overhead for dates and keys.
BYTES_PER_BAR = 19.2


@pytest.mark.parametrize("n_rows", [1, 5, 100])
def test_pack_unpack_round_trip(spark, n_rows):
    closes = 1.5, None, -0.0, math.nan, math.inf, 0.1, 1e300
    bars = [
        make_bar(instrument_id, i % 3, close, i, low_price=2.0)
        for i, close in enumerate(closes)
        for instrument_id in (2, None, 1)
    ]
    df = downloads(
        spark, *bars, bars[0], make_bar(3, 0, 1.0, trade_date=None, fetched_at=None)
    ).coalesce(1)
    value_cols = value_columns(df)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        unpacked_rows = (
            unpack_downloads(pack_downloads(df, value_cols, n_rows), value_cols)
            .select(df.columns)
            .collect()
        )
    assert sorted(map(repr, unpacked_rows)) == sorted(map(repr, df.collect()))


def test_bundle_size_does_not_exceed_block_size(spark):
    df = downloads(spark, *(make_bar(1, offset, 1.0) for offset in range(10))).coalesce(
        1
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        assert [
            len(row.trade_date)
            for row in pack_downloads(df, ["close_price"], 4).collect()
        ] == [4, 4, 2]
    assert pack_downloads(downloads(spark), ["close_price"]).collect() == []


@pytest.fixture(scope="module")
def unordered_dir(spark, tmp_path_factory) -> str:
    """Write synthetic prices in random order and return the data directory."""
    store = Store(spark, str(tmp_path_factory.mktemp("unordered")))
    rng = np.random.default_rng(0)
    bars = (
        make_bar(
            instrument_id,
            offset,
            None,
            **dict(
                zip(PRICE_COLUMNS, rng.uniform(90, 110, 4).astype(np.float32).tolist())
            ),
        )
        for instrument_id, offset in rng.permutation(
            list(product(range(N_INSTRUMENTS), range(-N_DAYS, 0)))
        ).tolist()
    )
    base_ids = range(0, N_INSTRUMENTS, len(ROLES))
    role_mappings = (
        {f"{role}_id": base_id + i for i, role in enumerate(ROLES)}
        for base_id in base_ids
    )
    downloads(spark, *bars).coalesce(1).write.parquet(store.path(tables.DAILY_BARS))
    store.write(
        tables.SERIES_SETUP,
        make_setup_df(
            spark,
            *(
                series(series_id, **role_ids)
                for series_id, role_ids in enumerate(role_mappings)
            ),
        ),
    )
    return store.folder


def shuffle_bytes_per_bar(df: DataFrame) -> list[float]:
    """Return the bytes written per bar by each shuffle of the downloads, in execution order, from Spark metrics."""

    def collect_shuffle_bytes(node) -> list[list[float]]:
        children = node.children()
        if children.isEmpty():
            return [[]] if "fetched_at" in node.output().toString() else []
        node_bytes = (
            [node.metrics().apply("shuffleBytesWritten").value()]
            if node.nodeName() == "Exchange"
            else []
        )
        return [
            path + node_bytes
            for i in range(children.size())
            for path in collect_shuffle_bytes(children.apply(i))
        ]

    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        execution = df.select("*")._jdf.queryExecution()
        assert execution.toRdd().count() > 0
    (shuffle_bytes,) = collect_shuffle_bytes(execution.executedPlan())
    return [n_bytes / (N_INSTRUMENTS * N_DAYS) for n_bytes in shuffle_bytes]


def test_scoring_shuffle_size_is_near_raw_price_size(spark, unordered_dir, small_dir):
    instrument_shuffle_bytes, _ = shuffle_bytes_per_bar(
        scoring.score_stored_models(spark, unordered_dir, model_dir=small_dir)
    )
    assert instrument_shuffle_bytes < BYTES_PER_BAR


def test_sequence_shuffle_size_is_near_raw_close_price_size(
    spark, unordered_dir, small_dir
):
    instrument_shuffle_bytes, series_shuffle_bytes = shuffle_bytes_per_bar(
        scoring.sequence_windows(spark, unordered_dir, model_dir=small_dir)
    )
    assert instrument_shuffle_bytes < 6 and series_shuffle_bytes < 5


def test_feature_rows_match_training_rows_without_targets(spark, store):
    prices = [None, math.nan, math.inf, 0.0, -0.0, -1.7e308, 1.7e308, 5e-324, 3.0]
    cases = list(product(("open_price", "high_price", "low_price"), prices))
    bars = (
        make_bar(
            instrument_id,
            offset,
            10.0 + offset % 4,
            **({} if offset in (13, 15) else {column: price}),
        )
        for instrument_id, (column, price) in enumerate(cases)
        for offset in range(17)
    )
    null_open_update = make_bar(0, 13, 11.0, fetched=1, open_price=None)
    store.write(tables.DAILY_BARS, downloads(spark, *bars, null_open_update))
    store.write(
        tables.SERIES_SETUP,
        make_setup_df(spark, *(series(i, i, i) for i in range(len(cases)))),
    )
    market = Market(spark, store.folder)
    expected = sorted(
        market.training_rows().select(*SERIES_DAY_KEY, *FEATURES).collect()
    )
    assert sorted(market.feature_rows().collect()) == expected and 0 < len(
        expected
    ) < 6 * len(cases)
