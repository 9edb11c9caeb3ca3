"""Build and store the training tables from raw bars."""

from collections.abc import Collection, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, col

from dawncast.market import FEATURES, HISTORY_YEARS, SERIES_DAY_KEY
from dawncast.operators import alignment, features, statistics
from dawncast.operators.bars import deduplicate_bars, filter_training_history
from dawncast.operators.flows import net_flow_summary
from dawncast.operators.relational import repartition_by_series
from dawncast.operators.splits import FIT, with_holdout_split
from dawncast.session import (
    cached,
    enable_copartitioned_joins,
    run_concurrently,
    spooled,
)
from dawncast.sources import tables
from dawncast.sources.buckets import bucket_count, find_overlapping_buckets
from dawncast.sources.store import Store
from dawncast.sources.tables import Table

TRAINING_TABLES = (tables.FEATURE_TABLE, tables.TARGET_TABLE)
FLOW_TRAINING_TABLES = (tables.FLOW_FEATURE_TABLE, tables.FLOW_TARGET_TABLE)
TRAINING_CSV = tuple(
    replace(table, format="csv", order=(), bucket_by=None, gzip=True)
    for table in TRAINING_TABLES
)

# A bucket of series is the smallest unit an update rewrites. This many feature rows take about 25 MB.
ROWS_PER_BUCKET = 250_000
MIN_BUCKETS = 16


def align_market_history(
    inputs: Store,
    output: Store,
    as_of: date,
    years: int = HISTORY_YEARS,
    traded_only: bool = False,
) -> DataFrame:
    """Write ``aligned``, ``rejected_series`` (with the roles that lack data) and ``bars_used``, partitioned by role."""
    setup = inputs.read(tables.SERIES_SETUP)
    history = filter_training_history(
        deduplicate_bars(inputs.read(tables.DAILY_BARS)), as_of, years
    )
    with cached(history) as bars:
        rejected = output.report(
            "rejected_series", alignment.rejected_series(bars, setup)
        )
        accepted = setup.join(rejected, "series_id", "left_anti")
        aligned = alignment.align_series(bars, setup, traded_only=traded_only)
        write_tasks = [
            partial(output.write, tables.ALIGNED, aligned, grouped=True),
            partial(
                output.report,
                "bars_used",
                alignment.bars_by_role(bars, accepted),
                partition_by="role",
            ),
        ]
        return run_concurrently(output.spark, write_tasks)[0]


def write_training_rows(
    output: Store,
    training_df: DataFrame,
    table_specs: Sequence[Table] = TRAINING_TABLES,
) -> None:
    """Materialise the training rows once and split them into tables that share the same keys.

    Upstream window functions already partition the rows by series, so no further shuffle is needed.
    """
    with spooled(training_df) as spooled_df:
        n_buckets = bucket_count(max(spooled_df.count() / ROWS_PER_BUCKET, MIN_BUCKETS))
        run_concurrently(
            output.spark,
            [
                partial(output.write, table, spooled_df, n_buckets, grouped=True)
                for table in table_specs
            ],
        )


def read_training_rows(
    store: Store,
    table_specs: Sequence[Table] = TRAINING_TABLES,
    buckets: Collection[int] | None = None,
) -> DataFrame:
    """Join a stored feature table to its target table, optionally reading only partitions that overlap ``buckets``."""

    def read_table(table: Table) -> DataFrame:
        partitions = (
            None
            if buckets is None
            else [
                f"bucket={bucket}"
                for bucket in find_overlapping_buckets(store.buckets(table), buckets)
            ]
        )
        return store.read(table, partitions)

    features_df, targets_df = map(read_table, table_specs)
    return features_df.join(targets_df, list(SERIES_DAY_KEY))


def read_bucketed_training_rows(store: Store) -> DataFrame:
    """Join all stored features to their targets. The join needs no shuffle under :func:`enable_copartitioned_joins`."""
    features_df, targets_df = map(store.read_grouped, TRAINING_TABLES)
    return features_df.join(targets_df.hint("merge"), list(SERIES_DAY_KEY))


@contextmanager
def spooled_training_rows(store: Store) -> Iterator[DataFrame]:
    """Yield the stored training rows, materialising the join once so it can be reused."""
    with ExitStack() as stack:
        with enable_copartitioned_joins(store.spark):
            training_df = stack.enter_context(
                spooled(read_bucketed_training_rows(store))
            )
        yield training_df


def _read_by_series(store: Store, table: Table) -> DataFrame:
    df = store.read(table)
    return repartition_by_series(
        df, df.agg(approx_count_distinct("series_id")).first()[0]
    )


def build_training_table(store: Store, export_csv: bool = True) -> DataFrame:
    """Write ``features`` and ``targets`` from the stored aligned table. ``export_csv`` adds gzipped CSV copies."""
    training_df = features.training_rows(_read_by_series(store, tables.ALIGNED))
    write_training_rows(
        store, training_df, TRAINING_TABLES + (TRAINING_CSV if export_csv else ())
    )
    return read_training_rows(store)


def build_flow_training_table(inputs: Store, store: Store) -> DataFrame:
    """Write ``flow_features``, ``flow_targets`` and ``net_flow_summary``. Flows default to 0 if none are stored."""
    aligned = store.read(tables.ALIGNED)
    flows = store.read_or_empty(tables.EXCHANGE_FLOWS)
    training_df = features.build_flow_training_rows(
        aligned, flows, inputs.read(tables.SERIES_SETUP)
    )
    with enable_copartitioned_joins(store.spark):
        write_training_rows(store, training_df, FLOW_TRAINING_TABLES)
    store.report(
        "net_flow_summary",
        net_flow_summary(store.read(tables.FLOW_FEATURE_TABLE), ["series_id"]),
    )
    return read_training_rows(store, FLOW_TRAINING_TABLES)


def scale_features(store: Store) -> DataFrame:
    """Fit and write ``feature_scalers`` on each series' training split (earlier dates), and return scaled features."""
    split_df = with_holdout_split(store.read_grouped(tables.FEATURE_TABLE)).select(
        *SERIES_DAY_KEY, "split", *FEATURES
    )
    scalers = statistics.fit_scalers(
        split_df.filter(col("split") == FIT), ["series_id"], FEATURES
    )
    return statistics.apply_scalers(
        split_df, store.report("feature_scalers", scalers), FEATURES
    )
