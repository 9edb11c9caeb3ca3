"""Build the data for standard diagnostic charts from scored rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from dawncast.functions.numeric import zero_if_null
from dawncast.functions.windows import recency_rank
from dawncast.operators.relational import salted_lookup
from dawncast.operators.scoring import explode_range_targets
from dawncast.session import materialize

N_PROBABILITY_BINS = 30
N_RESIDUAL_BINS = 50
N_RECENT_DAYS = 100
MAX_BROADCAST_KEYS = 100_000


def histogram(
    rows: DataFrame, keys: Sequence[str], column: str, n_bins: int
) -> DataFrame:
    """Count values in equal-width bins over each key's range, including empty bins and the key's ``mean_value``.

    The maximum falls in the last bin. A key with one distinct value gets a range of width 1 centred on it. ``rows``
    is evaluated once. Both passes over the values aggregate before shuffling, so they tolerate key skew.
    """
    value = col(column)
    low = col("low")
    high = col("high")
    margin = when(F.min(value) == F.max(value), 0.5).otherwise(0.0)
    values = materialize(rows.select(struct(*keys).alias("key"), column))
    bounds = (F.min(value) - margin).alias("low"), (F.max(value) + margin).alias("high")
    ranges = materialize(
        values.groupBy("key").agg(*bounds, avg(value).alias("mean_value"))
    )
    if ranges.count() <= MAX_BROADCAST_KEYS:
        joined = values.join(broadcast(ranges), "key")
    else:
        joined = salted_lookup(values, ranges, "key", salt_from=column)
    bin_no = least(
        floor(try_divide(value - low, high - low) * n_bins), lit(n_bins - 1)
    ).cast("int")

    def bin_edge(index: Column) -> Column:
        return low + index * (high - low) / n_bins

    return (
        joined.groupBy(*ranges.columns, bin_no.alias("bin_no"))
        .count()
        .groupBy(ranges.columns)
        .agg(map_from_entries(collect_list(struct("bin_no", "count"))).alias("counts"))
        .withColumn("bin_no", explode(sequence(lit(0), lit(n_bins - 1))))
        .select(
            "key.*",
            "bin_no",
            bin_edge(col("bin_no")).alias("bin_low"),
            bin_edge(col("bin_no") + 1).alias("bin_high"),
            zero_if_null(try_element_at("counts", "bin_no")).alias("n_rows"),
            "mean_value",
        )
    )


def probability_histogram(
    scored: DataFrame, keys: Sequence[str], n_bins: int = N_PROBABILITY_BINS
) -> DataFrame:
    """Build a histogram of predicted probabilities per actual direction, binning each class over its own range."""
    return histogram(
        scored, [*keys, "actual_direction"], "pred_direction_prob", n_bins
    ).drop("mean_value")


def residual_histogram(
    scored: DataFrame, keys: Sequence[str], n_bins: int = N_RESIDUAL_BINS
) -> DataFrame:
    """Build histograms of the high and low residuals, with their means. Outliers are included."""
    binned = histogram(
        scored.select(*keys, explode_range_targets()),
        [*keys, "target"],
        "residual",
        n_bins,
    )
    return binned.withColumnRenamed("mean_value", "mean_residual")


def recent_fit(
    scored: DataFrame, keys: Sequence[str], n_days: int = N_RECENT_DAYS
) -> DataFrame:
    """Return actuals and predictions for each key's latest days. ``axis_limit`` is the extreme of its full history."""
    key_window = Window.partitionBy(*keys)
    return (
        scored.withColumns(
            {
                "recency": recency_rank(*keys),
                "highest": F.max(greatest("actual_high_pct", "pred_high_pct")).over(
                    key_window
                ),
                "lowest": F.min(least("actual_low_pct", "pred_low_pct")).over(
                    key_window
                ),
            }
        )
        .filter(col("recency") <= n_days)
        .select("*", explode_range_targets())
        .withColumn(
            "axis_limit",
            when(col("target") == "high", col("highest")).otherwise(col("lowest")),
        )
        .select(
            *keys,
            "target",
            "trade_date",
            "recency",
            "actual",
            "predicted",
            "residual",
            "axis_limit",
        )
    )
