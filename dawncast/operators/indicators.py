"""Returns, moving averages and volatility over each instrument's own trading history."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    element_at,
    flatten,
    floor,
    get,
    isnotnull,
    lag,
    last,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from dawncast.functions.arrays import (
    array_stddev,
    array_ema,
    array_mean,
    last_elements,
    successive_returns,
)
from dawncast.functions.dates import month_start
from dawncast.functions.numeric import zero_if_null, simple_return
from dawncast.functions.windows import (
    moving_average,
    moving_stddev,
    expanding_window,
    date_window,
)
from dawncast.market import EMA_SPAN, MEAN_WINDOW_ROWS, VOLATILITY_WINDOW_ROWS

# Maximum ratio between the weights within one EMA block, chosen to stay well within the range of a double.
_MAX_WEIGHT_RATIO = 1e100


def _decay_factor(span: int) -> float:
    """Return the per-row decay factor of an exponential moving average."""
    if span < 2:
        raise ValueError(
            f"An exponential average needs a span of at least 2, not {span}."
        )
    return (span - 1) / (span + 1)


def with_ema(
    rows: DataFrame, key: str, column: str, output_column: str, span: int = EMA_SPAN
) -> DataFrame:
    """Add the exponential moving average (EMA) per key, seeded with the first value and using alpha = 2/(span+1).

    The recursion is unrolled into a running sum, so the cost per row is constant: the EMA is the current value minus
    the decayed sum of all first differences so far. Summing differences keeps a constant series exactly constant.
    The weights would overflow on a long history, so the sum restarts in blocks of a few thousand rows and carries
    over the previous block's sum; older terms have weights below 1e-100. ``column`` must have no nulls.
    """
    decay = _decay_factor(span)
    block_size = int(math.log(_MAX_WEIGHT_RATIO) / -math.log(decay))
    window = date_window(key)
    row_index = row_number().over(window) - 1
    value, offset = col(column), col("_offset")
    cumulative_decay = F.pow(lit(decay), offset + 1)

    block_window = expanding_window(date_window(key, "_stretch"))
    prior_window = (
        Window.partitionBy(key)
        .orderBy("_stretch", "trade_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = last(
        when(offset == block_size - 1, col("_lag")), ignorenulls=True
    ).over(prior_window)
    return (
        rows.withColumns(
            {
                "_move": zero_if_null(value - lag(value).over(window)),
                "_stretch": floor(row_index / block_size),
                "_offset": row_index % block_size,
            }
        )
        .withColumn(
            "_lag",
            F.sum(col("_move") * F.pow(lit(decay), -offset)).over(block_window)
            * cumulative_decay,
        )
        .withColumn(
            output_column,
            value - (col("_lag") + zero_if_null(carryover) * cumulative_decay),
        )
        .drop("_move", "_stretch", "_offset", "_lag")
    )


def rolling_indicators(closes: DataFrame) -> DataFrame:
    """Add the previous close, change, five-row moving average and ten-row volatility to every row of ``closes``."""
    window = date_window("instrument_id")
    close = col("close_price")
    prev_close = col("prev_close")
    return (
        closes.withColumn("prev_close", lag(close).over(window))
        .withColumns(
            {
                "close_diff": close - prev_close,
                "change_pct": simple_return(close, prev_close),
            }
        )
        .withColumns(
            {
                "ma5": moving_average(close, window, MEAN_WINDOW_ROWS),
                "volatility": moving_stddev(
                    "change_pct", window, VOLATILITY_WINDOW_ROWS
                ),
            }
        )
    )


def compute_monthly_aggregates(bars: DataFrame) -> DataFrame:
    """Aggregate bars per instrument and month into the state needed to compute the latest indicators.

    A late or corrected bar affects only one aggregate, so the full history never has to be rescanned. A month whose
    closes were all retracted still produces an empty aggregate, which overwrites the stored one.
    """
    closes = col("closes")
    has_close = isnotnull("close_price")
    dated_close = when(has_close, struct("trade_date", "close_price"))
    return (
        bars.groupBy("instrument_id", month_start("trade_date").alias("month_start"))
        .agg(
            F.max(when(has_close, col("trade_date"))).alias("last_date"),
            sort_array(collect_list(dated_close))["close_price"].alias("closes"),
        )
        .select(
            "instrument_id",
            "month_start",
            "last_date",
            size(closes).alias("n_closes"),
            get(closes, 0).alias("first_close"),
            array_ema(closes, EMA_SPAN).alias("own_ema"),
            last_elements(closes, VOLATILITY_WINDOW_ROWS + 1).alias("last_closes"),
        )
    )


def compute_latest_indicators(monthly_aggregates: DataFrame) -> DataFrame:
    """Compute each instrument's indicators as of its last date from :func:`compute_monthly_aggregates` output."""
    decay = lit(_decay_factor(EMA_SPAN))
    months = col("months")
    recent = col("recent")
    n_closes = col("n_closes")
    month_struct = struct(
        "month_start", "n_closes", "first_close", "own_ema", "last_closes"
    )
    # Each month's EMA is seeded with its first close. Reseed it with the running EMA by adding the decayed difference.
    ema = aggregate(
        months,
        months[0]["first_close"],
        lambda acc, month: month["own_ema"]
        + (acc - month["first_close"]) * F.pow(decay, month["n_closes"]),
    )
    return (
        monthly_aggregates.filter(n_closes > 0)
        .groupBy("instrument_id")
        .agg(
            F.sum("n_closes").alias("n_closes"),
            F.max("last_date").alias("last_date"),
            sort_array(collect_list(month_struct)).alias("months"),
        )
        .withColumn(
            "recent",
            last_elements(flatten(months["last_closes"]), VOLATILITY_WINDOW_ROWS + 1),
        )
        .withColumn("returns", successive_returns(recent))
        .select(
            "instrument_id",
            "n_closes",
            "last_date",
            element_at(recent, -1).alias("close_price"),
            try_element_at("returns", lit(-1)).alias("change_pct"),
            when(
                n_closes >= MEAN_WINDOW_ROWS,
                array_mean(last_elements(recent, MEAN_WINDOW_ROWS)),
            ).alias("ma5"),
            when(n_closes > VOLATILITY_WINDOW_ROWS, array_stddev(col("returns"))).alias(
                "volatility"
            ),
            ema.alias("ema20"),
        )
    )
