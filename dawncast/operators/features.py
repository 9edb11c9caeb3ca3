"""Model features and targets from the aligned history.

Features named ``*_change_pct`` are fractions. Targets named ``*_pct`` are percent.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    inline,
    lag,
    lead,
    signum,
    struct,
    weekday,
    when,
)

from dawncast.functions.numeric import (
    all_of,
    finite_or_null,
    zero_if_null,
    percent_change,
    ratio_or_zero,
    simple_return,
)
from dawncast.functions.windows import (
    forward_fill,
    moving_average,
    moving_stddev,
    date_window,
)
from dawncast.market import (
    CONTEXT_ROLES,
    FEATURES,
    FLOW_FEATURES,
    LEVEL_FEATURES,
    MEAN_WINDOW_ROWS,
    PRICE_COLUMNS,
    SERIES_DAY_KEY,
    FALLBACK_CLOSES,
    TARGET_COLUMNS,
    VOLATILITY_WINDOW_ROWS,
)
from dawncast.operators.alignment import (
    ROLE_FLAGS,
    TRAINING_FIELDS,
    align_series,
    routed_bars,
)
from dawncast.operators.indicators import with_ema
from dawncast.operators.relational import repartition_by_series, salted_lookup

# Where these exist, so does every other price feature and target. Testing only them lets a query that needs few
# columns skip the windows behind the rest.
_REQUIRED_NON_NULL_COLUMNS = [
    "idx_volatility",
    *(f"{role}_change_pct" for role in CONTEXT_ROLES),
    "high_pct",
    "low_pct",
]


def close_or_fallback(role: str) -> Column:
    """A role's aligned close, or its constant stand-in if the series leaves the role out."""
    close = col(f"{role}_close")
    if role in FALLBACK_CLOSES:
        return when(col(f"has_{role}"), close).otherwise(FALLBACK_CLOSES[role])
    return close


def _build_target_columns(
    price: Callable[[str], Column], base: Column
) -> dict[str, Column]:
    """The day's high and low in percent from ``base``, and whether it closed above it."""
    return {
        "high_pct": percent_change(price("idx_high"), base),
        "low_pct": percent_change(price("idx_low"), base),
        "direction": (price("idx_close") > base).cast("int"),
    }


def _with_price_features(aligned: DataFrame, extra: dict[str, Column]) -> DataFrame:
    """Add the fifteen price features as known at each row's close, and ``extra`` in the same window pass."""
    days = date_window("series_id")
    columns = {"idx_ma5": moving_average("idx_close", days, MEAN_WINDOW_ROWS)}
    for role, feature in LEVEL_FEATURES.items():
        level = close_or_fallback(role)
        columns |= {
            feature: level,
            f"{role}_change_pct": simple_return(level, lag(level).over(days)),
        }
    volatility = moving_stddev("idx_change_pct", days, VOLATILITY_WINDOW_ROWS)
    rows = aligned.withColumns(columns | extra).withColumn("idx_volatility", volatility)
    return with_ema(rows, "series_id", "idx_prev_close", "idx_ema20")


def training_rows(aligned: DataFrame) -> DataFrame:
    """Per series and day, the features known before the open and the targets measured from it.

    Each row's closing features are paired with the next row's date and prices, so no feature can see its own
    day. Rows that lack any value are dropped, which on clean data means the first eleven.
    """
    days = date_window("series_id")

    def next_day(column: str) -> Column:
        return lead(column).over(days)

    outcome = {"next_date": next_day("trade_date"), "idx_open": next_day("idx_open")}
    return (
        _with_price_features(
            aligned, outcome | _build_target_columns(next_day, next_day("idx_open"))
        )
        .withColumns(
            {"trade_date": col("next_date"), "day_of_week": weekday("next_date")}
        )
        .select(*SERIES_DAY_KEY, *FEATURES, "idx_open", *TARGET_COLUMNS.values())
        .dropna(subset=_REQUIRED_NON_NULL_COLUMNS)
    )


def feature_rows(downloads: DataFrame, setup: DataFrame) -> DataFrame:
    """The days and features of :func:`training_rows`, without the targets, straight from the downloads.

    Features read only closes. The open, high and low merely decide whether a day has targets, and so a row, by being
    there and by being zero or not. That is all of them that goes through the shuffles.
    """
    marks = {
        price: (finite_or_null(col(price)) != 0).cast("double")
        for price in PRICE_COLUMNS
        if price != "close_price"
    }
    aligned = align_series(
        routed_bars(downloads.withColumns(marks), setup), setup, TRAINING_FIELDS
    )
    return training_rows(aligned).select(*SERIES_DAY_KEY, *FEATURES)


def with_flow_features(
    aligned: DataFrame, flows: DataFrame, setup: DataFrame
) -> DataFrame:
    """Add the five features of the series' cross-border link. Flows on days without a price row are lost.

    Net flow is carried forward but turnover is not, so the net's share of turnover is 0 on carried days.
    """
    turnover = col("total_southbound_buy") + col("total_southbound_sell")
    flow = struct(
        "trade_date",
        col("southbound_net").alias("reported_net"),
        turnover.alias("turnover"),
    )
    fields = ("trade_date", "reported_net", "turnover")
    # A link's flows travel to its series as one row, so that the much wider price rows can stay where they are.
    packed = flows.groupBy("link_id").agg(collect_list(flow).alias("flows"))
    packed = packed.select("link_id", *(f"flows.{field}" for field in fields))
    handed = salted_lookup(
        setup.select("series_id", "link_id"), packed, "link_id", salt_from="series_id"
    )
    n_series = setup.count()
    daily = repartition_by_series(handed, n_series).select(
        "series_id", inline(arrays_zip(*fields))
    )
    days = date_window("series_id")
    net = col("southbound_net")
    known = repartition_by_series(aligned, n_series).join(
        setup.select("series_id"), "series_id", "left_semi"
    )
    return (
        repartition_by_series(
            known.join(daily.hint("merge"), list(SERIES_DAY_KEY), "left"), n_series
        )
        .withColumn("southbound_net", zero_if_null(forward_fill("reported_net", days)))
        .withColumns(
            {
                "southbound_net_pct": ratio_or_zero(net, col("turnover")),
                "southbound_net_5d_avg": moving_average(net, days, MEAN_WINDOW_ROWS),
                "southbound_flow_momentum": net - lag(net).over(days),
                "southbound_direction": signum(net).cast("int"),
            }
        )
        .drop("reported_net", "turnover")
    )


def build_flow_training_rows(
    aligned: DataFrame, flows: DataFrame, setup: DataFrame
) -> DataFrame:
    """The second feature set: same-day price and flow features, with targets measured from the previous close.

    Only series with all six roles take part. The same-day return gives the direction away, so pass the result
    through :func:`with_previous_features` before training on it.
    """
    complete = aligned.filter(all_of(map(col, ROLE_FLAGS)))
    targets = _build_target_columns(
        col, lag("idx_close").over(date_window("series_id"))
    )
    return (
        _with_price_features(with_flow_features(complete, flows, setup), targets)
        .withColumn("day_of_week", weekday("trade_date"))
        .select(*SERIES_DAY_KEY, *FEATURES, *FLOW_FEATURES, *TARGET_COLUMNS.values())
        .dropna(subset=_REQUIRED_NON_NULL_COLUMNS)
    )


def with_lagged_features(flow_rows: DataFrame) -> DataFrame:
    """Replace every feature but the weekday by that of the row before. Each series' first row drops out."""
    days = date_window("series_id")
    lagged = [
        feature for feature in FEATURES + FLOW_FEATURES if feature != "day_of_week"
    ]
    return flow_rows.withColumns(
        {feature: lag(feature).over(days) for feature in lagged}
    ).dropna()
