"""Constants shared by every job: roles, bar fields, features and targets.

A *series* is one index to forecast plus five context instruments. Each instrument fills a *role*.
"""

from datetime import date

# The default forecast date for jobs. It is never read from the system clock.
DEFAULT_AS_OF = date(2025, 6, 30)

HISTORY_YEARS = 3
SERVING_DAYS = 30

# The target index, two overseas indices, a currency, a volatility index and an overnight proxy fund.
ROLES = ("idx", "spx", "ndx", "usdcnh", "vix", "fxi")
CONTEXT_ROLES = ROLES[1:]

# Default closing prices for roles that are missing from a series.
FALLBACK_CLOSES = {"vix": 20.0, "fxi": 40.0}

# Maps each OHLCV field to its column in a bar table.
BAR_COLUMNS = {
    "open": "open_price",
    "high": "high_price",
    "low": "low_price",
    "close": "close_price",
    "volume": "volume",
}
PRICE_FIELDS = ("open", "high", "low", "close")
PRICE_COLUMNS = tuple(BAR_COLUMNS[field] for field in PRICE_FIELDS)

BAR_KEY = ("instrument_id", "trade_date")
SERIES_DAY_KEY = ("series_id", "trade_date")
LINK_DAY_KEY = ("link_id", "trade_date")
REQUEST_KEY = ("link_id", "request_date", "fetched_at")

# Southbound flows: vendor channel codes and exchange names, keyed by column prefix.
CHANNEL_CODES = {"sh": "002", "sz": "004"}
EXCHANGE_NAMES = {"sse": "SSE", "szse": "SZSE"}
FLOW_AMOUNTS = ("buy", "sell", "net")

# Input features, in the order the models expect.
FEATURES = (
    "idx_prev_close",
    "idx_change_pct",
    "idx_ema20",
    "idx_ma5",
    "idx_volatility",
    "spx_close",
    "spx_change_pct",
    "ndx_close",
    "ndx_change_pct",
    "usdcnh",
    "usdcnh_change_pct",
    "vix",
    "vix_change_pct",
    "fxi_close",
    "fxi_change_pct",
    "day_of_week",
)
FLOW_FEATURES = (
    "southbound_net",
    "southbound_net_pct",
    "southbound_net_5d_avg",
    "southbound_flow_momentum",
    "southbound_direction",
)

# Maps each role to the feature that holds its closing level.
LEVEL_FEATURES = {
    "idx": "idx_prev_close",
    "spx": "spx_close",
    "ndx": "ndx_close",
    "usdcnh": "usdcnh",
    "vix": "vix",
    "fxi": "fxi_close",
}

# Window sizes, in rows, for the exponential moving average, simple moving average and rolling volatility.
EMA_SPAN = 20
MEAN_WINDOW_ROWS = 5
VOLATILITY_WINDOW_ROWS = 10

# Maps each target to its label column in the training data.
TARGET_COLUMNS = {"high": "high_pct", "low": "low_pct", "direction": "direction"}
RANGE_TARGETS = ("high", "low")
