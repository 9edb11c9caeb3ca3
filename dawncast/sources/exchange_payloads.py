"""Parse the exchange's daily flow report: JSON wrapped in a script assignment, one raw response per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    element_at,
    exists,
    get,
    greatest,
    is_variant_null,
    lit,
    replace,
    rtrim,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from dawncast.functions.dates import parse_iso_date
from dawncast.functions.numeric import zero_if_null
from dawncast.functions.rows import pushdown_barrier
from dawncast.functions.strict_json import (
    has_type_mismatch,
    parse_document,
    cast_variant,
)
from dawncast.functions.text import parse_amount
from dawncast.market import EXCHANGE_NAMES, REQUEST_KEY
from dawncast.session import ensure_min_parallelism

# The script prefix before the JSON, the substring that identifies a southbound market, and each amount's row label.
SCRIPT_PREFIX = "tabData = "
SOUTHBOUND = "Southbound"
AMOUNT_LABELS = {"buy": "Buy Turnover", "sell": "Sell Turnover"}

AMOUNT_COLUMNS = tuple(
    f"{exchange}_southbound_{side}"
    for exchange in EXCHANGE_NAMES
    for side in AMOUNT_LABELS
)

_HTTP_OK = 200
_TABLE_SCHEMA = (
    "struct<schema array<array<string>>, tr array<struct<td array<array<variant>>>>>"
)
_ITEMS_SCHEMA = f"array<struct<date variant, market variant, content array<struct<table {_TABLE_SCHEMA}>>>>"


def _strip_script_wrapper(body: Column) -> Column:
    return rtrim(rtrim(replace(body, lit(SCRIPT_PREFIX)), lit(" \t\n\r\v\f")), lit(";"))


def _label_row_index(table: Column, side: str) -> Column:
    """Return an amount's 1-based row index from its label's position in the first schema row, or 0 if absent."""
    return array_position(get(table["schema"], 0), AMOUNT_LABELS[side]).cast("int")


def _turnover_table(item: Column) -> Column:
    """Return a struct of the item's market and its first table with both buy and sell labels."""
    tables = F.filter(
        item["content"]["table"],
        lambda t: (_label_row_index(t, "buy") > 0) & (_label_row_index(t, "sell") > 0),
    )
    return struct(
        cast_variant(item["market"], "string").alias("market"),
        get(tables, 0).alias("table"),
    )


def _has_southbound_amounts(entry: Column) -> Column:
    """Check whether the entry is a southbound market whose table has rows for both amount labels."""
    table = entry["table"]
    min_rows = greatest(*(_label_row_index(table, side) for side in AMOUNT_LABELS))
    return entry["market"].contains(SOUTHBOUND) & (size(table["tr"]) >= min_rows)


def _extract_exchange_amounts(entry: Column) -> Column:
    """Extract an entry's exchange and its buy and sell amounts.

    A row without ``td``, or a null or zero cell, yields 0. An unparseable cell yields null.
    """
    table, market = entry["table"], entry["market"]

    def extract_amount(side: str) -> Column:
        cells = element_at(table["tr"], _label_row_index(table, side))["td"]
        cell = get(get(cells, 0), 0)
        is_blank = (
            cells.isNull() | is_variant_null(cell) | (cast_variant(cell, "double") == 0)
        )
        return coalesce(parse_amount(cast_variant(cell, "string")), when(is_blank, 0.0))

    exchange = coalesce(
        *(
            when(market.contains(name), exchange)
            for exchange, name in EXCHANGE_NAMES.items()
        )
    )
    return struct(
        exchange.alias("exchange"),
        *(extract_amount(side).alias(side) for side in AMOUNT_LABELS),
    )


def parse_payloads(payloads_df: DataFrame) -> DataFrame:
    """Parse each payload into one row with a ``status`` of ``ok``, ``no_data``, ``broken`` or ``undated``.

    Only ``ok`` rows have a ``trade_date`` and amounts. The date comes from the last item, and later items overwrite
    earlier ones for the same exchange. Any unparseable amount marks the whole payload as ``broken``.
    """
    items, quotes = col("items"), col("quotes")
    is_http_ok = col("http_status").eqNullSafe(_HTTP_OK)
    has_invalid_market_type = exists(
        items, lambda item: has_type_mismatch(item["market"], "string")
    )
    has_invalid_amount = exists(
        quotes, lambda quote: quote["buy"].isNull() | quote["sell"].isNull()
    )
    trade_date = parse_iso_date(
        cast_variant(try_element_at(items, lit(-1))["date"], "string")
    )
    status = (
        when(~is_http_ok, "no_data")
        .when(items.isNull() | has_invalid_market_type | has_invalid_amount, "broken")
        .when(trade_date.isNull(), "undated")
        .otherwise("ok")
    )

    def get_last_amount(exchange: str, side: str) -> Column:
        exchange_quotes = F.filter(quotes, lambda quote: quote["exchange"] == exchange)
        return zero_if_null(try_element_at(exchange_quotes, lit(-1))[side]).alias(
            f"{exchange}_southbound_{side}"
        )

    amounts = [
        get_last_amount(exchange, side)
        for exchange in EXCHANGE_NAMES
        for side in AMOUNT_LABELS
    ]
    is_ok = col("status") == "ok"
    return (
        ensure_min_parallelism(payloads_df)
        .withColumn(
            "items",
            parse_document(
                when(is_http_ok, _strip_script_wrapper(col("body"))), _ITEMS_SCHEMA
            ),
        )
        .withColumn(
            "quotes",
            transform(
                F.filter(transform(items, _turnover_table), _has_southbound_amounts),
                _extract_exchange_amounts,
            ),
        )
        .select(
            *REQUEST_KEY,
            pushdown_barrier(
                status.alias("status"), trade_date.alias("trade_date"), *amounts
            ),
        )
        .withColumns(
            {
                column: when(is_ok, col(column))
                for column in ("trade_date", *AMOUNT_COLUMNS)
            }
        )
    )


def filter_invalid_payloads(parsed_df: DataFrame) -> DataFrame:
    """Return the distinct requests that produced no amounts, with their failure ``status``."""
    return (
        parsed_df.filter(col("status") != "ok")
        .select(*REQUEST_KEY, "status")
        .distinct()
    )
