"""Daily cross-border flows from the vendor and exchange feeds, in millions. The feeds are compared but never merged."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_format,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    row_number,
    sequence,
    some,
    stddev_samp,
    struct,
    when,
)

from dawncast.functions.dates import is_weekday, month_start
from dawncast.functions.numeric import zero_if_null, total
from dawncast.functions.windows import recency_rank, date_window
from dawncast.market import (
    CHANNEL_CODES,
    EXCHANGE_NAMES,
    FLOW_AMOUNTS,
    LINK_DAY_KEY,
    REQUEST_KEY,
)
from dawncast.operators.relational import get_last_row_per_key, spread_by

BACKFILL_DAYS = 1095

# Both feeds report two decimal places, so a smaller difference is rounding error.
MATCH_TOLERANCE = 0.005


def reported_flows(records: DataFrame) -> DataFrame:
    """Return the vendor's flows per link and date, by channel and in total. Net is as reported, never recomputed.

    Each channel is deduplicated to one whole record: the last one on the highest page of the latest fetch.
    """
    sort_key = struct("fetched_at", "page_no", "record_no")
    latest_records = [
        max_by(
            struct(*FLOW_AMOUNTS), when(col("channel_code") == code, sort_key)
        ).alias(channel)
        for channel, code in CHANNEL_CODES.items()
    ]
    by_channel = [
        col(channel)[amount].alias(f"{channel}_{amount}")
        for channel in CHANNEL_CODES
        for amount in FLOW_AMOUNTS
    ]
    totals = [
        total(zero_if_null(col(channel)[amount]) for channel in CHANNEL_CODES).alias(
            f"southbound_{amount}"
        )
        for amount in FLOW_AMOUNTS
    ]
    dated_records = records.filter(isnotnull("trade_date"))
    return (
        dated_records.groupBy(*LINK_DAY_KEY)
        .agg(*latest_records)
        .select(*LINK_DAY_KEY, *by_channel, *totals)
    )


def filter_weekday_requests(
    payloads: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Keep requests dated Monday to Friday, within the optional inclusive bounds ``start`` and ``end``."""
    request_date = col("request_date")
    requests = payloads.filter(is_weekday(request_date))
    requests = requests.filter(request_date >= start) if start else requests
    return requests.filter(request_date <= end) if end else requests


def filter_valid_reports(parsed: DataFrame) -> DataFrame:
    """Keep the parsed payloads with status ``ok``, which contain a day's amounts."""
    return parsed.filter(col("status") == "ok").drop("status")


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate valid reports per link and trade date, keeping the latest by fetch time, then request date."""
    return get_last_row_per_key(reports, LINK_DAY_KEY, ["fetched_at", "request_date"])


def with_exchange_totals(flows: DataFrame) -> DataFrame:
    """Add buy and sell totals across both exchanges, and the net as their difference."""
    buy, sell = (
        total(col(f"{name}_southbound_{side}") for name in EXCHANGE_NAMES)
        for side in ("buy", "sell")
    )
    return flows.withColumns(
        {
            "total_southbound_buy": buy,
            "total_southbound_sell": sell,
            "southbound_net": buy - sell,
        }
    )


def exchange_flows(parsed: DataFrame) -> DataFrame:
    """Return the exchange's flows per link and date. A later failed attempt never overwrites a valid report."""
    return with_exchange_totals(get_latest_reports(filter_valid_reports(parsed))).drop(
        "request_date", "fetched_at"
    )


def find_backfill_gaps(
    parsed: DataFrame, links: DataFrame, start: date, end: date
) -> DataFrame:
    """Return the weekdays from ``start`` through ``end`` on which each link has no valid report."""
    join_keys = ["link_id", "request_date"]
    attempts = (
        parsed.select(*REQUEST_KEY, "status")
        .distinct()
        .groupBy(join_keys)
        .agg(
            count("*").alias("attempts"),
            some(col("status") == "ok").alias("answered"),
            max_by("status", "fetched_at").alias("reason"),
        )
    )
    dates = explode(sequence(lit(start), lit(max(start, end))))
    distinct_links = spread_by(links.select("link_id").dropna().distinct(), "link_id")
    expected_requests = filter_weekday_requests(
        distinct_links.withColumn("request_date", dates), start, end
    )
    return (
        expected_requests.join(attempts, join_keys, "left")
        .filter(~col("answered").eqNullSafe(True))
        .select(
            *join_keys,
            date_format("request_date", "yyyyMMdd").alias("request_key"),
            zero_if_null(col("attempts")).alias("attempts"),
            coalesce("reason", lit("never_requested")).alias("reason"),
        )
    )


def _count_days_by_direction() -> list[Column]:
    net = col("southbound_net")
    return [
        count_if(net > 0).alias("inflow_days"),
        count_if(net < 0).alias("outflow_days"),
    ]


def net_flow_summary(flows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute summary statistics of daily net flow per key. A net of exactly 0 is neither an inflow nor an outflow."""
    return flows.groupBy(*keys).agg(
        count("*").alias("n_days"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        avg("southbound_net").alias("mean_net"),
        stddev_samp("southbound_net").alias("std_net"),
        F.max("southbound_net").alias("max_net"),
        F.min("southbound_net").alias("min_net"),
        *_count_days_by_direction(),
    )


def compute_monthly_totals(daily_reports: DataFrame) -> DataFrame:
    """Sum the daily reports from :func:`get_latest_reports` per link and calendar month."""
    return (
        with_exchange_totals(daily_reports)
        .groupBy("link_id", month_start("trade_date").alias("month_start"))
        .agg(
            count("*").alias("n_days"),
            F.sum("total_southbound_buy").alias("total_buy"),
            F.sum("total_southbound_sell").alias("total_sell"),
            F.sum("southbound_net").alias("total_net"),
            *_count_days_by_direction(),
        )
    )


def get_latest_days(flows: DataFrame, n_days: int) -> DataFrame:
    """Return the totals for each link's last ``n_days`` reported days, numbered from oldest to newest."""
    day_no = row_number().over(date_window("link_id")).alias("day_no")
    return (
        flows.withColumn("recency", recency_rank("link_id"))
        .filter(col("recency") <= n_days)
        .select(
            *LINK_DAY_KEY, day_no, *(f"southbound_{amount}" for amount in FLOW_AMOUNTS)
        )
    )


def reconcile(reported: DataFrame, exchange: DataFrame) -> DataFrame:
    """Compare the net flow of the two feeds for every link and date present in either."""
    difference = col("reported_net") - col("exchange_net")
    status = (
        when(isnull("exchange_net"), "only_reported")
        .when(isnull("reported_net"), "only_exchange")
        .when(col("difference") == 0, "match")
        .otherwise("differ")
    )
    return (
        reported.select(*LINK_DAY_KEY, col("southbound_net").alias("reported_net"))
        .join(
            exchange.select(*LINK_DAY_KEY, col("southbound_net").alias("exchange_net")),
            list(LINK_DAY_KEY),
            "full",
        )
        .withColumn(
            "difference",
            when(F.abs(difference) < MATCH_TOLERANCE, 0.0).otherwise(difference),
        )
        .withColumn("status", status)
    )
