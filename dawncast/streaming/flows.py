"""Micro-batch handler for exchange flow reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from dawncast.functions.dates import month_start
from dawncast.operators.flows import (
    get_latest_reports,
    compute_monthly_totals,
    filter_valid_reports,
    filter_weekday_requests,
)
from dawncast.session import cached
from dawncast.sources.exchange_payloads import parse_payloads, filter_invalid_payloads
from dawncast.sources.ledger import add_revision, current_rows
from dawncast.sources.store import Store
from dawncast.sources.tables import FLOW_DAYS, FLOW_MONTHS, REJECTED_PAYLOADS


def update_flows(store: Store, payloads: DataFrame, batch_id: int) -> None:
    """Upsert valid reports into ``flow_days``, recompute the affected monthly totals, and log rejected payloads."""
    with cached(parse_payloads(filter_weekday_requests(payloads))) as parsed:
        store.replace_partitions(
            REJECTED_PAYLOADS,
            filter_invalid_payloads(parsed).withColumn("batch_id", lit(batch_id)),
        )
        new_reports = get_latest_reports(filter_valid_reports(parsed)).withColumn(
            "month_start", month_start("trade_date")
        )
        add_revision(store, FLOW_DAYS, new_reports)
        daily_flows = current_rows(
            store, FLOW_DAYS, new_reports.select("link_id", "month_start")
        )
        add_revision(store, FLOW_MONTHS, compute_monthly_totals(daily_flows))
