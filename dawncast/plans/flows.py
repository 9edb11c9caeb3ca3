"""Cross-border flows: ingestion, auditing and reconciliation of the vendor and exchange feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dawncast.jobs import ingest
from dawncast.market import DEFAULT_AS_OF
from dawncast.operators import flows
from dawncast.plans.inputs import Market
from dawncast.sources import flow_pages, tables
from dawncast.sources.exchange_payloads import parse_payloads
from dawncast.sources.store import Store


def ingest_reported_flows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the raw vendor pages as daily flows, per channel and in total."""
    return ingest.ingest_reported_flows(
        Store(spark, data_dir).read(tables.FLOW_PAGES), Store(spark, output_dir)
    )


def flow_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the vendor pages to retry and where each channel's pagination ends."""
    return flow_pages.audit_pages(
        flow_pages.parse_pages(Store(spark, data_dir).read(tables.FLOW_PAGES))
    )


def recent_flows(spark: SparkSession, data_dir: str, n_days: int = 5) -> DataFrame:
    """Return the latest ``n_days`` days of reported flows for each link."""
    return flows.get_latest_days(Market(spark, data_dir).reported_flows(), n_days)


def parse_exchange_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each exchange report into its southbound amounts or a rejection reason."""
    return parse_payloads(
        Store(spark, data_dir).read(tables.EXCHANGE_PAYLOADS)
    ).distinct()


def ingest_exchange_flows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date | None = None,
    end: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Ingest daily exchange flows for the weekdays from ``start`` (default: three years earlier) to ``end``."""
    market = Market(spark, data_dir, end)
    payloads_df = market.read(tables.EXCHANGE_PAYLOADS)
    return ingest.ingest_exchange_flows(
        payloads_df, Store(spark, output_dir), start or market.backfill_start, end
    )


def exchange_backfill_gaps(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """List the weekdays without a valid exchange report, so that a restarted backfill requests only those."""
    market = Market(spark, data_dir, as_of)
    links_df = (
        market.setup()
        .select("link_id")
        .union(market.read(tables.EXCHANGE_PAYLOADS).select("link_id"))
    )
    return flows.find_backfill_gaps(
        market.backfill_payloads(), links_df, market.backfill_start, as_of
    )


def flow_summary(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Summarise daily net flow per link, separately for each feed."""
    market = Market(spark, data_dir, as_of)
    reported_df = market.reported_flows().withColumn("feed", lit("reported"))
    exchange_df = market.exchange_flows().withColumn("feed", lit("exchange"))
    return flows.net_flow_summary(
        reported_df.unionByName(exchange_df, allowMissingColumns=True),
        ["feed", "link_id"],
    )


def flow_feed_reconciliation(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Reconcile daily net flow between the two feeds to find missing or mismatched values."""
    market = Market(spark, data_dir, as_of)
    return flows.reconcile(market.reported_flows(), market.exchange_flows())
