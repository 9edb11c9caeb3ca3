"""Parse a data vendor's paginated JSON history of cross-border flows, one raw page per row."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    max_by,
    posexplode_outer,
    sequence,
    size,
    some,
    substring,
    when,
)

from dawncast.functions.dates import parse_iso_date
from dawncast.functions.numeric import finite_or_null, zero_if_null
from dawncast.functions.rows import alias_columns
from dawncast.functions.strict_json import parse_document, cast_variant
from dawncast.market import CHANNEL_CODES
from dawncast.operators.relational import spread_by
from dawncast.session import ensure_min_parallelism

# Maps each amount column to its source field in a vendor record.
AMOUNT_FIELDS = {"buy": "BUY_AMT", "sell": "SELL_AMT", "net": "NET_DEAL_AMT"}

PAGE_KEY = ("link_id", "channel_code", "page_no")
# Records are read as strings and parsed individually, so a malformed record cannot invalidate its page.
_PAGE_SCHEMA = "struct<result struct<data array<string>>>"
_ANY_OBJECT_SCHEMA = "struct<result string>"
_RECORD_SCHEMA = "struct<TRADE_DATE variant, BUY_AMT variant, SELL_AMT variant, NET_DEAL_AMT variant>"
_PAGE_NUMBERS_PER_CHUNK = 1 << 15


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Parse southbound pages into ``records`` and a ``status`` of ``ok``, ``empty`` or ``broken``."""
    is_object = isnotnull("page") | isnotnull("other_object")
    status = (
        when(size("page.result.data") > 0, "ok")
        .when(is_object, "empty")
        .otherwise("broken")
    )
    return (
        ensure_min_parallelism(
            pages_df.filter(col("channel_code").isin(*CHANNEL_CODES.values()))
        )
        .withColumn("page", parse_document(col("body"), _PAGE_SCHEMA))
        .withColumn(
            "other_object",
            parse_document(when(isnull("page"), col("body")), _ANY_OBJECT_SCHEMA),
        )
        .select(
            *PAGE_KEY,
            "fetched_at",
            status.alias("status"),
            col("page.result.data").alias("records"),
        )
    )


def explode_page_records(parsed_df: DataFrame) -> DataFrame:
    """Explode pages into one row per record. A page without records yields one row with a null ``record_no``.

    ``trade_date`` is null unless the record's date field starts with a valid ISO date.
    """
    record = col("record")
    amounts = {
        name: finite_or_null(cast_variant(record[field], "double"))
        for name, field in AMOUNT_FIELDS.items()
    }
    trade_date = parse_iso_date(
        substring(cast_variant(record["TRADE_DATE"], "string"), 1, 10)
    )
    return (
        parsed_df.select(
            *PAGE_KEY,
            "fetched_at",
            "status",
            posexplode_outer("records").alias("record_no", "text"),
        )
        .withColumn("record", parse_document(col("text"), _RECORD_SCHEMA))
        .select(
            *PAGE_KEY,
            "fetched_at",
            "status",
            "record_no",
            trade_date.alias("trade_date"),
            *alias_columns(amounts),
        )
    )


def filter_malformed_pages(records_df: DataFrame) -> DataFrame:
    """Return the fetch attempts whose body is not a JSON object."""
    return (
        records_df.filter(col("status") == "broken")
        .select(*PAGE_KEY, "fetched_at")
        .distinct()
    )


def filter_undated_records(records_df: DataFrame) -> DataFrame:
    """Return the records with a missing or invalid trade date."""
    return (
        records_df.filter(isnotnull("record_no") & isnull("trade_date"))
        .drop("status", "trade_date")
        .distinct()
    )


def audit_pages(parsed_df: DataFrame) -> DataFrame:
    """Return one row per page number up to each channel's maximum, with the status of its best fetch attempt.

    ``reached`` indicates whether pagination reaches the page. Pagination stops at the first page that is not ``ok``.
    """
    channel_key = ["link_id", "channel_code"]
    is_ok = col("status") == "ok"
    is_empty = col("status") == "empty"
    attempts_df = (
        parsed_df.filter(col("page_no") > 0)
        .withColumn("records", size("records"))
        .distinct()
    )
    fetched_pages_df = attempts_df.groupBy(*PAGE_KEY).agg(
        count("*").alias("attempts"),
        when(some(is_ok), "ok")
        .when(some(is_empty), "empty")
        .otherwise("broken")
        .alias("status"),
        zero_if_null(max_by("records", when(is_ok, col("fetched_at")))).alias(
            "n_records"
        ),
    )
    # Fill the gap in page numbers before each fetched page. An outlier page number can create a huge gap, so
    # generate the numbers in chunks and repartition those across tasks.
    page_window = Window.partitionBy(*channel_key).orderBy("page_no")
    chunk_starts = sequence(
        zero_if_null(lag("page_no").over(page_window)) + 1,
        "page_no",
        lit(_PAGE_NUMBERS_PER_CHUNK),
    )
    chunk_end = col("first") + least(
        col("page_no") - col("first"), lit(_PAGE_NUMBERS_PER_CHUNK - 1)
    )
    n_preceding_ok = count_if(is_ok).over(
        page_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_fetched = col("number") == col("page_no")
    return (
        fetched_pages_df.withColumns(
            {"pieces": chunk_starts, "n_ok_below": n_preceding_ok}
        )
        .withColumn("first", explode("pieces"))
        .transform(spread_by, *channel_key, "first")
        .withColumn("number", explode(sequence("first", chunk_end)))
        .select(
            *channel_key,
            col("number").alias("page_no"),
            when(is_fetched, col("attempts")).otherwise(0).alias("attempts"),
            when(is_fetched, col("status")).otherwise("missing").alias("status"),
            when(is_fetched, col("n_records")).otherwise(0).alias("n_records"),
            (col("n_ok_below") == col("number") - 1).alias("reached"),
        )
    )
