"""Align each series' instruments to a common calendar.

Shared context instruments skew the join: one overseas index may be used by nearly every series. Each instrument's
bars are therefore packed into a single row, bounded in size by the calendar, and matched to its series with a salted
join. The bars are unpacked only after repartitioning by series, so the pivot, the forward fill and all downstream
windows and aggregations by series run without another shuffle.

Bars from :func:`routed_bars` are already salted and need only one more shuffle in total.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    every,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    log2,
    max_by,
    pmod,
    sequence,
    sort_array,
    struct,
    unix_date,
    when,
)

from dawncast.functions.compact import (
    compact_days,
    compact_doubles,
    expand_days,
    expand_doubles,
)
from dawncast.functions.numeric import all_of, zero_if_null
from dawncast.functions.rows import stack_cases
from dawncast.functions.windows import forward_fill, last_non_null_date, date_window
from dawncast.market import (
    BAR_COLUMNS,
    CONTEXT_ROLES,
    PRICE_COLUMNS,
    PRICE_FIELDS,
    ROLES,
    SERIES_DAY_KEY,
    FALLBACK_CLOSES,
)
from dawncast.operators.bars import (
    select_closes,
    deduplicate_bars,
    deduplicate_hot_instruments,
    value_columns,
)
from dawncast.operators.bundles import pack_downloads, unpack_downloads
from dawncast.operators.relational import (
    repartition_by_series,
    salted_lookup,
    series_partition_count,
)

RoleFields = Mapping[str, Sequence[str]]

ALL_FIELDS: RoleFields = dict.fromkeys(ROLES, tuple(BAR_COLUMNS))
CLOSE_FIELDS: RoleFields = dict.fromkeys(ROLES, ("close",))
TRAINING_FIELDS: RoleFields = {**CLOSE_FIELDS, "idx": PRICE_FIELDS}

# Boolean columns indicating whether a series has an instrument configured for each optional role.
ROLE_FLAGS = tuple(f"has_{role}" for role in FALLBACK_CLOSES)

# Number of series that share one replica of an instrument's bars in the salted join.
SERIES_PER_REPLICA = 256


def explode_series_roles(setup: DataFrame, *keep_cols: str) -> DataFrame:
    """Unpivot each series into six rows, one per ``role``. ``instrument_id`` is null for unused roles."""
    instruments = [col(f"{role}_id").alias(role) for role in ROLES]
    return setup.unpivot(
        ["series_id", *keep_cols], instruments, "role", "instrument_id"
    )


def role_coverage(bars: DataFrame, setup: DataFrame) -> DataFrame:
    """Return bar counts and a status (``ok``, ``empty`` or ``not_used``) per series and role."""
    instrument_stats = bars.groupBy("instrument_id").agg(
        count("*").alias("n_bars"),
        count_if(~all_of(map(isnotnull, PRICE_COLUMNS))).alias("n_incomplete"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )
    status = (
        when(isnull("instrument_id"), "not_used")
        .when(isnull("n_bars"), "empty")
        .otherwise("ok")
    )
    return (
        explode_series_roles(setup)
        .join(instrument_stats, "instrument_id", "left")
        .select(
            "series_id",
            "role",
            "instrument_id",
            zero_if_null(col("n_bars")).alias("n_bars"),
            zero_if_null(col("n_incomplete")).alias("n_incomplete"),
            "first_date",
            "last_date",
            status.alias("status"),
        )
    )


def rejected_series(bars: DataFrame, setup: DataFrame) -> DataFrame:
    """Return the series that cannot be aligned, with the ``empty_roles`` whose instruments have no bars."""
    empty_roles_df = role_coverage(bars, setup).filter(col("status") == "empty")
    return empty_roles_df.groupBy("series_id").agg(
        sort_array(collect_list("role")).alias("empty_roles")
    )


def bars_by_role(bars: DataFrame, setup: DataFrame) -> DataFrame:
    """Return one row per bar and distinct role of its instrument, regardless of how many series share it."""
    return bars.join(
        explode_series_roles(setup).select("instrument_id", "role").distinct(),
        "instrument_id",
    )


def _compute_replica_counts(roles_df: DataFrame) -> DataFrame:
    """Compute each instrument's replica count, ``n_copies``: a power of two, above 1 only if it is widely shared."""
    exponent = ceil(log2(ceil(count("*") / SERIES_PER_REPLICA)))
    return roles_df.groupBy("instrument_id").agg(
        F.pow(lit(2), exponent).cast("int").alias("n_copies")
    )


def _with_replica_number(roles_df: DataFrame) -> DataFrame:
    """Add the salt ``copy_no``, which assigns each series role to one replica of its instrument.

    The salt uses the same hash as the series partitioning, so each replica's joined rows go to only a few tasks and
    compress well in the shuffle.
    """
    salt = pmod(F.hash("series_id"), col("n_copies"))
    return (
        roles_df.join(_compute_replica_counts(roles_df), "instrument_id")
        .withColumn("copy_no", salt)
        .drop("n_copies")
    )


def routed_bars(downloads: DataFrame, setup: DataFrame) -> DataFrame:
    """Return the latest bars, salted and partitioned. Use the result only to align the series in ``setup``.

    A widely shared instrument's bars are replicated once per ``copy_no``. Each replica goes to a single task of
    bounded size, which deduplicates it, packs it and joins it to its series. Replica counts are broadcast only for
    widely shared instruments, of which there is at most one per ``SERIES_PER_REPLICA`` roles.

    Downloads are shuffled as packed bundles, which block predicate pushdown and column pruning. Pass only the dates
    and the price and volume columns that are needed.
    """
    n_partitions = series_partition_count(setup.sparkSession, setup.count())
    downloads = (
        deduplicate_hot_instruments(downloads) if n_partitions > 1 else downloads
    )
    replica_counts = _compute_replica_counts(explode_series_roles(setup)).filter(
        col("n_copies") > 1
    )
    salt = explode(sequence(lit(0), coalesce("n_copies", lit(1)) - 1))
    value_cols = value_columns(downloads)
    packed_df = pack_downloads(downloads, value_cols)
    replicated_df = packed_df.join(
        broadcast(replica_counts), "instrument_id", "left"
    ).withColumn("copy_no", salt)
    keys = history_keys(replicated_df)
    partitioned_df = replicated_df.drop("n_copies").repartition(n_partitions, *keys)
    return deduplicate_bars(
        unpack_downloads(partitioned_df, value_cols), [*keys, "trade_date"]
    )


def history_keys(bars: DataFrame) -> list[str]:
    """Return the key columns of a bar history: ``instrument_id``, plus ``copy_no`` if the bars are salted."""
    return [key for key in ("instrument_id", "copy_no") if key in bars.columns]


def _histories_by_series(
    bars: DataFrame, setup: DataFrame, field_roles: RoleFields, keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per series and configured role, partitioned by series, with its bars as parallel arrays.

    ``field_roles`` maps each field to the roles that use it. Other roles get an empty array to avoid shuffling unused
    data. With more tasks, fewer duplicates of a history share a shuffle block and block compression is less effective,
    so the arrays are compactly encoded before the shuffle.
    """
    value_cols = [
        col(BAR_COLUMNS.get(field, field)).alias(field) for field in field_roles
    ]
    doubles = [
        field
        for field, sql_type in bars.select(value_cols).dtypes
        if sql_type == "double"
    ]
    history = sort_array(
        collect_list(struct(unix_date("trade_date").alias("day"), *value_cols))
    )
    keys = history_keys(bars)
    histories = bars.groupBy(*keys).agg(
        compact_days(history["day"]).alias("day"),
        *(
            (
                compact_doubles(history[name]) if name in doubles else history[name]
            ).alias(name)
            for name in field_roles
        ),
    )
    flagged_df = setup.withColumns(
        {f"has_{role}": isnotnull(f"{role}_id") for role in FALLBACK_CLOSES}
    )
    roles_df = _with_replica_number(
        explode_series_roles(flagged_df, *ROLE_FLAGS, *keep_cols).filter(
            isnotnull("instrument_id")
        )
    )
    masked_cols = {
        field: when(col("role").isin(*roles), col(field))
        for field, roles in field_roles.items()
    }
    n_series = setup.count()
    if "copy_no" in keys:
        copartitioned_df = roles_df.repartition(
            series_partition_count(setup.sparkSession, n_series), *keys
        )
        joined_df = copartitioned_df.hint("shuffle_hash").join(histories, keys, "left")
    else:
        joined_df = salted_lookup(
            roles_df, histories, "instrument_id", salt_from="copy_no"
        )
    decoded_cols = {"day": expand_days(col("day"))} | {
        field: expand_doubles(col(field)) for field in doubles
    }
    partitioned_df = repartition_by_series(
        joined_df.withColumns(masked_cols), n_series
    ).withColumns(decoded_cols)
    return partitioned_df.withColumns(
        {field: coalesce(field, array()) for field in field_roles}
    )


def build_union_calendar(
    bars: DataFrame,
    setup: DataFrame,
    fields: RoleFields,
    reject_empty: bool = True,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per series and date on which any of its instruments has a bar, without forward filling.

    Columns are ``<role>_<field>`` for the given ``fields``, the :data:`ROLE_FLAGS` and ``idx_traded``. A field is
    a bar field or any other column of ``bars``. With ``reject_empty``, a series is dropped if any of its configured
    instruments has no bars. ``keep_cols`` lists the columns of ``setup`` to pass through.
    """
    field_names = sorted(
        {field for role_fields in fields.values() for field in role_fields}
    )
    field_roles = {
        field: [role for role, names in fields.items() if field in names]
        for field in field_names
    }
    histories = _histories_by_series(bars, setup, field_roles, keep_cols)
    if reject_empty:
        is_complete = every(isnotnull("day")).over(Window.partitionBy("series_id"))
        histories = histories.withColumn("complete", is_complete).filter("complete")

    is_role = {role: col(f"is_{role}") for role in ROLES}
    pivot_cols = [
        F.max(when(is_role[role], col(field))).alias(f"{role}_{field}")
        for role, role_fields in fields.items()
        for field in role_fields
    ]
    return (
        histories.withColumns({f"is_{role}": col("role") == role for role in ROLES})
        .select(
            "series_id",
            *ROLE_FLAGS,
            *keep_cols,
            *is_role.values(),
            inline(arrays_zip("day", *field_names)),
        )
        .withColumn("trade_date", date_from_unix_date("day"))
        .groupBy(*SERIES_DAY_KEY, *ROLE_FLAGS, *keep_cols)
        .agg(F.max(is_role["idx"]).alias("idx_traded"), *pivot_cols)
    )


def align_series(
    bars: DataFrame,
    setup: DataFrame,
    fields: RoleFields = ALL_FIELDS,
    traded_only: bool = False,
) -> DataFrame:
    """Align each series to the union of its instruments' calendars, forward filling each field independently.

    Rows start at the target's first close. Days on which only other roles traded repeat the target's
    previous bar; ``traded_only`` drops those days.
    """
    series_window = date_window("series_id")
    columns = [
        f"{role}_{field}"
        for role, role_fields in fields.items()
        for field in role_fields
    ]
    target_close = (
        col("idx_close") if traded_only else forward_fill("idx_close", series_window)
    )
    return (
        build_union_calendar(bars, setup, fields)
        .select(
            *SERIES_DAY_KEY,
            *(forward_fill(column, series_window).alias(column) for column in columns),
            *ROLE_FLAGS,
            target_close.isNotNull().alias("keep"),
        )
        .filter("keep")
        .drop("keep")
    )


def _forward_fill_dated_closes(calendar: DataFrame) -> DataFrame:
    """Forward fill each role's close and add its source date."""
    window = date_window("series_id")
    columns = []
    for role in ROLES:
        close = f"{role}_close"
        columns += [
            forward_fill(close, window).alias(close),
            last_non_null_date(close, window).alias(f"{role}_date"),
        ]
    return calendar.select(*SERIES_DAY_KEY, *columns)


def asof_join_context(bars: DataFrame, setup: DataFrame) -> DataFrame:
    """Backward as-of join each context role's latest close and its date to the days on which the target has a close."""
    filled_df = _forward_fill_dated_closes(
        build_union_calendar(
            select_closes(bars), setup, CLOSE_FIELDS, reject_empty=False
        )
    )
    context_cols = [
        f"{role}_{suffix}" for role in CONTEXT_ROLES for suffix in ("close", "date")
    ]
    return filled_df.filter(col("idx_date") == col("trade_date")).select(
        *SERIES_DAY_KEY, "idx_close", *context_cols
    )


def compute_staleness(bars: DataFrame, setup: DataFrame) -> DataFrame:
    """Compute how often the aligned close is forward filled and how stale it gets, per series and role."""
    age = datediff("trade_date", "source_date")
    # Rows filled from the same bar are consecutive, so grouping by source date identifies each run.
    fill_runs = (
        _forward_fill_dated_closes(build_union_calendar(bars, setup, CLOSE_FIELDS))
        .filter(isnotnull("idx_date"))
        .select(
            *SERIES_DAY_KEY,
            stack_cases(
                "role", {role: {"source_date": f"{role}_date"} for role in ROLES}
            ),
        )
        .filter(isnotnull("source_date"))
        .groupBy("series_id", "role", "source_date")
        .agg(
            count("*").alias("n_rows"),
            count_if(age > 0).alias("n_filled"),
            F.max(age).alias("age"),
        )
    )
    return fill_runs.groupBy("series_id", "role").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_filled").alias("n_filled"),
        F.max("n_filled").alias("longest_fill"),
        F.max("age").alias("max_age_days"),
        max_by("age", "source_date").alias("last_age_days"),
    )
