"""Deduplication, partitioning and join helpers that tolerate key skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, pmod, struct, xxhash64

from dawncast.sources.buckets import bucket_count

# Three years of data for this many series is about 250,000 rows, which a task can pivot and sort in memory.
SERIES_PER_TASK = 320
# With fewer series than this, task startup overhead exceeds the processing time.
_MIN_SERIES_PER_TASK = 16


def deduplicate_by_version(
    rows: DataFrame, keys: Sequence[str], version_column: str
) -> DataFrame:
    """Keep the row with the highest ``version_column`` per key. Rows with the same key and version must be identical.

    Aggregating each column separately keeps this a hash aggregate, which removes duplicates before the shuffle.
    """
    value_columns = [column for column in rows.columns if column not in keys]
    return rows.groupBy(*keys).agg(
        *(max_by(column, version_column).alias(column) for column in value_columns)
    )


def get_last_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last whole row per key, ordered by ``order_by``. Each task shuffles at most one row per key."""
    value_columns = [column for column in rows.columns if column not in keys]
    last_row = max_by(struct(*value_columns), struct(*order_by))
    return rows.groupBy(*keys).agg(last_row.alias("winner")).select(*keys, "winner.*")


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into the full shuffle partition count, before work that is expensive for its input size.

    Adaptive query execution (AQE) would otherwise coalesce the small partitions into a few long-running tasks.
    """
    return rows.repartition(get_shuffle_partitions(rows), *keys)


def series_partition_count(spark: SparkSession, n_series: int) -> int:
    """Return a partition count that bounds task size for ``n_series``, regardless of the shuffle partition setting.

    The count is a power of two, like a table's bucket count, so each task's series map to few buckets.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_series / _MIN_SERIES_PER_TASK
    )
    return bucket_count(max(n_series / SERIES_PER_TASK, parallelism))


def repartition_by_series(rows: DataFrame, n_series: int) -> DataFrame:
    """Repartition by series into :func:`series_partition_count` partitions."""
    return rows.repartition(
        series_partition_count(rows.sparkSession, n_series), "series_id"
    )


def salted_lookup(
    left: DataFrame, lookup: DataFrame, key: str, salt_from: str
) -> DataFrame:
    """Left-join wide ``lookup`` rows, unique per ``key``, onto narrow ``left`` rows that may be heavily skewed.

    AQE detects skew from a join's input size, so it misses keys with small input but large output. The left side
    is salted instead, and each lookup row is replicated only for the salts that occur with its key: a rare key is
    shuffled once, while a hot key is copied to every partition.
    """
    salted = left.withColumn(
        "salt", pmod(xxhash64(salt_from), lit(get_shuffle_partitions(left)))
    )
    replicated = lookup.join(
        salted.select(key, "salt").distinct().hint("shuffle_hash"), key
    )
    # Repartition explicitly: under enable_copartitioned_joins, all replicas of a key would otherwise stay in one task.
    salted = salted.repartition(key, "salt")
    replicated = replicated.repartition(key, "salt")
    return (
        salted.hint("shuffle_hash").join(replicated, [key, "salt"], "left").drop("salt")
    )
