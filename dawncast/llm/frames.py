"""DataFrame helpers shared by the corpus operators: column selection and skew-aware joins and grouping."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from dawncast.operators.relational import spread_by
from dawncast.session import materialize

_ROWS_PER_SALT = 256
_SALTED_KEYS = 50_000
_BROADCAST_KEYS = 200_000
_FEW_PARTS = 8

TILE_COLUMNS = ("low_part", "high_part")
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 12 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python for the rest of the session, unless a limit is already set.

    A running task holds several off-heap copies of its batch, and text batches reach Spark's default limit of 64 MB.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)


def select_id_and_text(
    docs: DataFrame, id_col: str, text_col: str, *extra_cols: Column
) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_cols``, avoiding name collisions with intermediate columns.

    Null text is replaced with an empty string.
    """
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(
        col(id_col).cast("long").alias("doc_id"),
        coalesce(col(text_col), lit("")).alias("text"),
        *extra_cols,
    )


def skewed_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    sizes: DataFrame | None = None,
    how: str = "left",
) -> DataFrame:
    """Join ``rows``, which may be arbitrarily skewed, to ``table``, which has one row per join key.

    ``sizes`` optionally provides a precomputed row ``count`` per key. Only the hottest keys are salted. Capping their
    number bounds the broadcast size, and no key beyond the cap can account for more than 1/50,000 of the rows.
    """
    keys = list(keys)
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = (
        (rows.groupBy(keys).count() if sizes is None else sizes)
        .filter(col("count") > _ROWS_PER_SALT)
        .orderBy(desc("count"), *keys)
        .limit(_SALTED_KEYS)
        .select(
            *keys,
            least(ceil(col("count") / _ROWS_PER_SALT), lit(n_partitions)).alias(
                "n_salts"
            ),
        )
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(broadcast(hot_keys), keys, "left")
            .withColumn("salt", salt)
            .drop("n_salts")
        )

    n_salts = coalesce("n_salts", lit(1))
    salted_rows = add_salt(rows, pmod(xxhash64(*rows.columns), n_salts))
    replicated_table = add_salt(table, explode(sequence(lit(0), n_salts - 1)))
    return salted_rows.join(replicated_table, [*keys, "salt"], how).drop("salt")


def in_tiles(
    rows: DataFrame,
    keys: Sequence[str],
    member: str,
    part_size: int,
    clique: Column | None = None,
    largest_part: Column | None = None,
) -> DataFrame:
    """Split groups into tiles for pairwise comparison, so that no task has to process an entire large group.

    A group larger than ``part_size`` is hashed into parts of about that size. Each pair of parts forms a tile,
    identified by ``low_part`` and ``high_part``, and each pair of members is compared in exactly one tile. A smaller
    group is a single tile. A tile's rows are contiguous within one partition and sorted by ``part`` and ``member``.

    Each member is replicated once per part. If ``largest_part`` is set, a group that would exceed eight parts uses
    larger parts instead, up to that size. Until that limit is reached, its output grows linearly with the group size.

    Members with the same non-null ``clique`` do not need to be compared. The largest clique in a large group gets
    dedicated parts that are paired only with parts outside the clique, so its cost is linear in its size.
    """
    keys = list(keys)
    clique = lit(None).cast("int") if clique is None else clique
    largest_clique = F.max(when(isnotnull("name"), struct("count", "name")))
    sizes = rows.groupBy(*keys, clique.alias("name")).count()
    sizes = sizes.groupBy(keys).agg(
        F.sum("count").alias("count"), largest_clique.alias("largest")
    )
    large_groups = materialize(sizes.filter(col("count") > part_size))
    if large_groups.count() <= _BROADCAST_KEYS:
        rows_with_sizes = rows.join(broadcast(large_groups), keys, "left")
    else:
        rows_with_sizes = skewed_join(rows, large_groups, keys, sizes=large_groups)

    def count_parts(n_members: Column) -> Column:
        n_base_parts = ceil(n_members / part_size)
        if largest_part is None:
            return n_base_parts
        return least(
            n_base_parts, greatest(ceil(n_members / largest_part), lit(_FEW_PARTS))
        )

    clique_size = coalesce("largest.count", lit(0))
    in_clique = clique == col("largest.name")
    n_clique_parts = count_parts(clique_size)
    n_other_parts = count_parts(coalesce("count", lit(1)) - clique_size)
    clique_part = when(
        in_clique, n_other_parts + pmod(xxhash64(member), n_clique_parts)
    )
    n_replicas = when(in_clique, n_other_parts).otherwise(
        n_other_parts + n_clique_parts
    )
    tiled = (
        rows_with_sizes.withColumn(
            "part", clique_part.otherwise(pmod(xxhash64(member), n_other_parts))
        )
        .withColumn(
            "partner", explode(when(n_replicas > 0, sequence(lit(0), n_replicas - 1)))
        )
        .withColumns(
            {
                "low_part": least("part", "partner"),
                "high_part": greatest("part", "partner"),
            }
        )
        .drop("count", "largest", "partner")
    )
    return spread_by(tiled, *keys, *TILE_COLUMNS).sortWithinPartitions(
        *keys, *TILE_COLUMNS, "part", member
    )


def document_key(doc_id: Column, text: Column) -> Column:
    """Build a composite key of id and text digest, which distinguishes documents with null or duplicate ids."""
    digest = unhex(sha2(coalesce(text, lit("")), 256))
    return struct(doc_id.cast("long").alias("doc_id"), digest.alias("digest"))


def select_kept_documents(
    docs: DataFrame, decisions: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Return one full row of ``docs`` for each :func:`document_key` that has at least one row marked ``kept``.

    ``decisions`` must contain the ``document`` key of every row. If the dropped and duplicate keys are few enough to
    broadcast, all other rows avoid a shuffle. Otherwise, all rows are shuffled once.
    """
    keyed = docs.select(
        document_key(col(id_col), col(text_col)).alias("document"),
        struct("*").alias("row"),
    )
    key_stats = decisions.groupBy("document").agg(
        bool_or("kept").alias("kept"), count("*").alias("count")
    )
    affected_keys = materialize(key_stats.filter(~col("kept") | (col("count") > 1)))
    dropped_keys, dup_keys = (
        affected_keys.filter(col("kept") == kept).select("document")
        for kept in (False, True)
    )

    def deduplicate(rows: DataFrame) -> DataFrame:
        return rows.groupBy("document").agg(any_value("row").alias("row"))

    n_affected_keys, n_dup_keys = affected_keys.agg(
        count("*"), count_if("kept")
    ).first()
    if n_affected_keys > _BROADCAST_KEYS:
        return (
            deduplicate(keyed)
            .join(dropped_keys, "document", "left_anti")
            .select("row.*")
        )
    rows = keyed.join(broadcast(affected_keys), "document", "left_anti")
    if n_dup_keys:
        rows = rows.union(
            deduplicate(keyed.join(broadcast(dup_keys), "document", "left_semi"))
        )
    return rows.select("row.*")
