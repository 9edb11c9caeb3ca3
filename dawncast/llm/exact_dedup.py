"""Exact deduplication against a history of previously seen texts.

The history is a table of shards. Each shard is a minimal perfect hash over its distinct digests, with slots that store
the full digest and the canonical document id. A lookup takes one probe and a comparison of all 32 bytes, without
sorting the history or exploding it into rows. Texts not found in the history are deduplicated against each other.
"""

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from dawncast.llm.batches import slice_batches, pack_binary, to_numpy, unpack_binary
from dawncast.llm.frames import (
    document_key,
    select_kept_documents,
    skewed_join,
    select_id_and_text,
)
from dawncast.llm.perfect_hash import PerfectHash
from dawncast.session import materialize

HISTORY_SCHEMA = (
    "shard long, n_shards long, level_words array<long>, words binary, slots binary"
)

_SLOT_DTYPE = np.dtype(
    [("digest", "<u8", 4), ("winner", "<i8"), ("winner_is_null", "?")]
)
_DIGESTS_PER_SHARD = 1 << 17
_MIN_SHARDS = 64


def build_history(
    docs: DataFrame,
    earlier: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Build a history of all texts in ``docs`` and the ``earlier`` history, suitable for writing to storage.

    Texts already in ``earlier`` keep their canonical ids.
    """
    entries = _select_canonical_ids(
        _aggregate_by_digest(_compute_digests(docs, id_col, text_col))
    )
    if earlier is not None:
        existing_entries = earlier.select("slots").mapInArrow(
            _read_slots, "digest binary, winner long"
        )
        entries = existing_entries.unionByName(
            entries.join(existing_entries, "digest", "left_anti")
        )
    return _index(materialize(entries))


def find_exact_duplicates(
    docs: DataFrame,
    history: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, text ``digest`` and ``document`` key for each row.

    Texts are duplicates if they are identical after ASCII lowercasing. Rows whose text is in ``history`` are never
    kept, and their ``keep_id`` is the canonical id stored there. In every other duplicate group, the row with the
    largest id is kept. ``group_size`` is the number of rows in ``docs`` with that text. If no history is given, the
    input is split at the approximate median id, and the upper half, which takes precedence, is indexed as the history
    for the lower half. The split point does not affect the result.

    The output has one row per input row. Null text is treated as empty, and long text is not truncated. Null ids rank
    lowest. If rows tie on id, including fully duplicate rows, exactly one is kept. Other columns are ignored, and
    empty input gives an empty result.
    """
    hashed_docs = materialize(_compute_digests(docs, id_col, text_col))
    median_id = (
        hashed_docs.agg(percentile_approx("document.doc_id", 0.5)).first()[0]
        if history is None
        else None
    )
    hashed_docs = hashed_docs.withColumn(
        "indexed", coalesce(col("document.doc_id") >= lit(median_id), lit(False))
    )
    digest_stats = materialize(_aggregate_by_digest(hashed_docs, "indexed"))
    indexed = digest_stats.filter("indexed")
    probes = digest_stats.filter(~col("indexed")).drop("indexed")
    if history is None:
        history = _index(_select_canonical_ids(indexed))

    # A probe is grouped with indexed rows of the same text only if the history lookup finds a match.
    lookups = _lookup_history(probes, history).withColumn("indexed", lit(False))
    lookups = lookups.unionByName(
        indexed.withColumns({"is_member": lit(True), "winner": col("best_id")})
    )
    decisions = lookups.select(
        "digest",
        "indexed",
        when(col("is_member"), col("winner"))
        .otherwise(col("best_id"))
        .alias("keep_id"),
        F.sum("count")
        .over(Window.partitionBy("digest", "is_member"))
        .alias("group_size"),
        when(col("indexed") | ~col("is_member"), col("best_row")).alias("kept_row"),
    )
    return skewed_join(
        hashed_docs, decisions, ["digest", "indexed"], sizes=digest_stats
    ).select(
        "document.doc_id",
        "keep_id",
        "group_size",
        col("row").eqNullSafe(col("kept_row")).alias("kept"),
        "digest",
        "document",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    history: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_exact_duplicates` marks as kept, with all their columns."""
    return select_kept_documents(
        docs, find_exact_duplicates(docs, history, id_col, text_col), id_col, text_col
    )


def _compute_digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            texts = to_numpy(pc.ascii_lower(batch["text"]).cast(pa.binary()))
            digests = pa.array(
                [hashlib.sha256(text).digest() for text in texts], pa.binary()
            )
            yield pa.record_batch({"document": batch["document"], "digest": digests})

    texts = select_id_and_text(
        docs,
        id_col,
        text_col,
        document_key(col(id_col), col(text_col)).alias("document"),
    )
    digests = texts.mapInArrow(
        hash_batches, "document struct<doc_id: long, digest: binary>, digest binary"
    )
    return digests.withColumn("row", monotonically_increasing_id())


def _aggregate_by_digest(hashed_docs: DataFrame, *keys: str) -> DataFrame:
    """Aggregate by digest and any extra ``keys``. Map-side aggregation combines duplicates before the shuffle."""
    best = F.max(struct("document", "row"))
    return hashed_docs.groupBy("digest", *keys).agg(
        count("*").alias("count"),
        best["document"]["doc_id"].alias("best_id"),
        best["row"].alias("best_row"),
    )


def _select_canonical_ids(digest_stats: DataFrame) -> DataFrame:
    return digest_stats.select("digest", col("best_id").alias("winner"))


def _shard_id(n_shards: int) -> Column:
    return pmod(xxhash64("digest"), lit(n_shards))


def _index(entries: DataFrame) -> DataFrame:
    n_shards = max(_MIN_SHARDS, entries.count() // _DIGESTS_PER_SHARD)

    def build_shard(shard: pa.Table) -> pa.Table:
        digests = _digests_to_keys(shard["digest"])
        perfect_hash = PerfectHash.build(digests)
        slot_idx = perfect_hash.slots(digests)
        slots = np.empty(len(digests), _SLOT_DTYPE)
        slots["digest"][slot_idx] = digests
        slots["winner"][slot_idx] = to_numpy(shard["winner"].fill_null(0))
        slots["winner_is_null"][slot_idx] = to_numpy(shard["winner"].is_null())
        row = {
            "shard": shard["shard"][0].as_py(),
            "n_shards": n_shards,
            "level_words": perfect_hash.level_words,
        }
        return pa.Table.from_pylist(
            [row | {"words": perfect_hash.words.tobytes(), "slots": slots.tobytes()}]
        )

    shards = entries.withColumn("shard", _shard_id(n_shards)).groupBy("shard")
    return materialize(shards.applyInArrow(build_shard, HISTORY_SCHEMA))


def _lookup_history(probes: DataFrame, history: DataFrame) -> DataFrame:
    """Look up distinct digests in the history, adding ``is_member`` and ``winner`` (the stored canonical id)."""
    first_shard = history.select("n_shards").first()
    n_shards = first_shard.n_shards if first_shard else _MIN_SHARDS
    # Replicate the shards when probes far outnumber history entries, so that each probe group fits in one task.
    n_replicas = 1 + probes.count() // (4 * n_shards * _DIGESTS_PER_SHARD)
    group_id = explode(
        sequence("shard", lit(n_shards * n_replicas - 1), lit(n_shards).cast("long"))
    )
    shards = history.select(group_id.alias("group"), "level_words", "words", "slots")
    keyed_probes = probes.withColumn("group", _shard_id(n_shards * n_replicas))
    schema = "digest binary, count long, best_id long, best_row long, is_member boolean, winner long"
    return (
        keyed_probes.groupBy("group")
        .cogroup(shards.groupBy("group"))
        .applyInArrow(_probe_shard, schema)
    )


def _probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
    digests = _digests_to_keys(probes["digest"])
    is_member = np.zeros(len(digests), bool)
    candidates = np.zeros(len(digests), _SLOT_DTYPE)
    for shard_row in shard.to_pylist():
        slot_idx = PerfectHash(
            np.frombuffer(shard_row["words"], "<u8"), shard_row["level_words"]
        ).slots(digests)
        candidates = np.frombuffer(shard_row["slots"], _SLOT_DTYPE)[slot_idx]
        is_member = (candidates["digest"] == digests).all(axis=1)
    canonical_ids = pa.array(
        candidates["winner"].copy(), mask=~is_member | candidates["winner_is_null"]
    )
    return (
        probes.drop_columns("group")
        .append_column("is_member", pa.array(is_member))
        .append_column("winner", canonical_ids)
    )


def _read_slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "slots"):
        slots = unpack_binary(batch["slots"], _SLOT_DTYPE)[0]
        digests = pack_binary(slots["digest"].flatten(), 4 * np.arange(len(slots) + 1))
        canonical_ids = pa.array(
            slots["winner"].copy(), mask=slots["winner_is_null"].copy()
        )
        yield pa.record_batch({"digest": digests, "winner": canonical_ids})


def _digests_to_keys(digests: pa.ChunkedArray) -> np.ndarray:
    return unpack_binary(digests.combine_chunks(), "<u8")[0].reshape(-1, 4)
