"""Incremental deletes, upserts and compaction for a stored search index, without rereading unchanged documents.

Postings are physically deleted rather than tombstoned, so document frequencies and the mean document length stay
accurate, and every search returns the same results as it would after a full rebuild.
"""

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    collect_set,
    explode,
    xxhash64,
)

from dawncast.llm.batches import lengths_to_offsets, to_numpy
from dawncast.llm.frames import limit_arrow_batch_size
from dawncast.llm.ranked_search import (
    INDEX_SCHEMA,
    ShardContent,
    build_index,
    iter_shard_rows,
)
from dawncast.session import materialize

_BROADCAST_IDS = 200_000


def delete_documents(
    index: DataFrame, deletes_df: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Return the index without the documents whose ids are in ``deletes_df``. Only affected shards are decoded.

    Small sets of ids use a broadcast join, and large ones a shuffle join. Every indexed row with a matching id is
    deleted. Null, duplicate and unknown ids in ``deletes_df`` are ignored, as are its other columns. Shards that become
    empty are dropped.
    """
    limit_arrow_batch_size(index.sparkSession)
    # Hash collisions are harmless: shards with the same key just receive each other's ids to delete.
    keyed_index = index.withColumn("shard", xxhash64("doc_ids"))
    shard_doc_ids = keyed_index.select(
        "shard", explode(array_distinct("doc_ids")).alias("doc_id")
    )
    ids = deletes_df.select(col(id_col).cast("long").alias("doc_id")).distinct()
    shard_deletes = materialize(
        shard_doc_ids.join(ids, "doc_id")
        .groupBy("shard")
        .agg(collect_set("doc_id").alias("going"))
    )
    if (shard_deletes.agg(F.sum(F.size("going"))).first()[0] or 0) <= _BROADCAST_IDS:
        shard_deletes = broadcast(shard_deletes)
    unchanged = keyed_index.join(shard_deletes, "shard", "left_anti").drop("shard")
    return materialize(
        unchanged.unionByName(
            keyed_index.join(shard_deletes, "shard").mapInArrow(
                _delete_from_shards, INDEX_SCHEMA
            )
        )
    )


def upsert_documents(
    index: DataFrame, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Upsert ``docs`` into the index, replacing documents with matching ids and inserting those with new or null ids."""
    return delete_documents(index, docs, id_col).unionByName(
        build_index(docs, id_col=id_col, text_col=text_col)
    )


def merge_small_shards(index: DataFrame, shard_terms: int = 1_000_000) -> DataFrame:
    """Compact shards smaller than half of ``shard_terms`` into shards of about ``shard_terms``.

    Every query runs against every shard, so searches slow down as small inserts and deletes accumulate. A shard's size
    is its number of term occurrences plus its number of documents.
    """
    if shard_terms < 1:
        raise ValueError("shard_terms must be positive.")

    def compact_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_size = [], 0
        for shard in iter_shard_rows(batches):
            buffer.append(ShardContent.decoded(shard))
            buffered_size += shard["size"]
            if buffered_size >= 1.5 * shard_terms:
                yield _merged(buffer).encoded()
                buffer, buffered_size = [], 0
        if buffer:
            yield _merged(buffer).encoded()

    limit_arrow_batch_size(index.sparkSession)
    size = col("n_terms") + F.size("doc_ids")
    small_shards = index.filter(2 * size < shard_terms).withColumn("size", size)
    n_partitions = math.ceil(
        (small_shards.agg(F.sum("size")).first()[0] or 1) / shard_terms
    )
    merged = small_shards.repartition(n_partitions).mapInArrow(
        compact_partition, INDEX_SCHEMA
    )
    return materialize(index.filter(2 * size >= shard_terms).unionByName(merged))


def _delete_from_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in iter_shard_rows(batches):
        content = ShardContent.decoded(shard)
        keep_mask = ~to_numpy(
            pc.is_in(content.doc_ids, pa.array(shard["going"], pa.int64()))
        )
        if keep_mask.any():
            postings = np.flatnonzero(keep_mask[content.documents])
            used_terms, term_indices = np.unique(
                content.lists[postings], return_inverse=True
            )
            doc_indices = lengths_to_offsets(keep_mask)[content.documents[postings]]
            frequencies = content.frequencies[postings]
            doc_ids = content.doc_ids.filter(keep_mask)
            terms = content.terms.take(used_terms)
            yield ShardContent(
                doc_ids,
                content.lengths[keep_mask],
                terms,
                term_indices,
                doc_indices,
                frequencies,
            ).encoded()


def _merged(shards: Sequence[ShardContent]) -> ShardContent:
    doc_ids, lengths, terms, term_indices, doc_indices, frequencies = zip(*shards)

    def rebase_indices(
        indices: Sequence[np.ndarray], arrays: Sequence[pa.Array]
    ) -> np.ndarray:
        return np.concatenate(
            [
                local + offset
                for local, offset in zip(
                    indices, lengths_to_offsets(list(map(len, arrays)))
                )
            ]
        )

    vocabulary = pa.concat_arrays(terms).dictionary_encode()
    term_indices = to_numpy(vocabulary.indices)[rebase_indices(term_indices, terms)]
    doc_indices = rebase_indices(doc_indices, doc_ids)
    order = np.argsort(term_indices, kind="stable")
    postings = (
        term_indices[order],
        doc_indices[order],
        np.concatenate(frequencies)[order],
    )
    return ShardContent(
        pa.concat_arrays(doc_ids),
        np.concatenate(lengths),
        vocabulary.dictionary,
        *postings,
    )
