"""Pack documents into fixed-length training sequences so that each sequence contains related texts.

Documents are tokenised once and sharded by group, such as language, and then by MinHash key, which co-locates similar
texts. Each shard gets a BM25 index, weighted by exact corpus-wide counts. The first document in a window is its seed:
it is used as a query to rank the shard's unused documents, and the top results fill the window. The document that
overflows is split, and becomes the seed of the window that starts with its remainder. Every window is full, except the
last one of each shard.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from dawncast.llm.batches import (
    expand_ranges,
    slice_batches,
    lengths_to_offsets,
    pack_binary,
    unpack_binary,
)
from dawncast.llm.bm25 import Postings, ShardIndex, TermExtractor
from dawncast.llm.counting import MESSAGE_SCHEMA, CounterBuckets
from dawncast.llm.frames import select_id_and_text
from dawncast.llm.memory import releasing_memory
from dawncast.llm.tokenizing import ChunkEncoder, TokenIds, library_encoder
from dawncast.session import materialize, cache_per_worker
from dawncast.sources.store import create_small_dataframe

# Ranking even the shortest document costs about as much as processing this many tokens.
_MIN_DOCUMENT_LOAD = 512
_MAX_HEAVY_KEYS = 50_000
_TOKENS_PER_BUCKET = 20_000_000
_TOKENIZED_SCHEMA = "doc_id long, group long, minhashes long, load long, ids binary"
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class Shard(NamedTuple):
    """A shard's documents sorted by id, with the corpus-wide ``totals`` for its postings' statistics."""

    number: int
    doc_ids: pa.ChunkedArray
    tokens: TokenIds
    postings: Postings
    totals: np.ndarray


def pack_by_retrieval(
    docs: DataFrame,
    tokenizer_path: str | Path,
    window: int,
    end_id: int,
    query_terms: int | None = None,
    shard_tokens: int | None = 3_000_000,
    group_col: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Append ``end_id`` to each document and split the documents into pieces that fill sequences of ``window`` tokens.

    Each piece has ``doc_id``, ``start`` (its token offset in the document), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` in that sequence and ``ids`` as little-endian uint32. Every token belongs to exactly one
    piece. A sequence id stores the shard number in its high 32 bits. The output is independent of input partitioning.

    A seed's query uses all its terms, or only the ``query_terms`` highest-weighted ones if set. Only the seed's own
    shard of about ``shard_tokens`` is searched, so a better neighbour in another shard is missed. The cost per document
    grows with the shard size; ``None`` uses a single shard, which is exact but must fit in one task. Each value of
    ``group_col`` that can fill a fifth of a shard gets dedicated shards. For an exact distributed search, see
    :func:`dawncast.llm.corpus_wide_packing.pack_across_shards`.

    Every row is packed, including duplicates and rows with a null id or group. A null or empty text produces only
    ``end_id``, and a long one spans consecutive sequences. Ties, such as for a seed without neighbours, are broken by
    ascending id, nulls last. Other columns are ignored, and empty input produces no pieces.
    """
    if any(
        size is not None and size < 1 for size in (window, query_terms, shard_tokens)
    ):
        raise ValueError("window, query_terms and shard_tokens must be positive.")

    def pack_shard(shard: Shard) -> pa.Table:
        lengths = (np.diff(shard.tokens.offsets) + 1).tolist()
        order = retrieval_order(
            ShardIndex(shard.postings, shard.totals), lengths, window, query_terms
        )
        ids, offsets = unpack_binary(
            pack_binary(*shard.tokens).take(order), shard.tokens.ids.dtype
        )
        stream = TokenIds(ids.astype("<u4"), offsets).ended_by(end_id)
        return _cut_into_pieces(
            shard.doc_ids.take(order), stream, window, first_sequence=shard.number << 32
        )

    return map_shards(
        docs,
        pack_shard,
        _PIECE_SCHEMA,
        tokenizer_path,
        shard_tokens,
        group_col,
        id_col,
        text_col,
    )


def map_shards(
    docs: DataFrame,
    shard_fn: Callable[[Shard], pa.Table],
    schema: str,
    tokenizer_path: str | Path,
    shard_tokens: int | None,
    group_col: str | None,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Tokenise and shard ``docs``, compute corpus-wide term counts, and apply ``shard_fn`` to each shard."""
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    extractor = TermExtractor(Tokenizer.from_str(tokenizer_json))
    get_extractor = cache_per_worker(spark, lambda: extractor)
    id_type = "<u2" if extractor.n_ids <= 1 << 16 else "<u4"
    encoder = cache_per_worker(
        spark, partial(library_encoder, tokenizer_json, in_bulk=True)
    )
    tokenize = partial(_tokenize, encoder=encoder, id_type=id_type)
    texts = select_id_and_text(
        docs,
        id_col,
        text_col,
        xxhash64(col(group_col) if group_col else lit(0)).alias("group"),
    )
    tokenized = materialize(texts.mapInArrow(tokenize, _TOKENIZED_SCHEMA))

    loads = materialize(
        tokenized.groupBy("group", "minhashes").agg(F.sum("load").alias("load"))
    )
    total_load = loads.agg(F.sum("load")).first()[0] or 1
    shards = (
        _assign_shards(tokenized, loads, total_load, shard_tokens)
        .select("shard", "doc_id", "ids")
        .groupBy("shard")
    )
    buckets = CounterBuckets(
        max(
            4 * int(spark.conf.get("spark.sql.shuffle.partitions")),
            total_load // _TOKENS_PER_BUCKET,
        )
    )

    def count_terms(shard_key: tuple, shard_docs: pa.Table) -> pa.Table:
        postings = get_extractor()(
            TokenIds(*unpack_binary(shard_docs["ids"].combine_chunks(), id_type))
        )
        return pa.table(buckets.messages(shard_key[0].as_py(), *postings.statistics()))

    def process_shard(
        shard_key: tuple, shard_docs: pa.Table, totals: pa.Table
    ) -> pa.Table:
        with releasing_memory():
            shard_docs = shard_docs.sort_by(
                [("doc_id", "ascending"), ("ids", "ascending")]
            )
            tokens = TokenIds(
                *unpack_binary(shard_docs["ids"].combine_chunks(), id_type)
            )
            postings = get_extractor()(tokens)
            counts = buckets.received(postings.statistics()[0], totals).ravel()
            return shard_fn(
                Shard(
                    shard_key[0].as_py(), shard_docs["doc_id"], tokens, postings, counts
                )
            )

    shard_counts = materialize(shards.applyInArrow(count_terms, MESSAGE_SCHEMA))
    totals = materialize(buckets.answers(shard_counts, buckets.totals(shard_counts)))
    return shards.cogroup(totals.groupBy("block")).applyInArrow(process_shard, schema)


def build_padded_sequences(pieces: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id``, with ``n_tokens``, ``doc_ids``, ``lengths`` and ``ids``.

    ``ids`` is padded to ``window`` with ``pad_id``, unless ``n_tokens`` is a power of two. Pieces are deduplicated,
    other columns are ignored, and empty input produces no sequences.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(array_distinct(parts).alias("parts"))
    sequences = sequences.withColumn(
        "n_tokens",
        aggregate(
            "parts.length", lit(0).cast("long"), lambda acc, length: acc + length
        ),
    )
    content = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    n_pads = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(window - col("n_tokens"))
        .cast("int")
    )
    padding = unhex(repeat(lit(pad_id.to_bytes(4, "little").hex()), n_pads))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
        concat(content, padding).alias("ids"),
    )


def retrieval_order(
    index: ShardIndex, lengths: list[int], window: int, query_terms: int | None = None
) -> list[int]:
    """Return the order in which a shard's documents are packed into windows."""
    penalties = np.zeros(index.n_documents)
    order, window_offset = [], 0
    for _ in lengths:
        if not window_offset:
            scores = penalties.copy()
        best = int(scores.argmax())
        scores[best] = penalties[best] = -np.inf
        starts_window = not window_offset or window_offset + lengths[best] > window
        window_offset = (window_offset + lengths[best]) % window
        if starts_window and window_offset:
            scores = index.scores(best, query_terms) + penalties
        order.append(best)
    return order


def _tokenize(
    batches: Iterable[pa.RecordBatch], encoder: Callable[[], ChunkEncoder], id_type: str
) -> Iterator[pa.RecordBatch]:
    with releasing_memory():
        for batch in slice_batches(batches, "text"):
            tokens = encoder()(batch["text"])
            sharding_cols = {
                "minhashes": _minhashes(tokens),
                "load": np.maximum(np.diff(tokens.offsets), _MIN_DOCUMENT_LOAD),
            }
            ids = pack_binary(tokens.ids.astype(id_type), tokens.offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "group": batch["group"],
                    **sharding_cols,
                    "ids": ids,
                }
            )


def _minhashes(tokens: TokenIds) -> np.ndarray:
    """Combine two MinHash values of each text's token bigrams into one key. Similar texts are likelier to share a key."""
    keys = np.zeros(len(tokens.offsets) - 1, np.int64)
    non_empty = np.flatnonzero(np.diff(tokens.offsets))
    previous_ids = np.roll(tokens.ids, 1)
    previous_ids[tokens.offsets[non_empty]] = 0
    hashes = previous_ids << 16 ^ tokens.ids
    for multiplier in (0x9E3779B1, 0x85EBCA6B):
        hashes = (hashes ^ (hashes >> 15)) * np.uint32(multiplier)
        keys[non_empty] = keys[non_empty] << 32 | np.minimum.reduceat(
            hashes, tokens.offsets[non_empty]
        )
    return keys


def _assign_shards(
    tokenized: DataFrame, loads: DataFrame, total_load: int, shard_tokens: int | None
) -> DataFrame:
    """Add a ``shard`` column that depends only on the data. ``loads`` holds the summed load per group and MinHash key.

    Only a fixed number of the heaviest groups and keys are broadcast. Any cut off by that limit accounts for at most
    1/50,000 of the total load.
    """
    if shard_tokens is None:
        return tokenized.withColumn("shard", col("group") * 0)

    def find_heavy_keys(df: DataFrame, shard_fraction: float) -> DataFrame:
        heavy_keys = df.filter(col("load") > shard_fraction * shard_tokens)
        return heavy_keys.orderBy(desc("load"), *df.columns).limit(_MAX_HEAVY_KEYS)

    large_groups = sorted(
        find_heavy_keys(
            loads.groupBy("group").agg(F.sum("load").alias("load")), 1 / 5
        ).collect()
    )
    n_shared_shards = max(
        math.ceil((total_load - sum(load for _, load in large_groups)) / shard_tokens),
        1,
    )
    shard_ranges, first_shard = [], n_shared_shards
    for group, load in large_groups:
        shard_ranges.append(
            {
                "group": group,
                "first": first_shard,
                "n_shards": math.ceil(load / shard_tokens),
            }
        )
        first_shard += shard_ranges[-1]["n_shards"]
    shard_ranges = create_small_dataframe(
        tokenized.sparkSession, shard_ranges, "group long, first long, n_shards long"
    )
    # Salt hot keys with the document id so that a large set of duplicates cannot skew one shard.
    hot_keys = find_heavy_keys(loads, 1 / 32).select(
        "group", "minhashes", lit(True).alias("is_crowd")
    )
    salted_hash = xxhash64("minhashes", when(col("is_crowd"), col("doc_id")))
    shard = coalesce("first", lit(0)) + pmod(
        salted_hash, coalesce("n_shards", lit(n_shared_shards))
    )
    joined = tokenized.join(broadcast(shard_ranges), "group", "left").join(
        broadcast(hot_keys), hot_keys.columns[:2], "left"
    )
    return joined.withColumn("shard", shard)


def _cut_into_pieces(
    doc_ids: pa.ChunkedArray, stream: TokenIds, window: int, first_sequence: int
) -> pa.Table:
    """Split concatenated documents into pieces at window boundaries."""
    doc_starts = stream.offsets[:-1]
    doc_ends = stream.offsets[1:]
    n_pieces = (doc_ends - 1) // window - doc_starts // window + 1
    doc_indices = np.repeat(np.arange(len(n_pieces)), n_pieces)
    sequences = expand_ranges(doc_starts // window, n_pieces)
    piece_starts = np.maximum(doc_starts[doc_indices], sequences * window)
    lengths = np.diff(piece_starts, append=doc_ends[-1])
    return pa.table(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": piece_starts - doc_starts[doc_indices],
            "length": lengths,
            "doc_tokens": (doc_ends - doc_starts)[doc_indices],
            "sequence_id": first_sequence + sequences,
            "offset": piece_starts % window,
            "ids": pack_binary(stream.ids, lengths_to_offsets(lengths)),
        }
    )
