"""Sequence packing in which each seed queries all shards for its best unused neighbours in the whole corpus.

Several streams of windows, called lanes, are filled in parallel. At each step, every lane sends its seed's terms to all
shards. Each shard retrieves its top unused documents from its inverted index, and the results are merged by lane.
A lane claims enough candidates to fill its window. Conflicting claims are resolved by highest score, and the other
lanes fall back to their next candidates or query again in the next step, so a better neighbour is never skipped.

Every seed is scored against every unused document that shares a term with it. The cost is therefore quadratic in corpus
size, which suits a curated dataset but not a web crawl.
"""

from functools import partial
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    shiftleft,
    struct,
    substring,
    when,
    xxhash64,
)

from dawncast.llm.batches import (
    expand_ranges,
    lengths_to_offsets,
    offsets_to_segment_ids,
    pack_binary,
    run_offsets,
    splitmix64_mix,
    to_numpy,
    unpack_binary,
)
from dawncast.llm.packing import Shard, map_shards
from dawncast.llm.tokenizing import TokenIds
from dawncast.session import materialize

# Candidates retrieved per lane, and claim rounds, in each step. Both only serve to reduce the number of steps.
_CANDIDATES_PER_STEP = 32
_CLAIMS_PER_STEP = 4

# ``row`` is a surrogate key, unique even if document ids are not. Its upper 32 bits hold the shard number.
_DOCUMENT_SCHEMA = "shard long, row long, doc_id long, doc_tokens long, terms binary, weights binary, ids binary"
_CANDIDATE_SCHEMA = (
    "lane long, room long, row long, doc_tokens long, score float, lot long"
)


def pack_across_shards(
    docs: DataFrame,
    tokenizer_path: str | Path,
    window: int,
    end_id: int,
    n_lanes: int = 256,
    shard_tokens: int = 3_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return pieces as in :func:`dawncast.llm.packing.pack_by_retrieval`, plus the ``step`` that assigned each.

    No document assigned in a later step scores higher against a window's seed than those in the window. The upper 32
    bits of a sequence id hold the lane number. Only a lane's last window can be partly filled, so a larger ``n_lanes``
    means fewer steps but more padding. The output does not depend on input partitioning.

    Every row is packed, including duplicates and null ids. Null or empty text becomes just ``end_id``, and long text
    spans consecutive sequences. Each lane breaks score ties in its own deterministic order, so lanes do not contend
    for the same copy of a duplicated text. Other columns are ignored, and empty input gives an empty result.
    """
    if min(window, n_lanes, shard_tokens) < 1:
        raise ValueError("window, n_lanes and shard_tokens must be positive.")
    vectorize = partial(_vectorize_documents, end_id=end_id)
    vectorized = map_shards(
        docs,
        vectorize,
        _DOCUMENT_SCHEMA,
        tokenizer_path,
        shard_tokens,
        None,
        id_col,
        text_col,
    )
    documents = materialize(vectorized)
    n_documents, last_shard = documents.agg(F.count("*"), F.max("shard")).first()

    assigned = materialize(_select_initial_seeds(documents, n_lanes))
    steps = count(1)
    while assigned.count() < n_documents:
        seeds = _get_open_windows(assigned, window).join(
            documents.select("row", "terms"), "row"
        )
        shard = explode(sequence(lit(0).cast("long"), lit(last_shard))).alias("shard")
        queries = seeds.select(shard, "lane", "room", col("terms").alias("query"))
        unused = documents.drop("doc_id", "ids").join(
            assigned.select("row"), "row", "left_anti"
        )
        cogrouped = unused.groupBy("shard").cogroup(queries.groupBy("shard"))
        newly_assigned = _assign_candidates(
            cogrouped.applyInArrow(_retrieve_candidates, _CANDIDATE_SCHEMA)
        ).withColumn("step", lit(next(steps)))
        assigned = materialize(assigned.unionByName(newly_assigned))
    return _pieces(assigned, documents, window)


def _vectorize_documents(shard: Shard, end_id: int) -> pa.Table:
    """Return one row per document with its token ids, distinct terms and their BM25 weights."""
    postings = shard.postings
    n_documents = len(shard.doc_ids)
    doc_order = np.argsort(postings.documents, kind="stable")
    offsets = lengths_to_offsets(np.bincount(postings.documents, minlength=n_documents))
    tokens = TokenIds(shard.tokens.ids.astype("<u4"), shard.tokens.offsets).ended_by(
        end_id
    )
    return pa.table(
        {
            "shard": np.full(n_documents, shard.number),
            "row": (shard.number << 32) + np.arange(n_documents),
            "doc_id": shard.doc_ids,
            "doc_tokens": np.diff(tokens.offsets),
            "terms": pack_binary(
                np.repeat(postings.terms, postings.list_sizes).take(doc_order), offsets
            ),
            "weights": pack_binary(
                postings.weights(shard.totals).take(doc_order), offsets
            ),
            "ids": pack_binary(*tokens),
        }
    )


def _select_initial_seeds(documents: DataFrame, n_lanes: int) -> DataFrame:
    """Seed each lane with a document sampled by hash."""
    sort_keys = (xxhash64("row"), "row")
    lane = (
        row_number().over(Window.partitionBy("step").orderBy(*sort_keys)).cast("long")
        - 1
    )
    seeds = documents.select("row", "doc_tokens").orderBy(*sort_keys).limit(n_lanes)
    return seeds.withColumns(
        {"step": lit(0), "rank": lit(1), "is_seed": lit(True)}
    ).withColumn("lane", lane)


def _get_open_windows(assigned: DataFrame, window: int) -> DataFrame:
    """Return each lane's seed ``row`` and free capacity, ``room``. A full window reports 1 to fetch one new seed."""
    seed = max_by("row", when(col("is_seed"), col("step")))
    capacity = greatest(pmod(-F.sum("doc_tokens"), lit(window)), lit(1))
    return assigned.groupBy("lane").agg(seed.alias("row"), capacity.alias("room"))


def _retrieve_candidates(unused: pa.Table, questions: pa.Table) -> pa.Table:
    """Return a shard's top unused documents for each lane by highest ``score``, breaking ties by lowest ``lot``."""
    row_ids, (terms, offsets) = to_numpy(unused["row"]), unpack_binary(
        unused["terms"].combine_chunks(), "<i8"
    )
    term_order = np.argsort(terms)
    doc_indices = offsets_to_segment_ids(offsets).take(term_order)
    weights = unpack_binary(unused["weights"].combine_chunks(), "<f4")[0][term_order]
    posting_offsets = run_offsets(terms.take(term_order))
    vocabulary = np.append(
        terms.take(term_order.take(posting_offsets[:-1])), np.iinfo(np.int64).max
    )
    doc_freqs = np.diff(posting_offsets)

    lanes, (query_terms, query_offsets) = to_numpy(questions["lane"]), unpack_binary(
        questions["query"].combine_chunks(), "<i8"
    )
    candidates = []
    for salt, (start, end) in zip(
        splitmix64_mix(lanes.astype(np.uint64)), pairwise(query_offsets)
    ):
        term_indices = vocabulary.searchsorted(query_terms[start:end])
        term_indices = term_indices[
            vocabulary.take(term_indices) == query_terms[start:end]
        ]
        postings = expand_ranges(
            posting_offsets.take(term_indices), doc_freqs.take(term_indices)
        )
        scores = np.bincount(
            doc_indices.take(postings), weights.take(postings), len(row_ids)
        ).astype(np.float32)
        tiebreakers = splitmix64_mix(row_ids.view(np.uint64) ^ salt).view(np.int64)
        top_indices = np.lexsort((tiebreakers, -scores))[:_CANDIDATES_PER_STEP]
        candidates.append(
            (top_indices, scores.take(top_indices), tiebreakers.take(top_indices))
        )
    top_indices, scores, tiebreakers = map(np.concatenate, zip(*candidates))
    query_indices = np.repeat(
        np.arange(len(lanes)), min(len(row_ids), _CANDIDATES_PER_STEP)
    )
    query_columns = {
        name: questions[name].take(query_indices) for name in ("lane", "room")
    }
    doc_columns = {
        name: unused[name].take(top_indices) for name in ("row", "doc_tokens")
    }
    return pa.table(query_columns | doc_columns | {"score": scores, "lot": tiebreakers})


def _assign_candidates(candidates: DataFrame) -> DataFrame:
    """Assign candidates to lanes. The document that reaches the end of a window becomes the lane's next seed.

    A lane only claims documents it would still need if all its claims succeeded, so assignments are never rolled back.
    """
    by_lane = Window.partitionBy("lane").orderBy(desc("score"), "lot")
    by_document = Window.partitionBy("row")
    # Each shard returns only its top k, so the merged ranking may be incomplete beyond rank k.
    candidates = candidates.withColumn("rank", row_number().over(by_lane)).filter(
        col("rank") <= _CANDIDATES_PER_STEP
    )
    candidates = candidates.withColumn("owner", lit(None).cast("long"))
    is_available = isnull("owner") | (col("owner") == col("lane"))
    preceding_rows = by_lane.rowsBetween(Window.unboundedPreceding, -1)
    preceding_tokens = F.sum(when(is_available, col("doc_tokens"))).over(preceding_rows)
    claim = when(col("ahead") < col("room"), struct("score", "lot", "lane"))
    for _ in range(_CLAIMS_PER_STEP):
        candidates = candidates.withColumn("ahead", coalesce(preceding_tokens, lit(0)))
        candidates = candidates.withColumn(
            "owner", coalesce("owner", F.max(claim).over(by_document)["lane"])
        )
    is_seed = (col("ahead") + col("doc_tokens") >= col("room")).alias("is_seed")
    return candidates.filter(col("owner") == col("lane")).select(
        "row", "doc_tokens", "rank", is_seed, "lane"
    )


def _pieces(assigned: DataFrame, documents: DataFrame, window: int) -> DataFrame:
    """Split each lane's documents at window boundaries."""
    doc_end = F.sum("doc_tokens").over(
        Window.partitionBy("lane").orderBy("step", "rank")
    )
    spans = assigned.withColumn("end", doc_end).join(
        documents.select("row", "doc_id", "ids"), "row"
    )
    doc_start = col("end") - col("doc_tokens")
    window_starts = sequence(
        doc_start - doc_start % window, col("end") - 1, lit(window).cast("long")
    )
    piece_start = greatest(doc_start, col("edge"))
    piece_end = least(col("end"), col("edge") + window)
    offset_in_doc = piece_start - doc_start
    length = piece_end - piece_start
    return spans.withColumn("edge", explode(window_starts)).select(
        "doc_id",
        offset_in_doc.alias("start"),
        length.alias("length"),
        "doc_tokens",
        (shiftleft("lane", 32) + (col("edge") / window).cast("long")).alias(
            "sequence_id"
        ),
        (piece_start - col("edge")).alias("offset"),
        substring(
            "ids", (4 * offset_in_doc + 1).cast("int"), (4 * length).cast("int")
        ).alias("ids"),
        "step",
    )
