"""Exact top-k BM25 search using hybrid term- and document-at-a-time evaluation (Fontoura et al., 2011).

The index is a table of shards, each a compressed inverted index over a few megabytes of documents. Shards are built
within the input partitions, so postings are never shuffled. Queries are broadcast in blocks of bounded size.

Within a shard, a query's short posting lists are summed term-at-a-time into one accumulator per document. The
accumulators then act as a single iterator with exact bounds in a document-at-a-time traversal that skips through the
long posting lists (Turtle and Flood, 1995). Each task keeps one top-k heap per query across its shards, so the pruning
threshold keeps rising, and emits only those top-k results.
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial, reduce
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    monotonically_increasing_id,
    octet_length,
    row_number,
    spark_partition_id,
)

from dawncast.llm.batches import (
    to_list_array,
    expand_ranges,
    slice_batches,
    lengths_to_offsets,
    run_offsets,
    to_numpy,
)
from dawncast.llm.frames import limit_arrow_batch_size, select_id_and_text
from dawncast.llm.squeezing import (
    compress_ints,
    compress_words,
    decompress_ints,
    decompress_words,
)
from dawncast.llm.words import split_on_ascii_punctuation
from dawncast.session import materialize
from dawncast.sources.store import create_small_dataframe

INDEX_SCHEMA = (
    "n_documents long, n_terms long, doc_ids array<long>, lengths binary, "
    "terms binary, list_sizes binary, gaps binary, frequencies binary"
)
RANKING_SCHEMA = "item_id long, rank int, doc_id long, score long"

_QUERY_BLOCK_BYTES = 1 << 20


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, so scores and ties do not depend on summation order. Scores are in units of 1e-9."""

    k1_tenths: int = 12
    b_percent: int = 25

    @staticmethod
    def weight(doc_freq: int, n_documents: int) -> int:
        """Return a term's inverse document frequency, scaled by 1,000."""
        return math.floor(1000 * math.log((2 * n_documents + 2) / (2 * doc_freq + 1)))

    def damping(self, length: int, n_documents: int, n_terms: int) -> int:
        """Return the length-normalized k1 (the term frequency that yields half a term's weight), scaled by 1,000."""
        return self.k1_tenths * (
            100 - self.b_percent + self.b_percent * length * n_documents // n_terms
        )


def build_index(
    docs: DataFrame,
    shard_bytes: int = 6 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Build an inverted index over all documents, with one row per shard. The result can be saved as a table.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Shards store only raw counts,
    so the union of two indexes is a valid index of both inputs. ``shard_bytes`` does not affect search results.

    Every row is indexed as a document, including duplicates and rows with a null ID. Null or empty texts have no terms,
    and long texts are not truncated. Other columns are ignored. Empty input produces an empty index.
    """

    def index_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_index_shard, slice_batches(batches, "text", shard_bytes))

    return materialize(
        select_id_and_text(docs, id_col, text_col).mapInArrow(
            index_batches, INDEX_SCHEMA
        )
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    scoring: Bm25 = Bm25(),
    long_share: float = 1 / 16,
    id_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the top ``k`` documents with a positive score for each query.

    The output columns are ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``.

    Terms are weighted by their frequency in the query. Corpus statistics cover all documents with at least one term.
    A posting list is treated as long if its term occurs in more than a ``long_share`` fraction of those documents;
    this setting does not affect the result.

    Ties are broken by ascending ``doc_id``, nulls last. Every row of ``queries`` is ranked independently, including
    duplicates and rows with a null ID. Queries with no indexed terms, such as null queries, return no rows, and long
    queries are not truncated. Other columns are ignored. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    spark = index.sparkSession
    limit_arrow_batch_size(spark)
    n_shards, n_documents, n_terms = index.agg(
        count("*"), F.sum("n_documents"), F.sum("n_terms")
    ).first()
    rankings = [create_small_dataframe(spark, [], RANKING_SCHEMA)]
    for item_ids, texts in (
        _iter_query_blocks(select_id_and_text(queries, id_col, text_col))
        if n_documents
        else ()
    ):
        terms, parsed_queries = _parse_queries(texts)
        doc_freqs = _document_frequencies(index, terms)
        weights = np.array(
            [scoring.weight(doc_freq, n_documents) for doc_freq in doc_freqs.tolist()],
            np.int64,
        )
        is_long = doc_freqs > long_share * n_documents
        damping = partial(scoring.damping, n_documents=n_documents, n_terms=n_terms)
        query_plans = [
            _Query.of(*parsed_query, is_long) for parsed_query in parsed_queries
        ]
        block = spark.sparkContext.broadcast(
            _QueryBlock(item_ids, query_plans, terms, weights, damping)
        )
        candidates = index.mapInArrow(
            partial(_search_shards, block=block, k=k), f"query long, {RANKING_SCHEMA}"
        )
        rankings.append(materialize(_merge_top_k(candidates, k, n_shards)))
        block.destroy()
    return reduce(DataFrame.union, rankings)


class PostingCursor:
    """Cursor over a long posting list. ``documents`` is sorted and ends with a sentinel past the end of the shard."""

    def __init__(
        self,
        documents: Sequence[int],
        scores: Sequence[int],
        highest: int,
        query_freq: int,
    ):
        self._documents = documents
        self._scores = scores
        self._repeats = query_freq
        self._at = 0
        self.bound = highest * query_freq

    def skip_to(self, document: int) -> int:
        """Advance to the first posting at or after ``document`` and return its document index."""
        self._at = bisect_left(self._documents, document, self._at)
        return self._documents[self._at]

    def score(self) -> int:
        """Return the term's contribution to the current document's score."""
        return self._scores[self._at] * self._repeats


class ScoreAccumulators:
    """Iterator over the exact partial scores from the short posting lists, skipping documents that score too low."""

    def __init__(self, sums: np.ndarray, min_score: int):
        documents = np.flatnonzero(sums >= max(min_score, 1))
        self._documents = [*documents.tolist(), len(sums)]
        self._sums = [*sums[documents].tolist(), math.inf]
        self._at = 0

    def skip_to(self, document: int, min_score: int) -> int:
        """Advance to and return the first document at or after ``document`` with a partial score >= ``min_score``."""
        while self._documents[self._at] < document or self._sums[self._at] < min_score:
            self._at += 1
        return self._documents[self._at]


def rank_shard(
    sums: np.ndarray,
    cursors: Sequence[PostingCursor],
    tie_keys: Sequence[float],
    heap: list,
    k: int,
) -> None:
    """Update ``heap``, the top ``k`` (score, tie-break key) pairs, with a shard's positive-scoring documents.

    ``sums`` holds each document's partial score from the short posting lists; ``cursors`` iterate over the long ones.
    """
    cursors = sorted(cursors, key=lambda cursor: cursor.bound)
    prefix_bounds = [0, *accumulate(cursor.bound for cursor in cursors)]
    cursors_by_bound_desc = list(zip(cursors, prefix_bounds[1:]))[::-1]
    if len(heap) == k:
        threshold = heap[0][0]
    else:
        # Long posting lists can only increase a score, so the k-th largest partial score is a safe initial threshold.
        threshold = max(int(np.partition(sums, -k)[-k]) if len(sums) >= k else 0, 1)
    accumulators, document = ScoreAccumulators(sums, threshold - prefix_bounds[-1]), -1
    while True:
        # MaxScore pruning: a document with no partial score must appear in an essential list, because the
        # remaining lists cannot reach the threshold on their own.
        next_docs = (
            cursor.skip_to(document + 1)
            for cursor in cursors[bisect_left(prefix_bounds, threshold) - 1 :]
        )
        document = min(
            [
                accumulators.skip_to(document + 1, threshold - prefix_bounds[-1]),
                *next_docs,
            ]
        )
        if document == len(sums):
            return
        score = sums.item(document)
        for cursor, remaining_bound in cursors_by_bound_desc:
            if score + remaining_bound < threshold:
                break
            if cursor.skip_to(document) == document:
                score += cursor.score()
        if score >= threshold:
            (heapq.heappushpop if len(heap) == k else heapq.heappush)(
                heap, (score, tie_keys[document])
            )
            threshold = heap[0][0] if len(heap) == k else threshold


class ShardContent(NamedTuple):
    """A decoded shard: its documents, terms and postings, with postings sorted by ``lists`` and then ``documents``."""

    doc_ids: pa.Array
    lengths: np.ndarray
    terms: pa.Array
    lists: np.ndarray
    documents: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def decoded(cls, shard: dict) -> "ShardContent":
        """Decode a shard from an index row."""
        doc_ids = pa.array(shard["doc_ids"], pa.int64())
        sizes = decompress_ints(shard["list_sizes"])
        term_ids = np.repeat(np.arange(len(sizes)), sizes)
        documents = np.cumsum(decompress_ints(shard["gaps"])) % len(doc_ids)
        terms = decompress_words(shard["terms"])
        term_freqs = decompress_ints(shard["frequencies"])
        return cls(
            doc_ids,
            decompress_ints(shard["lengths"]),
            terms,
            term_ids,
            documents,
            term_freqs,
        )

    def encoded(self) -> pa.RecordBatch:
        """Encode this shard as an index row."""
        return pa.record_batch(
            {
                "n_documents": [np.count_nonzero(self.lengths)],
                "n_terms": [int(self.lengths.sum())],
                "doc_ids": to_list_array(
                    self.doc_ids, np.array([0, len(self.doc_ids)])
                ),
                "lengths": [compress_ints(self.lengths)],
                "terms": [compress_words(self.terms)],
                "list_sizes": [compress_ints(np.bincount(self.lists))],
                # Delta-encode modulo the document count, so a single cumulative sum decodes all posting lists.
                "gaps": [
                    compress_ints(
                        np.diff(self.documents, prepend=0) % len(self.doc_ids)
                    )
                ],
                "frequencies": [compress_ints(self.frequencies)],
            }
        )


def iter_shard_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Iterate over index rows, converting one at a time to a dict."""
    return (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _index_shard(docs: pa.RecordBatch) -> pa.RecordBatch:
    words = split_on_ascii_punctuation(docs["text"])
    word_ids, terms = words.numbered()
    occurrences = np.sort(word_ids.astype(np.int64) * len(docs) + words.texts())
    runs = run_offsets(occurrences)
    term_ids, documents = np.divmod(occurrences[runs[:-1]], len(docs))
    return ShardContent(
        docs["doc_id"], words.counts(), terms, term_ids, documents, np.diff(runs)
    ).encoded()


class _Query(NamedTuple):
    """A query's block-local term IDs and their frequencies, split by posting list length."""

    short_terms: np.ndarray
    short_repeats: np.ndarray
    long_terms: list[tuple[int, int]]

    @classmethod
    def of(
        cls, terms: np.ndarray, query_freqs: np.ndarray, is_long: np.ndarray
    ) -> "_Query":
        mask = is_long[terms]
        return cls(
            terms[~mask],
            query_freqs[~mask],
            list(zip(terms[mask].tolist(), query_freqs[mask].tolist())),
        )


class _QueryBlock(NamedTuple):
    item_ids: pa.Array
    queries: list[_Query]
    terms: pa.Array
    weights: np.ndarray
    damping: partial


def _iter_query_blocks(queries: DataFrame) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Collect query IDs and texts one block at a time. A block exceeds the size limit by at most one query."""

    def split_into_blocks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in slice_batches(batches, "text", _QUERY_BLOCK_BYTES):
            yield pa.record_batch(
                [to_list_array(column, np.array([0, len(block)])) for column in block],
                ["ids", "texts"],
            )

    n_bytes = queries.agg(F.sum(octet_length("text"))).first()[0] or 0
    repartitioned = queries.repartition(1 + n_bytes // _QUERY_BLOCK_BYTES)
    blocks = repartitioned.mapInArrow(
        split_into_blocks, "ids array<long>, texts array<string>"
    )
    blocks = materialize(blocks.withColumn("block", monotonically_increasing_id()))
    for (block_id,) in blocks.select("block").collect():
        block = blocks.filter(col("block") == block_id).toArrow()
        yield block["ids"][0].values, block["texts"][0].values


def _parse_queries(
    texts: pa.Array,
) -> tuple[pa.Array, list[tuple[np.ndarray, np.ndarray]]]:
    """Return the shared vocabulary and each query's term IDs and frequencies."""
    words = split_on_ascii_punctuation(texts)
    word_ids, terms = words.numbered()
    return terms, [
        np.unique(word_ids[start:end], return_counts=True)
        for start, end in pairwise(words.offsets)
    ]


def _find_posting_lists(shard: dict, terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and size of each term's posting list in the shard. Missing terms have size 0."""
    sizes = np.append(decompress_ints(shard["list_sizes"]), 0)
    term_ids = to_numpy(
        pc.index_in(terms, decompress_words(shard["terms"])).fill_null(len(sizes) - 1)
    )
    return lengths_to_offsets(sizes)[term_ids], sizes[term_ids]


def _document_frequencies(index: DataFrame, terms: pa.Array) -> np.ndarray:
    """Return the index-wide document frequency of each term in a query block."""
    terms_bc = index.sparkSession.sparkContext.broadcast(terms)

    def count_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (
                _find_posting_lists(shard, terms_bc.value)[1]
                for shard in iter_shard_rows(batches)
            ),
            np.zeros(1, np.int64),
        )
        yield pa.record_batch({"term": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        index.select("terms", "list_sizes")
        .mapInArrow(count_postings, "term long, n long")
        .groupBy("term")
        .sum("n")
    )
    term_ids, counts = map(to_numpy, totals.toArrow().columns)
    terms_bc.destroy()
    doc_freqs = np.zeros(len(terms), np.int64)
    doc_freqs[term_ids] = counts
    return doc_freqs


class _ShardPostings:
    """A shard's posting lists for the terms in a query block, with a precomputed score for each posting."""

    def __init__(self, shard: dict, block: _QueryBlock):
        self.tie_keys = [
            -math.inf if doc_id is None else -doc_id for doc_id in shard["doc_ids"]
        ]
        starts, self._sizes = _find_posting_lists(shard, block.terms)
        self._offsets, postings = lengths_to_offsets(self._sizes), expand_ranges(
            starts, self._sizes
        )
        self._documents = np.cumsum(decompress_ints(shard["gaps"]))[postings] % len(
            self.tie_keys
        )
        term_freqs = decompress_ints(shard["frequencies"])[postings]
        damping = np.array(
            list(map(block.damping, decompress_ints(shard["lengths"]).tolist())),
            np.int64,
        )
        saturated_tf = (
            10**9 * term_freqs // (1000 * term_freqs + damping[self._documents])
        )
        self._scores = np.repeat(block.weights, self._sizes) * saturated_tf

    def sums(self, query: _Query) -> np.ndarray:
        """Compute each document's partial score from the query's short posting lists, term-at-a-time."""
        sizes = self._sizes[query.short_terms]
        sums = np.zeros(len(self.tie_keys), np.int64)
        postings = expand_ranges(self._offsets[query.short_terms], sizes)
        np.add.at(
            sums,
            self._documents[postings],
            self._scores[postings] * np.repeat(query.short_repeats, sizes),
        )
        return sums

    def long_list(self, term: int) -> tuple[list[int], list[int], int]:
        """Return a term's document indices, scores and maximum score for building a :class:`PostingCursor`."""
        term_slice = slice(*self._offsets[term : term + 2])
        scores = self._scores[term_slice]
        return (
            [*self._documents[term_slice].tolist(), len(self.tie_keys)],
            scores.tolist(),
            int(scores.max(initial=0)),
        )


def _search_shards(
    batches: Iterable[pa.RecordBatch], block: Broadcast, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` results across all shards in one partition."""
    queries = block.value.queries
    heaps = [[] for _ in queries]
    for shard in iter_shard_rows(batches):
        postings = _ShardPostings(shard, block.value)
        get_long_list = cache(postings.long_list)
        for query, heap in zip(queries, heaps):
            cursors = [
                PostingCursor(*get_long_list(term), query_freq)
                for term, query_freq in query.long_terms
            ]
            rank_shard(postings.sums(query), cursors, postings.tie_keys, heap, k)
    results = [
        entry
        for heap in heaps
        for entry in enumerate(sorted(heap, reverse=True), start=1)
    ]
    query_indices = np.repeat(np.arange(len(heaps)), list(map(len, heaps)))
    yield pa.record_batch(
        {
            "query": query_indices,
            "item_id": block.value.item_ids.take(query_indices),
            "rank": pa.array([rank for rank, _ in results], pa.int32()),
            "doc_id": pa.array(
                [None if key == -math.inf else -key for _, (_, key) in results],
                pa.int64(),
            ),
            "score": pa.array([score for _, (score, _) in results], pa.int64()),
        }
    )


def _merge_top_k(found: DataFrame, k: int, n_shards: int) -> DataFrame:
    """Merge per-partition rankings in two stages, so no single task receives all of a query's candidates."""
    found = found.withColumn("lane", spark_partition_id() % (1 + math.isqrt(n_shards)))
    for partition_cols in (["query", "lane"], ["query"]):
        rank_window = Window.partitionBy(*partition_cols).orderBy(
            desc("score"), asc_nulls_last("doc_id")
        )
        found = found.withColumn("rank", row_number().over(rank_window)).filter(
            col("rank") <= k
        )
    return found.drop("query", "lane")
