import math
import random
import re
from collections import Counter, defaultdict
from operator import attrgetter

import numpy as np
import pytest
from pyspark.sql.functions import col

from dawncast.llm import bm25
from dawncast.llm.bm25 import Postings, ShardIndex
from dawncast.llm.packing import (
    pack_by_retrieval,
    build_padded_sequences,
    retrieval_order,
)
from dawncast.llm.queries import TOKENIZER_FILE
from dawncast.llm.tokenizing import vocabulary_path
from tests.llm.brute_force import library_ids
from tests.llm.corpora import (
    row_multiset,
    documents,
    edge_case_rows,
    random_text,
    words,
)
from tests.support import settings

POSITION_KEY = attrgetter("sequence_id", "offset")


def pack_rows(spark, rows, window, n_partitions=3, **options):
    docs_df = documents(spark, rows, n_partitions).withColumn("lang", col("doc_id") % 2)
    return pack_by_retrieval(
        docs_df, vocabulary_path(TOKENIZER_FILE), window, end_id=0, **options
    )


def ids_of(row) -> list[int]:
    return np.frombuffer(row.ids, "<u4").tolist()


def build_shard_index(tokenized_docs: list[list[int]]) -> ShardIndex:
    postings = Postings.of(
        np.array(sum(tokenized_docs, [])), np.cumsum([0, *map(len, tokenized_docs)])
    )
    return ShardIndex(postings, postings.statistics()[1])


def test_packs_each_token_exactly_once_without_gaps(spark):
    rows = edge_case_rows() + [(n, random_text(n, 3 * n)) for n in range(60)]
    pieces = sorted(
        pack_rows(spark, rows, 64, shard_tokens=40_000).collect(), key=POSITION_KEY
    )
    seq_lengths, rebuilt_docs = Counter(), []
    for piece in pieces:
        if piece.start == 0:
            rebuilt_docs.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.offset, piece.start) == (
            seq_lengths[piece.sequence_id],
            len(rebuilt_docs[-1][2]),
        )
        assert piece.length == len(ids_of(piece)) > 0
        seq_lengths[piece.sequence_id] += piece.length
        rebuilt_docs[-1][2].extend(ids_of(piece))
    expected = [
        (doc_id, len(library_ids(text)) + 1, (*library_ids(text), 0))
        for doc_id, text in rows
    ]
    assert Counter(
        (doc_id, n_tokens, tuple(ids)) for doc_id, n_tokens, ids in rebuilt_docs
    ) == Counter(expected)
    assert max(seq_lengths.values()) == 64
    assert sum(length < 64 for length in seq_lengths.values()) <= len(
        {seq_id >> 32 for seq_id in seq_lengths}
    )


def test_most_sequences_contain_single_topic(spark):
    rng = random.Random(0)
    topic_words = [words(topic, 60) for topic in range(10)]
    common_words = words(99, 40)
    rows = [
        (
            n,
            " ".join(
                rng.choices(topic_words[n % 10], k=10) + rng.choices(common_words, k=30)
            ),
        )
        for n in range(400)
    ]
    topics_by_sequence = defaultdict(set)
    for piece in pack_rows(spark, rows, 512).collect():
        topics_by_sequence[piece.sequence_id].add(piece.doc_id % 10)
    assert np.mean([len(topics) == 1 for topics in topics_by_sequence.values()]) > 0.75


def test_seed_retrieves_best_unused_document_in_shard_by_global_bm25_weights(spark):
    rng, vocabulary = random.Random(1), words(0, 500)
    vocabulary += [word.title() for word in vocabulary if word[0].isascii()]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(60))) for _ in range(240)]
    pieces = pack_rows(
        spark, list(enumerate(texts)), 128, shard_tokens=21_000, group_col="lang"
    ).collect()
    term_freqs = [Counter(re.findall(r"\w+", text.lower())) for text in texts]
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    mean_length = np.mean([tf.total() for tf in term_freqs])

    def bm25_score(seed_id: int, doc_id: int) -> float:
        tf = term_freqs[doc_id]
        length_norm = 1.2 * (0.25 + 0.75 * term_freqs[doc_id].total() / mean_length)
        idf = {
            term: math.log(1 + (240 - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
            for term in term_freqs[seed_id]
        }
        return sum(
            weight * tf[term] * 2.2 / (tf[term] + length_norm)
            for term, weight in idf.items()
        )

    unused_by_shard = defaultdict(set)
    for piece in pieces:
        unused_by_shard[piece.sequence_id >> 32].add(piece.doc_id)
    assert len(unused_by_shard) == 6 and all(
        len({doc_id % 2 for doc_id in shard}) == 1 for shard in unused_by_shard.values()
    )
    for piece in sorted(pieces, key=POSITION_KEY):
        candidates = unused_by_shard[piece.sequence_id >> 32]
        if piece.offset == 0:
            seed_id = piece.doc_id
        else:
            assert bm25_score(seed_id, piece.doc_id) == pytest.approx(
                max(bm25_score(seed_id, doc_id) for doc_id in candidates), rel=1e-5
            )
        candidates.discard(piece.doc_id)


def test_packing_is_deterministic_and_spreads_duplicates_across_shards(spark):
    rows = [(n, random_text(max(n, 100), 40)) for n in range(300)]
    baseline = row_multiset(
        pack_rows(spark, rows, 128, shard_tokens=20_000),
        "doc_id",
        "start",
        "sequence_id",
        "offset",
    )
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        },
    ):
        rerun_df = pack_rows(
            spark, rows[::-1], 128, n_partitions=5, shard_tokens=20_000
        )
        assert (
            row_multiset(rerun_df, "doc_id", "start", "sequence_id", "offset")
            == baseline
        )
    assert (
        max(
            Counter(
                seq_id >> 32 for _, start, seq_id, _ in baseline if start == 0
            ).values()
        )
        < 60
    )
    unsharded_pieces = pack_rows(
        spark, rows, 128, shard_tokens=None, group_col="lang"
    ).collect()
    assert {piece.sequence_id >> 32 for piece in unsharded_pieces} == {0}


@pytest.mark.parametrize("presummed", [0, 25])
def test_scores_match_bm25_formula(monkeypatch, presummed):
    monkeypatch.setattr(bm25, "_MAX_PRESUMMED", presummed)
    rng = random.Random(2)
    docs = [rng.choices(range(1, 30), k=rng.randrange(20)) for _ in range(25)]
    mean_length = np.mean(list(map(len, docs)))
    index = build_shard_index(docs)

    def bm25_weight(term, doc):
        doc_freq = sum(term in other for other in docs)
        tf = doc.count(term)
        idf = math.log(1 + (len(docs) - doc_freq + 0.5) / (doc_freq + 0.5))
        return idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(doc) / mean_length))

    for seed_id, query in enumerate(docs):
        expected = [sum(bm25_weight(term, doc) for term in set(query)) for doc in docs]
        assert np.delete(index.scores(seed_id, 99), seed_id) == pytest.approx(
            np.delete(expected, seed_id), rel=1e-5
        )


def test_long_seed_uses_all_query_terms_by_default():
    rare_terms = list(range(1, 33))
    common_terms = list(range(100, 300))
    docs = [
        rare_terms + common_terms,
        rare_terms + list(range(400, 568)),
        *[common_terms] * 9,
        *([n] * 200 for n in range(1000, 1100)),
    ]
    index = build_shard_index(docs)
    assert index.scores(0) == pytest.approx(index.scores(0, len(docs[0])))
    assert retrieval_order(index, [4] * len(docs), window=8)[:2] == [0, 2]
    assert retrieval_order(index, [4] * len(docs), window=8, query_terms=32)[:2] == [
        0,
        1,
    ]


def test_split_document_seeds_next_window():
    index = build_shard_index([[1, 2], [9, 8], [5, 6], [2, 5], [1, 2], []])
    assert retrieval_order(index, [4] * 6, window=10, query_terms=8) == [
        0,
        4,
        3,
        2,
        1,
        5,
    ]


@pytest.mark.parametrize(("n_rows", "sizes"), [(19, [16, 16]), (20, [16, 4])])
def test_sequences_are_padded_unless_length_is_power_of_two(spark, n_rows, sizes):
    pieces_df = pack_rows(spark, [(n, None) for n in range(n_rows)], 16).selectExpr(
        "*", "1 AS parts", "1 AS n_tokens"
    )
    sequences_df = build_padded_sequences(
        pieces_df.union(pieces_df.filter("doc_id < 3")), 16, pad_id=7
    )
    sequences = sequences_df.orderBy("sequence_id").collect()
    assert [len(ids_of(row)) for row in sequences] == sizes
    assert sum(map(ids_of, sequences), []) == [0] * n_rows + [7] * (sum(sizes) - n_rows)
    assert sorted(sum((row.doc_ids for row in sequences), [])) == list(range(n_rows))


def test_empty_input_returns_no_pieces(spark):
    pieces_df = pack_rows(spark, [], 64)
    assert (
        pieces_df.collect()
        == build_padded_sequences(pieces_df, 64, pad_id=7).collect()
        == []
    )
