import math
import random
import re
from collections import Counter
from operator import attrgetter

import numpy as np

from dawncast.llm import corpus_wide_packing
from dawncast.llm.queries import TOKENIZER_FILE
from dawncast.llm.tokenizing import vocabulary_path
from tests.llm.brute_force import library_ids
from tests.llm.corpora import documents, edge_case_rows, random_text, words
from tests.support import settings


def collect_packed_pieces(spark, rows, window, n_partitions=3, **options) -> list:
    docs_df = documents(spark, rows, n_partitions)
    tokenizer_path = vocabulary_path(TOKENIZER_FILE)
    pieces_df = corpus_wide_packing.pack_across_shards(
        docs_df, tokenizer_path, window, end_id=0, **options
    )
    return sorted(pieces_df.collect(), key=attrgetter("sequence_id", "offset"))


def assert_packing_complete(pieces: list, rows: list, window: int) -> None:
    """Assert that each token is packed exactly once and only a lane's last sequence may be partially filled."""
    seq_lengths, rebuilt_docs = Counter(), []
    for piece in pieces:
        if piece.start == 0:
            rebuilt_docs.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.offset, piece.start) == (
            seq_lengths[piece.sequence_id],
            len(rebuilt_docs[-1][2]),
        )
        assert 4 * piece.length == len(piece.ids) > 0
        seq_lengths[piece.sequence_id] += piece.length
        rebuilt_docs[-1][2].extend(np.frombuffer(piece.ids, "<u4").tolist())
    expected = [
        (doc_id, len(library_ids(text)) + 1, (*library_ids(text), 0))
        for doc_id, text in rows
    ]
    assert Counter(
        (doc_id, n_tokens, tuple(ids)) for doc_id, n_tokens, ids in rebuilt_docs
    ) == Counter(expected)
    assert all(
        n == window if seq_id + 1 in seq_lengths else n <= window
        for seq_id, n in seq_lengths.items()
    )


def test_seed_never_skips_higher_scoring_document_in_any_shard(spark):
    rng, vocabulary = random.Random(1), words(0, 500)
    rows = [
        (n, " ".join(rng.choices(vocabulary, k=rng.randrange(40)))) for n in range(240)
    ]
    pieces = collect_packed_pieces(spark, rows, 256, n_lanes=24, shard_tokens=21_000)
    assert_packing_complete(pieces, rows, 256)
    term_freqs = [Counter(re.findall(r"\w+", text)) for _, text in rows]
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

    assert max(piece.step for piece in pieces) > 2
    for piece in pieces:
        if piece.offset == 0:
            seed_id, prev_score = piece.doc_id, math.inf
        else:
            best_remaining = max(
                (
                    bm25_score(seed_id, later.doc_id)
                    for later in pieces
                    if later.step > piece.step
                ),
                default=0,
            )
            assert (
                best_remaining - 1e-4
                <= bm25_score(seed_id, piece.doc_id)
                <= prev_score + 1e-4
            )
            prev_score = bm25_score(seed_id, piece.doc_id)


def test_packs_edge_cases_and_duplicates_completely_and_deterministically_in_few_steps(
    spark,
):
    rows = edge_case_rows() + [
        (n, random_text(0, 3) if n % 2 else None) for n in range(100)
    ]
    pieces = collect_packed_pieces(spark, rows, 64, n_lanes=40, shard_tokens=40_000)
    assert_packing_complete(pieces, rows, 64)
    assert max(piece.step for piece in pieces) < 5
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        },
    ):
        assert (
            collect_packed_pieces(
                spark, rows[::-1], 64, n_partitions=5, n_lanes=40, shard_tokens=40_000
            )
            == pieces
        )


def test_lane_continues_when_document_ends_on_window_boundary(spark):
    rows = [(n, None) for n in range(4)]
    pieces = collect_packed_pieces(spark, rows, 2, n_lanes=1, shard_tokens=600)
    assert_packing_complete(pieces, rows, 2)
    assert [piece.sequence_id for piece in pieces] == [0, 0, 1, 1]


def test_empty_input_returns_no_pieces(spark):
    assert collect_packed_pieces(spark, [], 64) == []
