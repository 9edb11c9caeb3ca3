import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from dawncast.llm import ranked_search
from dawncast.llm.ranked_search import PostingCursor, build_index, rank_shard, search
from tests.llm.corpora import (
    row_multiset,
    documents,
    edge_case_rows,
    random_text,
    words,
)


def terms(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_search(docs, queries, k: int) -> Counter:
    doc_term_freqs = [
        (doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)
    ]
    doc_freqs = Counter(term for _, term_freqs in doc_term_freqs for term in term_freqs)
    n_docs = len(doc_term_freqs)
    n_terms = sum(term_freqs.total() for _, term_freqs in doc_term_freqs)
    results = Counter()
    for item_id, text in queries:
        scored, query_freqs = [], Counter(terms(text))
        for doc_id, term_freqs in doc_term_freqs:
            length_norm = 75 + 25 * term_freqs.total() * n_docs // n_terms
            score = 0
            for term in term_freqs.keys() & query_freqs.keys():
                idf = math.floor(
                    1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1))
                )
                score += (
                    query_freqs[term]
                    * idf
                    * (
                        10**9
                        * term_freqs[term]
                        // (1000 * term_freqs[term] + 12 * length_norm)
                    )
                )
            scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        top_k = [
            entry
            for entry in sorted(scored, key=lambda entry: entry[:3])[:k]
            if entry[0]
        ]
        results.update(
            (item_id, rank, entry[3], -entry[0])
            for rank, entry in enumerate(top_k, start=1)
        )
    return results


def skewed_texts(seed: int, n_texts: int, word_limit: int) -> list[str]:
    rng = random.Random(seed)
    vocabulary = words(0, 400)
    zipf_weights = [1 / rank for rank in range(1, 401)]
    return [
        " ".join(rng.choices(vocabulary, zipf_weights, k=rng.randrange(word_limit)))
        for _ in range(n_texts)
    ]


def items(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def make_cursors(
    posting_lists: list[dict[int, int]], n_documents: int, cursor_cls=PostingCursor
) -> list[PostingCursor]:
    sorted_lists = [dict(sorted(postings.items())) for postings in posting_lists]
    return [
        cursor_cls(
            [*postings, n_documents],
            list(postings.values()),
            max(postings.values(), default=0),
            2,
        )
        for postings in sorted_lists
    ]


@pytest.mark.parametrize("long_share", [0, 1 / 16, 1])
def test_rankings_match_brute_force(spark, long_share):
    texts = skewed_texts(1, 300, 80)
    docs = [
        *enumerate(texts),
        *((1000 + n, texts[7]) for n in range(150)),
        (None, texts[7]),
        *edge_case_rows(),
    ]
    queries = [
        *enumerate(skewed_texts(2, 25, 20)),
        (30, texts[7]),
        (30, texts[7]),
        (31, "ÉTÉ été IT's One,one"),
    ]
    queries += [
        (32, None),
        (33, "?!"),
        (34, "unheard"),
        (None, random_text(904, 5)),
        (35, random_text(911, 20_000)),
    ]
    result_df = search(
        build_index(documents(spark, docs), 4000),
        items(spark, queries),
        7,
        long_share=long_share,
    )
    assert row_multiset(result_df, "*") == reference_search(docs, queries, 7)


def test_search_handles_appended_indexes_and_multiple_query_blocks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ranked_search, "_QUERY_BLOCK_BYTES", 400)
    docs = list(enumerate(skewed_texts(3, 100, 50)))
    queries = list(enumerate(skewed_texts(4, 12, 20)))
    for batch in (docs[:30], docs[30:]):
        build_index(documents(spark, batch)).write.parquet(str(tmp_path), mode="append")
    result_df = search(spark.read.parquet(str(tmp_path)), items(spark, queries), k=200)
    assert row_multiset(result_df, "*") == reference_search(docs, queries, 200)


@given(
    sums=st.lists(st.integers(0, 6), min_size=12, max_size=12),
    lists=st.lists(st.dictionaries(st.integers(0, 11), st.integers(0, 4)), max_size=4),
    earlier=st.lists(st.integers(1, 12), max_size=3),
    tie_keys=st.permutations(range(12)),
)
def test_pruning_preserves_top_k_and_tie_breaking(sums, lists, earlier, tie_keys):
    top_k = sorted((score, 5.5) for score in earlier)
    scores = [
        partial_score + 2 * sum(postings.get(i, 0) for postings in lists)
        for i, partial_score in enumerate(sums)
    ]
    expected = sorted([*top_k, *(pair for pair in zip(scores, tie_keys) if pair[0])])[
        -3:
    ]
    rank_shard(np.array(sums), make_cursors(lists, 12), tie_keys, top_k, 3)
    assert sorted(top_k) == expected


def test_pruning_skips_most_postings_in_long_lists():
    class CountingCursor(PostingCursor):
        n_read = 0

        def score(self):
            CountingCursor.n_read += 1
            return super().score()

    rng = np.random.default_rng(0)
    partial_scores = rng.integers(100, 1000, 10_000) * (rng.random(10_000) < 0.05)
    posting_lists = [
        dict(enumerate(rng.integers(1, 10, 10_000).tolist())) for _ in range(3)
    ]
    rank_shard(
        partial_scores,
        make_cursors(posting_lists, 10_000, CountingCursor),
        range(10_000),
        top_k := [],
        10,
    )
    assert len(top_k) == 10 and CountingCursor.n_read < 3 * 10_000 / 100


def test_empty_tables_and_texts_without_terms_return_no_rows(spark):
    with_terms = [(1, "one two")]
    without_terms = [(1, None), (2, " - ")]
    for docs, queries in (
        ([], with_terms),
        (with_terms, []),
        (without_terms, with_terms),
        (with_terms, without_terms),
    ):
        result_df = search(build_index(documents(spark, docs)), items(spark, queries))
        assert result_df.collect() == [] and result_df.columns == [
            "item_id",
            "rank",
            "doc_id",
            "score",
        ]
