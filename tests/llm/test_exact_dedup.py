import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from dawncast.llm import exact_dedup
from dawncast.llm.exact_dedup import (
    build_history,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from dawncast.llm.perfect_hash import PerfectHash
from tests.llm.corpora import row_multiset, documents, edge_case_rows


@pytest.mark.parametrize("n_keys", [0, 1, 2, 63, 50_000])
def test_hash_is_perfect_and_minimal(n_keys):
    keys, unknown_keys = np.random.default_rng(n_keys).integers(
        0, 2**64, (2, n_keys, 4), np.uint64
    )
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(n_keys))
    assert all(-1 <= slot < n_keys for slot in perfect_hash.slots(unknown_keys))
    assert 64 * len(perfect_hash.words) <= 3.5 * n_keys + 256


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 4), np.uint64))


def test_deduplication_matches_reference_grouping(spark):
    rows = edge_case_rows() + [
        (n, "Hot Text" if n % 3 == 0 else f"text {n % 500}") for n in range(1000, 2500)
    ]
    rows += [
        (1, "HOT text"),
        (2, "É"),
        (3, "é"),
        (4, "hot  text"),
        (5, "Tie"),
        (5, "tIE"),
    ]
    ids_by_digest = defaultdict(list)
    for doc_id, text in rows:
        ids_by_digest[hashlib.sha256((text or "").encode().lower()).digest()].append(
            doc_id
        )
    expected = Counter()
    for digest, ids in ids_by_digest.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        expected.update(
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        )
    docs_df = documents(spark, rows)
    assert (
        row_multiset(
            find_exact_duplicates(docs_df),
            "doc_id",
            "keep_id",
            "group_size",
            "kept",
            "digest",
        )
        == expected
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert row_multiset(deduped_df, "doc_id") == Counter(
        (ids[0],) for ids in ids_by_digest.values()
    )
    assert (
        deduped_df.dtypes == docs_df.dtypes and deduped_df.exceptAll(docs_df).isEmpty()
    )


def test_duplicates_with_larger_ids_are_found_only_by_index_lookup(spark, monkeypatch):
    docs_df = documents(
        spark, [(1, "same"), (9, "SAME"), *((n, f"text {n}") for n in range(2, 9))]
    )

    def get_dedup_result():
        return tuple(
            find_exact_duplicates(docs_df)
            .filter("doc_id = 1")
            .select("keep_id", "group_size", "kept")
            .first()
        )

    assert get_dedup_result() == (9, 2, False)
    original_index = exact_dedup._index
    monkeypatch.setattr(
        exact_dedup,
        "_index",
        lambda entries: original_index(entries.filter("winner != 9")),
    )
    assert get_dedup_result() == (1, 1, True)


def test_stored_history_deduplicates_across_batches_and_can_be_extended(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "_DIGESTS_PER_SHARD", 1)
    first_df = documents(
        spark,
        [(1, "old"), (2, "OLD"), (None, "nameless")]
        + [(n, f"a{n}") for n in range(100, 160)],
    )
    build_history(first_df).write.parquet(str(tmp_path / "history"))
    history_df = spark.read.parquet(str(tmp_path / "history"))
    unseen_rows = [(n, f"b{n}") for n in range(1000, 1600)]
    second_df = documents(
        spark, [(7, "Old"), (8, "new"), (9, "new"), (10, "nameless"), *unseen_rows]
    )
    expected = [
        (7, 2, 1, False),
        (8, 9, 2, False),
        (9, 9, 2, True),
        (10, None, 1, False),
    ]
    actual = row_multiset(
        find_exact_duplicates(second_df, history_df),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
    )
    assert actual == Counter(expected + [(n, n, 1, True) for n, _ in unseen_rows])

    third_df = documents(spark, [(20, "old"), (21, "new"), (22, "newer")])
    extended_history_df = build_history(second_df, history_df)
    assert row_multiset(
        find_exact_duplicates(third_df, extended_history_df), "doc_id", "keep_id"
    ) == Counter([(20, 2), (21, 9), (22, 22)])


def test_handles_empty_input_and_all_null_ids(spark):
    empty_df = documents(spark, [])
    assert find_exact_duplicates(empty_df).collect() == []
    for history_df in (None, build_history(empty_df)):
        result_df = find_exact_duplicates(
            documents(spark, [(None, "a"), (None, "A")]), history_df
        )
        assert row_multiset(result_df, "keep_id", "group_size", "kept") == Counter(
            [(None, 2, True), (None, 2, False)]
        )
