import pytest

from dawncast.llm import index_upkeep
from dawncast.llm.index_upkeep import (
    merge_small_shards,
    upsert_documents,
    delete_documents,
)
from dawncast.llm.ranked_search import build_index, search
from tests.llm.corpora import row_multiset, documents, edge_case_rows, random_text
from tests.llm.test_ranked_search import reference_search, items, skewed_texts
from tests.support import settings

DOCS = [*enumerate(skewed_texts(1, 200, 60)), *edge_case_rows()]
QUERIES = [
    *enumerate(skewed_texts(2, 15, 20)),
    (20, random_text(905, 9)),
    (21, random_text(904, 9)),
    (22, "one two"),
]


def assert_ranking_matches_reference(index_df, docs) -> None:
    assert row_multiset(
        search(index_df, items(index_df.sparkSession, QUERIES), 9), "*"
    ) == reference_search(docs, QUERIES, 9)


@pytest.mark.parametrize("broadcast_ids", [0, 1000])
def test_ranks_and_statistics_after_delete_match_full_rebuild(
    spark, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(index_upkeep, "_BROADCAST_IDS", broadcast_ids)
    deleted_ids = [*range(0, 200, 3), 900, 905, 905, 911, 2**62, 12345]
    deletes_df = documents(spark, [(doc_id, None) for doc_id in [*deleted_ids, None]])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        index_df = delete_documents(
            build_index(documents(spark, DOCS), 4000), deletes_df
        )
    assert_ranking_matches_reference(
        index_df, [row for row in DOCS if row[0] not in deleted_ids]
    )


def test_stored_index_supports_upserts_and_shard_compaction(spark, tmp_path):
    build_index(documents(spark, DOCS), 1000).write.parquet(str(tmp_path / "index"))
    upsert_rows = [
        (5, "one two two"),
        (6, None),
        (906, random_text(904, 30)),
        (5000, "two"),
        (None, "one"),
    ]
    index_df = upsert_documents(
        spark.read.parquet(str(tmp_path / "index")), documents(spark, upsert_rows)
    )
    merged_df = merge_small_shards(index_df, shard_terms=2000)
    *small_sizes, largest_size = sorted(
        n_terms for (n_terms,) in merged_df.select("n_terms").collect()
    )
    assert (
        len(small_sizes) <= 5 < index_df.count() / 5
        and max(small_sizes) < 4000
        and largest_size >= 60_000
    )
    assert_ranking_matches_reference(
        merged_df, [*(row for row in DOCS if row[0] not in (5, 6, 906)), *upsert_rows]
    )


def test_handles_deleting_all_terms_or_documents_from_shard(spark):
    docs_df = documents(spark, [(1, "one"), (2, None)], n_partitions=1)
    no_terms_df = merge_small_shards(
        delete_documents(build_index(docs_df), docs_df.filter("doc_id = 1"))
    )
    assert [
        (row.n_documents, row.n_terms, row.doc_ids) for row in no_terms_df.collect()
    ] == [(0, 0, [2])]
    assert (
        delete_documents(no_terms_df, documents(spark, [])).collect()
        == no_terms_df.collect()
    )
    assert merge_small_shards(delete_documents(no_terms_df, docs_df)).count() == 0
