"""Test the production queries and the pipeline on the sample tables against reference implementations."""

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from dawncast.llm import bpe, queries
from dawncast.llm.tokenizing import vocabulary_path
from tests.llm.brute_force import (
    reference_remove_repeated_passages,
    components,
    library_ids,
    make_tiktoken_encoder,
    reference_simhash,
)
from tests.llm.corpora import row_multiset, documents, edge_case_rows, random_text
from tests.support import assert_same_rows, make_df


@pytest.fixture(scope="module")
def texts(medium_dir) -> dict[int, str]:
    return (
        pd.read_parquet(f"{medium_dir}/documents.parquet")
        .set_index("doc_id")
        .text.sort_index()
        .to_dict()
    )


@pytest.fixture(scope="module")
def labels(medium_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{medium_dir}/labels.parquet")


def crc32(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_component_ids(texts: dict[int, str]) -> dict[int, int]:
    ids = sorted(texts)
    fingerprints = np.array(
        [reference_simhash(texts[doc_id]) for doc_id in ids], np.uint64
    )
    edges = np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3
    ).tolist()
    return {doc_id: ids[root] for doc_id, root in zip(ids, components(len(ids), edges))}


def assert_packed(segments: pd.DataFrame, texts: dict[int, str]) -> None:
    ids = {doc_id: [*library_ids(text), 0] for doc_id, text in texts.items()}
    for group_col, position_col in (("doc_id", "start"), ("sequence_id", "offset")):
        ordered = segments.sort_values([group_col, position_col])
        assert ordered[position_col].equals(
            ordered.groupby(group_col).length.cumsum() - ordered.length
        )
    assert segments.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(tokens) for doc_id, tokens in ids.items()
    }
    for segment in segments.itertuples():
        tokens = ids[segment.doc_id]
        assert (segment.doc_tokens, segment.ids_crc32) == (
            len(tokens),
            crc32(tokens[segment.start : segment.start + segment.length]),
        )
    sequence_lengths = segments.groupby("sequence_id").length.sum()
    assert sequence_lengths.max() == 1024 and sequence_lengths.mean() > 0.99 * 1024


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_copies, queries.EXACT_COPIES_SQL),
        (queries.passage_removal, queries.PASSAGE_REMOVAL_SQL),
        (queries.benchmark_matches, queries.BENCHMARK_MATCHES_SQL),
        (queries.filter_interactions, queries.FILTER_INTERACTIONS_SQL),
    ],
    ids=["exact_copies", "passage_removal", "benchmark_matches", "filter_interactions"],
)
def test_query_matches_reference_sql(spark, medium_dir, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "labels"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{medium_dir}/{name}.parquet'"
            )
        assert_same_rows(
            query(spark, medium_dir).toArrow(), connection.sql(sql).to_arrow_table()
        )


def test_packing_covers_all_tokens_with_little_padding(spark, medium_dir, texts):
    assert_packed(queries.bm25_packing(spark, medium_dir).toPandas(), texts)


def test_simhash_groups_match_brute_force(spark, medium_dir, texts):
    expected = [
        (doc_id, f"{reference_simhash(texts[doc_id]):016x}", root)
        for doc_id, root in reference_component_ids(texts).items()
    ]
    assert row_multiset(
        queries.simhash_groups(spark, medium_dir),
        "doc_id",
        "fingerprint",
        "component_id",
    ) == Counter(expected)


def test_token_shards_match_reference_tokenizer(spark, medium_dir, texts):
    ids = [[*library_ids(text), 2] for text in texts.values()]
    expected = zip(
        texts, np.cumsum([0, *map(len, ids)]).tolist(), map(len, ids), map(crc32, ids)
    )
    assert row_multiset(queries.token_shards(spark, medium_dir), "*") == Counter(
        expected
    )


def test_token_lengths_match_reference_tokenizer(spark, medium_dir, texts):
    lengths = [
        (doc_id, len(text.encode()), len(library_ids(text)))
        for doc_id, text in texts.items()
    ]
    assert row_multiset(queries.token_lengths(spark, medium_dir), "*") == Counter(
        (*row, row[2] > 512) for row in lengths
    )


def test_bpe_round_trip_matches_tiktoken(spark, medium_dir, texts):
    ids = map(
        make_tiktoken_encoder(bpe.read_ranks(vocabulary_path(queries.RANKS_FILE))),
        texts.values(),
    )
    expected = [
        (doc_id, len(tokens), sha256(" ".join(map(str, tokens))), sha256(texts[doc_id]))
        for doc_id, tokens in zip(texts, ids)
    ]
    assert row_multiset(queries.bpe_round_trip(spark, medium_dir), "*") == Counter(
        expected
    )


def test_high_quality_documents_have_lower_cross_entropy(
    spark, medium_dir, texts, labels
):
    scores = queries.quality_cross_entropy(spark, medium_dir).toPandas()
    assert sorted(scores.doc_id) == list(texts) and np.isfinite(scores.score).all()
    low_quality_scores, high_quality_scores = (
        group.score.to_numpy() for _, group in scores.merge(labels).groupby("quality")
    )
    assert (high_quality_scores[:, None] < low_quality_scores).mean() > 0.8


def test_toxicity_precision_and_recall_on_held_out_documents(
    spark, medium_dir, texts, labels
):
    scores = queries.toxicity_scores(spark, medium_dir).toPandas().sort_values("doc_id")
    assert scores.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in texts
    ]
    held_out = scores[scores.held_out].merge(labels)
    assert held_out.toxic[held_out.predicted == 1].mean() > 0.9
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.6


def test_held_out_labels_do_not_leak_into_scores(spark, medium_dir, labels, tmp_path):
    held_out = [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in labels.doc_id]
    labels.assign(toxic=labels.toxic.mask(held_out, 1 - labels.toxic)).to_parquet(
        tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    assert_same_rows(
        *(
            queries.toxicity_scores(spark, data_dir).toArrow()
            for data_dir in (str(tmp_path), medium_dir)
        )
    )


def test_embedding_groups_match_brute_force(spark, medium_dir, tmp_path):
    table = pd.read_parquet(f"{medium_dir}/embeddings.parquet")
    rng = np.random.default_rng(0)
    # The table has no near-duplicates, so generate a chain of up to four perturbed copies for each of 60 vectors.
    copies = [table[:60]]
    for size in (60, 45, 30, 15):
        perturbed = [
            vector * (1 + 0.13 * rng.choice(np.float32([-1, 1]), len(vector)))
            for vector in copies[-1].embedding[:size]
        ]
        copies.append(copies[-1][:size].assign(embedding=perturbed))
    table = pd.concat([table, *copies[1:]], ignore_index=True).assign(
        vec_id=lambda df: df.index
    )
    table.to_parquet(tmp_path / "embeddings.parquet")
    vectors = np.stack(table.embedding).astype(float)
    classes = table.label.to_numpy()
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (vectors @ vectors.T >= 0.98) & (classes[:, None] == classes)
    expected = zip(
        table.vec_id,
        adjacency.sum(axis=1) - 1,
        components(len(table), np.argwhere(adjacency).tolist()),
    )
    assert adjacency.sum() >= len(table) + 2 * 150
    assert row_multiset(
        queries.embedding_groups(spark, str(tmp_path)),
        "vec_id",
        "n_links",
        "component_id",
    ) == Counter(expected)


def test_each_pipeline_stage_transforms_previous_stage_output(
    spark, medium_dir, labels, tmp_path
):
    docs = pd.read_parquet(f"{medium_dir}/documents.parquet")
    data_dir = str(tmp_path)
    near_duplicates = docs[:40].assign(
        doc_id=docs.doc_id + len(docs),
        text=docs.text + " end",
        n_chars=docs.n_chars + 4,
    )
    docs = pd.concat([docs, near_duplicates], ignore_index=True)
    docs.to_parquet(tmp_path / "documents.parquet")
    labels.to_parquet(tmp_path / "labels.parquet")
    texts = docs.set_index("doc_id").text.to_dict()
    segments = corpus_pipeline.run_pipeline(spark, data_dir, data_dir).toPandas()
    stage_outputs = [
        pd.read_parquet(tmp_path / f"{name}.parquet")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        list(df.columns) == ["doc_id", "text", "lang", "source", "n_chars"]
        for df in stage_outputs
    )
    non_toxic, exact_deduped, near_deduped, passage_deduped = (
        df.set_index("doc_id").text.sort_index().to_dict() for df in stage_outputs
    )

    non_toxic_ids = (
        queries.toxicity_scores(spark, data_dir)
        .where("predicted = 0")
        .toPandas()
        .doc_id
    )
    assert non_toxic == {doc_id: texts[doc_id] for doc_id in non_toxic_ids}
    assert exact_deduped == {
        doc_id: texts[doc_id]
        for doc_id in {
            text.encode().lower(): doc_id for doc_id, text in non_toxic.items()
        }.values()
    }
    assert near_deduped == {
        doc_id: texts[doc_id]
        for doc_id in reference_component_ids(exact_deduped).values()
    }
    expected_texts = {
        doc_id: text
        for doc_id, text, n_words, _ in reference_remove_repeated_passages(
            near_deduped.items(), 50
        )
        if text or not n_words
    }
    assert {
        doc_id: b" ".join(text.encode().split()).decode()
        for doc_id, text in passage_deduped.items()
    } == expected_texts
    assert (
        len(texts) > len(non_toxic) > len(exact_deduped) > len(near_deduped)
        and passage_deduped != near_deduped
    )
    assert (
        stage_outputs[-1].n_chars.tolist() == stage_outputs[-1].text.str.len().tolist()
    )
    assert_packed(segments, passage_deduped)


def test_stages_handle_edge_case_rows_and_column_name_collisions(spark, tmp_path):
    docs = documents(
        spark,
        edge_case_rows()
        + [(950, f"{random_text(905, 70)} and {random_text(950, 200)}")],
    )
    docs = docs.select("*", lit("many").alias("n_chars"), lit(1).alias("odd`name.x"))
    labels = make_df(
        spark,
        "doc_id long, toxic int",
        (None, 1),
        (905, None),
        (906, 0),
        (906, 0),
        (901, 1),
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    *filtered, segments = (
        stage(spark, docs, str(tmp_path)).toArrow()
        for _, stage in corpus_pipeline.STAGES
    )
    assert [len(table) for table in filtered] == [17, 13, 12, 17]
    assert all(
        table.column_names == docs.columns
        and set(table["row"].to_pylist()) == {"own row"}
        for table in filtered
    )
    assert segments["start"].to_pylist().count(0) == 17


def test_pipeline_handles_empty_tables(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    make_df(spark, "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
