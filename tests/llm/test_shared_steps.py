import random
from collections import Counter
from itertools import combinations, groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, rpad, when
from tokenizers import Tokenizer

from dawncast.llm import frames, tokenizing
from dawncast.llm.batches import slice_batches, align_batches_to_groups
from dawncast.llm.components import connected_components
from dawncast.llm.queries import TOKENIZER_FILE
from dawncast.llm.tokenizing import library_encoder, vocabulary_path
from dawncast.llm.words import split_on_punctuation, split_on_whitespace
from tests.llm.brute_force import components, library_ids
from tests.llm.corpora import EDGE_CASE_TEXTS, row_multiset
from tests.support import make_df


def encode_texts(encoder, texts):
    ids, offsets = encoder(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.fixture(scope="module")
def encoder():
    return library_encoder(vocabulary_path(TOKENIZER_FILE).read_text())


@settings(max_examples=500, deadline=None)
@given(st.lists(st.none() | EDGE_CASE_TEXTS | st.text(), max_size=5))
def test_chunked_encoding_matches_full_text_encoding(encoder, texts):
    assert encode_texts(encoder, texts) == list(map(library_ids, texts))


def test_different_pre_tokenizer_falls_back_to_full_text_encoding():
    path = vocabulary_path("word_bpe_49k.json")
    texts = ["Hello,  World! It's 42", "", "Hello,  World! It's 42"]
    expected = [
        Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    assert encode_texts(library_encoder(path.read_text()), texts) == expected


@given(st.lists(st.none() | EDGE_CASE_TEXTS, max_size=5))
def test_splits_on_ascii_whitespace_only(texts):
    expected = [b" ".join((text or "").encode().split()) for text in texts]
    assert (
        split_on_whitespace(pa.array(texts, pa.string())).joined().to_pylist()
        == expected
    )


def test_splits_on_unicode_punctuation():
    words = split_on_punctuation(pa.array(["«Été»—NOW, id*ot", None, "日本。x"]), b"*")
    assert [text.decode() for text in words.joined().to_pylist()] == [
        "été now id*ot",
        "",
        "日本 x",
    ]


def test_splitting_handles_invalid_utf8():
    # The first text is corrupted on purpose.
    texts = pa.array([b"A\xff b\xc2", "É".encode()]).view(pa.string())
    assert [
        text.decode() for text in split_on_punctuation(texts).joined().to_pylist()
    ] == ["a\ufffd b\ufffd", "é"]


def test_batches_split_by_size_and_at_group_boundaries():
    batch = pa.record_batch(
        {"key": [1, 1, 2, 2, 2, 3], "text": ["aaaa", None, "b" * 50, "c", "d", "e"]}
    )
    assert [len(batch_slice) for batch_slice in slice_batches([batch], "text", 10)] == [
        3,
        3,
    ]
    slices = [batch[:1], batch[1:1], batch[1:3], batch[3:]]
    assert [
        batch_slice["key"].to_pylist()
        for batch_slice, _ in align_batches_to_groups(slices, ["key"])
    ] == [[1, 1], [2, 2, 2], [3]]


@pytest.mark.parametrize(
    ("n_bytes", "slot_bits", "n_encoded"), [(1000, 22, 3), (10, 22, 6), (1000, 0, 5)]
)
def test_chunks_are_reencoded_only_after_cache_eviction_or_collision(
    monkeypatch, n_bytes, slot_bits, n_encoded
):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", n_bytes)
    monkeypatch.setattr(tokenizing, "_SLOT_BITS", slot_bits)
    encoded = []
    encoder = tokenizing.ChunkEncoder(
        lambda chunks: encoded.extend(chunks) or map(list, chunks)
    )
    for _ in range(2):
        assert encoder(pa.array(["ab cd dc cd", "ab"])).ids.tolist() == list(
            b"ab cd dc cdab"
        )
    assert len(encoded) == n_encoded


def test_skewed_join_with_hot_key_matches_left_join(spark):
    skewed_df = spark.range(6000).withColumn(
        "key", when(col("id") % 3 > 0, col("id") % 50).otherwise(7)
    )
    lookup_df = spark.range(40).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    expected = row_multiset(skewed_df.join(lookup_df, "key", "left"), "id", "value")
    assert (
        row_multiset(frames.skewed_join(skewed_df, lookup_df, ["key"]), "id", "value")
        == expected
    )


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_tiles_are_small_and_cover_each_same_key_pair_once(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(frames, "_BROADCAST_KEYS", broadcast_keys)
    df = spark.range(400).withColumn("key", greatest(col("id") - 300, lit(0)) % 20)
    pair_counts = Counter()
    tiled = frames.in_tiles(df, ["key"], "id", 25).collect()
    for (_, low, high), tile in groupby(
        tiled, lambda row: (row.key, row.low_part, row.high_part)
    ):
        tile = list(tile)
        assert len(tile) < 80
        pair_counts.update(
            frozenset([a.id, b.id])
            for a, b in combinations(tile, 2)
            if low == high or a.part != b.part
        )
    assert pair_counts == Counter(
        frozenset([a.id, b.id])
        for a, b in combinations(df.collect(), 2)
        if a.key == b.key
    )


def test_clique_rows_pair_only_with_non_members_and_are_not_replicated(spark):
    df = spark.range(2005).withColumn("key", col("id") < 1005)
    tiled = frames.in_tiles(
        df, ["key"], "id", 25, clique=when(col("id") >= 5, 1)
    ).collect()
    assert sorted(row.id for row in tiled if row.id >= 5) == list(range(5, 1005))
    assert all(
        set(range(5)) <= {row.id for row in tile}
        for _, tile in groupby(tiled, lambda row: row.high_part)
    )


@pytest.mark.parametrize("n_broadcast", [1, 100])
def test_select_kept_documents_deduplicates_and_shuffles_only_above_broadcast_limit(
    spark, monkeypatch, capsys, n_broadcast
):
    def select_kept(*rows: tuple):
        docs = make_df(spark, "doc_id long, text string, kept boolean", *rows)
        keep_flags_df = docs.select(
            frames.document_key(docs.doc_id, docs.text).alias("document"), "kept"
        )
        return frames.select_kept_documents(
            docs.drop("kept"), keep_flags_df, "doc_id", "text"
        )

    monkeypatch.setattr(frames, "_BROADCAST_KEYS", n_broadcast)
    rows = [(1, "a", True), (2, "a", False), (None, "b", True), (None, "c", False)]
    result_df = select_kept(*rows, (3, None, True), (3, None, False), (2, "a", False))
    assert row_multiset(result_df, "*") == Counter([(1, "a"), (None, "b"), (3, None)])
    select_kept(*rows).explain()
    assert ("hashpartitioning" in capsys.readouterr().out) == (n_broadcast == 1)


def test_connected_components_on_long_paths_star_and_random_edges(spark):
    rng = random.Random(1)
    shuffled = rng.sample(range(500, 1000), 500)
    edges = [(n, n + 1) for n in range(499)] + list(zip(shuffled, shuffled[1:]))
    edges += [(1999, n) for n in range(1000, 2000)]
    edges += [
        (rng.randrange(2000, 3000), rng.randrange(2000, 3000)) for _ in range(600)
    ]
    rows = [({"id": src}, {"id": dst}) for src, dst in edges]
    roots = connected_components(
        make_df(spark, "node struct<id: long>, other struct<id: long>", *rows)
    )
    expected = Counter(
        (node, root)
        for node, root in enumerate(components(3000, edges))
        if node != root
    )
    assert row_multiset(roots, "node.id", "root.id") == expected


@pytest.mark.parametrize("chosen", [None, 3 << 20])
def test_arrow_batches_use_default_or_configured_size(spark, chosen):
    session = spark.newSession()
    if chosen:
        session.conf.set(frames.BATCH_BYTES_CONF, chosen)
    docs = session.range(0, 30, numPartitions=1).withColumn(
        "text", rpad(col("id").cast("string"), 1 << 20, "x")
    )
    sizes = frames.select_id_and_text(docs, "id", "text").mapInArrow(
        lambda batches: (
            pa.record_batch({"megabytes": [len(batch)]}) for batch in batches
        ),
        "megabytes long",
    )
    total_mb, max_batch_mb = sizes.agg(F.sum("megabytes"), F.max("megabytes")).first()
    assert (total_mb, max_batch_mb) == (30, (chosen or frames.BATCH_BYTES) >> 20)
