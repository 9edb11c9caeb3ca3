from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from dawncast.llm import bpe
from dawncast.llm.queries import RANKS_FILE
from dawncast.llm.tokenizing import vocabulary_path
from tests.llm.brute_force import make_tiktoken_encoder
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, edge_case_rows
from tests.support import make_df

WORD_LIKE_TEXTS = st.lists(
    st.sampled_from(["the", "re", "ing", "a", "aa", " ", "'", "l", "é", "\n", "1", "."])
).map("".join)
TEXTS = EDGE_CASE_TEXTS | WORD_LIKE_TEXTS | st.text(st.characters(max_codepoint=0x52F))


@pytest.fixture(
    scope="module",
    params=[
        (RANKS_FILE, bpe.STANDARD_PATTERN),
        ("byte_bpe_multi_50k.tiktoken", bpe.STANDARD_PATTERN),
        (RANKS_FILE, r"[^.]+|\."),
    ],
)
def coders(request):
    filename, pattern = request.param
    ranks = bpe.read_ranks(vocabulary_path(filename))
    return bpe.PrefixCoder(ranks, pattern), make_tiktoken_encoder(ranks, pattern)


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_prefix_coder_matches_tiktoken(coders, text):
    coder, reference_encode = coders
    assert coder.encode_texts(pa.array([text])).ids.tolist() == reference_encode(text)
    assert coder.ids_of(coder.table_of(text.encode())) == reference_encode(text)


@settings(max_examples=500, deadline=None)
@given(TEXTS, TEXTS, TEXTS, TEXTS)
@example("", "", "\n", "\na")
def test_incremental_edit_or_append_matches_full_rebuild(
    coders, prefix, old, new, suffix
):
    coder, reference_encode = coders
    start = len(prefix.encode())
    table = coder.edit(
        coder.table_of((prefix + old + suffix).encode()),
        start,
        start + len(old.encode()),
        new.encode(),
    )
    assert table == coder.table_of((prefix + new + suffix).encode())
    assert coder.ids_of(table) == reference_encode(prefix + new + suffix)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab ", max_size=30),
)
def test_matches_tiktoken_with_arbitrary_ranks_and_unreachable_tokens(tokens, text):
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([n]) for n in range(256)), *map(str.encode, tokens)]
        )
    }
    coder = bpe.PrefixCoder(ranks)
    assert coder.encode_texts(pa.array([text])).ids.tolist() == make_tiktoken_encoder(
        ranks
    )(text)
    assert coder.ids_of(coder.table_of(text.encode())) == make_tiktoken_encoder(ranks)(
        text
    )


def test_edit_recomputes_only_nearby_entries(monkeypatch):
    coder = bpe.PrefixCoder(bpe.read_ranks(vocabulary_path(RANKS_FILE)))
    recomputed_counts = []
    table = coder.table_of(b"unremarkable words, " * 500)
    original_extend = coder.extend

    def spy_extend(partial_table, piece):
        recomputed_counts.append(len(piece) - len(partial_table))
        original_extend(partial_table, piece)

    monkeypatch.setattr(coder, "extend", spy_extend)
    coder.edit(table, 5008, 5012, b"ed")
    assert 0 < sum(recomputed_counts) <= 10


def test_encode_decode_round_trips_edge_case_rows(spark):
    path = vocabulary_path(RANKS_FILE)
    rows = edge_case_rows()
    reference_encode = make_tiktoken_encoder(bpe.read_ranks(path))
    encoded_df = bpe.encode(documents(spark, rows), path, also_decode=True)
    assert Counter(
        (row.doc_id, tuple(row.ids), row.decoded.decode())
        for row in encoded_df.collect()
    ) == Counter(
        (doc_id, tuple(reference_encode(text or "")), text or "")
        for doc_id, text in rows
    )
    decoded_rows = bpe.decode(encoded_df, path).collect()
    assert Counter(
        (row.doc_id, row.decoded.decode()) for row in decoded_rows
    ) == Counter((n, t or "") for n, t in rows)
    assert bpe.decode(bpe.encode(documents(spark, []), path), path).collect() == []


def test_unknown_and_null_ids_decode_to_null(spark):
    ids_df = make_df(
        spark,
        "doc_id long, ids array<int>",
        (1, None),
        (2, [64, None]),
        (3, [-1]),
        (4, [99_999]),
        (5, [64]),
    )
    decoded_df = bpe.decode(ids_df, vocabulary_path(RANKS_FILE))
    assert dict(decoded_df.collect()) == {1: None, 2: None, 3: None, 4: None, 5: b"a"}


def test_stored_prefix_tables_support_appends_and_edits(spark):
    path = vocabulary_path(RANKS_FILE)
    stored_df = make_df(spark, "doc_id long, last_tokens array<int>", (1, None))
    for start, end, replacement in [
        (None, None, "The tok"),
        (None, None, "enizer runs"),
        (-5, 3, "A"),
        (11, 99, None),
    ]:
        span_cols = {"start": lit(start).cast("int"), "end": lit(end).cast("int")}
        stored_df = bpe.apply_edits(
            stored_df.withColumns(
                span_cols | {"replacement": lit(replacement).cast("string")}
            ),
            path,
        )
    assert stored_df.first().ids == make_tiktoken_encoder(bpe.read_ranks(path))(
        "A tokenizer"
    )


def test_apply_edits_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    schema = "doc_id long, last_tokens array<int>, start int, end int, replacement string, ids string"
    edits_df = make_df(
        spark,
        schema,
        *[(1, None, None, None, "a", "own")] * 2,
        (None, None, None, None, None, "own"),
    )
    edited_rows = bpe.apply_edits(
        edits_df, path := vocabulary_path(RANKS_FILE)
    ).collect()
    assert Counter((row.doc_id, *row.ids) for row in edited_rows) == {
        (1, 64): 2,
        (None,): 1,
    }
    assert bpe.apply_edits(edits_df.limit(0), path).collect() == []
