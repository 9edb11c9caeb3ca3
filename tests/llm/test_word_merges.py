import json
from functools import cache
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dawncast.llm.queries import TOKENIZER_FILE
from dawncast.llm.tokenizing import ChunkEncoder, library_encoder, vocabulary_path
from dawncast.llm.word_merges import WordMerges
from tests.llm.brute_force import library_ids
from tests.llm.corpora import EDGE_CASE_TEXTS, edge_case_rows


@cache
def encoder() -> ChunkEncoder:
    return library_encoder(vocabulary_path(TOKENIZER_FILE).read_text(), in_bulk=True)


def assert_ids_match_library(texts: list[str | None]) -> None:
    ids, offsets = encoder()(pa.array(texts, pa.string()))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        list(library_ids(text)) for text in texts
    ]


@settings(deadline=None)
@given(
    st.lists(
        EDGE_CASE_TEXTS | st.text() | st.text("aeltsé ", max_size=60),
        min_size=1,
        max_size=8,
    )
)
def test_token_ids_match_library_for_arbitrary_text(texts):
    assert_ids_match_library(texts)


def test_token_ids_match_library_for_documents_edge_cases_and_repeated_characters(
    small_dir,
):
    repeated_texts = [
        f"{prefix}{unit * n}"
        for prefix in ("", " ")
        for unit in ("a", "l", "ab", "é", "日")
        for n in range(1, 30)
    ]
    assert_ids_match_library(
        pq.read_table(f"{small_dir}/documents.parquet")["text"].to_pylist()
    )
    assert_ids_match_library([text for _, text in edge_case_rows()] + repeated_texts)


@pytest.mark.parametrize(
    "change",
    [
        {"ignore_merges": True},
        {"end_of_word_suffix": "</w>"},
        {"merges": ["a b"] * 2},
        {"vocab": {"a": 0}},
    ],
)
def test_unsupported_bpe_model_falls_back_to_library(change):
    base_model = {"vocab": {"a": 0, "b": 1, "ab": 2}, "merges": [["a", "b"]]}
    assert WordMerges.of(json.dumps({"model": base_model}), "ab") is not None
    assert WordMerges.of(json.dumps({"model": base_model | change}), "ab") is None
