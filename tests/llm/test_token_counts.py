import random
from collections import Counter

import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dawncast.llm import token_counts
from dawncast.llm.queries import TOKENIZER_FILE
from dawncast.llm.token_counts import count_tokens
from dawncast.llm.tokenizing import vocabulary_path
from tests.llm.corpora import row_multiset, documents, edge_case_rows, random_text
from tests.support import make_df

# Fragments whose tokenization depends on context because of split patterns, normalizers or special tokens.
EDGE_CASE_FRAGMENTS = [
    *"aZ9 '.!\n\t\xa0 é日😀İ́Σ",
    "'s",
    "'ll",
    "  ",
    " the",
    "<|endoftext|>",
    "<|",
    "endoftext|>",
]


def reference_token_counts(rows, file: str = TOKENIZER_FILE) -> Counter:
    path = str(vocabulary_path(file))
    texts = [text or "" for _, text in rows]
    if file.endswith(".model"):
        encoded = SentencePieceProcessor(model_file=path).encode(texts)
    else:
        encoded = Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    return Counter(
        (doc_id, len(text.encode()), len(ids))
        for (doc_id, _), text, ids in zip(rows, texts, encoded)
    )


@pytest.mark.parametrize(
    "file", [TOKENIZER_FILE, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_chunked_counts_match_full_text_counts(spark, file):
    rng, rows = random.Random(0), edge_case_rows()
    for doc_id in range(400):
        fragments = rng.choices(
            rng.sample(EDGE_CASE_FRAGMENTS, rng.randint(1, 12)), k=rng.randrange(400)
        )
        rows.append(
            (
                doc_id,
                "".join(
                    fragment * rng.choice([1] * 30 + [3, 12, 70])
                    for fragment in fragments
                ),
            )
        )
    counts_df = count_tokens(
        documents(spark, rows), vocabulary_path(file), chunk_chars=384, overlap=24
    )
    assert row_multiset(counts_df, "*") == reference_token_counts(rows, file)


def test_reencodes_only_chunks_at_mismatched_boundaries(spark, monkeypatch):
    spans_by_round = []
    spread_by = token_counts.spread_by

    def record_spans(chunks, *keys):
        spans_by_round.append(
            sorted(
                map(tuple, chunks.select("start", "end", "before", "after").collect())
            )
        )
        return spread_by(chunks, *keys)

    monkeypatch.setattr(token_counts, "spread_by", record_spans)
    text = random_text(1, 2000)[:6000]
    text = text[:920] + "x" * 160 + text[1080:3600] + "y" * 800 + text[4400:]
    counts_df = count_tokens(
        documents(spark, [(1, text)]),
        vocabulary_path(TOKENIZER_FILE),
        chunk_chars=1000,
        overlap=60,
    )
    assert row_multiset(counts_df, "*") == reference_token_counts([(1, text)])
    assert spans_by_round == [
        [(start, start + 1000, 60, 60) for start in range(0, 6000, 1000)],
        [
            (0, 1000, 60, 240),
            (1000, 2000, 240, 60),
            (3000, 4000, 60, 240),
            (4000, 5000, 240, 60),
        ],
        [(3000, 5000, 60, 60)],
    ]


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # Synthetic text with deliberately invalid UTF-8.
    corrupted_df = make_df(
        spark, "doc_id long, text binary", *((n, b"one \xff two" * n) for n in (1, 199))
    )
    corrupted_df = corrupted_df.withColumn("text", col("text").cast("string"))
    counts_df = count_tokens(
        corrupted_df, vocabulary_path(TOKENIZER_FILE), chunk_chars=400, overlap=60
    )
    expected = reference_token_counts([(n, "one � two" * n) for n in (1, 199)])
    assert row_multiset(counts_df, "*") == Counter(
        (n, 9 * n, n_tokens) for n, _, n_tokens in expected
    )


def test_handles_empty_table_and_rejects_oversized_overlap(spark):
    assert (
        count_tokens(documents(spark, []), vocabulary_path(TOKENIZER_FILE)).collect()
        == []
    )
    with pytest.raises(ValueError, match="quarter"):
        count_tokens(
            documents(spark, []),
            vocabulary_path(TOKENIZER_FILE),
            chunk_chars=100,
            overlap=26,
        )
