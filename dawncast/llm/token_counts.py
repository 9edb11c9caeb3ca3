"""Exact token counts, with large documents encoded as overlapping chunks distributed across the cluster.

A chunk that starts or ends mid-text may be tokenized incorrectly near its edges. Adjacent chunks are therefore spliced
at a *stable boundary* that they share within their overlap: a position that no token can span, and after which
encoding depends only on the following text. The first chunk is correct from its start. If a chunk is correct at a
boundary far enough from its end, and the next chunk shares that boundary, then the next chunk is correct from there
on. By induction, the spliced count equals the count for the whole text.

If two chunks share no stable boundary, for example inside a very long word, only those two are re-encoded with four
times the overlap. Once the overlap would be too large for the chunks, they are merged instead.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    bool_or,
    ceil,
    col,
    collect_list,
    count_if,
    floor,
    isnull,
    lag,
    lead,
    lit,
    make_valid_utf8,
    map_keys,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    sequence,
    struct,
    transform,
    when,
)
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dawncast.functions.rows import alias_columns
from dawncast.llm.batches import slice_batches, to_numpy
from dawncast.llm.frames import select_id_and_text
from dawncast.llm.tokenizing import library_encoder
from dawncast.operators.relational import spread_by
from dawncast.session import materialize, cache_per_worker

_OVERLAP_GROWTH_FACTOR = 4
_CHUNKS_PER_BATCH = 64
# Maximum number of characters a normalizer or split pattern may look ahead, beyond a run of similar characters.
_LOOKAHEAD = 8

_DOCUMENT_COLUMNS = ("row", "doc_id", "n_bytes")
# A chunk covers the characters from ``start`` to ``end``; ``before`` and ``after`` are the overlap on each side.
_SPAN_COLUMNS = ("start", "end", "before", "after")
_CHUNK_SCHEMA = ", ".join(
    f"{name} long" for name in (*_DOCUMENT_COLUMNS, *_SPAN_COLUMNS)
)
_ENCODED_CHUNK_SCHEMA = (
    f"{_CHUNK_SCHEMA}, n_tokens long, head map<long, long>, tail map<long, long>"
)


class Encoding(NamedTuple):
    """A text's token count, the ``positions`` of its stable boundaries, and the number of tokens before each."""

    n_tokens: int
    positions: np.ndarray
    n_before: np.ndarray

    @classmethod
    def of(
        cls, offsets: list[tuple[int, int]], boundary_indices: Iterable[int]
    ) -> "Encoding":
        """Build an encoding from token offsets and the indices of tokens that can never merge with the previous one."""
        # There is no boundary between two tokens that share a character.
        boundary_indices = [
            i
            for i in boundary_indices
            if offsets[i - 1][0] < offsets[i - 1][1] <= offsets[i][0]
        ]
        return cls(
            len(offsets),
            np.array([offsets[i][0] for i in boundary_indices], np.int64),
            np.array(boundary_indices, np.int64),
        )


class HuggingFaceCounter:
    """Token counter for a ``tokenizers`` file. Pre-tokens are encoded independently, so their boundaries are stable."""

    def __init__(self, content: bytes):
        self._tokenizer = Tokenizer.from_buffer(content)
        self._by_distinct_words = library_encoder(content.decode())
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # No special tokens are added, so a post-processor could only shift offsets.
        self._tokenizer.post_processor = None
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self.reach = _LOOKAHEAD + max(map(len, self._added), default=0)

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Return token counts for a batch of short texts. Repeated words are encoded only once."""
        counts = np.diff(self._by_distinct_words(texts).offsets)
        for added_token in self._added:
            for row in np.flatnonzero(to_numpy(pc.match_substring(texts, added_token))):
                counts[row] = len(
                    self._tokenizer.encode(texts[row].as_py(), add_special_tokens=False)
                )
        return counts

    def encode(self, text: str) -> Encoding:
        """Encode one chunk and return its token count and stable boundaries."""
        encoded = self._tokenizer.encode(text, add_special_tokens=False)
        return Encoding.of(
            encoded.offsets, (np.flatnonzero(np.diff(encoded.word_ids)) + 1).tolist()
        )


class SentencePieceCounter:
    """Token counter for a SentencePiece model. A boundary is stable if no piece contains the bigram spanning it."""

    def __init__(self, content: bytes):
        self._processor = SentencePieceProcessor(model_proto=content)
        pieces = self._processor.id_to_piece(list(range(len(self._processor))))
        self._joinable = {pair for piece in pieces for pair in pairwise(piece)}
        self.reach = _LOOKAHEAD

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Return token counts for a batch of short texts."""
        return np.array(
            list(map(len, self._processor.encode(texts.to_pylist(), num_threads=1))),
            np.int64,
        )

    def encode(self, text: str) -> Encoding:
        """Encode one chunk and return its token count and stable boundaries."""
        encoded = self._processor.encode_as_offset_mapping(text)
        pairs = enumerate(pairwise(encoded["pieces"]), start=1)
        boundary_indices = (
            i
            for i, (left, right) in pairs
            if (left[-1], right[0]) not in self._joinable
        )
        return Encoding.of(encoded["offsets"], boundary_indices)


TokenCounter = HuggingFaceCounter | SentencePieceCounter


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | Path,
    chunk_chars: int = 32_768,
    overlap: int = 128,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, UTF-8 size ``n_bytes`` and ``n_tokens``, as if the text were tokenized whole.

    ``tokenizer_path`` is a ``tokenizers`` ``.json`` file or a SentencePiece ``.model``. No special tokens, truncation
    or padding are applied, and special token strings in the text get the library's default handling. Texts longer than
    ``chunk_chars`` characters are split into equal chunks with ``overlap`` extra characters on each side. Shorter
    texts are counted in place as a single chunk. Neither setting affects the result.

    The output has one row per input row, including duplicate rows and null or duplicate ids. Null texts are treated
    as empty and have no tokens. Invalid UTF-8 bytes are encoded as replacement characters. Other columns are ignored,
    and empty input produces empty output.
    """
    if not 0 < overlap <= chunk_chars // 4:
        raise ValueError(
            "overlap must be positive and at most a quarter of chunk_chars."
        )
    counter_cls = (
        SentencePieceCounter
        if Path(tokenizer_path).suffix == ".model"
        else HuggingFaceCounter
    )
    counter = cache_per_worker(
        docs.sparkSession, partial(counter_cls, Path(tokenizer_path).read_bytes())
    )
    texts = select_id_and_text(docs, id_col, text_col).select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        make_valid_utf8("text").alias("text"),
    )

    def count_short_texts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            yield batch.drop_columns("text").append_column(
                "n_tokens", pa.array(counter().counts(batch["text"]))
            )

    is_long = col("n_bytes") > chunk_chars
    long_texts = materialize(
        texts.filter(is_long).withColumn("row", monotonically_increasing_id())
    )
    short_text_counts = texts.filter(~is_long).mapInArrow(
        count_short_texts, "doc_id long, n_bytes long, n_tokens long"
    )
    return reduce(
        DataFrame.union,
        _count_in_chunks(long_texts, counter, chunk_chars, overlap),
        short_text_counts,
    )


def _count_in_chunks(
    texts: DataFrame,
    counter: Callable[[], TokenCounter],
    chunk_chars: int,
    overlap: int,
) -> Iterator[DataFrame]:
    """Yield, for each iteration, the token counts of the texts that became fully spliced in it."""
    pending_texts = texts.withColumn(
        "spans", _equal_spans(F.length("text").cast("long"), chunk_chars, overlap)
    )
    reused_chunks = []
    while True:
        text_chunks = spread_by(
            pending_texts.mapInArrow(
                _split_into_chunks, f"{_CHUNK_SCHEMA}, text string"
            ),
            "row",
            "start",
        )
        encoded = text_chunks.mapInArrow(
            partial(_encode_chunks, counter=counter), _ENCODED_CHUNK_SCHEMA
        )
        chunks = materialize(
            _splice_chunks(reduce(DataFrame.union, reused_chunks, encoded))
        )
        totals = (
            chunks.filter("all_spliced")
            .groupBy(*_DOCUMENT_COLUMNS)
            .agg(F.sum(col("n_tokens") - col("n_twice")))
        )
        yield totals.drop("row")
        remaining_chunks = chunks.filter(~col("all_spliced"))
        if not remaining_chunks.count():
            return
        overlap = overlap * _OVERLAP_GROWTH_FACTOR
        needs_retry = col("loose_before") | col("loose_after")
        # Equal-sized chunks are at least half of chunk_chars, and the overlaps at their two ends must not intersect.
        retry_spans = _widen_spans(
            remaining_chunks.filter(needs_retry),
            overlap if overlap <= chunk_chars // 4 else None,
        )
        pending_texts = texts.join(
            retry_spans.groupBy("row").agg(
                collect_list(struct(*_SPAN_COLUMNS)).alias("spans")
            ),
            "row",
        )
        reused_chunks = [remaining_chunks.filter(~needs_retry).select(encoded.columns)]


def _equal_spans(n_chars: Column, chunk_chars: int, overlap: int) -> Column:
    def build_spans(length: Column) -> Column:
        n_chunks = ceil(length / chunk_chars)
        overlap_cols = [
            lit(overlap).cast("long").alias(name) for name in _SPAN_COLUMNS[2:]
        ]

        def chunk_offset(index: Column) -> Column:
            return floor(index * length / n_chunks)

        chunk_numbers = sequence(lit(1), n_chunks)
        return transform(
            chunk_numbers,
            lambda i: struct(
                chunk_offset(i - 1).alias("start"),
                chunk_offset(i).alias("end"),
                *overlap_cols,
            ),
        )

    # Bind the length to a lambda variable to avoid recomputing it for every chunk.
    return transform(array(n_chars), build_spans)[0]


def _split_into_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [
            *((name, pa.int64()) for name in (*_DOCUMENT_COLUMNS, *_SPAN_COLUMNS)),
            ("text", pa.string()),
        ]
    )
    for batch in slice_batches(batches, "text"):
        spans = [(row, span) for row in batch.to_pylist() for span in row["spans"]]
        for batch_start in range(0, len(spans), _CHUNKS_PER_BATCH):
            chunks = [
                row
                | span
                | {
                    "text": row["text"][
                        max(span["start"] - span["before"], 0) : span["end"]
                        + span["after"]
                    ]
                }
                for row, span in spans[batch_start : batch_start + _CHUNKS_PER_BATCH]
            ]
            yield pa.RecordBatch.from_pylist(chunks, schema)


def _encode_chunks(
    batches: Iterable[pa.RecordBatch], counter: Callable[[], TokenCounter]
) -> Iterator[pa.RecordBatch]:
    """Replace each chunk's text with its token count and candidate splice boundaries.

    ``head`` maps each boundary in the leading overlap to the number of tokens before it. ``tail`` maps each boundary
    in the trailing overlap to the number of tokens after it.
    """
    map_type = pa.map_(pa.int64(), pa.int64())
    lookahead = counter().reach
    for batch in slice_batches(batches, "text"):
        counts, heads, tails = [], [], []
        for chunk in batch.to_pylist():
            n_tokens, local_positions, n_before = counter().encode(chunk["text"])
            positions = local_positions + max(chunk["start"] - chunk["before"], 0)
            in_head = (local_positions >= lookahead) & (
                positions < chunk["start"] + chunk["before"]
            )
            in_tail = positions >= chunk["end"] - chunk["after"]
            # Text after the chunk could still shift the last two boundaries before the tokenizer's lookahead window.
            in_tail[
                max(
                    local_positions.searchsorted(len(chunk["text"]) - lookahead) - 2, 0
                ) :
            ] = False
            counts.append(n_tokens)
            heads.append(
                list(zip(positions[in_head].tolist(), n_before[in_head].tolist()))
            )
            tails.append(
                list(
                    zip(
                        positions[in_tail].tolist(),
                        (n_tokens - n_before[in_tail]).tolist(),
                    )
                )
            )
        encoded_columns = {
            "n_tokens": counts,
            "head": pa.array(heads, map_type),
            "tail": pa.array(tails, map_type),
        }
        yield pa.record_batch(
            {name: batch[name] for name in (*_DOCUMENT_COLUMNS, *_SPAN_COLUMNS)}
            | encoded_columns
        )


def _splice_chunks(chunks: DataFrame) -> DataFrame:
    """Add ``n_twice``, the number of tokens double-counted by a chunk and the next, and flag unspliced ends.

    Each window partition holds only one small row per chunk of a single text.
    """
    chunk_window = Window.partitionBy("row").orderBy("start")
    tail = col("tail")
    next_head = col("next_head")
    shared_boundary = array_min(array_intersect(map_keys(tail), map_keys(next_head)))
    return (
        chunks.withColumn("next_head", lead("head").over(chunk_window))
        .withColumn(
            "n_twice",
            when(next_head.isNull(), 0).otherwise(
                tail[shared_boundary] + next_head[shared_boundary]
            ),
        )
        .withColumn("loose_after", isnull("n_twice"))
        .withColumn(
            "loose_before", lag("loose_after", default=False).over(chunk_window)
        )
        .withColumn(
            "all_spliced", ~bool_or("loose_after").over(Window.partitionBy("row"))
        )
        .drop("next_head")
    )


def _widen_spans(unspliced_chunks: DataFrame, overlap: int | None) -> DataFrame:
    """Return the spans to re-encode: widen unspliced ends to ``overlap``, or merge across them if it is ``None``."""
    if overlap:
        overlap_cols = {
            side: when(col(f"loose_{side}"), overlap).otherwise(col(side))
            for side in ("before", "after")
        }
        return unspliced_chunks.withColumns(overlap_cols)
    run_id = count_if(~col("loose_before")).over(
        Window.partitionBy("row").orderBy("start")
    )
    span_aggs = (
        F.min("start"),
        F.max("end"),
        min_by("before", "start"),
        max_by("after", "start"),
    )
    return (
        unspliced_chunks.withColumn("run", run_id)
        .groupBy("row", "run")
        .agg(*alias_columns(dict(zip(_SPAN_COLUMNS, span_aggs))))
    )
