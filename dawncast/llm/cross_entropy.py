"""Score documents by the cross-entropy difference between a target and a background language model.

Implements Moore and Lewis (2010). Both n-gram models use the same order, vocabulary and smoothing, so their losses
are comparable. Counts are exact and stay distributed across the cluster; see :mod:`dawncast.llm.counting`. The
vocabulary grows with the target corpus, so it is also bucketed for storage and lookup.
"""

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    monotonically_increasing_id,
)

from dawncast.llm.batches import (
    to_list_array,
    slice_batches,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
    splitmix64_mix,
    to_numpy,
)
from dawncast.llm.counting import KEY_BITS, MESSAGE_SCHEMA, CounterBuckets
from dawncast.llm.frames import select_id_and_text
from dawncast.llm.squeezing import (
    from_varints,
    compress_ints,
    compress_words,
    to_varints,
    decompress_ints,
    decompress_words,
)
from dawncast.llm.words import split_on_punctuation
from dawncast.session import materialize

_START, _END, _UNKNOWN, _FIRST_WORD = 1, 2, 3, 4
_NGRAMS_PER_BUCKET = 2_000_000
_WORDS_PER_BUCKET = 500_000
_MIN_BUCKETS = 64
_BLOCK_SCHEMA = "doc_id array<long>, in_target array<boolean>, tokens binary"


@dataclass(frozen=True)
class Vocabulary:
    """A hash-bucketed vocabulary. ``words`` has one row per bucket.

    A word's id is derived from its bucket and its position in that bucket, and is less than ``n_ids``.
    """

    n_words: int
    n_ids: int
    n_buckets: int
    words: DataFrame

    def __len__(self) -> int:
        return self.n_words


@dataclass(frozen=True)
class NgramModels:
    """The target and background models. ``counts`` has one row per bucket, with its n-grams and both models' counts."""

    vocabulary: Vocabulary
    order: int
    n_buckets: int
    counts: DataFrame


def cross_entropy_difference(
    docs: DataFrame,
    is_target: Column,
    order: int = 2,
    min_count: int = 2,
    smoothing: float = 1000.0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss`` and ``score`` for each row.

    Losses are in bits per token. The score is ``target_loss - background_loss``, so lower means more similar to the
    target. The background model is trained on all rows, and the target model on rows where ``is_target`` is true.
    Scoring is leave-one-out: a document's own counts are excluded, so being in the target gives it no advantage.

    Tokens are lowercased words, punctuation and symbols, line breaks and an end token. The vocabulary has no size
    limit and contains every token that occurs at least ``min_count`` times in the target; the rest map to a single
    unknown token. Each n-gram order is interpolated with the next lower one, and unigrams with a uniform distribution,
    using a prior weight of ``smoothing`` target observations. The background model's prior weight is scaled by its
    relative size, so that it gains no advantage from size alone.

    The output has one row per input row, including rows with null ids, and duplicate rows are counted every time. Null
    text is treated as empty and has only the end token; long text is not truncated. A null ``is_target`` is treated as
    false, and if there are no target rows, every word is unknown. Other columns are ignored, and empty input gives an
    empty result.
    """
    input_df = select_id_and_text(
        docs, id_col, text_col, coalesce(is_target, lit(False)).alias("in_target")
    )
    tokenized = _tokenize_into_blocks(input_df)
    vocabulary = _build_vocabulary(tokenized, min_count)
    blocks = _map_to_vocabulary_ids(tokenized, vocabulary)
    return _score_blocks(
        blocks, _count_ngrams(blocks, vocabulary, order), smoothing, counted=True
    )


def fit_models(
    docs: DataFrame,
    is_target: Column,
    order: int = 2,
    min_count: int = 2,
    text_col: str = "text",
) -> NgramModels:
    """Fit the two models of :func:`cross_entropy_difference`, for scoring other documents with :func:`score_unseen`."""
    input_df = docs.select(
        lit(None).cast("long").alias("doc_id"),
        col(text_col).alias("text"),
        coalesce(is_target, lit(False)).alias("in_target"),
    )
    tokenized = _tokenize_into_blocks(input_df)
    vocabulary = _build_vocabulary(tokenized, min_count)
    return _count_ngrams(
        _map_to_vocabulary_ids(tokenized, vocabulary), vocabulary, order
    )


def score_unseen(
    docs: DataFrame,
    models: NgramModels,
    smoothing: float = 1000.0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score documents the models were not trained on. Returns the same columns as :func:`cross_entropy_difference`."""
    tokenized = _tokenize_into_blocks(
        select_id_and_text(docs, id_col, text_col, lit(False).alias("in_target"))
    )
    return _score_blocks(
        _map_to_vocabulary_ids(tokenized, models.vocabulary),
        models,
        smoothing,
        counted=False,
    )


def _tokenize_into_blocks(docs: DataFrame) -> DataFrame:
    """Tokenize documents into blocks of bounded size.

    Each document is encoded as a start token, block-local ids that refer to the block's ``words``, and an end token.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            words = split_on_punctuation(batch["text"], keep_signs=True)
            local_ids, unique_words = words.numbered()
            doc_bounds = np.column_stack(
                [words.offsets[:-1], words.offsets[1:]]
            ).ravel()
            tokens = np.insert(
                local_ids + _FIRST_WORD, doc_bounds, np.tile([_START, _END], len(batch))
            )
            cols = {
                name: to_list_array(batch[name], np.array([0, len(batch)]))
                for name in ("doc_id", "in_target")
            }
            yield pa.record_batch(
                cols
                | {
                    "tokens": [compress_ints(tokens)],
                    "words": [compress_words(unique_words)],
                }
            )

    blocks = docs.mapInArrow(encode, f"{_BLOCK_SCHEMA}, words binary")
    return materialize(blocks.withColumn("block", monotonically_increasing_id()))


def _build_vocabulary(tokenized: DataFrame, min_count: int) -> Vocabulary:
    """Build a vocabulary of the words that occur at least ``min_count`` times in the target.

    Frequent words get small ids, which compress well.
    """

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rows(batches, "tokens"):
            tokens = decompress_ints(block["tokens"])
            words = decompress_words(block["words"])
            in_target = np.array(block["in_target"])[np.cumsum(tokens == _START) - 1]
            counts = np.bincount(tokens[in_target], minlength=_FIRST_WORD + len(words))[
                _FIRST_WORD:
            ]
            yield pa.record_batch({"word": words, "n": counts}).filter(counts > 0)

    def pack_bucket(bucket: pa.Table) -> pa.Table:
        words = compress_words(
            bucket.sort_by([("n", "descending"), ("word", "ascending")])[
                "word"
            ].combine_chunks()
        )
        return pa.table(
            {"bucket": bucket["bucket"][:1], "size": [len(bucket)], "words": [words]}
        )

    counts = (
        tokenized.mapInArrow(count_words, "word binary, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    frequent_words = materialize(counts.filter(col("n") >= min_count))
    n_words = frequent_words.count()
    n_buckets = max(
        _MIN_BUCKETS,
        tokenized.sparkSession.sparkContext.defaultParallelism,
        n_words // _WORDS_PER_BUCKET,
    )
    buckets = frequent_words.withColumn("bucket", crc32("word") % n_buckets).groupBy(
        "bucket"
    )
    buckets = materialize(
        buckets.applyInArrow(pack_bucket, "bucket long, size long, words binary")
    )
    n_ids = _FIRST_WORD + n_buckets * (buckets.agg(F.max("size")).first()[0] or 0)
    return Vocabulary(n_words, n_ids, n_buckets, buckets.drop("size"))


def _map_to_vocabulary_ids(tokenized: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace each block's local word ids with global vocabulary ids."""
    n_buckets = vocabulary.n_buckets

    def sort_by_bucket(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        buckets = (
            np.fromiter(map(zlib.crc32, to_numpy(words)), np.int64, len(words))
            % n_buckets
        )
        sort_idx = np.argsort(
            buckets.astype(np.min_scalar_type(n_buckets)), kind="stable"
        )
        return sort_idx, buckets[sort_idx]

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rows(batches, "words"):
            sort_idx, buckets = sort_by_bucket(
                words := decompress_words(block["words"])
            )
            offsets = run_offsets(buckets)
            requested_words = pc.binary_join(
                to_list_array(words.take(sort_idx), offsets), b" "
            )
            block_ids = np.full(len(requested_words), block["block"])
            yield pa.record_batch(
                {
                    "block": block_ids,
                    "bucket": buckets[offsets[:-1]],
                    "words": requested_words,
                }
            )

    def lookup_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_to_id = {}
        for batch in slice_batches(batches, "words"):
            for start, end in pairwise(run_offsets(to_numpy(batch["bucket"])).tolist()):
                if not batch["block"][start].is_valid:
                    [vocab_row], start = batch[start : start + 1].to_pylist(), start + 1
                    ids = count(_FIRST_WORD + vocab_row["bucket"], n_buckets)
                    word_to_id = dict(
                        zip(to_numpy(decompress_words(vocab_row["words"])), ids)
                    )
                requested_words = pc.split_pattern(batch["words"][start:end], b" ")
                ids = np.fromiter(
                    map(
                        word_to_id.get,
                        to_numpy(requested_words.flatten()),
                        repeat(_UNKNOWN),
                    ),
                    np.int64,
                )
                encoded_ids = to_varints(
                    ids, lengths_to_offsets(to_numpy(requested_words.value_lengths()))
                )
                yield batch[start:end].drop_columns("words").append_column(
                    "ids", encoded_ids
                )

    def remap_tokens(block: pa.Table, responses: pa.Table) -> pa.Table:
        sort_idx, _ = sort_by_bucket(decompress_words(block["words"][0].as_py()))
        ids = np.arange(_FIRST_WORD + len(sort_idx))
        ids[_FIRST_WORD + sort_idx] = from_varints(
            responses.sort_by("bucket")["ids"].combine_chunks()
        )[0]
        tokens = compress_ints(ids[decompress_ints(block["tokens"][0].as_py())])
        return block.drop_columns(["tokens", "words"]).append_column(
            "tokens", pa.array([tokens])
        )

    requests = tokenized.select("block", "words").mapInArrow(
        build_requests, "block long, bucket long, words binary"
    )
    # Vocabulary rows have a null block id, so they sort before the lookup requests for the same bucket.
    lookup_input = requests.unionByName(vocabulary.words, allowMissingColumns=True)
    lookup_input = lookup_input.repartition("bucket").sortWithinPartitions(
        "bucket", "block"
    )
    responses = lookup_input.mapInArrow(
        lookup_ids, "block long, bucket long, ids binary"
    )
    cogrouped = tokenized.groupBy("block").cogroup(responses.groupBy("block"))
    return materialize(
        cogrouped.applyInArrow(remap_tokens, f"{_BLOCK_SCHEMA}, block long")
    )


@dataclass(frozen=True)
class _Layout:
    """Key encoding and bucketing scheme for n-grams."""

    n_words: int
    n_ids: int
    order: int
    buckets: CounterBuckets

    @classmethod
    def of(cls, vocabulary: Vocabulary, order: int, n_buckets: int) -> "_Layout":
        return cls(
            len(vocabulary),
            vocabulary.n_ids,
            order,
            CounterBuckets(n_buckets, n_counters=2),
        )

    def keys(self, tokens: np.ndarray) -> np.ndarray:
        """Return a matrix whose row ``n`` holds the key of the n-gram ending at each position.

        Row 0 holds the empty context of the next token. A key is the bit-packed token ids, or a 62-bit hash of them
        if they do not fit, so the n-gram order does not limit the vocabulary size.
        """
        id_bits = self.n_ids.bit_length()
        keys = np.empty((self.order + 1, len(tokens)), np.int64)
        keys[0], keys[1] = (tokens == _END) << id_bits, tokens
        for n in range(2, self.order + 1):
            contexts = np.where(tokens == _START, keys[n - 1], np.roll(keys[n - 1], 1))
            if n * id_bits <= KEY_BITS:
                keys[n] = contexts << id_bits | tokens
            else:
                keys[n] = splitmix64_mix(
                    splitmix64_mix(contexts.view(np.uint64)) + tokens.view(np.uint64)
                ) >> (64 - KEY_BITS)
        return keys


def _count_ngrams(blocks: DataFrame, vocabulary: Vocabulary, order: int) -> NgramModels:
    if order < 1:
        raise ValueError("order must be positive.")
    n_ids = vocabulary.n_ids
    # Compressed tokens take about one byte per distinct n-gram, regardless of how repetitive the corpus is.
    n_ngrams = min(
        order * (blocks.agg(F.sum(length("tokens"))).first()[0] or 0), n_ids**order
    )
    n_buckets = max(
        _MIN_BUCKETS,
        blocks.sparkSession.sparkContext.defaultParallelism,
        n_ngrams // _NGRAMS_PER_BUCKET,
    )
    layout = _Layout.of(vocabulary, order, n_buckets)
    partial_counts = blocks.mapInArrow(
        partial(_count_blocks, layout=layout), MESSAGE_SCHEMA
    )
    return NgramModels(
        vocabulary, order, n_buckets, materialize(layout.buckets.totals(partial_counts))
    )


def _count_blocks(
    batches: Iterable[pa.RecordBatch], layout: _Layout
) -> Iterator[pa.RecordBatch]:
    for block in _rows(batches, "tokens"):
        tokens = decompress_ints(block["tokens"])
        all_keys = layout.keys(tokens)
        in_target = np.array(block["in_target"])[np.cumsum(tokens == _START) - 1]
        keys, background_counts = np.unique(all_keys, return_counts=True)
        target_keys, target_key_counts = np.unique(
            all_keys[:, in_target], return_counts=True
        )
        target_counts = np.zeros_like(background_counts)
        target_counts[np.searchsorted(keys, target_keys)] = target_key_counts
        yield layout.buckets.messages(
            block["block"], keys, np.column_stack([target_counts, background_counts])
        )


def _score_blocks(
    blocks: DataFrame, models: NgramModels, smoothing: float, counted: bool
) -> DataFrame:
    if smoothing <= 0:
        raise ValueError("smoothing must be positive.")
    layout = _Layout.of(models.vocabulary, models.order, models.n_buckets)

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rows(batches, "tokens"):
            keys, _ = np.unique(
                layout.keys(decompress_ints(block["tokens"])), return_counts=True
            )
            yield layout.buckets.messages(block["block"], keys)

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _compute_losses(
            *block.to_pylist(), responses, layout, smoothing, counted
        )

    responses = layout.buckets.answers(
        blocks.select("block", "tokens").mapInArrow(build_requests, MESSAGE_SCHEMA),
        models.counts,
    )
    schema = "doc_id long, n_tokens long, target_loss double, background_loss double"
    losses = (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(score_block, schema)
    )
    return losses.withColumn("score", col("target_loss") - col("background_loss"))


def _compute_losses(
    block: dict, responses: pa.Table, layout: _Layout, smoothing: float, counted: bool
) -> pa.Table:
    tokens = decompress_ints(block["tokens"])
    doc_idx = np.cumsum(tokens == _START) - 1
    all_keys = layout.keys(tokens)
    sort_idx = _stable_argsort(all_keys.ravel())
    sorted_keys = all_keys.ravel()[sort_idx]
    key_runs = run_offsets(sorted_keys)
    key_doc_runs = run_offsets(sorted_keys, doc_idx[sort_idx % len(tokens)])
    key_idx = np.empty_like(all_keys)
    in_doc_counts = np.empty_like(all_keys)
    key_idx.ravel()[sort_idx] = offsets_to_segment_ids(key_runs)
    in_doc_counts.ravel()[sort_idx] = np.repeat(
        np.diff(key_doc_runs), np.diff(key_doc_runs)
    )
    target_counts, background_counts = layout.buckets.received(
        sorted_keys[key_runs[:-1]], responses
    ).T

    scored_idx = np.flatnonzero(tokens != _START)
    n_tokens = np.bincount(doc_idx[scored_idx])
    result = {"doc_id": pa.array(block["doc_id"], pa.int64()), "n_tokens": n_tokens}
    corpus_sizes = {}
    is_target = np.array(block["in_target"])[doc_idx]
    for model, totals, in_train in (
        ("target", target_counts, is_target),
        ("background", background_counts, counted),
    ):
        # The empty context has the lowest key and precedes every token, so its count is the corpus size.
        corpus_sizes[model] = max(totals[0], 1)
        prior_weight = smoothing * corpus_sizes[model] / corpus_sizes["target"]
        counts = totals[key_idx] - in_doc_counts * in_train
        probs = 1 / (_FIRST_WORD + layout.n_words - _END)
        for context_counts, ngram_counts in pairwise(counts):
            probs = (ngram_counts[scored_idx] + prior_weight * probs) / (
                context_counts[scored_idx - 1] + prior_weight
            )
        result[f"{model}_loss"] = (
            np.bincount(doc_idx[scored_idx], -np.log2(probs)) / n_tokens
        )
    return pa.table(result)


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort ``keys``.

    ``np.sort`` is much faster than ``np.argsort``, so each index is packed into its key's low bits when it fits.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    return np.sort(keys << index_bits | np.arange(len(keys))) & ((1 << index_bits) - 1)


def _rows(batches: Iterable[pa.RecordBatch], payload_col: str) -> Iterator[dict]:
    return (
        row
        for batch in slice_batches(batches, payload_col)
        for row in batch.to_pylist()
    )
