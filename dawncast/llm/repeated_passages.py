"""Passage-level deduplication: remove passages that also appear in an earlier document.

**Verification.** A window's *anchor* is the minimum hash of its word n-grams (winnowing; Schleimer et al., 2003).
Identical windows have the same anchor and adjacent windows usually share one, so each text splits into a few *spans*
with one anchor each. Only anchors are counted across the corpus. Spans whose anchor occurs in multiple documents are
grouped by anchor and their windows compared word by word. Windows found in an earlier document are verified duplicates.

Skewed anchors with too many spans are salted into parts. Each part forwards the first occurrence of every window to
another round, where the anchor is the hash of the whole window. This bounds group size without missing duplicates.

**Matching.** Verified passages are joined back to the documents they were found in. Each shard of documents compiles
its passages into word-level Aho-Corasick automata and scans all of its documents to find every occurrence.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import batched, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    inline,
    isnotnull,
    isnull,
    pmod,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from dawncast.llm.batches import (
    to_list_array,
    extract_ranges,
    expand_ranges,
    slice_batches,
    lengths_to_offsets,
    offsets_to_segment_ids,
    pack_binary,
    run_offsets,
    splitmix64_mix,
    to_numpy,
    align_batches_to_groups,
)
from dawncast.llm.frames import limit_arrow_batch_size, skewed_join
from dawncast.llm.words import Words, split_on_whitespace
from dawncast.session import materialize

_SPANS_PER_BATCH = 2048
_SHARD_BYTES = 256 << 10
_PASSAGES_PER_AUTOMATON = 8192
_DIGIT_BITS = 7
_SPAN_SCHEMA = (
    "anchor long, route long, doc_id long, fragment long, start int, length int"
)
_PASSAGE_SCHEMA = "route long, doc_id long, text binary, seen_in long"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    keep_spacing: bool = True,
    part_size: int = 512,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also appears in a document with a smaller ID.

    Words are split on ASCII whitespace and compared without normalization; windows are matched on the original input.
    The output columns are ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and ``source_row``, a struct
    of all input columns except the text. With ``keep_spacing``, remaining words keep their trailing whitespace and
    unaffected texts are returned unchanged; otherwise words are joined with a single space. ``part_size`` does not
    affect the result.

    Returns one row per input row. Null and blank texts have no words, and long texts are not truncated. Passages are
    not deduplicated within a text or between rows with the same ID, including duplicate rows. Rows with a null ID are
    excluded from matching. Empty input produces an empty result.
    """
    if window < 1 or part_size < 2:
        raise ValueError("window must be positive, and part_size at least 2.")
    limit_arrow_batch_size(docs.sparkSession)
    source_row = struct(
        *(
            docs[f"`{name.replace('`', '``')}`"]
            for name in docs.columns
            if name != text_col
        )
    )
    rows = docs.select(
        xxhash64(id_col, text_col).alias("route"),
        col(id_col).cast("long").alias("doc_id"),
        col(text_col).alias("text"),
        source_row.alias("source_row"),
    )
    passages = _find_verified_passages(rows, window, part_size)
    passages_by_route = passages.groupBy("route").agg(
        collect_set(struct("text", "seen_in")).alias("passages")
    )
    schema = StructType.fromDDL(
        "doc_id long, text string, n_words long, n_removed long"
    ).add(rows.schema["source_row"])
    rows_with_passages = rows.join(passages_by_route, "route", "left").drop("route")
    return rows_with_passages.mapInArrow(
        partial(_remove_passages, keep_spacing=keep_spacing), schema
    )


def _find_verified_passages(rows: DataFrame, window: int, part_size: int) -> DataFrame:
    """Find duplicate passages, keyed by ``route``. Each of their windows occurs in a document with ID <= ``seen_in``."""
    fragments = rows.filter(isnotnull("doc_id")).select(
        "route", "doc_id", col("text").cast("binary")
    )
    rounds = [
        _run_verification_round(fragments, window, max(window // 4, 1), part_size)
    ]
    while (fragments := rounds[-1].filter(isnull("seen_in")).drop("seen_in")).count():
        rounds.append(_run_verification_round(fragments, window, window, part_size))
    verified = reduce(DataFrame.union, rounds).filter(isnotnull("seen_in"))
    return verified.withColumn("text", col("text").cast("string"))


def _run_verification_round(
    fragments: DataFrame, window: int, anchor_words: int, part_size: int
) -> DataFrame:
    """Return verified passages, plus fragments from salted anchors that need another round (null ``seen_in``)."""
    key_cols = ["route", "doc_id", "fragment"]
    fragments = fragments.withColumn("fragment", xxhash64("text"))
    find_spans = partial(_find_anchor_spans, window=window, anchor_words=anchor_words)
    spans = materialize(fragments.mapInArrow(find_spans, _SPAN_SCHEMA))
    in_multiple_docs = (F.min("doc_id") < F.max("doc_id")).alias("recurs")
    anchors = spans.groupBy("anchor").agg(count("*").alias("count"), in_multiple_docs)
    anchors = materialize(anchors.filter("recurs").drop("recurs"))

    n_parts = ceil(col("count") / part_size)
    salt = when(n_parts > 1, 1 + pmod(xxhash64(*key_cols, "start"), n_parts)).otherwise(
        0
    )
    candidates = skewed_join(spans, anchors, ["anchor"], sizes=anchors, how="inner")
    span_locations = collect_set(
        struct("anchor", salt.alias("part"), "start", "length")
    )
    span_locations = materialize(
        candidates.groupBy(key_cols).agg(span_locations.alias("places"))
    )

    span_texts = transform(
        "places",
        lambda span: struct(
            span.anchor, span.part, substring("text", span.start + 1, span.length)
        ),
    ).cast("array<struct<anchor: long, part: long, text: binary>>")
    texts = (
        fragments.dropDuplicates(key_cols)
        .join(span_locations, key_cols)
        .select("route", "doc_id", inline(span_texts))
    )
    groups = texts.repartition("anchor", "part").sortWithinPartitions("anchor", "part")
    return materialize(
        groups.mapInArrow(partial(_verify_groups, window=window), _PASSAGE_SCHEMA)
    )


def _word_windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and row index of every window."""
    n_windows = np.maximum(words.counts() - window + 1, 0)
    return expand_ranges(words.offsets[:-1], n_windows), offsets_to_segment_ids(
        lengths_to_offsets(n_windows)
    )


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values in O(log width) steps. The combined ranges may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_anchor_spans(
    batches: Iterable[pa.RecordBatch], window: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        words = split_on_whitespace(batch["text"])
        window_starts, row_indices = _word_windows(words, window)
        ngram_hashes = _sliding_reduce(
            words.hashes(),
            anchor_words,
            lambda left, right: splitmix64_mix(left) + right * np.uint64(3),
        )
        anchors = _sliding_reduce(ngram_hashes, window - anchor_words + 1, np.minimum)[
            window_starts
        ]
        # Cap the run length, because the anchor never changes in periodic text.
        runs = run_offsets(row_indices, anchors)
        run_starts = runs[:-1][offsets_to_segment_ids(runs)]
        runs = run_offsets(
            run_starts, (np.arange(len(window_starts)) - run_starts) // window
        )
        first_windows, last_windows = runs[:-1], runs[1:] - 1
        starts = words.starts[window_starts[first_windows]]
        ends = words.ends[window_starts[last_windows] + window - 1]
        yield pa.record_batch(
            {
                "anchor": anchors[first_windows].view(np.int64),
                **{
                    name: batch[name].take(row_indices[first_windows])
                    for name in ("route", "doc_id", "fragment")
                },
                "start": (
                    starts - words.text_offsets[row_indices[first_windows]]
                ).astype(np.int32),
                "length": (ends - starts).astype(np.int32),
            }
        )


def _verify_groups(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch, group_offsets in align_batches_to_groups(batches, ["anchor", "part"]):
        for start, end in pairwise(
            group_offsets[run_offsets(group_offsets[:-1] // _SPANS_PER_BATCH)]
        ):
            yield from _verify_spans(batch[start:end], window)


def _verify_spans(spans: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    words = split_on_whitespace(spans["text"])
    window_starts, row_indices = _word_windows(words, window)
    word_ids = sliding_window_view(words.numbered()[0], window)[window_starts].ravel()
    window_ids = to_numpy(
        pack_binary(word_ids, window * np.arange(len(window_starts) + 1))
        .dictionary_encode()
        .indices
    )
    doc_ids = to_numpy(spans["doc_id"])[row_indices]
    min_doc_ids = np.full(window_ids.max() + 1, doc_ids.max())
    np.minimum.at(min_doc_ids, window_ids, doc_ids)
    seen_in = min_doc_ids[window_ids]

    def build_passages(selected: np.ndarray, verified: bool) -> pa.RecordBatch:
        runs = run_offsets(row_indices[selected], selected - np.arange(len(selected)))
        first_windows = selected[runs[:-1]]
        last_windows = selected[runs[1:] - 1]
        byte_ranges = zip(
            words.starts[window_starts[first_windows]].tolist(),
            words.ends[window_starts[last_windows] + window - 1].tolist(),
        )
        content = words.content.tobytes()
        max_seen_in = (
            np.maximum.reduceat(seen_in[selected], runs[:-1])
            if verified
            else pa.nulls(len(first_windows), pa.int64())
        )
        columns = {
            name: spans[name].take(row_indices[first_windows])
            for name in ("route", "doc_id")
        }
        columns["text"] = pa.array(
            [content[start:end] for start, end in byte_ranges], pa.binary()
        )
        return pa.record_batch(columns | {"seen_in": max_seen_in})

    yield build_passages(np.flatnonzero(doc_ids > seen_in), verified=True)
    pending = np.flatnonzero(
        (doc_ids == seen_in) & (to_numpy(spans["part"]) > 0)[row_indices]
    )
    yield build_passages(
        np.sort(pending[np.unique(window_ids[pending], return_index=True)[1]]),
        verified=False,
    )


def _remove_passages(
    batches: Iterable[pa.RecordBatch], keep_spacing: bool
) -> Iterator[pa.RecordBatch]:
    for shard in slice_batches(batches, "text", _SHARD_BYTES):
        words = split_on_whitespace(shard["text"])
        remove_mask = _covered_word_mask(
            words, shard["doc_id"], shard["passages"].flatten()
        )
        n_removed = np.diff(lengths_to_offsets(remove_mask)[words.offsets])
        if keep_spacing:
            texts = pc.if_else(
                n_removed > 0,
                _join_with_original_spacing(words, ~remove_mask),
                shard["text"].cast(pa.binary()),
            )
        else:
            texts = words.joined(~remove_mask)
        counts = {"n_words": words.counts(), "n_removed": n_removed}
        yield pa.record_batch(
            {
                "doc_id": shard["doc_id"],
                "text": texts.view(pa.string()),
                **counts,
                "source_row": shard["source_row"],
            }
        )


def _covered_word_mask(
    words: Words, doc_ids: pa.Array, passages: pa.StructArray
) -> np.ndarray:
    """Return a boolean mask of the words covered by a passage that appears in an earlier document."""
    if not len(passages):
        return np.zeros(len(words), bool)
    patterns = split_on_whitespace(passages.field("text"))
    seen_in = to_numpy(passages.field("seen_in"))
    symbols, n_digits = _encode_fixed_width(
        pa.concat_arrays([words.values(), patterns.values()])
    )
    pattern_offsets = (n_digits * (len(words) + patterns.offsets)).tolist()
    row_indices = words.texts()
    ids = to_numpy(doc_ids.fill_null(0))
    has_id = to_numpy(doc_ids.is_valid())
    max_match_ends = np.zeros(len(words), np.int64)
    # Duplicate patterns overwrite each other, so insert in descending seen_in order to keep the earliest.
    for pattern_batch in batched(
        np.argsort(seen_in)[::-1].tolist(), _PASSAGES_PER_AUTOMATON
    ):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for pattern_id in pattern_batch:
            automaton.add_word(
                symbols[pattern_offsets[pattern_id] : pattern_offsets[pattern_id + 1]],
                pattern_id,
            )
        automaton.make_automaton()
        for matches in batched(automaton.iter(symbols[: pattern_offsets[0]]), 1 << 16):
            last_symbols, pattern_ids = np.array(matches).T
            ends = last_symbols // n_digits + 1
            starts = ends - patterns.counts()[pattern_ids]
            match_rows = row_indices[starts]
            is_valid = (
                (match_rows == row_indices[ends - 1])
                & has_id[match_rows]
                & (ids[match_rows] > seen_in[pattern_ids])
            )
            np.maximum.at(max_match_ends, starts[is_valid], ends[is_valid])
    return np.maximum.accumulate(max_match_ends) > np.arange(len(words))


def _encode_fixed_width(words: pa.Array) -> tuple[str, int]:
    """Encode each word as a fixed-width sequence of symbols and return the encoded string and the width.

    Short codes keep the trie shallow, and a small alphabet keeps node lookups fast. Each digit position uses a
    separate alphabet, so matches can only start at word boundaries.
    """
    encoded = words.dictionary_encode()
    n_digits = -(-len(encoded.dictionary).bit_length() // _DIGIT_BITS)
    positions = np.arange(n_digits, dtype=np.int32)
    digits = (to_numpy(encoded.indices)[:, None] >> _DIGIT_BITS * positions) & (
        2**_DIGIT_BITS - 1
    )
    return (digits + ((positions + 1) << _DIGIT_BITS)).astype("<u2").tobytes().decode(
        "utf-16-le"
    ), n_digits


def _join_with_original_spacing(words: Words, keep_mask: np.ndarray) -> pa.BinaryArray:
    """Rebuild each text from the words selected by ``keep_mask``, preserving their trailing whitespace."""
    ends = np.minimum(
        np.append(words.starts[1:], len(words.content)),
        words.text_offsets[1:][words.texts()],
    )
    segments = extract_ranges(words.content, words.starts[keep_mask], ends[keep_mask])
    return pc.binary_join(
        to_list_array(segments, lengths_to_offsets(keep_mask)[words.offsets]), b""
    )
