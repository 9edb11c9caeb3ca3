"""Incrementally audit how corpus filters overlap and what each one removes under every filter ordering.

Each document has a bitmask with one bit set per failed filter and per label. Document counts per part and mask are
enough to compute the metrics for any ordering. All filters but the last evaluate each text independently. The last is
a deduplication filter: a document fails it if another has the same text and a smaller id, which may arrive in any
later file.

Files are therefore streamed in micro-batches. For each text, Spark's keyed state tracks the minimum id seen so far and
the counter that its document was added to. When a smaller id arrives, the previous document is retracted from its
counter and added to the corresponding counter for duplicates. This makes the counters independent of file order, and
subsequent runs read only new files.
"""

import json
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    pmod,
    sha2,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from dawncast.llm.batches import run_offsets, slice_bounds, to_numpy
from dawncast.llm.frames import select_id_and_text
from dawncast.llm.words import split_on_whitespace
from dawncast.session import materialize
from dawncast.sources.store import Store
from dawncast.sources.tables import Table
from dawncast.streaming.runner import run_stream

COUNTER_CHANGES = Table(
    "counter_changes",
    "part string, mask int, added bigint, retracted bigint, batch_id bigint",
    partition_by="batch_id",
)
MAX_FILTERS = 7

_SETTINGS_TABLE = Table("audit_settings", "bits array<string>, n_keys bigint", "json")
_DEDUP_STATE_SCHEMA = "digests array<binary>, ids array<long>, parts array<string>, masks array<int>, counts array<long>"
# Python is called once per key and batch, and each call costs as much as processing hundreds of texts. Bucket many
# texts under one state key to amortize that overhead.
_TEXTS_PER_KEY = 256
_MIN_KEYS = 1024
# RocksDB keeps state on disk so it can exceed the heap, and changelog checkpointing saves only each batch's changes.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # With fallocate enabled, every partition preallocates megabytes of disk regardless of its state size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def text_metrics(text: Column | str) -> Column:
    """Return a struct of ``n_words``, ``n_distinct_words`` and ``n_capitals`` for use in filter conditions.

    Words are split on ASCII whitespace and compared without normalization. Only A-Z count as capitals. Null text is
    treated as empty.
    """

    def compute_metrics(texts: pa.Array) -> pa.Array:
        words = split_on_whitespace(texts)
        text_word_pairs = np.sort(words.texts() << 32 | words.numbered()[0])
        n_distinct = np.bincount(
            text_word_pairs[run_offsets(text_word_pairs)[:-1]] >> 32,
            minlength=len(texts),
        )
        capital_offsets = np.flatnonzero(words.content - np.uint8(ord("A")) < 26)
        counts = [
            words.counts(),
            n_distinct,
            np.diff(capital_offsets.searchsorted(words.text_offsets)),
        ]
        return pa.StructArray.from_arrays(
            counts, ["n_words", "n_distinct_words", "n_capitals"]
        )

    @arrow_udf("struct<n_words long, n_distinct_words long, n_capitals long>")
    def metrics_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute_metrics(texts[start:end]) for start, end in slice_bounds(texts)]
        )

    return metrics_udf(text)


def audit_filters(
    spark: SparkSession,
    source: str,
    filters: Mapping[str, Column],
    dedup_filter_name: str,
    labels: DataFrame | None = None,
    state_dir: str | None = None,
    n_batches: int = 4,
    expected_texts: int | None = None,
    part_col: str = "lang",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Process new files in the Parquet table ``source`` and return the cumulative :func:`build_interaction_report`.

    ``filters`` maps filter names to failure conditions on the ``text`` column; a null result counts as a pass.
    ``dedup_filter_name`` names an additional filter that fails a document if another has the same text and a smaller
    id, even if that document is in a different part or is itself removed. ``labels`` has ``doc_id`` and one boolean
    column per label. A document's labels are fixed at ingestion time.

    State and counters are stored in ``state_dir``, which defaults to a new scratch directory. Pending files are
    processed in about ``n_batches`` micro-batches, and an interrupted run replays only the last one. ``expected_texts``
    sizes the state and defaults to the row count at the first run. Neither setting affects the result.

    Null text and null parts are treated as empty strings, and long text is not truncated. Every row is counted. Rows
    with the same id, including identical rows, are not treated as duplicates of each other, and a null id is neither
    smaller nor larger than any other. A document has a label if it is true in any matching row of ``labels``. Other
    columns are ignored. Empty input has no parts and therefore gives an empty report.
    """
    names = [*filters, dedup_filter_name]
    label_names = [] if labels is None else labels.drop("doc_id").columns
    if len(set(names)) < len(names) or len(names) > MAX_FILTERS:
        raise ValueError(
            f"Every order is reported, so there can be at most {MAX_FILTERS} filters, named differently."
        )
    store = Store(spark, state_dir)
    source_df = spark.read.parquet(source)
    settings = store.last_record(_SETTINGS_TABLE)
    if settings is None:
        n_keys = max((expected_texts or source_df.count()) // _TEXTS_PER_KEY, _MIN_KEYS)
        store.add_record(
            _SETTINGS_TABLE, settings := {"bits": names + label_names, "n_keys": n_keys}
        )
    if settings["bits"] != names + label_names:
        raise ValueError(
            f"The audit in {store.folder} counts other filters or labels: {', '.join(settings['bits'])}."
        )

    folder, _, name = source.rstrip("/").rpartition("/")
    options = {
        "maxFilesPerTrigger": max(
            math.ceil(len(source_df.inputFiles()) / n_batches), 1
        ),
        "maxFileAge": "36500d",
    }
    # The streaming file source accepts only directories and globs. This glob matches a single file or a directory.
    stream_df = (
        spark.readStream.schema(source_df.schema)
        .options(**options)
        .parquet(f"{folder or '.'}/{{{name}}}")
    )
    part = coalesce(col(part_col).cast("string"), lit("")).alias("part")
    flagged_docs = select_id_and_text(stream_df, id_col, text_col, part).select(
        unhex(sha2("text", 256)).alias("digest"),
        "doc_id",
        "part",
        _build_bitmask(filters.values()).alias("mask"),
    )
    copy_bit = 1 << len(filters)
    records = flagged_docs.mapInArrow(
        partial(_deduplicate_within_batches, copy_bit=copy_bit),
        "digest binary, doc_id long, part string, mask int, n long, contends boolean",
    )
    if label_names:
        records = _with_labels(records, labels, label_names, first_bit=len(names))
    _stream_changes(records, store, copy_bit, settings["n_keys"])
    return build_interaction_report(read_current_counters(store), names, label_names)


def read_current_counters(store: Store) -> DataFrame:
    """Return the document count ``n`` per ``part`` and ``mask``, after applying all additions and retractions."""
    changes = store.read_or_empty(COUNTER_CHANGES, warn=False)
    return changes.groupBy("part", "mask").agg(
        F.sum(col("added") - col("retracted")).alias("n")
    )


def build_interaction_report(
    counters: DataFrame, filter_names: Sequence[str], label_names: Sequence[str] = ()
) -> DataFrame:
    """Return the following document counts, including zeros, per ``part``, ``filter_order`` and 1-based ``step``:

    - ``kept``: remaining after this step;
    - ``removed``: removed by this step;
    - ``redundant``: failing this filter, but already removed by an earlier step;
    - ``unique_fails``: failing only this filter;
    - ``<label>_lost``: removed by this step and having that label;
    - ``shapley``: removed by this filter, summed over all orderings (its Shapley value times the number of orderings).
    """
    steps = [
        {"filter_order": "".join(filter_names[i] for i in order), "step": step_idx + 1}
        | {
            "own": 1 << order[step_idx],
            "earlier": sum(1 << i for i in order[:step_idx]),
        }
        for order in permutations(range(len(filter_names)))
        for step_idx in range(len(filter_names))
    ]
    steps_array = from_json(
        lit(json.dumps(steps)),
        "array<struct<filter_order string, step int, own int, earlier int>>",
    )

    def has_any_bit(bits: Column | int) -> Column:
        return col("mask").bitwiseAND(bits) != 0

    def count_docs(name: str, condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0)).alias(name)

    fails_filter = has_any_bit(col("own"))
    already_removed = has_any_bit(col("earlier"))
    counts = [
        count_docs("kept", ~fails_filter & ~already_removed),
        count_docs("removed", fails_filter & ~already_removed),
        count_docs("redundant", fails_filter & already_removed),
        count_docs(
            "unique_fails",
            fails_filter & ~has_any_bit((1 << len(filter_names)) - 1 - col("own")),
        ),
    ]
    for bit, label in enumerate(label_names, start=len(filter_names)):
        counts.append(
            count_docs(
                f"{label}_lost", fails_filter & ~already_removed & has_any_bit(1 << bit)
            )
        )
    by_step = (
        counters.select("*", inline(steps_array))
        .groupBy("part", "filter_order", "step", "own")
        .agg(*counts)
    )
    return by_step.withColumn(
        "shapley", F.sum("removed").over(Window.partitionBy("part", "own"))
    ).drop("own")


def _build_bitmask(conditions: Iterable[Column], first_bit: int = 0) -> Column:
    return sum(
        (
            when(cond, 1 << bit).otherwise(0)
            for bit, cond in enumerate(conditions, first_bit)
        ),
        lit(0),
    )


def _deduplicate_within_batches(
    batches: Iterable[pa.RecordBatch], copy_bit: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate identical rows into counts and flag duplicate texts within each batch.

    Only rows with a text's minimum id are marked ``contends``, meaning they must still be checked against the state.
    """
    for batch in batches:
        keys = batch.column_names
        rows = (
            pa.table(batch)
            .group_by(keys, use_threads=False)
            .aggregate([([], "count_all")])
            .combine_chunks()
        )
        digest_idx = to_numpy(rows["digest"].chunk(0).dictionary_encode().indices)
        has_id = to_numpy(rows["doc_id"].is_valid())
        min_ids = np.full(len(rows), np.iinfo(np.int64).max)
        ids = to_numpy(rows["doc_id"].fill_null(0))
        np.minimum.at(min_ids, digest_idx[has_id], ids[has_id])
        is_dup = has_id & (ids > min_ids[digest_idx])
        updates = {
            "mask": to_numpy(rows["mask"]) | is_dup * np.int32(copy_bit),
            "n": rows["count_all"],
        }
        yield from pa.table(
            {key: rows[key] for key in keys} | updates | {"contends": has_id & ~is_dup}
        ).to_batches()


def _with_labels(
    records: DataFrame, labels: DataFrame, label_names: Sequence[str], first_bit: int
) -> DataFrame:
    bits = bit_or(
        _build_bitmask((labels[name] for name in label_names), first_bit)
    ).alias("label_bits")
    label_masks = (
        labels.groupBy(col("doc_id").cast("long").alias("labelled_id"))
        .agg(bits)
        .where("label_bits > 0")
    )
    # Labels grow with the corpus, so never broadcast them. Distribute rows with null ids by digest to avoid skew.
    join_key = coalesce("doc_id", xxhash64("digest"))
    joined = records.join(
        materialize(label_masks).hint("shuffle_hash"),
        join_key == col("labelled_id"),
        "left",
    )
    matched_bits = when(
        col("doc_id") == col("labelled_id"), col("label_bits")
    ).otherwise(0)
    return joined.withColumn("mask", col("mask") + matched_bits).select(records.columns)


def _stream_changes(
    records: DataFrame, store: Store, copy_bit: int, n_keys: int
) -> None:
    """Run the stream over all available files. Writes are idempotent: a replayed batch overwrites its own partition."""
    # Known duplicates and rows with null ids need no state. Include the id in their key to spread out frequent texts.
    state_key = pmod(
        xxhash64("digest", when(~col("contends"), col("doc_id"))), lit(n_keys)
    )
    changes = (
        records.withColumn("key", state_key)
        .fillna(0, "doc_id")
        .groupBy("key")
        .applyInPandasWithState(
            lambda _, batches, state: _update_dedup_state(batches, state, copy_bit),
            "part string, mask int, added long, retracted long",
            _DEDUP_STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        totals = batch.groupBy("part", "mask").agg(
            *(F.sum(name).alias(name) for name in ("added", "retracted"))
        )
        store.replace_partitions(
            COUNTER_CHANGES, totals.withColumn("batch_id", lit(batch_id).cast("bigint"))
        )

    with _temporary_conf_defaults(store.spark, _STATE_DEFAULTS):
        run_stream(changes, write_changes, store, "filter_audit")


def _update_dedup_state(
    batches: Iterable[pd.DataFrame], state: GroupState, copy_bit: int
) -> Iterator[pd.DataFrame]:
    """Update the state for one key and yield the resulting counter changes.

    The state tracks each text's canonical rows, which are those with its minimum id.
    """
    canonical: dict[bytes, list[tuple]] = {}
    for digest, *entry in zip(*state.get) if state.exists else ():
        canonical.setdefault(bytes(digest), []).append(tuple(entry))
    added = Counter()
    retracted = Counter()
    state_changed = False
    for batch in batches:
        columns = (
            batch[name].tolist()
            for name in ("digest", "doc_id", "part", "mask", "n", "contends")
        )
        for digest, doc_id, part, mask, n, is_candidate in zip(*columns):
            entries = canonical.get(digest, [])
            if is_candidate and entries and entries[0][0] < doc_id:
                mask |= copy_bit
            elif is_candidate:
                tie_counts = Counter({(part, mask): n})
                for prev_id, prev_part, prev_mask, prev_count in entries:
                    if prev_id == doc_id:
                        tie_counts[prev_part, prev_mask] += prev_count
                    else:
                        retracted[prev_part, prev_mask] += prev_count
                        added[prev_part, prev_mask | copy_bit] += prev_count
                canonical[digest], state_changed = [
                    (doc_id, *key, count) for key, count in tie_counts.items()
                ], True
            added[part, mask] += n
    if state_changed:
        state.update(
            tuple(
                map(
                    list,
                    zip(
                        *(
                            (digest, *entry)
                            for digest, entries in canonical.items()
                            for entry in entries
                        )
                    ),
                )
            )
        )
    changes = [(*key, added[key], retracted[key]) for key in added | retracted]
    yield pd.DataFrame(changes, columns=["part", "mask", "added", "retracted"])


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply Spark config defaults for the duration of a ``with`` block, without overriding values already set."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
