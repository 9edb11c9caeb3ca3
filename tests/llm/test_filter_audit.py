import os
import random
import re
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import length

from dawncast.llm import queries
from dawncast.llm.filter_audit import COUNTER_CHANGES, audit_filters
from dawncast.sources.store import Store
from tests.llm.corpora import CLASHING_NAMES, row_multiset, edge_case_rows, random_text
from tests.support import make_df, values

SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("text", pa.string()), ("lang", pa.string())]
)


def write_input_file(input_dir, file_index: int, rows) -> None:
    """Write a Parquet input file, with modification times spaced years apart in file index order."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    for name in (*CLASHING_NAMES, "mask", "key", "n"):
        table = table.append_column(name, pa.array(["own"] * len(table), pa.string()))
    input_dir.mkdir(exist_ok=True)
    pq.write_table(table, path := input_dir / f"{file_index}.parquet")
    os.utime(path, (10**8 * (1 + file_index),) * 2)


def reference_filter_audit(rows, labels) -> Counter:
    def get_failed_filters(doc_id, text) -> set[str]:
        tokens = text.encode().split()
        same_text_ids = [
            other_id
            for other_id, other_text, _ in rows
            if (other_text or "") == text and None not in (other_id, doc_id)
        ]
        conditions = {
            "A": len(tokens) < 200,
            "B": 2 * len(set(tokens)) < len(tokens),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": re.search(r"[#$%&*|]", text),
            "E": same_text_ids and min(same_text_ids) < doc_id,
        }
        return {name for name, is_rejected in conditions.items() if is_rejected}

    quality_ids, toxic_ids = (
        {label[0] for label in labels if label[i] == 1} - {None} for i in (1, 2)
    )
    filter_results = [
        (lang or "", doc_id, get_failed_filters(doc_id, text or ""))
        for doc_id, text, lang in rows
    ]
    steps, removed_totals = [], Counter()
    for lang in {lang for lang, _, _ in filter_results}:
        docs = [
            (doc_id, failures)
            for doc_lang, doc_id, failures in filter_results
            if doc_lang == lang
        ]
        for order in permutations("ABCDE"):
            remaining = docs
            for step, name in enumerate(order, start=1):
                removed_ids = [
                    doc_id for doc_id, failures in remaining if name in failures
                ]
                remaining = [
                    (doc_id, failures)
                    for doc_id, failures in remaining
                    if name not in failures
                ]
                n_redundant = sum(name in failures for _, failures in docs) - len(
                    removed_ids
                )
                counts = (
                    len(remaining),
                    len(removed_ids),
                    n_redundant,
                    sum(failures == {name} for _, failures in docs),
                )
                removed_per_label = (
                    sum(doc_id in labeled_ids for doc_id in removed_ids)
                    for labeled_ids in (quality_ids, toxic_ids)
                )
                steps.append(
                    (name, lang, "".join(order), step, *counts, *removed_per_label)
                )
                removed_totals[lang, name] += len(removed_ids)
    return Counter((*row, removed_totals[row[0], name]) for name, *row in steps)


def test_streaming_matches_batch_with_late_smaller_ids_restart_and_new_files(
    spark, tmp_path, store, monkeypatch
):
    rng = random.Random(0)
    input_dir = tmp_path / "documents.parquet"
    texts = [
        random_text(n, size) * repeats
        for n, (size, repeats) in enumerate([(199, 1), (200, 1), (30, 3), (90, 3)])
    ]
    texts = [
        variant
        for text in texts
        for variant in (text, text.upper(), f"{text} 5%", f"A|{text.title()}")
    ]
    texts += ["a a b b", "a a a b b", "ABC" + "é" * 97, "ABC" + "é" * 96, None, ""]
    rows = [
        (2**60 + n, rng.choice(texts), rng.choice(["en", "fr", None, ""]))
        for n in range(300, 0, -1)
    ]
    rows += [
        (doc_id, text, rng.choice(["en", "de"])) for doc_id, text in edge_case_rows()
    ]
    labels = [
        (doc_id, rng.choice([0, 1, None]), rng.choice([0, 0, 1]))
        for doc_id, _, _ in rng.choices(rows, k=300)
    ]
    labels += [(None, 1, 1), (0, 1, 1)]
    make_df(spark, "doc_id long, quality int, toxic int", *labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    batches = [
        rows[:100],
        rows[100:200],
        rows[250:],
        [*rows[200:], (905, random_text(905, 70), "it")],
    ]
    for file_index, batch in enumerate(batches[:3], start=1):
        write_input_file(input_dir, file_index, batch)
    original_replace_partitions = Store.replace_partitions

    def fail_after_second_batch(self, table, changes):
        original_replace_partitions(self, table, changes)
        if len(self.partitions(table)) == 2:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(Store, "replace_partitions", fail_after_second_batch)
        queries.filter_interactions(spark, str(tmp_path), store.folder)
    audit_df = queries.filter_interactions(spark, str(tmp_path), store.folder)
    assert row_multiset(audit_df, "*") == reference_filter_audit(
        sum(batches[:3], []), labels
    )

    write_input_file(input_dir, 0, batches[3])
    audit_df = queries.filter_interactions(spark, str(tmp_path), store.folder)
    assert row_multiset(audit_df, "*") == reference_filter_audit(
        sum(batches, []), labels
    )
    batch_totals_df = (
        store.read(COUNTER_CHANGES).groupBy("batch_id").sum("added", "retracted")
    )
    added, retracted = zip(
        *values(batch_totals_df, "sum(added)", "sum(retracted)", order="batch_id")
    )
    assert [
        n_added - n_retracted for n_added, n_retracted in zip(added, retracted)
    ] == list(map(len, batches))
    assert retracted[0] == 0 < min(retracted[1:3])


def test_custom_filters_run_without_labels_and_cannot_change_on_restart(
    spark, tmp_path, store
):
    write_input_file(
        tmp_path / "docs",
        0,
        [(3, "x", "en"), (1, "x", "fr"), (2, "a longer text", "en")],
    )
    source_path = str(tmp_path / "docs" / "0.parquet")
    filters = {"S": length("text") < 5}
    audit_df = (
        audit_filters(spark, source_path, filters, "K", state_dir=store.folder)
        .filter("part = 'en'")
        .drop("part")
    )
    assert sorted(row_multiset(audit_df, "*")) == [
        ("KS", 1, 1, 1, 0, 0, 1),
        ("KS", 2, 1, 0, 1, 0, 1),
        ("SK", 1, 1, 1, 0, 0, 1),
        ("SK", 2, 1, 0, 1, 0, 1),
    ]
    with pytest.raises(ValueError, match="other filters"):
        audit_filters(spark, source_path, filters, "E", state_dir=store.folder)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_empty_input_returns_empty_audit(spark, tmp_path):
    write_input_file(tmp_path / "documents.parquet", 0, [])
    make_df(spark, "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert queries.filter_interactions(spark, str(tmp_path)).collect() == []
