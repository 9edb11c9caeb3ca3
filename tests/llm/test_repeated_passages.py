import random
from collections import Counter

import pytest

from dawncast.llm import repeated_passages
from dawncast.llm.repeated_passages import remove_repeated_passages
from tests.llm.brute_force import reference_remove_repeated_passages
from tests.llm.corpora import row_multiset, documents, edge_case_rows, random_text


def run_passage_removal(spark, rows, window: int, **options) -> Counter:
    result_df = remove_repeated_passages(
        documents(spark, rows), window, keep_spacing=False, **options
    )
    return row_multiset(result_df, "doc_id", "text", "n_words", "n_removed")


def test_removes_repeated_fifty_word_passages_from_all_but_first_document(spark):
    rows = edge_case_rows() + [
        (n, f"{random_text(n, n % 7)} {random_text(-1, 75)}\n{random_text(n // 2, 30)}")
        for n in range(2, 80)
    ]
    rows += [
        (100 + n, f"x{n} {random_text(1000 + n // 2, 49 + n // 2)} y{n}")
        for n in range(6)
    ]
    rows += [
        (110, "la " * 300),
        (111, "la " * 49),
        (112, "so " + "la " * 500),
        (113, f"{random_text(113, 60)} " * 2),
    ]
    rows += [(-5, random_text(911, 3000)), (2000, random_text(911, 60_000))]
    assert run_passage_removal(
        spark, rows, 50, part_size=16
    ) == reference_remove_repeated_passages(rows, 50)


@pytest.mark.parametrize(("window", "part_size"), [(1, 512), (6, 512), (8, 6)])
def test_dense_overlapping_repeats_match_reference_with_split_anchors_and_many_automata(
    spark, monkeypatch, window, part_size
):
    monkeypatch.setattr(repeated_passages, "_PASSAGES_PER_AUTOMATON", 50)
    rng = random.Random(window)
    rows = [
        (
            rng.randrange(100),
            " ".join(rng.choices(["a", "aa", "A"], k=rng.randrange(60))),
        )
        for _ in range(120)
    ]
    assert run_passage_removal(
        spark, rows, window, part_size=part_size
    ) == reference_remove_repeated_passages(rows, window)


def test_preserves_whitespace_and_other_columns(spark):
    rows = [(1, "  a b\tc\n"), (2, "x\n\na  b c y\tz\n"), (3, None), (4, "a b c")]
    result_df = remove_repeated_passages(documents(spark, rows), 3)
    expected = [(1, "  a b\tc\n"), (2, "x\n\ny\tz\n"), (3, None), (4, "")]
    actual = row_multiset(result_df, "source_row.doc_id", "text", "source_row.route")
    assert actual == Counter((*row, "own route") for row in expected)


def test_empty_table_returns_no_rows(spark):
    assert not run_passage_removal(spark, [], 50)
