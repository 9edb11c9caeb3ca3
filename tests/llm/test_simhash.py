import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, xxhash64

from dawncast.llm.bit_slices import find_pairs_within_radius
from dawncast.llm.simhash import (
    band_masks,
    drop_near_duplicates,
    compute_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.brute_force import components, reference_simhash
from tests.llm.corpora import (
    row_multiset,
    documents,
    edge_case_rows,
    random_text,
    words,
)


def near_duplicate_chains() -> list[tuple[int, str]]:
    """Generate chains of texts with shuffled IDs, where each text differs from the previous one by one word."""
    rng, texts = random.Random(3), []
    for seed in range(3):
        tokens = words(seed, 300)
        for step in range(70):
            tokens[rng.randrange(300)] = f"edit{step}"
            texts.append(" ".join(tokens))
    texts += [
        texts[0].upper(),
        texts[0].replace(" ", "\n "),
        *(random_text(seed, 40) for seed in range(10, 40)),
    ]
    return list(zip(rng.sample(range(500), len(texts)), texts))


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 30])
def test_bit_sliced_hamming_search_matches_brute_force(radius):
    rng = random.Random(radius)
    values = [rng.getrandbits(64)]
    for _ in range(299):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        )
    starts, ends = np.sort(
        [[rng.randint(0, 300) for _ in values] for _ in range(2)], axis=0
    )
    pair_batches = find_pairs_within_radius(
        np.array(values, np.uint64), starts, ends, radius
    )
    assert sorted(pair for batch in pair_batches for pair in zip(*batch)) == [
        (i, j)
        for i in range(300)
        for j in range(starts[i], ends[i])
        if (values[i] ^ values[j]).bit_count() <= radius
    ]


def test_any_three_bits_are_excluded_by_at_least_one_band_mask():
    masks = band_masks(3, 2)
    assert all(
        any(not mask & sum(1 << b for b in bits) for mask in masks)
        for bits in combinations(range(64), 3)
    )


def test_single_shingle_fingerprint_equals_shingle_hash(spark):
    [fingerprint] = compute_fingerprints(pa.array([" ONE\tÉté "]), 3).view(np.int64)
    assert fingerprint == spark.range(1).select(xxhash64(lit("one Été"))).first()[0]


@pytest.mark.parametrize("layout", [{}, {"key_bands": 1, "part_size": 4}])
def test_near_duplicate_groups_match_brute_force(spark, layout):
    rows = sorted(
        near_duplicate_chains() + edge_case_rows(),
        key=lambda row: (row[0] is None, row[0] or 0),
    )
    fingerprints = [reference_simhash(text) for _, text in rows]
    edges = [
        (i, j)
        for i, j in combinations(range(len(rows)), 2)
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 3
    ]
    roots = components(len(rows), edges)
    assert any(
        (fingerprints[i] ^ fingerprints[root]).bit_count() > 3
        for i, root in enumerate(roots)
    )

    groups = find_near_duplicate_groups(documents(spark, rows), **layout).collect()
    expected = Counter(
        (rows[i][0], fingerprints[i], rows[root][0]) for i, root in enumerate(roots)
    )
    assert (
        Counter(
            (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups
        )
        == expected
    )
    assert len(
        {(row.doc_id, bytes(row.document.digest)) for row in groups if row.kept}
    ) == len(set(roots))


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    docs = documents(
        spark, edge_case_rows() + [(n, "a much copied text") for n in range(700)]
    )
    deduped_df = drop_near_duplicates(docs)
    dropped_rows = {
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (None, None),
        (None, random_text(904, 70)),
    }
    assert row_multiset(deduped_df, "doc_id", "text") == Counter(
        set(edge_case_rows()) - dropped_rows | {(0, "a much copied text")}
    )
    assert deduped_df.dtypes == docs.dtypes and deduped_df.exceptAll(docs).isEmpty()


def test_empty_table_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
