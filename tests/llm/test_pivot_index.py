import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from dawncast.llm import pivot_index
from dawncast.llm.pivot_index import IndexSettings, find_near_duplicate_vectors
from tests.llm.brute_force import components
from tests.llm.corpora import row_multiset
from tests.support import make_df

SCHEMA = "vec_id long, embedding array<double>, label int"
COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def vectors_at_cosine(vectors: np.ndarray, cosines, rng) -> np.ndarray:
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return vectors * cosines + orthogonal * np.sqrt(1 - cosines**2)


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic vectors and their expected adjacency matrix.

    Includes pairs just above and below the similarity threshold, and one cluster containing a third of all rows.
    """
    rng = np.random.default_rng(0)
    base_vectors = normalize_vectors(rng.normal(size=(1000, 64)))
    neighbors = vectors_at_cosine(
        base_vectors, np.where(np.arange(1000) < 800, 0.9801, 0.9799)[:, None], rng
    )
    cluster = vectors_at_cosine(np.repeat(base_vectors[:1], 1000, axis=0), 0.991, rng)
    vectors = np.vstack([base_vectors, neighbors, cluster])
    labels = np.r_[np.arange(2000) % 2, np.zeros(1000, int)]
    adjacency = (
        (vectors @ vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(3000, dtype=bool)
    )
    scaled = vectors * rng.uniform(0.1, 10, (3000, 1))
    return (
        make_df(spark, SCHEMA, *zip(range(3000), scaled.tolist(), labels.tolist())),
        adjacency,
    )


def test_high_recall_and_no_false_positives_near_threshold(planted):
    vectors_df, adjacency = planted
    result_rows = find_near_duplicate_vectors(vectors_df).orderBy("vec_id").collect()
    n_links = np.array([row.n_links for row in result_rows])
    expected_links = adjacency.sum(axis=1)
    assert (n_links <= expected_links).all()
    assert n_links[1:1000].sum() >= 0.98 * expected_links[1:1000].sum()
    assert n_links[2000:].sum() >= 0.98 * expected_links[2000:].sum()
    roots = components(3000, np.argwhere(np.triu(adjacency)).tolist())
    assert all(roots[row.component_id] == roots[row.vec_id] for row in result_rows)
    assert (
        np.mean([row.component_id == roots[row.vec_id] for row in result_rows]) > 0.99
    )


def test_result_is_independent_of_partitioning_and_index_layout(planted):
    vectors_df, _ = planted
    result_df = find_near_duplicate_vectors(
        vectors_df.repartition(5), settings=IndexSettings(list_size=1, part_size=200)
    )
    assert row_multiset(result_df, *COLUMNS) == row_multiset(
        find_near_duplicate_vectors(vectors_df), *COLUMNS
    )


def test_link_counts_are_exact_for_dense_cluster_and_its_neighbors(spark):
    rng = np.random.default_rng(1)
    centre = np.repeat(normalize_vectors(rng.normal(size=(1, 16))), 1200, axis=0)
    cluster = vectors_at_cosine(
        centre, np.where(np.arange(1200) < 1150, 0.9999, 0.981)[:, None], rng
    )
    vectors = np.vstack(
        [cluster, cluster[:100], normalize_vectors(rng.normal(size=(700, 16)))]
    )
    vectors_df = make_df(
        spark, SCHEMA, *((n, vector, 1) for n, vector in enumerate(vectors.tolist()))
    )
    result_df = find_near_duplicate_vectors(
        vectors_df, settings=IndexSettings(part_size=100)
    )
    assert row_multiset(result_df, "vec_id", "n_links") == Counter(
        enumerate((vectors @ vectors.T >= 0.98).sum(axis=1) - 1)
    )


def test_diffuse_cluster_shuffle_scales_linearly_with_full_recall(spark, monkeypatch):
    rng = np.random.default_rng(2)
    original_in_tiles = pivot_index.in_tiles
    shuffle_counts = []

    def spy_in_tiles(*args):
        shuffle_counts.append((tiles_df := original_in_tiles(*args)).count())
        return tiles_df

    monkeypatch.setattr(pivot_index, "in_tiles", spy_in_tiles)
    for size in (2500, 10_000):
        cluster = vectors_at_cosine(
            np.repeat(normalize_vectors(np.ones((1, 64))), size, axis=0), 0.991, rng
        )
        vectors_df = make_df(
            spark,
            SCHEMA,
            *((n, vector, 1) for n, vector in enumerate(cluster.tolist())),
        )
        result_df = find_near_duplicate_vectors(
            vectors_df, settings=IndexSettings(part_size=256)
        )
        expected_links = np.concatenate(
            [
                (chunk @ cluster.T >= 0.98).sum(axis=1) - 1
                for chunk in np.split(cluster, 10)
            ]
        )
        assert row_multiset(result_df, "vec_id", "n_links", "component_id") == Counter(
            (*row, 0) for row in enumerate(expected_links)
        )
    assert shuffle_counts[1] <= 4.1 * shuffle_counts[0]


def test_handles_edge_case_vectors_labels_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    singleton_rows = [
        (n, vector, 1) for n, vector in enumerate(invalid_vectors * 2, 100)
    ]
    singleton_rows += [
        (200, [3.0, 4.0], None),
        (201, [3.0, 4.0], None),
        (202, [3.0, 4.0], 2),
        (203, [3.0, 4.0, 0.0], 1),
    ]
    duplicate_rows = [(5, [3.0, 4.0], 1), (5, [3.0, 4.0], 1), (None, [3.0, 4.1], 1)]
    duplicate_rows += [(7, [3e300, 4e300], 1), (4, [3e-310, 4e-310], 1)]
    vectors_df = make_df(
        spark, SCHEMA, *singleton_rows, *duplicate_rows, (None, [-4.0, 3.0], 1)
    )
    vectors_df = vectors_df.withColumns(
        dict.fromkeys(["count", "node", "vector", "hash_a", "n_links"], lit("own"))
    )
    expected = [(n, 0, n, True) for n, _, _ in singleton_rows] + [(None, 0, None, True)]
    expected += [(n, 4, 4, n == 4) for n, _, _ in duplicate_rows]
    assert row_multiset(find_near_duplicate_vectors(vectors_df), *COLUMNS) == Counter(
        expected
    )


def test_handles_empty_and_all_duplicate_input(spark):
    assert find_near_duplicate_vectors(make_df(spark, SCHEMA)).collect() == []
    duplicates_df = make_df(
        spark, SCHEMA, *((n, [1.0 + n % 2, 0.0], None) for n in range(600))
    )
    result_df = find_near_duplicate_vectors(duplicates_df, label_col=None)
    assert row_multiset(result_df, *COLUMNS) == Counter(
        (n, 599, 0, n == 0) for n in range(600)
    )
