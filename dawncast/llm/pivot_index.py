"""Find near-duplicate embeddings with a pivot-permutation index (Chavez et al., 2008; Tellez et al., 2013).

Similar vectors rank a set of reference points, the pivots, in nearly the same order of distance. Each vector is
represented by its nearest pivots in order, and is added to the posting lists of the first few. Within a list, vectors
that share enough pivots are candidate pairs, and their cosine similarity is verified in double precision. A pair is
processed only in the first list that contains both, so tasks can emit link counts and spanning forests instead of pairs.

Vectors within half the threshold angle of their nearest pivot form a *clique*: by the triangle inequality they are all
linked, so they are counted rather than compared. A large cluster of near-duplicates almost certainly yields a pivot at
its centre, which keeps its cost linear as long as it fits within that angle. Members of a looser cluster must be
compared pairwise, but the tile size grows with the cluster, so each vector is shuffled only a few times.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import combinations, pairwise, product

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exists,
    forall,
    greatest,
    inline,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from dawncast.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    to_numpy,
    align_batches_to_groups,
)
from dawncast.llm.components import (
    NO_ID,
    connected_components,
    union_sets,
    resolve_component_id,
)
from dawncast.llm.frames import TILE_COLUMNS, in_tiles, skewed_join
from dawncast.session import materialize

_VECTORS_PER_BATCH = 1024
_COMPONENTS_PER_PART = 1 << 21
_CONTENT_HASH_COLUMNS = ("hash_a", "hash_b")
_CLIQUE_COLUMNS = ("label", "clique")
_POSTING_LIST_COLUMNS = ("label", "n_components", "first_pivot", "last_pivot")


@dataclass(frozen=True)
class IndexSettings:
    """Settings that control the index's trade-off between cost and recall.

    About ``4 * sqrt(n)`` of the ``n`` distinct vectors, capped at ``max_pivots``, are sampled as pivots; every vector
    is indexed. Two vectors are candidates if they share ``min_shared`` of their ``n_nearest`` pivots and two of their
    ``n_listed`` nearest.

    The other two settings never change the result. Posting lists are keyed by pivot pair instead of by pivot once they
    would average over ``list_size`` vectors, and a list larger than ``part_size`` is split into tiles.
    """

    max_pivots: int = 16_384
    n_nearest: int = 12
    n_listed: int = 6
    min_shared: int = 5
    list_size: int = 4096
    part_size: int = 512


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    settings: IndexSettings = IndexSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links``, ``component_id`` (smallest id in its connected component) and ``kept``.

    Two rows are linked if their labels are equal and the index finds their cosine similarity to be at least
    ``threshold``. There are no false positives, but a few links may be missed. Without ``label_col`` all rows are
    compared.

    There is one output row per input row. A row has no links if its label or vector is null, or if its vector is empty,
    zero or contains a null or non-finite value. Vectors of different dimensions are never linked. Duplicate rows and
    ids get no special treatment, so exact duplicates link to each other. Null ids sort last, and a row is kept if its
    id equals its ``component_id`` (null-safe). Other columns are ignored, and empty input produces an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1.")
    label = (col(label_col) if label_col else lit(0)).cast("string")
    vector = col(vector_col)
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    is_valid = isnotnull(label) & is_finite & exists(vector, lambda value: value != 0)
    # Two hashes identify each (label, vector) pair. Invalid rows are hashed by id instead, so they match no vector.
    vec_id = col(id_col).cast("long")
    hashes = [
        when(is_valid, xxhash64(lit(name), label, vector))
        .otherwise(xxhash64(lit(name), vec_id))
        .alias(name)
        for name in _CONTENT_HASH_COLUMNS
    ]
    row_hashes = vectors.select(vec_id.alias("vec_id"), *hashes)
    valid_vectors = vectors.filter(is_valid).select(
        vec_id.alias("vec_id"), *hashes, label.alias("label"), vector.alias("vector")
    )
    distinct_vectors = valid_vectors.groupBy(
        *_CONTENT_HASH_COLUMNS, "label", "vector"
    ).agg(count("*").alias("count"), F.min("vec_id").alias("first_id"))
    node = struct(coalesce("first_id", lit(NO_ID)).alias("id"), *_CONTENT_HASH_COLUMNS)
    distinct_vectors = materialize(distinct_vectors.withColumn("node", node))

    edges = materialize(_build_verified_edges(distinct_vectors, threshold, settings))
    degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = (
        distinct_vectors.join(degrees, "node", "left")
        .join(connected_components(edges.select("node", "other")), "node", "left")
        .select(
            *_CONTENT_HASH_COLUMNS,
            (coalesce("n_links", lit(0)) + col("count") - 1).alias("n_links"),
            resolve_component_id(col("root.id"), col("first_id")).alias("smallest"),
        )
    )
    component_id = coalesce("smallest", "vec_id")
    return skewed_join(
        row_hashes, components, _CONTENT_HASH_COLUMNS, sizes=distinct_vectors
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def unit_rows(vectors: pa.ListArray, width: int) -> np.ndarray:
    """L2-normalise vectors in double precision, then truncate or zero-pad them to ``width`` dimensions."""
    offsets = lengths_to_offsets(to_numpy(vectors.value_lengths()))
    rows = offsets_to_segment_ids(offsets)
    values = to_numpy(vectors.flatten()).astype(np.float64)
    # Scaling by a power of two is exact, and keeps the squares within floating-point range.
    values = np.ldexp(
        values, -np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))[1][rows]
    )
    values /= np.sqrt(np.add.reduceat(values * values, offsets[:-1]))[rows]
    columns = np.arange(len(values)) - offsets[rows]
    matrix = np.zeros((len(vectors), width + 1))
    matrix[rows, np.minimum(columns, width)] = values
    return matrix[:, :width]


def choose_pivots(sample: pa.ListArray, threshold: float) -> np.ndarray:
    """Select unit-length pivots from a sample. Vectors within twice the threshold angle of one are averaged with it.

    A large cluster of near-duplicates would otherwise yield many pivots whose relative order is just noise.
    """
    if not len(sample):
        return np.ones((1, 1))
    [(width, _)] = Counter(sample.value_lengths().to_pylist()).most_common(1)
    seeds, n_chosen = unit_rows(sample, width), 0
    sums = seeds.copy()
    for candidate in seeds:
        neighbours = np.flatnonzero(
            seeds[:n_chosen] @ candidate >= 2 * threshold**2 - 1
        )
        if len(neighbours):
            sums[neighbours[0]] += candidate
        else:
            seeds[n_chosen] = sums[n_chosen] = candidate
            n_chosen += 1
    # Avoid division by zero: truncating a vector of a different dimension may have left only zeros.
    return sums[:n_chosen] / np.maximum(
        np.linalg.norm(sums[:n_chosen], axis=1, keepdims=True), 1e-100
    )


def nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray, n_nearest: int
) -> np.ndarray:
    """Return the indices of each vector's ``n_nearest`` pivots, nearest first."""
    distances = -(vectors @ pivots.T)
    nearest = np.argpartition(distances, n_nearest - 1, axis=1)[:, :n_nearest]
    order = np.lexsort(
        [nearest, np.take_along_axis(distances, nearest, axis=1)], axis=1
    )
    return np.take_along_axis(nearest, order, axis=1).astype(np.int32)


def _build_verified_edges(
    distinct_vectors: DataFrame, threshold: float, settings: IndexSettings
) -> DataFrame:
    """Return ``node``, ``other`` edges that span the connected components. ``n_links`` sums to each node's degree."""
    n_vectors = distinct_vectors.count()
    sample_size = min(math.ceil(4 * math.sqrt(n_vectors)), settings.max_pivots)
    sample = (
        distinct_vectors.orderBy(*_CONTENT_HASH_COLUMNS)
        .limit(sample_size)
        .select("vector")
        .toArrow()["vector"]
        .combine_chunks()
    )
    pivots = choose_pivots(sample, threshold)
    n_nearest = min(settings.n_nearest, len(pivots))
    n_listed = min(settings.n_listed, n_nearest)
    pivots_per_list = min(
        n_listed, 1 if n_vectors * n_listed <= settings.list_size * len(pivots) else 2
    )

    entries = distinct_vectors.select(
        "node", "label", "vector", col("count").alias("n_copies")
    )
    entries = entries.withColumn("n_components", size("vector"))
    broadcast_pivots = distinct_vectors.sparkSession.sparkContext.broadcast(pivots)
    assign_pivots = partial(
        _assign_pivots,
        pivots=broadcast_pivots,
        n_nearest=n_nearest,
        threshold=threshold,
    )
    schema = StructType(
        [*entries.schema, *StructType.fromDDL("pivots array<int>, clique int")]
    )
    with_pivots = materialize(entries.mapInArrow(assign_pivots, schema))
    # Candidates share two listed pivots, so the one with the highest index cannot be their first shared pivot.
    key_positions = combinations(
        range(n_listed - (pivots_per_list < min(n_listed, 2))), pivots_per_list
    )
    listed = col("listed")
    posting_keys = [
        struct(listed[pos[0]].alias("first_pivot"), listed[pos[-1]].alias("last_pivot"))
        for pos in key_positions
    ]
    postings = with_pivots.withColumn(
        "listed", sort_array(F.slice("pivots", 1, n_listed))
    )
    postings = postings.select("*", inline(array(*posting_keys))).drop("listed")

    rule = _CandidateRule(
        n_listed, min(settings.min_shared, n_nearest), pivots_per_list
    )
    node_type = distinct_vectors.schema["node"].dataType.simpleString()
    max_part_size = _COMPONENTS_PER_PART / greatest("n_components", lit(32))
    tile_edges = in_tiles(
        postings,
        _POSTING_LIST_COLUMNS,
        "node",
        settings.part_size,
        col("clique"),
        max_part_size,
    ).mapInArrow(
        partial(_find_tile_edges, rule=rule, threshold=threshold),
        f"node {node_type}, other {node_type}, n_links long",
    )
    return tile_edges.union(_build_clique_edges(with_pivots))


def _build_clique_edges(with_pivots: DataFrame) -> DataFrame:
    members = with_pivots.filter(isnotnull("clique")).select(
        *_CLIQUE_COLUMNS, "node", "n_copies"
    )
    cliques = members.groupBy(*_CLIQUE_COLUMNS).agg(
        F.min("node").alias("other"), F.sum("n_copies").alias("n_members")
    )
    n_links = (col("n_members") - col("n_copies")).alias("n_links")
    return skewed_join(members, cliques, _CLIQUE_COLUMNS).select(
        "node", "other", n_links
    )


def _assign_pivots(
    batches: Iterable[pa.RecordBatch],
    pivots: Broadcast,
    n_nearest: int,
    threshold: float,
) -> Iterator[pa.RecordBatch]:
    # The cosine of half the threshold angle, with a margin for rounding error.
    clique_cosine = math.sqrt((1 + threshold) / 2) + 1e-9
    width = pivots.value.shape[1]
    for batch in batches:
        for start in range(0, len(batch), _VECTORS_PER_BATCH):
            chunk = batch.slice(start, _VECTORS_PER_BATCH)
            unit_vectors = unit_rows(chunk["vector"], width)
            nearest = nearest_pivots(unit_vectors, pivots.value, n_nearest)
            in_clique = (unit_vectors * pivots.value[nearest[:, 0]]).sum(
                axis=1
            ) >= clique_cosine
            cliques = pa.array(
                nearest[:, 0].copy(),
                mask=~in_clique | (to_numpy(chunk["n_components"]) != width),
            )
            chunk = chunk.append_column(
                "pivots",
                to_list_array(nearest.ravel(), n_nearest * np.arange(len(chunk) + 1)),
            )
            yield chunk.append_column("clique", cliques)


@dataclass(frozen=True)
class _CandidateRule:
    n_listed: int
    min_shared: int
    pivots_per_list: int

    def candidates(
        self, left: np.ndarray, right: np.ndarray, last_pivot: int
    ) -> np.ndarray:
        """Return a mask of the ``left``, ``right`` row pairs that share enough pivots and no earlier posting list."""
        pivots = np.vstack([left, right])
        unique_pivots, columns = np.unique(pivots, return_inverse=True)
        ranks = np.full((len(pivots), len(unique_pivots)), pivots.shape[1], np.int16)
        np.put_along_axis(ranks, columns, np.arange(pivots.shape[1]), axis=1)

        def count_shared(mask: np.ndarray) -> np.ndarray:
            mask = mask[:, mask.sum(axis=0) > 1].astype(np.float32)
            return mask[: len(left)] @ mask[len(left) :].T

        is_listed = ranks < self.n_listed
        return (
            (count_shared(ranks < pivots.shape[1]) >= self.min_shared)
            & (count_shared(is_listed) >= min(self.n_listed, 2))
            & (
                count_shared(is_listed[:, unique_pivots <= last_pivot])
                == self.pivots_per_list
            )
        )


def _find_tile_edges(
    batches: Iterable[pa.RecordBatch], rule: _CandidateRule, threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch, tile_offsets in align_batches_to_groups(
        batches, [*_POSTING_LIST_COLUMNS, *TILE_COLUMNS]
    ):
        pivots = to_numpy(batch["pivots"].flatten()).reshape(len(batch), -1)
        n_copies, parts, low, high, last_pivot, widths = (
            to_numpy(batch[name])
            for name in (
                "n_copies",
                "part",
                *TILE_COLUMNS,
                "last_pivot",
                "n_components",
            )
        )
        # Nulls become NaN, and NaN != NaN, so rows without a clique are never treated as sharing one.
        cliques = to_numpy(batch["clique"].cast(pa.float64()))
        n_links = np.zeros(len(batch), np.int64)
        roots = np.arange(len(batch))
        for start, end in pairwise(tile_offsets.tolist()):
            if end - start < 2:
                continue
            is_diagonal = low[start] == high[start]
            split = start + np.count_nonzero(parts[start:end] == low[start])
            get_unit_vectors = cache(
                partial(unit_rows, batch["vector"][start:end], widths[start])
            )
            tile_roots = np.arange(end - start)
            for left, right in product(
                _batch_indices(start, split),
                _batch_indices(start if is_diagonal else split, end),
            ):
                if right[0] < left[0]:
                    continue
                links = rule.candidates(pivots[left], pivots[right], last_pivot[start])
                links &= (cliques[left, None] != cliques[right]) & (
                    left[:, None] < right
                )
                if links.any():
                    links &= (
                        get_unit_vectors()[left - start]
                        @ get_unit_vectors()[right - start].T
                        >= threshold
                    )
                    weights = links.astype(np.float64)
                    n_links[left] += (weights @ n_copies[right]).astype(np.int64)
                    n_links[right] += (n_copies[left] @ weights).astype(np.int64)
                    tile_roots = _union_linked_sets(
                        tile_roots, left - start, right - start, links
                    )
            roots[start:end] = start + tile_roots
        nodes = batch["node"]
        linked = np.flatnonzero(n_links)
        yield pa.record_batch(
            {"node": nodes, "other": nodes.take(roots), "n_links": n_links}
        ).take(linked)


def _batch_indices(start: int, end: int) -> list[np.ndarray]:
    return [
        np.arange(offset, min(offset + _VECTORS_PER_BATCH, end))
        for offset in range(start, end, _VECTORS_PER_BATCH)
    ]


def _union_linked_sets(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray, links: np.ndarray
) -> np.ndarray:
    """Union the sets connected by ``links``.

    One link per row is applied first, because in a dense cluster that performs nearly all of the merges.
    """
    linked = np.flatnonzero(links.any(axis=1))
    roots = union_sets(roots, left[linked], right[links.argmax(axis=1)[linked]])
    left_indices, right_indices = np.nonzero(
        links & (roots[left, None] != roots[right])
    )
    return union_sets(roots, left[left_indices], right[right_indices])
