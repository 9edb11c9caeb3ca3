"""Distributed connected components.

Alternates large-star and small-star steps (Kiveris et al., 2014) in a partition-aware variant (Park et al., 2016).
Nodes are hashed into groups, and each links to its local root, the smallest node of its component *in its own group*.
Only local roots link to the global root, so even a giant component's edges stay spread across all groups.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    explode,
    greatest,
    isnull,
    least,
    lit,
    nullif,
    pmod,
    xxhash64,
)

from dawncast.llm.batches import offsets_to_segment_ids, run_offsets, to_numpy
from dawncast.session import materialize

_EDGES_PER_GROUP = 250_000
_MIN_GROUPS = 48
_TREE_DEGREE = 4

# Sentinel for a null id in a node struct, chosen to sort after all other ids.
NO_ID = 2**63 - 1


def resolve_component_id(root_id: Column, node_id: Column) -> Column:
    """Return a node's component id. ``root_id`` is null if the node is itself the root."""
    return least(nullif(root_id, lit(NO_ID)), node_id)


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of ``left[i]`` and ``right[i]``. ``roots`` maps each element to its set's smallest member."""
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return roots
        left = left[is_disjoint]
        right = right[is_disjoint]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked ``node`` to its ``root``, the smallest node in its component. Roots themselves are omitted.

    ``links`` has columns ``node`` and ``other``, both non-null structs of integers. It is read twice.
    """
    n_groups = max(_MIN_GROUPS, links.count() // _EDGES_PER_GROUP)
    node_type = links.schema["node"].dataType.simpleString()
    schema = f"node {node_type}, other {node_type}"

    def assign_groups(edges: DataFrame) -> DataFrame:
        edges = edges.filter(F.col("node") != F.col("other"))
        edges = edges.select(
            greatest("node", "other").alias("node"),
            least("node", "other").alias("other"),
        )
        return edges.withColumns(
            {
                f"{col}_group": pmod(xxhash64(col), lit(n_groups))
                for col in edges.columns
            }
        )

    while True:
        stars = assign_groups(
            assign_groups(links).groupBy("node_group").applyInArrow(_small_star, schema)
        )
        replicated = stars.withColumn(
            "group", explode(array_distinct(array("node_group", "other_group")))
        )
        links = materialize(
            replicated.groupBy("group").applyInArrow(_large_star, schema)
        )
        if links.filter(isnull("node")).count() == 0:
            return (
                assign_groups(links)
                .groupBy("node_group")
                .applyInArrow(_find_roots, schema)
                .toDF("node", "root")
            )


class _Subgraph:
    """One group's edges, directed from the ``larger`` to the ``smaller`` endpoint, with nodes indexed in sort order."""

    def __init__(self, links: pa.Table):
        endpoints = pa.concat_arrays(
            [*links["node"].chunks, *links["other"].cast(links["node"].type).chunks]
        )
        fields = [to_numpy(field) for field in endpoints.flatten()]
        order = np.lexsort(fields[::-1])
        offsets = run_offsets(*(field[order] for field in fields))
        node_indices = np.empty(len(endpoints), np.int64)
        node_indices[order] = offsets_to_segment_ids(offsets)
        self.larger, self.smaller = np.split(node_indices, 2)
        self.nodes = endpoints.take(order[offsets[:-1]])
        self.groups = np.append(
            to_numpy(links["node_group"]), to_numpy(links["other_group"])
        )[order[offsets[:-1]]]
        self.numbers = np.arange(len(self.nodes))

    def stars(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each node's parent in a forest of two-level stars with the same components as the given edges."""
        roots = union_sets(self.numbers, left, right)
        order = np.lexsort([self.groups, roots])
        offsets = run_offsets(self.groups[order], roots[order])
        local_roots = np.empty_like(roots)
        local_roots[order] = order[offsets[:-1]][offsets_to_segment_ids(offsets)]
        return np.where(local_roots == self.numbers, roots, local_roots)

    def table(self, parents: np.ndarray) -> pa.Table:
        """Build a table of child-to-parent edges."""
        children = np.flatnonzero(parents != self.numbers)
        return pa.table(
            {
                "node": self.nodes.take(children),
                "other": self.nodes.take(parents[children]),
            }
        )


def _small_star(links: pa.Table) -> pa.Table:
    """Link the group's nodes and their smaller neighbours to smaller nodes of their components.

    The local roots of other groups form a low-degree tree. If every group linked them all directly to the global root,
    the root of a giant component would receive one edge per pair of groups.
    """
    graph = _Subgraph(links)
    parents = graph.stars(graph.larger, graph.smaller)
    local_roots = np.flatnonzero(graph.groups[parents] != graph.groups)
    local_roots = local_roots[np.argsort(parents[local_roots], kind="stable")]
    offsets = run_offsets(parents[local_roots])
    run_starts = offsets[:-1][offsets_to_segment_ids(offsets)]
    parent_positions = (np.arange(len(local_roots)) - run_starts) // _TREE_DEGREE - 1
    parents[local_roots] = np.where(
        parent_positions < 0,
        parents[local_roots],
        local_roots[run_starts + parent_positions],
    )
    return graph.table(parents)


def _large_star(links: pa.Table) -> pa.Table:
    """Link the group's nodes and their larger neighbours to the smallest node reachable in the subgraph.

    Appends a null row to request another iteration, unless all edges incident to the group already form two-level stars.
    """
    graph = _Subgraph(links)
    is_local = graph.groups[graph.smaller] == links["group"][0].as_py()
    endpoints = np.append(graph.larger[is_local], graph.smaller[is_local])
    new_edges = graph.table(
        graph.stars(
            endpoints, union_sets(graph.numbers, graph.larger, graph.smaller)[endpoints]
        )
    )
    if np.array_equal(
        graph.stars(graph.larger, graph.smaller)[graph.larger], graph.smaller
    ):
        return new_edges
    null_node = graph.nodes.take(pa.nulls(1, pa.int64()))
    return pa.concat_tables(
        [new_edges, pa.table({"node": null_node, "other": null_node})]
    )


def _find_roots(links: pa.Table) -> pa.Table:
    graph = _Subgraph(links)
    return graph.table(union_sets(graph.numbers, graph.larger, graph.smaller))
