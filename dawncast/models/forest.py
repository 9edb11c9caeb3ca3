"""Validate stored tree models and apply them to feature rows.

A stored tree is a list of nodes with the root first. A node with a ``leaf`` value is terminal; any other node splits
by comparing one feature with a threshold. A model's score is the sum of the leaf values reached in its trees.

Thousands of nodes are too many for Spark code generation, so trees are traversed in Arrow batches. The node count
depends on the model rather than the data, and is checked before the trees are shipped to the tasks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, size

from dawncast.functions.numeric import sigmoid
from dawncast.market import FEATURES
from dawncast.models import InvalidModelError

# Stored model names for each target and for the optional second direction model.
MODEL_NAMES = {"high": "range_high", "low": "range_low", "direction": "direction"}
HYBRID_MODEL = "direction_hybrid"

# About 200 MB once flattened, or a thousand times the size of a typical model set.
MAX_NODES = 5_000_000

# Tree traversals per chunk, sized to fit in the CPU cache.
_TRAVERSALS_PER_CHUNK = 32_768


def feature_matrix(columns: Sequence[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Stack Arrow columns into a row-major matrix of doubles, converting nulls to NaN."""
    return np.column_stack(
        [column.cast(pa.float64()).to_numpy(zero_copy_only=False) for column in columns]
    )


@dataclass(frozen=True)
class Forest:
    """One model's trees, flattened into arrays indexed by node. A leaf is its own successor."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    successors: np.ndarray
    leaf: np.ndarray
    depth: int

    @classmethod
    def from_trees(
        cls, trees: pa.ListArray, features: Sequence[str] = FEATURES
    ) -> "Forest":
        """Flatten stored trees, raising :class:`InvalidModelError` unless every path ends at a finite leaf."""
        sizes = pc.list_value_length(trees).fill_null(0).to_numpy()
        _check(sizes.all(), "a tree has no nodes")
        roots = np.cumsum(sizes) - sizes
        nodes = dict(
            zip(
                (field.name for field in trees.type.value_type),
                trees.flatten().flatten(),
            )
        )
        is_leaf = nodes["leaf"].is_valid().to_numpy(zero_copy_only=False)
        leaf, threshold = feature_matrix([nodes["leaf"], nodes["threshold"]]).T.copy()
        _check(np.isfinite(leaf[is_leaf]).all(), "a leaf is not finite")
        _check(not np.isnan(threshold[~is_leaf]).any(), "a split has no threshold")

        unknown = set(nodes["feature"].filter(~is_leaf).unique().to_pylist()) - set(
            features
        )
        _check(
            not unknown, f"a split uses an unknown feature: {sorted(map(str, unknown))}"
        )
        feature = (
            pc.index_in(nodes["feature"], pa.array(features))
            .fill_null(0)
            .to_numpy()
            .astype(np.intp)
        )

        child_offsets = feature_matrix(
            [nodes["if_less"], nodes["if_not_less"], nodes["if_null"]]
        )
        in_bounds = (child_offsets >= 0) & (
            child_offsets < np.repeat(sizes, sizes)[:, None]
        )
        _check(in_bounds[~is_leaf].all(), "a split leads outside its tree")
        child_indices = child_offsets + np.repeat(roots, sizes)[:, None]
        successors = np.where(
            is_leaf[:, None], np.arange(len(is_leaf))[:, None], child_indices
        ).astype(np.intp)

        depth, frontier = 0, roots[~is_leaf[roots]]
        while len(frontier):
            depth += 1
            _check(depth < sizes.max(), "a tree contains a cycle")
            children = np.unique(successors[frontier])
            frontier = children[~is_leaf[children]]
        return cls(roots, feature, threshold, successors, leaf, depth)

    def score(self, matrix: np.ndarray) -> np.ndarray:
        """Score each row. Leaf values are summed in tree order, so results do not depend on batching."""
        scores = np.empty(len(matrix))
        chunk_size = max(1, _TRAVERSALS_PER_CHUNK // len(self.roots))
        for start in range(0, len(matrix), chunk_size):
            chunk = matrix[start : start + chunk_size]
            row_offsets = np.arange(len(chunk)) * chunk.shape[1]
            has_nulls = np.isnan(chunk).any()
            node = self.roots[:, None]
            for _ in range(self.depth):
                values = chunk.take(self.feature.take(node) + row_offsets)
                branch = values >= self.threshold.take(node)
                node = self.successors.take(
                    3 * node
                    + (np.where(np.isnan(values), 2, branch) if has_nulls else branch)
                )
            scores[start : start + chunk_size] = self.leaf.take(node).cumsum(axis=0)[-1]
        return scores


def _check(condition: bool, message: str) -> None:
    if not condition:
        raise InvalidModelError(f"Malformed tree model: {message}.")


def models_to_arrow(models: Mapping[str, pa.ListArray]) -> pa.Table:
    """Convert named models to an Arrow table with the storage schema: ``tree_id``, ``model_name`` and ``nodes``."""
    names = [name for name, trees in models.items() for _ in range(len(trees))]
    nodes = pa.concat_arrays(list(models.values()))
    return pa.table(
        {"tree_id": np.arange(1, len(names) + 1), "model_name": names, "nodes": nodes}
    )


def models_to_dataframe(
    spark: SparkSession, models: Mapping[str, pa.ListArray]
) -> DataFrame:
    """Convert named models to a DataFrame with the storage schema."""
    return spark.createDataFrame(models_to_arrow(models)).coalesce(1)


def parse_forests(
    table: pa.Table, features: Sequence[str] = FEATURES
) -> dict[str, Forest]:
    """Parse and validate the models in an Arrow table with the storage schema."""
    sorted_table = table.sort_by("tree_id")
    names = sorted_table["model_name"]
    return {
        name: Forest.from_trees(
            sorted_table["nodes"].filter(pc.equal(names, name)).combine_chunks(),
            features,
        )
        for name in names.unique().to_pylist()
    }


def load_forests(
    trees: DataFrame, required: Sequence[str], optional: Sequence[str] = ()
) -> dict[str, Forest]:
    """Load the named models from a tree table and validate them before any row is scored."""
    selected_df = trees.filter(col("model_name").isin(*required, *optional))
    n_nodes = selected_df.agg(F.sum(size("nodes"))).first()[0] or 0
    if n_nodes > MAX_NODES:
        raise InvalidModelError(
            f"The models have {n_nodes:,} nodes; at most {MAX_NODES:,} can be applied at once."
        )
    forests = parse_forests(selected_df.toArrow())
    missing = [name for name in required if name not in forests]
    if missing:
        raise InvalidModelError(
            f"Required models are not stored: {', '.join(missing)}."
        )
    return forests


def fold_scores(
    forests: Mapping[int, Mapping[str, Forest]],
    names: Sequence[str],
    fold: Column,
    features: Sequence[str] = FEATURES,
) -> Column:
    """Return a struct of raw scores for the named models, scoring each row with the models of its ``fold``."""

    @arrow_udf(f"struct<{', '.join(f'{name} double' for name in names)}>")
    def tree_scores(folds: pa.Array, *columns: pa.Array) -> pa.Array:
        matrix = feature_matrix(columns)
        fold_ids = folds.to_numpy()
        scores = np.empty((len(names), len(matrix)))
        for fold_id in np.unique(fold_ids):
            row_indices = np.flatnonzero(fold_ids == fold_id)
            fold_matrix = matrix[row_indices]
            scores[:, row_indices] = [
                forests[fold_id][name].score(fold_matrix) for name in names
            ]
        return pa.StructArray.from_arrays(list(scores), list(names))

    return tree_scores(fold, *features)


def model_scores(
    forests: Mapping[str, Forest], features: Sequence[str] = FEATURES
) -> Column:
    """Return a struct column with each model's raw score."""
    return fold_scores({0: forests}, list(forests), lit(0), features)


def prediction_columns(scores: Column) -> dict[str, Column]:
    """Build the three prediction columns from a struct of raw scores for :data:`MODEL_NAMES`."""
    return {
        "pred_high_pct": scores[MODEL_NAMES["high"]],
        "pred_low_pct": scores[MODEL_NAMES["low"]],
        "pred_direction_prob": sigmoid(scores[MODEL_NAMES["direction"]]),
    }


def load_production_models(trees: DataFrame) -> dict[str, Forest]:
    """Load the high, low and direction models, plus the hybrid direction model if present."""
    return load_forests(trees, list(MODEL_NAMES.values()), [HYBRID_MODEL])


def with_predictions(df: DataFrame, forests: Mapping[str, Forest]) -> DataFrame:
    """Add the three production predictions and ``hybrid_direction_prob``, which is null without a hybrid model."""
    scores = col("scores")
    hybrid_prob = (
        sigmoid(scores[HYBRID_MODEL])
        if HYBRID_MODEL in forests
        else lit(None).cast("double")
    )
    return (
        df.withColumn("scores", model_scores(forests))
        .withColumns(
            prediction_columns(scores) | {"hybrid_direction_prob": hybrid_prob}
        )
        .drop("scores")
    )
