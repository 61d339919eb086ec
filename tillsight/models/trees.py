"""Fitted tree ensembles, represented as a single node table for scoring, persistence and auditing."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators.encoding import Encoder
from tillsight.runtime import create_small_table

LEAF = -1
# Up to this depth, evaluating every split for all rows is faster than traversing each row's own path.
_SHALLOW_DEPTH = 5
_NODES_PER_TASK = 250_000

# Trees are numbered from 1, and each root is node 1. Node n sends rows whose encoded feature is at most the
# threshold to node 2n, and the rest to 2n + 1. Its gain is the resulting reduction in squared error.
NODE_SCHEMA = pa.schema(
    {
        "tree": pa.int32(),
        "node": pa.int32(),
        "feature": pa.int32(),
        "threshold": pa.float64(),
        "line_count": pa.int64(),
        "value": pa.float64(),
        "gain": pa.float64(),
        "withheld": pa.string(),
    }
)


@dataclass(frozen=True)
class Ensemble:
    """A tree ensemble. A forest predicts the mean of a row's leaf values; a boosted model, ``start`` plus their sum."""

    nodes: pa.Table
    start: float | None = None

    @property
    def is_boosted(self) -> bool:
        return self.start is not None

    @property
    def tree_count(self) -> int:
        return int(self.nodes["tree"].to_numpy().max())

    def predictions(
        self, spark: SparkSession, encoder: Encoder, tree_counts: Sequence[int]
    ) -> Column:
        """Return an array column of staged predictions for ``Encoder.compact`` rows.

        It holds the prediction of the first ``n`` trees for each ``n`` in ``tree_counts``.
        """
        routes = spark.sparkContext.broadcast(tuple(self._routes(encoder)))
        start = self.start
        num_inputs = len(encoder.inputs)

        @F.arrow_udf("array<double>")
        def walk_trees(features: pa.Array) -> pa.Array:
            rows = features.flatten().to_numpy().reshape(len(features), num_inputs)
            total, staged = np.zeros(len(rows)), []
            for num_trees, values in enumerate(
                _Routes(*routes.value).leaf_values(rows, max(tree_counts)), start=1
            ):
                total += values
                if num_trees in tree_counts:
                    staged.append(total / num_trees if start is None else start + total)
            return pa.FixedSizeListArray.from_arrays(
                np.ravel(staged, "F"), len(staged)
            ).cast(pa.list_(pa.float64()))

        return walk_trees("features")

    def importances(self, feature_count: int) -> list[float]:
        """Return each feature's share of the total split gain."""
        features = self.nodes["feature"].to_numpy()
        gains = self.nodes["gain"].to_numpy()
        totals = np.bincount(
            features[features != LEAF], gains[features != LEAF], feature_count
        )
        return (totals / (totals.sum() or 1.0)).tolist()

    def rules(self, spark: SparkSession, encoder: Encoder) -> DataFrame:
        """Return the nodes with feature names. Only split nodes have a threshold, and only leaves have a value."""
        names_df = create_small_table(
            spark, enumerate(encoder.feature_names), "feature int, name string"
        )
        is_leaf = F.col("feature") == LEAF
        return (
            self._table(spark)
            .join(F.broadcast(names_df), "feature", "left")
            .select(
                "tree",
                "node",
                F.col("name").alias("feature"),
                F.when(~is_leaf, F.col("threshold")).alias("threshold"),
                "line_count",
                F.when(is_leaf, F.col("value")).alias("value"),
                "withheld",
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self._table(spark).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, start: float | None) -> "Ensemble":
        return cls(spark.read.parquet(path).toArrow(), start)

    def _table(self, spark: SparkSession) -> DataFrame:
        """Return the nodes as a DataFrame, coalesced to avoid one partition, task and file per Arrow batch."""
        return spark.createDataFrame(self.nodes).coalesce(
            self.nodes.num_rows // _NODES_PER_TASK + 1
        )

    def _routes(self, encoder: Encoder) -> "_Routes":
        nodes = self.nodes.sort_by([("tree", "ascending"), ("node", "ascending")])
        tree, node, feature, threshold, value = (
            nodes[name].to_numpy()
            for name in ("tree", "node", "feature", "threshold", "value")
        )
        keys = tree.astype(np.int64) << 32 | node
        is_leaf = feature == LEAF
        is_indicator = feature >= len(encoder.fills.medians)
        lower = np.where(
            is_leaf, np.inf, np.where(is_indicator, feature - 0.5, threshold)
        )
        upper = np.where(is_indicator, feature, np.inf).astype(np.float32)
        left = np.searchsorted(keys, np.where(is_leaf, keys, keys + node))
        inputs = np.array(encoder.feature_inputs, np.int32)[feature]
        return _Routes(
            np.flatnonzero(node == 1),
            int(node.max()).bit_length() - 1,
            inputs,
            lower,
            upper,
            left,
            value,
        )


class _Routes(NamedTuple):
    """Flat arrays for tree traversal.

    Each node has an input index, an interval ``(above, up_to]`` that routes rows to the right, and a left child
    index. A leaf points to itself.
    """

    roots: np.ndarray
    depth: int
    inputs: np.ndarray
    above: np.ndarray
    up_to: np.ndarray
    left: np.ndarray
    values: np.ndarray

    def leaf_values(self, lines: np.ndarray, trees: int) -> Iterator[np.ndarray]:
        """Yield the leaf value of every ``Encoder.compact`` row for each of the first ``trees`` trees."""
        if self.depth <= _SHALLOW_DEPTH:
            columns = np.ascontiguousarray(lines.T)
            split_cache = {}
            for root in self.roots[:trees].tolist():
                leaves = self._leaves(root, root, columns, split_cache)
                yield self.values[root:].take(leaves)
            return
        flat_values = lines.ravel()
        row_offsets = np.arange(len(lines)) * lines.shape[1]
        for root in self.roots[:trees]:
            node_idx = np.full(len(row_offsets), root)
            for _ in range(self.depth):
                x = flat_values[row_offsets + self.inputs[node_idx]]
                node_idx = self.left[node_idx] + (
                    (x > self.above[node_idx]) & (x <= self.up_to[node_idx])
                )
            yield self.values[node_idx]

    def _leaves(
        self, node: int, root: int, columns: np.ndarray, split_cache: dict
    ) -> np.ndarray:
        """Return the leaf each row reaches from ``node``, as an offset from ``root``.

        ``split_cache`` memoizes split results across trees.
        """
        left = int(self.left[node])
        if left == node:
            return np.int8(node - root)
        input_idx, lower, upper = split_key = (
            self.inputs[node],
            self.above[node],
            self.up_to[node],
        )
        if split_key not in split_cache:
            split_cache[split_key] = (
                (columns[input_idx] > lower) & (columns[input_idx] <= upper)
            ).view(np.int8)
        left_leaf = self._leaves(left, root, columns, split_cache)
        right_leaf = self._leaves(left + 1, root, columns, split_cache)
        return left_leaf + split_cache[split_key] * (right_leaf - left_leaf)
