"""Random forest training based on PLANET (Panda et al., 2009).

Large nodes of all trees share one Spark pass per level, which aggregates their rows into histograms. Once a node is
small enough, its rows are shuffled to a single task that builds the whole subtree. Both methods yield the same tree.

MLlib treats every node as large and scans every one-hot feature of every row, so deep trees take hundreds of passes.
"""

import math
import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import groupby, starmap
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillsight.models.binning import compute_split_thresholds
from tillsight.models.blocks import Block, NodeRouter, binned_blocks
from tillsight.models.residuals import tasks_per_pass
from tillsight.models.splits import (
    Bins,
    Path,
    SplitRule,
    find_best_cells,
    children,
    path_to_node_id,
)
from tillsight.models.subtrees import NodeBatch, Subtree
from tillsight.models.trees import NODE_SCHEMA, Ensemble
from tillsight.operators.encoding import Encoder
from tillsight.runtime import choose_partition_count

_MIN_LINES_PER_TASK = 100_000
_MAX_LINES_PER_TASK = 1_000_000
_MIN_DRAWS_PER_TASK = 10_000
_MAX_DRAWS_PER_TASK = 3_000_000
# Maximum number of bootstrap-sampled rows in a node for its subtree to be built by a single task.
_MAX_LINES_SAMPLED = 1_000_000
# Trees that have a node in common share one shuffled copy of its rows.
_TREES_PER_COPY = 10
# Bootstrap weights follow a Poisson(1) distribution. The lookup table holds its evenly spaced quantiles.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
_POISSON_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)


@dataclass(frozen=True)
class Forest:
    """A random forest of bootstrapped trees that considers every feature, however rare, at every split."""

    name: str = "forest"
    trees: int = 200
    max_depth: int = 15
    min_lines_to_split: int = 5
    min_lines_per_leaf: int = 2
    max_bins: int = 128
    seed: int = 42
    # Whether to reserve cores for boosted models trained concurrently. Does not affect the fitted trees.
    gives_way: bool = field(default=False, compare=False)

    def fit(
        self, train_df: DataFrame, label: str, encoder: Encoder, line_count: int
    ) -> Ensemble:
        """Fit the forest on imputed rows, binning them once. A tree with an empty sample predicts the mean."""
        spark = train_df.sparkSession
        bins = Bins(
            encoder,
            compute_split_thresholds(
                train_df, list(encoder.fills.medians), self.max_bins
            ),
        )
        mean, scale = train_df.agg(F.avg(label), F.avg(F.abs(label))).first()
        rule = SplitRule(bins, self.min_lines_to_split, self.min_lines_per_leaf, scale)
        builder = _ForestBuilder(rule, self.trees, self.max_depth, self.seed)
        num_tasks = choose_partition_count(
            spark, line_count, _MIN_LINES_PER_TASK, _MAX_LINES_PER_TASK
        )
        blocks = binned_blocks(
            encoder.compact(train_df, [label]), label, bins, num_tasks
        )
        # Sampling depends on row position, so checkpoint to recover lost partitions in the same order.
        blocks.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
        try:
            top_levels, small_nodes = builder.grow_tops(blocks, line_count)
            nodes = pa.concat_tables(
                [
                    *top_levels,
                    builder.finish(
                        spark, blocks, small_nodes, self._max_tasks(spark, line_count)
                    ),
                ]
            )
        finally:
            blocks.unpersist()
        empty_trees = np.setdiff1d(np.arange(1, self.trees + 1), nodes["tree"].unique())
        zeros = np.zeros_like(empty_trees)
        roots = NodeBatch(zeros + 1, zeros, zeros + mean, zeros, zeros).table(
            empty_trees, bins
        )
        return Ensemble(pa.concat_tables([nodes, roots]) if len(empty_trees) else nodes)

    def _max_tasks(self, spark: SparkSession, line_count: int) -> float:
        """Return the task limit that keeps long tasks from starving boosting, if it needs at most half the cores."""
        cores = spark.sparkContext.defaultParallelism
        boosting_cores = tasks_per_pass(spark, line_count)
        return (
            cores - boosting_cores
            if self.gives_way and 2 * boosting_cores <= cores
            else math.inf
        )


class _ForestBuilder(NamedTuple):
    """Runs the Spark jobs that build a forest. Nodes are keyed by ``(tree, path)``."""

    rule: SplitRule
    trees: int
    max_depth: int
    seed: int

    def grow_tops(
        self, blocks: RDD, line_count: int
    ) -> tuple[list[pa.Table], dict[tuple[int, Path], float]]:
        """Build the large nodes level by level. Return them and the row count of each small node directly below."""
        level, top_levels, small_nodes = (
            {(tree, ()): line_count for tree in range(1, self.trees + 1)},
            [],
            {},
        )
        while True:
            small_nodes |= {
                node: row_count
                for node, row_count in level.items()
                if row_count <= _MAX_LINES_SAMPLED
            }
            if not (large_nodes := sorted(level.keys() - small_nodes.keys())):
                return top_levels, small_nodes
            level, node_records = {}, []
            for (tree, path), (
                count,
                total,
                cell,
                gain,
                right_count,
            ) in self._best_splits(blocks, large_nodes):
                gain = gain if len(path) < self.max_depth else 0.0
                node_records.append(
                    (
                        tree,
                        path_to_node_id(path),
                        count,
                        total / max(count, 1),
                        cell,
                        gain,
                    )
                )
                if gain > 0:
                    left, right = children(path, cell)
                    level |= {
                        (tree, left): count - right_count,
                        (tree, right): right_count,
                    }
            trees, *columns = map(np.array, zip(*node_records))
            top_levels.append(NodeBatch(*columns).table(trees, self.rule.bins))

    def finish(
        self,
        spark: SparkSession,
        blocks: RDD,
        small_nodes: dict[tuple[int, Path], float],
        max_tasks: float,
    ) -> pa.Table:
        """Build the subtrees rooted at ``small_nodes``. Each task holds only one copy of a node's rows at a time."""
        bins = self.rule.bins
        copies = _copies(small_nodes)
        if not copies:
            return NODE_SCHEMA.empty_table()

        def serialize_node_rows(
            partition_id: int, records: Iterable[tuple]
        ) -> Iterator[tuple]:
            for block in starmap(Block, records):
                router = NodeRouter(block, bins)
                for copy_id, (path, trees) in enumerate(copies):
                    rows = np.flatnonzero(router.reaches(path))
                    weights = np.stack(
                        [self._draws(partition_id, tree, rows) for tree in trees]
                    )
                    is_sampled = weights.any(axis=0)
                    if len(rows := rows[is_sampled]):
                        cells = np.stack(
                            [
                                router.cells(position).take(rows)
                                for position in range(bins.input_count)
                            ]
                        )
                        payload = pickle.dumps(
                            (
                                cells,
                                block.values[rows],
                                weights.compress(is_sampled, axis=1),
                            )
                        )
                        yield copy_id, partition_id, len(payload), pa.compress(
                            payload, "zstd", asbytes=True
                        )

        def build_subtrees(chunks: pa.Table) -> pa.Table:
            path, trees = copies[chunks["copy"][0].as_py()]
            *training_data, weights = _unpack_training_data(chunks)
            subtrees = {
                tree: Subtree(*training_data, w, self.rule)
                for tree, w in zip(trees, weights)
                if w.any()
            }
            batches = {
                tree: subtree.grow(path_to_node_id(path), self.max_depth)
                for tree, subtree in subtrees.items()
            }
            return pa.concat_tables(
                nodes.table(tree, bins) for tree, nodes in batches.items()
            ).combine_chunks()

        schema = "copy int, partition int, size long, lines binary"
        chunks_df = spark.createDataFrame(
            blocks.mapPartitionsWithIndex(serialize_node_rows), schema
        )
        num_tasks = choose_partition_count(
            spark,
            int(sum(small_nodes.values())),
            _MIN_DRAWS_PER_TASK,
            _MAX_DRAWS_PER_TASK,
        )
        shuffled_df = chunks_df.repartitionById(
            min(num_tasks, len(copies), max_tasks), "copy"
        )
        return (
            shuffled_df.groupBy("copy")
            .applyInArrow(build_subtrees, from_arrow_schema(NODE_SCHEMA))
            .toArrow()
            .cast(NODE_SCHEMA)
        )

    def _best_splits(
        self, blocks: RDD, nodes: Sequence[tuple[int, Path]]
    ) -> list[tuple]:
        """Return each node's row count and label sum, with the cell, gain and right-child count of its best split."""
        bins = self.rule.bins

        def compute_histograms(
            partition_id: int, records: Iterable[tuple]
        ) -> Iterator[tuple]:
            for block in starmap(Block, records):
                router = NodeRouter(block, bins)
                for path, path_nodes in groupby(
                    sorted(nodes, key=itemgetter(1)), itemgetter(1)
                ):
                    node_rows = np.flatnonzero(router.reaches(path))
                    bundles = [
                        (inputs, cells, codes.take(node_rows))
                        for inputs, cells, codes in block.bundles
                    ]
                    node_block = Block(bundles, block.values.take(node_rows))
                    all_rows = np.arange(len(node_rows))
                    for tree, _ in path_nodes:
                        weights = self._draws(partition_id, tree, node_rows).astype(
                            float
                        )
                        yield (tree, path), node_block.sums(
                            all_rows,
                            (weights, weights * node_block.values),
                            len(bins.features),
                        )

        def select_split(histogram: np.ndarray) -> tuple:
            totals = bins.totals(histogram)
            right_sums = bins.sums_to_the_right(histogram)
            gains = self.rule.gains(totals, right_sums)
            cell = int(find_best_cells(gains))
            return (
                *totals.tolist(),
                cell,
                float(gains[cell]),
                float(right_sums[0, cell]),
            )

        return sorted(
            blocks.mapPartitionsWithIndex(compute_histograms)
            .reduceByKey(np.add)
            .mapValues(select_split)
            .collect()
        )

    def _draws(self, partition_id: int, tree: int, rows: np.ndarray) -> np.ndarray:
        """Return a tree's bootstrap weights for ``rows``, derived from a SplitMix64 hash of their block positions."""
        (salt,) = np.random.SeedSequence(
            [self.seed, tree, partition_id]
        ).generate_state(1, np.uint64)
        hashes = rows.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + salt
        for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            hashes ^= hashes >> shift
            hashes *= np.uint64(multiplier)
        return _POISSON_LOOKUP.take((hashes >> 48).view(np.int64))


def _copies(small_nodes: dict[tuple[int, Path], float]) -> list[tuple[Path, list[int]]]:
    """Return ``(path, trees)`` for each copy of a node's rows to shuffle, largest workload first."""
    trees_by_path = defaultdict(list)
    for tree, path in small_nodes:
        trees_by_path[path].append(tree)
    copies = [
        (path, trees[offset : offset + _TREES_PER_COPY])
        for path, trees in trees_by_path.items()
        for offset in range(0, len(trees), _TREES_PER_COPY)
    ]
    return sorted(
        copies, key=lambda copy: -sum(small_nodes[tree, copy[0]] for tree in copy[1])
    )


def _unpack_training_data(chunks: pa.Table) -> tuple[np.ndarray, ...]:
    """Deserialize a copy's chunks into row-major cells, column-major cells, labels and per-tree bootstrap weights."""
    sorted_chunks = chunks.sort_by("partition").to_pylist()
    parts = (
        pickle.loads(pa.decompress(chunk["lines"], chunk["size"], "zstd"))
        for chunk in sorted_chunks
    )
    cells, labels, weights = (np.concatenate(arrays, axis=-1) for arrays in zip(*parts))
    return np.ascontiguousarray(cells.T), cells, labels, weights
