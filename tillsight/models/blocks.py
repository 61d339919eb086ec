"""Binned training rows stored as an RDD of NumPy blocks, used to build per-node histograms.

Tree training makes hundreds of small passes. These use the RDD API because planning and compiling a query for each
would take longer than the pass itself.
"""

import pickle
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.models.splits import Bins, Path, children
from tillsight.runtime import ensure_shared_folder

_LINES_PER_COMBINATION = 128
_MAX_COMBINATIONS = 8_192
_MAX_PAIRS = 2**22
_CHUNKS_PER_BATCH = 4
# Routing scans its arrays many times, and at this size they fit in the CPU cache.
_LINES_PER_SLICE = 2**16


class Bundle(NamedTuple):
    """Features aggregated together: ``cells`` holds the observed bin combinations, and ``codes`` indexes them per row."""

    inputs: tuple[int, ...]
    cells: np.ndarray
    codes: np.ndarray

    @property
    def size(self) -> int:
        return self.cells.shape[1]

    def joined(self, other: "Bundle") -> "Bundle":
        pairs, codes = _factorize(self.codes.astype(np.intp) * other.size + other.codes)
        cells = np.vstack(
            [self.cells[:, pairs // other.size], other.cells[:, pairs % other.size]]
        )
        return Bundle(self.inputs + other.inputs, np.ascontiguousarray(cells), codes)


class Block(NamedTuple):
    """The rows of one partition: bundled features, target values and optional row hashes.

    Blocks and bundles are stored as plain tuples because this package may not be installed on the executors.
    """

    bundles: list[tuple]
    values: np.ndarray
    hashes: np.ndarray | None = None

    @classmethod
    def of_combinations(cls, inputs: tuple[int, ...], cells: np.ndarray) -> "Block":
        """Create a block with one row per bin combination of a bundle."""
        return cls(
            [(inputs, cells, np.arange(cells.shape[1]))], np.zeros(cells.shape[1])
        )

    @classmethod
    def of_slices(cls, slices: Sequence["Block"]) -> "Block":
        """Concatenate ``slices`` back into a single block."""
        bundles, values, hashes = zip(*slices)
        merged_bundles = [
            (*parts[0][:2], np.concatenate([codes for *_, codes in parts]))
            for parts in zip(*bundles)
        ]
        return cls(
            merged_bundles,
            np.concatenate(values),
            None if hashes[0] is None else np.concatenate(hashes),
        )

    def sums(
        self, rows: np.ndarray, weights: Sequence[np.ndarray | None], num_bins: int
    ) -> np.ndarray:
        """Build a histogram per ``weights`` entry over the sorted indices ``rows``. A ``None`` entry counts rows."""
        histograms = np.zeros((len(weights), num_bins))
        for _, cells, codes in self.bundles:
            codes, bundle_weights = (
                codes if len(rows) == len(codes) else codes.take(rows)
            ).astype(np.intp), weights
            if len(rows) > cells.shape[1]:
                bundle_weights = [
                    np.bincount(codes, weight, cells.shape[1]) for weight in weights
                ]
            else:
                cells = cells.take(codes, axis=1)
            for histogram, weight in zip(histograms, bundle_weights):
                histogram += np.bincount(
                    cells.ravel(),
                    None if weight is None else np.tile(weight, len(cells)),
                    num_bins,
                )
        return histograms

    def slices(self) -> Iterator["Block"]:
        """Yield consecutive row ranges as blocks that share this block's bin combinations."""
        for start in range(0, len(self.values), _LINES_PER_SLICE):
            rows = slice(start, start + _LINES_PER_SLICE)
            bundles = [
                (inputs, cells, codes[rows]) for inputs, cells, codes in self.bundles
            ]
            yield Block(
                bundles,
                self.values[rows],
                None if self.hashes is None else self.hashes[rows],
            )

    def led_by(
        self, inputs: tuple[int, ...], combinations: np.ndarray, bins: Bins
    ) -> "Block":
        """Rebundle the features, leading with the ``combinations`` from ``build_leading_bundle`` over all blocks."""
        cells = NodeRouter(self, bins).columns(range(bins.input_count))
        num_combinations = combinations.shape[1]
        leading = build_leading_bundle(
            inputs, np.hstack([combinations, cells[list(inputs)]]), num_combinations
        )
        bundles = [
            leading._replace(codes=leading.codes[num_combinations:]),
            *_bundle_features(cells, without=inputs),
        ]
        return self._replace(bundles=list(map(tuple, bundles)))


class NodeRouter:
    """Routes the rows of a block, or the subset given by ``rows``, to tree nodes.

    Each feature is decoded lazily and cached.
    """

    def __init__(self, block: Block, bins: Bins, rows: np.ndarray | None = None):
        self.block = block
        self._bins = bins
        self._rows = rows
        self._decoded = {}
        self._coded = {
            i: (feature_cells, codes)
            for inputs, cells, codes in block.bundles
            for i, feature_cells in zip(inputs, cells)
        }

    def cells(self, position: int) -> np.ndarray:
        """Return each row's bin index for the feature at ``position``."""
        if position not in self._decoded:
            feature_cells, codes = self._coded[position]
            self._decoded[position] = feature_cells.take(
                codes if self._rows is None else codes.take(self._rows), mode="wrap"
            )
        return self._decoded[position]

    def columns(self, inputs: Iterable[int]) -> np.ndarray:
        return np.stack([self.cells(position) for position in inputs])

    def can_follow(self, split_bin: int) -> bool:
        """Return whether the block contains the feature needed to evaluate a split at ``split_bin``."""
        return self._bins.inputs[split_bin] in self._coded

    def goes_right(self, split_bin: int) -> np.ndarray:
        return self._bins.goes_right(
            self.cells(self._bins.inputs[split_bin]), split_bin
        )

    def reaches(self, path: Path) -> np.ndarray:
        node_mask = np.ones(
            len(self.block.values if self._rows is None else self._rows), bool
        )
        for split_bin, is_right in path:
            right_mask = self.goes_right(split_bin)
            node_mask &= right_mask if is_right else ~right_mask
        return node_mask

    def leaf_numbers(self, leaves: Sequence[Path]) -> np.ndarray:
        """Return each row's leaf index, given all ``leaves`` of a tree. Each split is evaluated once."""
        leaf_indices = dict(
            zip(leaves, np.arange(len(leaves), dtype=np.min_scalar_type(-len(leaves))))
        )
        for depth in range(max(map(len, leaves)), 0, -1):
            for parent, split_bin in {
                (path[:-1], path[-1][0]) for path in leaf_indices if len(path) == depth
            }:
                left, right = map(leaf_indices.pop, children(parent, split_bin))
                leaf_indices[parent] = left + self.goes_right(split_bin).view(
                    np.int8
                ) * (right - left)
        return leaf_indices[()]


def binned_blocks(
    compact_df: DataFrame,
    label: str,
    bins: Bins,
    num_partitions: int,
    start: float = 0.0,
    hashed: bool = False,
) -> RDD:
    """Convert ``Encoder.compact`` rows to one ``Block`` tuple per partition. Values are the labels minus ``start``."""

    def serialize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = bins.cells(
                batch["features"].flatten().to_numpy().reshape(batch.num_rows, -1)
            )
            arrays = [cells, batch[label].to_numpy() - start]
            arrays += [batch["_hash"].to_numpy().view(np.uint64)] if hashed else []
            num_chunks = min(num_partitions, _CHUNKS_PER_BATCH, batch.num_rows)
            chunks = [
                pickle.dumps([array[..., offset::num_chunks] for array in arrays])
                for offset in range(num_chunks)
            ]
            yield pa.record_batch({"piece": chunks})

    def build_block(rows: Iterable) -> Iterator[tuple]:
        # Sort the chunks: shuffle order is nondeterministic, and sampling by position needs a stable order.
        if chunks := [
            pickle.loads(chunk) for chunk in sorted(row.piece for row in rows)
        ]:
            cells, *other_fields = (
                np.concatenate(arrays, axis=-1) for arrays in zip(*chunks)
            )
            chunks.clear()
            yield list(map(tuple, _bundle_features(cells))), *other_fields

    ensure_shared_folder(compact_df.sparkSession)
    input_df = (
        compact_df.withColumn("_hash", F.xxhash64("features", label))
        if hashed
        else compact_df
    )
    return (
        input_df.mapInArrow(serialize_batches, "piece binary")
        .repartition(num_partitions)
        .rdd.mapPartitions(build_block)
    )


def build_leading_bundle(
    inputs: Sequence[int], cells: np.ndarray, limit: int
) -> Bundle:
    """Bundle the first feature with as many subsequent ones as fit within ``limit`` combinations, which are sorted."""
    single_bundles = map(_single_feature_bundle, inputs, cells)
    bundle = next(single_bundles)
    for other in single_bundles:
        if (
            bundle.size * other.size > _MAX_PAIRS
            or (merged := bundle.joined(other)).size > limit
        ):
            break
        bundle = merged
    return bundle


def _single_feature_bundle(position: int, cells: np.ndarray) -> Bundle:
    unique_cells, codes = _factorize(cells)
    return Bundle((position,), unique_cells[None].astype(cells.dtype), codes)


def _bundle_features(cells: np.ndarray, without: Sequence[int] = ()) -> list[Bundle]:
    """Greedily add each feature to the bundle it grows least, keeping the combination count well below the row count."""
    limit = min(cells.shape[1] // _LINES_PER_COMBINATION, _MAX_COMBINATIONS)
    bundles = []
    for single in (
        _single_feature_bundle(position, feature_cells)
        for position, feature_cells in enumerate(cells)
        if position not in without
    ):
        candidates = {
            i: bundle.joined(single)
            for i, bundle in enumerate(bundles)
            if bundle.size * single.size <= _MAX_PAIRS
        }
        if eligible := [i for i, merged in candidates.items() if merged.size <= limit]:
            best = min(eligible, key=lambda i: candidates[i].size / bundles[i].size)
            bundles[best] = candidates[best]
        else:
            bundles.append(single)
    return bundles


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode small non-negative integers, returning the distinct values and each key's code."""
    is_present = np.bincount(keys) > 0
    codes = is_present.cumsum() - 1
    return np.flatnonzero(is_present), codes.astype(np.min_scalar_type(codes[-1])).take(
        keys
    )
