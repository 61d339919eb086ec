"""Binned training rows and their residuals, cached on the executors and aggregated into per-node histograms."""

import gc
import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import takewhile
from typing import TypeVar

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from tillsight.models.blocks import (
    Block,
    NodeRouter,
    binned_blocks,
    build_leading_bundle,
)
from tillsight.models.outline import Outline
from tillsight.models.runs import SpeculativeRun
from tillsight.models.splits import Bins, Leaves, Path
from tillsight.runtime import choose_partition_count

T = TypeVar("T")

# Below this minimum row count, task startup takes longer than the aggregation itself.
_MIN_LINES_PER_TASK = 350_000
_MAX_LINES_PER_TASK = 1_500_000
# Limits on the tasks and sums collected directly to the driver. Larger results are merged on the executors first.
_DIRECT_MERGE_TASKS, _DIRECT_SUMS = 4, 50_000
_HISTOGRAMS_PER_MERGE = 128
_TREES_PER_UPDATE, _UPDATES_PER_CHECKPOINT = 6, 16
_LINES_PER_OUTLINED_SUM = 32
_MAX_OUTLINED_SUMS = 2**16
# A task allocates far fewer objects than this, while a worker's imported modules hold more.
_MAX_COLLECTED_OBJECTS = 20_000


def tasks_per_pass(spark: SparkSession, line_count: int) -> int:
    """Return the number of tasks to use for a pass over ``line_count`` rows."""
    return choose_partition_count(
        spark, line_count, _MIN_LINES_PER_TASK, _MAX_LINES_PER_TASK
    )


class Residuals:
    """Residuals of the trees fitted so far. Checkpoints limit the rounds to recompute after an executor is lost.

    Each tree subsamples its own ``fraction`` of the rows. Cores are divided among ``num_fits`` concurrent fits.
    """

    def __init__(
        self,
        df: DataFrame,
        label: str,
        start: float,
        bins: Bins,
        line_count: int,
        fraction: float,
        num_fits: int = 1,
    ):
        spark = df.sparkSession
        num_tasks = tasks_per_pass(spark, line_count)
        self._bins = bins
        self._fraction = fraction
        self._pending = []
        self._updates = 0
        self._cached = []
        self.line_count = line_count
        self.cores = min(
            num_tasks, max(1, spark.sparkContext.defaultParallelism // num_fits)
        )
        self.outlined = ()
        self._combinations = None
        self._next_salt = None
        self._outline = None
        # Pickle the task closure once, since serializing it is a significant part of a small pass.
        self._summing = cloudpickle.dumps(
            lambda *args: _compute_task_histograms(bins, fraction, *args)
        )
        # Every pass waits for its last task, so use a multiple of the core count to run full waves.
        self._tasks = self.cores * max(
            1, round(line_count / _MAX_LINES_PER_TASK / self.cores)
        )
        blocks = binned_blocks(df, label, bins, self._tasks, start, hashed=fraction < 1)
        self._keep(blocks.flatMap(lambda block: _stored(Block(*block).slices())))

    def subtract(self, leaves: Leaves) -> None:
        """Queue a tree's leaf values to be subtracted from the residuals."""
        self._pending = [*self._pending, leaves]

    def measure(self, paths: Sequence[Path], salt: int) -> np.ndarray:
        """Compute each node's histogram of row counts and residual sums over the rows sampled with ``salt``."""
        self._update()
        pickled_func = self._summing
        args = (self._pending, paths, salt, self._next_salt)
        # The sums of an approximate outline take half as many bytes.
        is_exact = self._fraction >= 1
        outline_size = (
            0
            if self._next_salt is None
            else self._combinations.shape[1] // (1 if is_exact else 2)
        )
        size = len(paths) * len(self._bins.features) + outline_size
        histograms, *packed_outline = self._gather(
            lambda records: pickle.loads(pickled_func)(*args, records),
            _merge_partial_histograms,
            size,
        )
        if packed_outline:
            self._outline = Outline(
                self.outlined,
                self._combinations,
                _unpack_histograms(*packed_outline)[0],
                self._bins,
                is_exact,
            )
            self._next_salt = None
        return _unpack_histograms(histograms)

    def confirm(self, run: SpeculativeRun) -> int:
        """Validate a speculative run against all rows and return the number of leading trees that are correct.

        Histograms are merged and checked on the executors, so only the count is sent to the driver.
        """
        self._update()
        bins, trees = self._bins, self._pending

        def compute_histograms(records: Iterable) -> Iterator[tuple[bytes, ...]]:
            return (
                (_pack_histograms(sums),)
                for sums in run.sums(
                    _update_residuals(trees, _restore_blocks(records), bins)
                )
            )

        merged_rdd = self._results(
            compute_histograms, _merge_partial_histograms, math.inf
        )
        (count,) = merged_rdd.map(
            lambda packed: run.confirmed(_unpack_histograms(*packed))
        ).collect()
        self.release(keep=1)
        return count

    def focus(self, inputs: Sequence[int]) -> None:
        """Base later outlines on the longest prefix of ``inputs`` whose distinct combinations fit the size limit."""
        bins = self._bins
        limit = min(self.line_count // _LINES_PER_OUTLINED_SUM, _MAX_OUTLINED_SUMS)

        def merge_combinations(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
            if parts := list(parts):
                width = min(map(len, parts))
                yield build_leading_bundle(
                    inputs[:width], np.hstack([part[:width] for part in parts]), limit
                ).cells

        def find_combinations(records: Iterable) -> Iterator[np.ndarray]:
            return merge_combinations(
                NodeRouter(block, bins).columns(inputs)
                for block in _restore_blocks(records)
            )

        combinations = self._gather(find_combinations, merge_combinations, limit)
        outline_inputs = tuple(inputs[: len(combinations)])

        def rebundle_partition(records: Iterable) -> Iterator:
            if slices := list(_restore_blocks(records)):
                yield from _stored(
                    Block.of_slices(slices)
                    .led_by(outline_inputs, combinations, bins)
                    .slices()
                )

        if set(outline_inputs) != set(self.outlined):
            self.outlined, self._combinations = outline_inputs, combinations
            self._keep(self._cached[-1].mapPartitions(rebundle_partition))

    def request_outline(self, salt: int) -> None:
        """Make the next pass also build an outline of the rows sampled with ``salt``. Requires a prior ``focus``."""
        self._next_salt = salt if self.outlined else None

    def take_outline(self) -> Outline | None:
        """Return and clear the outline built since the last call, if any."""
        outline, self._outline = self._outline, None
        return outline

    def release(self, keep: int = 0) -> None:
        """Unpersist all but the latest ``keep`` cached RDDs."""
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()

    def _gather(
        self,
        map_func: Callable,
        merge_func: Callable[[Iterable[T]], Iterator[T]],
        size: int,
    ) -> T:
        """Run one pass and return the merged result. Each task produces about ``size`` sums."""
        (merged,) = merge_func(self._results(map_func, merge_func, size).collect())
        self.release(keep=1)
        return merged

    def _results(self, map_func: Callable, merge_func: Callable, size: float) -> RDD:
        """Map each partition, then tree-reduce on the executors until one result, or a few small ones, remain."""
        partial_rdd = self._cached[-1].mapPartitions(map_func)
        num_tasks = self._tasks
        while num_tasks > 1 and (
            num_tasks > _DIRECT_MERGE_TASKS or num_tasks * size > _DIRECT_SUMS
        ):
            num_tasks = math.ceil(num_tasks / _HISTOGRAMS_PER_MERGE)
            partial_rdd = partial_rdd.repartition(num_tasks).mapPartitions(merge_func)
        return partial_rdd

    def _update(self) -> None:
        """Make the next pass cache updated residuals if it would otherwise reapply too many pending trees."""
        if len(trees := self._pending) >= _TREES_PER_UPDATE:
            bins, self._pending = self._bins, []
            self._keep(
                self._cached[-1].mapPartitions(
                    lambda records: _stored(
                        _update_residuals(trees, _restore_blocks(records), bins)
                    )
                )
            )

    def _keep(self, blocks: RDD) -> None:
        self._cached.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
        if self._updates % _UPDATES_PER_CHECKPOINT == 0:
            blocks.checkpoint()
        self._updates += 1


def _stored(slices: Iterable[Block]) -> Iterator:
    """Yield a partition's records: a header with the combinations shared by all slices, then each slice's rows.

    This lets a task aggregate one slice while the next arrives, without holding them all in memory.
    """
    for index, (bundles, *other_fields) in enumerate(slices):
        if not index:
            yield [(inputs, cells) for inputs, cells, _ in bundles]
        yield [codes for *_, codes in bundles], *other_fields


def _restore_blocks(records: Iterable) -> Iterator[Block]:
    records = iter(records)
    header = next(records, None)
    for bundle_codes, *other_fields in records:
        yield Block(
            [
                (*combinations, codes)
                for combinations, codes in zip(header, bundle_codes)
            ],
            *other_fields,
        )


def _compute_task_histograms(
    bins: Bins,
    fraction: float,
    trees: Sequence[Leaves],
    paths: Sequence[Path],
    salt: int,
    next_salt: int | None,
    records: Iterable,
) -> Iterator[tuple[bytes, ...]]:
    """Compute one partition's histograms for the given nodes, plus its outline sums if ``next_salt`` is set."""
    _gc_freeze_imports()
    bundle_sums = []
    for block in _update_residuals(trees, _restore_blocks(records), bins):
        if not bundle_sums:
            bundle_sums = [
                np.zeros((len(paths), cells.shape[1]), complex)
                for _, cells, _ in block.bundles
            ]
            outline = np.zeros_like(bundle_sums[0][:1])
        router = NodeRouter(block, bins)
        row_stats = _sample_residuals(block, fraction, salt)
        for node_index, path in enumerate(paths):
            rows = np.flatnonzero(router.reaches(path)) if path else None
            node_stats = row_stats.take(rows) if path else row_stats
            for sums, (*_, codes) in zip(bundle_sums, block.bundles):
                np.add.at(
                    sums[node_index], codes.take(rows) if path else codes, node_stats
                )
        if next_salt is not None:
            np.add.at(
                outline[0],
                block.bundles[0][2],
                _sample_residuals(block, fraction, next_salt),
            )
    if bundle_sums:
        # A subsampled outline is only used for speculation, so single precision is sufficient.
        outline = outline.astype(np.complex64) if fraction < 1 else outline
        results = [
            _aggregate_by_cell(bundle_sums, block, len(bins.features)),
            *([] if next_salt is None else [outline]),
        ]
        yield tuple(
            _pack_histograms(np.stack([result.real, result.imag], axis=1))
            for result in results
        )


def _gc_freeze_imports() -> None:
    """Exclude imported modules from the post-task garbage collection, which can take longer than a small task."""
    if len(gc.get_objects()) > _MAX_COLLECTED_OBJECTS:
        gc.collect()
        gc.freeze()


def _sample_residuals(block: Block, fraction: float, salt: int) -> np.ndarray:
    """Return each row's count and residual (0 if not sampled) as one complex number, so both are summed at once."""
    row_stats = np.empty(len(block.values), complex)
    is_sampled = 1
    if fraction < 1:
        is_sampled = block.hashes * np.uint64(2 * salt + 1) < np.uint64(
            math.ceil(fraction * 2**53) << 11
        )
    row_stats.real = is_sampled
    np.multiply(row_stats.real, block.values, out=row_stats.imag)
    return row_stats


def _aggregate_by_cell(
    bundle_sums: Sequence[np.ndarray], block: Block, cell_count: int
) -> np.ndarray:
    """Roll up each node's sums per bundle combination into sums per cell."""
    cell_sums = np.zeros(len(bundle_sums[0]) * cell_count, complex)
    for sums, (_, cells, _) in zip(bundle_sums, block.bundles):
        nonempty = np.flatnonzero(sums.real > 0)
        nodes, combinations = np.divmod(nonempty, cells.shape[1])
        offsets = nodes * cell_count
        stats = sums.take(nonempty)
        for input_cells in cells:
            np.add.at(cell_sums, offsets + input_cells.take(combinations), stats)
    return cell_sums.reshape(-1, cell_count)


def _update_residuals(
    trees: Sequence[Leaves], slices: Iterable[Block], bins: Bins
) -> Iterator[Block]:
    """Yield a partition's slices with the predictions of ``trees`` subtracted from their residuals."""
    predictions = None
    for block in slices:
        inputs, cells, codes = block.bundles[0]
        if predictions is None:
            predictions, branches = _route_combinations(
                trees, NodeRouter(Block.of_combinations(inputs, cells), bins)
            )
        codes = codes.astype(np.intp)
        residuals = block.values - predictions.take(codes, mode="wrap")
        for branch_mask, leaves in branches:
            rows = np.flatnonzero(branch_mask.take(codes, mode="wrap"))
            residuals[rows] -= np.take(
                list(leaves.values()),
                NodeRouter(block, bins, rows).leaf_numbers(list(leaves)),
            )
        yield block._replace(values=residuals)


def _route_combinations(
    trees: Sequence[Leaves], router: NodeRouter
) -> tuple[np.ndarray, list[tuple[np.ndarray, Leaves]]]:
    """Route combinations instead of individual rows through ``trees``, as far as their inputs determine the path.

    Returns the summed leaf values per combination, and each unresolved branch with a mask of the combinations in it.
    """
    predictions = np.zeros(len(router.block.values))
    branches = []
    for leaves in trees:
        subtrees = defaultdict(dict)
        for path, value in leaves.items():
            prefix = tuple(takewhile(lambda step: router.can_follow(step[0]), path))
            subtrees[prefix][path[len(prefix) :]] = value
        subtree_ids = np.broadcast_to(
            router.leaf_numbers(list(subtrees)), predictions.shape
        )
        predictions += np.take(
            [subtree.get((), 0.0) for subtree in subtrees.values()], subtree_ids
        )
        branches += [
            (subtree_ids == i, subtree)
            for i, subtree in enumerate(subtrees.values())
            if () not in subtree
        ]
    return predictions, branches


def _merge_partial_histograms(
    parts: Iterable[tuple[bytes, ...]],
) -> Iterator[tuple[bytes, ...]]:
    """Yield the sum of the partial histograms, if any. Sorting makes rounding independent of arrival order."""
    if len(sorted_parts := sorted(parts)) > 1:
        sorted_parts = [tuple(map(_sum_packed_histograms, zip(*sorted_parts)))]
    yield from sorted_parts


def _sum_packed_histograms(parts: Sequence[bytes]) -> bytes:
    """Sum packed histograms and repack the result in their original precision."""
    *_, totals = pickle.loads(parts[0])
    return _pack_histograms(
        sum(map(_unpack_histograms, parts)).astype(totals.dtype, copy=False)
    )


def _pack_histograms(histograms: np.ndarray) -> bytes:
    """Serialize per-node counts and totals in a sparse format that omits the many empty cells."""
    counts, totals = histograms.swapaxes(0, 1)
    is_nonempty = counts > 0
    int_counts = counts[is_nonempty].astype(np.min_scalar_type(int(counts.max())))
    return pickle.dumps(
        (counts.shape, np.packbits(is_nonempty), int_counts, totals[is_nonempty])
    )


def _unpack_histograms(packed: bytes) -> np.ndarray:
    shape, bitmask, *stats = pickle.loads(packed)
    histograms = np.zeros((2, math.prod(shape)))
    histograms[:, np.flatnonzero(np.unpackbits(bitmask))] = stats
    return histograms.reshape(2, *shape).swapaxes(0, 1)
