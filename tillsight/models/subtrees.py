"""Grow the subtree below a node locally, in the task that holds the node's rows."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillsight.models.splits import Bins, SplitRule, find_best_cells
from tillsight.models.trees import LEAF, NODE_SCHEMA

_SUMS_AT_ONCE, _LINES_AT_ONCE = 2**16, 2**12


class NodeBatch(NamedTuple):
    """A batch of tree nodes. Nodes with a positive gain split at their bin in ``cells``; the rest are leaves."""

    numbers: np.ndarray
    counts: np.ndarray
    means: np.ndarray
    cells: np.ndarray
    gains: np.ndarray

    def table(self, tree: int | np.ndarray, bins: Bins) -> pa.Table:
        features = np.where(self.gains > 0, bins.features[self.cells], LEAF)
        splits = [
            np.full(len(features), tree),
            self.numbers,
            features,
            bins.thresholds[self.cells],
        ]
        stats = [self.counts, self.means, self.gains, pa.nulls(len(features))]
        return pa.table([*splits, *stats], names=NODE_SCHEMA.names).cast(NODE_SCHEMA)


class _Frontier(NamedTuple):
    """Nodes at the same depth: their IDs, row counts, row indices grouped by node, and histograms."""

    numbers: np.ndarray
    sizes: np.ndarray
    rows: np.ndarray
    sums: np.ndarray

    def halves(self) -> list["_Frontier"]:
        middle = len(self.numbers) // 2
        parts = zip(
            (slice(middle), slice(middle, None)),
            np.split(self.rows, [self.sizes[:middle].sum()]),
        )
        return [
            _Frontier(self.numbers[half], self.sizes[half], rows, self.sums[:, half])
            for half, rows in parts
        ]


class Subtree(NamedTuple):
    """Training data for one node: each row's bin indices (``cells``), label and sample count (``draws``).

    ``columns`` holds the same bin indices in column-major order, because histograms read whole rows while a
    split reads a single input.
    """

    cells: np.ndarray
    columns: np.ndarray
    labels: np.ndarray
    draws: np.ndarray
    rule: SplitRule

    def grow(self, root_id: int, max_depth: int) -> NodeBatch:
        """Return node ``root_id`` and all its descendants. At least one row must have been sampled."""
        return NodeBatch(*map(np.concatenate, zip(*self._levels(root_id, max_depth))))

    def _levels(self, root_id: int, max_depth: int) -> Iterator[NodeBatch]:
        bins = self.rule.bins
        rows = np.flatnonzero(self.draws)
        sizes = np.array([len(rows)])
        stack = [_Frontier(np.array([root_id]), sizes, rows, self._sums(rows, sizes))]
        while stack:
            node_ids, sizes, rows, histograms = frontier = stack.pop()
            if len(node_ids) > 1 and histograms.size > _SUMS_AT_ONCE:
                stack += frontier.halves()
                continue
            remaining_depth = max_depth + 1 - int(node_ids[0]).bit_length()
            totals = bins.totals(histograms)
            right_sums = bins.sums_to_the_right(histograms)
            candidate_gains = self._gains(histograms[0], totals, right_sums)
            split_bins = find_best_cells(candidate_gains)
            node_idx = np.arange(len(node_ids))
            # Histogram subtraction adds rounding error, which must not split a node whose labels are all equal.
            first_labels, is_impure = self._compare_labels(rows, sizes)
            gains = np.where(
                is_impure & (remaining_depth > 0),
                candidate_gains[node_idx, split_bins],
                0,
            )
            yield NodeBatch(
                node_ids,
                totals[0],
                np.where(is_impure, totals[1] / totals[0], first_labels),
                split_bins,
                gains,
            )

            is_split = gains > 0
            right = right_sums[:, node_idx, split_bins]
            if remaining_depth == 1:
                for side, child_sums in enumerate((totals - right, right)):
                    count, total = child_sums[:, is_split]
                    yield NodeBatch(
                        2 * node_ids[is_split] + side,
                        count,
                        total / count,
                        split_bins[is_split],
                        0 * count,
                    )
            elif is_split.any():
                stack.append(
                    self._children(
                        frontier, is_split, split_bins, 2 * right[0] < totals[0]
                    )
                )

    def _gains(
        self, counts: np.ndarray, totals: np.ndarray, right_sums: np.ndarray
    ) -> np.ndarray:
        """Compute the gain at each non-empty bin. Empty bins add no split that an earlier bin does not cover."""
        gains = np.zeros(counts.size)
        nonempty = np.flatnonzero(counts > 0)
        node_totals = totals.take(nonempty // counts.shape[1], 1)
        right = right_sums.reshape(2, -1).take(nonempty, 1)
        gains[nonempty] = self.rule.gains(node_totals, right[..., None]).ravel()
        return gains.reshape(counts.shape)

    def _compare_labels(
        self, rows: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's first label and whether any other label differs.

        Checking the last label first usually avoids a full scan.
        """
        ends = sizes.cumsum()
        first_labels = self.labels.take(rows[ends - sizes])
        is_impure = first_labels != self.labels.take(rows[ends - 1])
        if (needs_scan := ~is_impure).any():
            scan_sizes = sizes[needs_scan]
            differs = self.labels.take(rows[needs_scan.repeat(sizes)]) != first_labels[
                needs_scan
            ].repeat(scan_sizes)
            is_impure[needs_scan] = np.logical_or.reduceat(
                differs, scan_sizes.cumsum() - scan_sizes
            )
        return first_labels, is_impure

    def _children(
        self,
        parents: _Frontier,
        is_split: np.ndarray,
        split_bins: np.ndarray,
        smaller_side: np.ndarray,
    ) -> _Frontier:
        """Build the next frontier: the smaller children (on ``smaller_side``), followed by their larger siblings.

        Only the smaller children's histograms are computed from rows; the rest use histogram subtraction.
        """
        (node_ids, sizes, rows, histograms), bins = parents, self.rule.bins
        row_bins = self.columns.take(
            rows + (bins.inputs[split_bins] * len(self.labels)).repeat(sizes)
        )
        in_smaller = bins.goes_right(
            row_bins, split_bins.astype(row_bins.dtype).repeat(sizes)
        ) == smaller_side.repeat(sizes)
        is_active = is_split.repeat(sizes)
        smaller = np.flatnonzero(is_active & in_smaller)
        larger = np.flatnonzero(is_active & ~in_smaller)
        rows = rows.take(np.concatenate([smaller, larger]))
        smaller_sizes = np.diff(np.searchsorted(smaller, sizes.cumsum()), prepend=0)[
            is_split
        ]
        smaller_histograms = self._sums(rows[: len(smaller)], smaller_sizes)
        smaller_ids = (2 * node_ids + smaller_side)[is_split]
        return _Frontier(
            np.concatenate([smaller_ids, smaller_ids ^ 1]),
            np.concatenate([smaller_sizes, sizes[is_split] - smaller_sizes]),
            rows,
            np.concatenate(
                [
                    smaller_histograms,
                    histograms.compress(is_split, axis=1) - smaller_histograms,
                ],
                axis=1,
            ),
        )

    def _sums(self, rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Build histograms of sample counts and weighted label sums per node and bin."""
        num_bins = len(self.rule.bins.features)
        histograms = np.zeros((2, len(sizes) * num_bins))
        row_offsets = (np.arange(len(sizes)) * num_bins).repeat(sizes)
        for start in range(0, len(rows), _LINES_AT_ONCE):
            batch = rows[start : start + _LINES_AT_ONCE]
            offsets = row_offsets[start : start + _LINES_AT_ONCE]
            flat_bins = (
                self.cells.take(batch, axis=0) + (offsets - offsets[0])[:, None]
            ).ravel()
            weights = self.draws.take(batch).astype(float)
            for total, terms in zip(
                histograms[:, offsets[0] : offsets[-1] + num_bins],
                (weights, weights * self.labels.take(batch)),
            ):
                total += np.bincount(
                    flat_bins, terms.repeat(self.cells.shape[1]), len(total)
                )
        return histograms.reshape(2, len(sizes), num_bins)
