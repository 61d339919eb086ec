"""A fixed-budget summary of the residuals, used to speculate on the next tree's splits before Spark verifies them."""

import math
from collections.abc import Mapping

import numpy as np

from tillsight.models.blocks import Block, NodeRouter
from tillsight.models.splits import Bins, Leaves, Path


class Outline:
    """Row counts and residual sums for each combination of ``cells`` observed in a small subset of ``inputs``.

    Splits on any other input cannot be evaluated, so both children are assumed to have the same distribution.
    ``is_exact`` is true if the outline covers all rows and has never used this approximation.
    """

    def __init__(
        self,
        inputs: tuple[int, ...],
        cells: np.ndarray,
        sums: np.ndarray,
        bins: Bins,
        is_exact: bool,
    ):
        self._router = NodeRouter(Block.of_combinations(inputs, cells), bins)
        self._sums = sums
        self._bins = bins
        self.inputs = inputs
        self._cells = cells
        self.size = cells.shape[1]
        self.is_exact = is_exact

    def copy(self) -> "Outline":
        return Outline(
            self.inputs, self._cells, self._sums.copy(), self._bins, self.is_exact
        )

    def can_follow(self, leaves: Leaves) -> bool:
        """Return whether a tree splits only on inputs covered by the outline."""
        return all(self._router.can_follow(cell) for path in leaves for cell, _ in path)

    def leaf_numbers(self, leaves: Leaves) -> np.ndarray:
        """Return the leaf index of each combination. The tree must satisfy ``can_follow``."""
        return self._router.leaf_numbers(list(leaves))

    def sums(self, path: Path) -> tuple[np.ndarray, np.ndarray]:
        """Return a node's row count and residual sum, both in total and per cell."""
        rows = self._rows(path)
        node_sums = self._sums.take(rows, axis=1)
        return node_sums.sum(axis=1), self._router.block.sums(
            rows, node_sums, len(self._bins.features)
        )

    def subtract(self, leaves: Leaves, counts: Mapping[Path, float]) -> None:
        """Subtract a tree's leaf values from the residuals. ``counts`` maps each of its nodes to a row count."""
        row_counts, residuals = self._sums
        self.is_exact &= self.can_follow(leaves)
        for path, value in leaves.items():
            uncovered_depths = (
                depth
                for depth, (cell, _) in enumerate(path)
                if not self._router.can_follow(cell)
            )
            fraction = math.prod(
                counts[path[: n + 1]] / counts[path[:n]] for n in uncovered_depths
            )
            rows = self._rows(path)
            residuals[rows] -= fraction * value * row_counts[rows]

    def _rows(self, path: Path) -> np.ndarray:
        return np.flatnonzero(
            self._router.reaches(
                tuple(step for step in path if self._router.can_follow(step[0]))
            )
        )
