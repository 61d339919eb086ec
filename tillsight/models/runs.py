"""Speculative runs of boosted trees, built from an outline and then validated in one pass over all rows and inputs.

Rows that reach the same leaf in every tree form a group whose residuals all change by the same amount. Tasks therefore
aggregate each row once, by group and cell, and derive the histogram of every node of every tree from those sums.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from tillsight.models.blocks import Block, NodeRouter
from tillsight.models.outline import Outline
from tillsight.models.splits import Leaves, Path, SplitRule, find_best_cells, children

# Maximum number of (group, cell) sums that a task holds in memory.
_MAX_GROUPED_SUMS = 2**21


class Tree(NamedTuple):
    """The row count and residual sum of every node, root first, and the split cell and gain of each internal node."""

    totals: dict[Path, np.ndarray]
    splits: dict[Path, tuple[int, float]]

    def counts(self) -> dict[Path, float]:
        return {path: count for path, (count, _) in self.totals.items()}

    def values(self, learning_rate: float) -> dict[Path, float]:
        return {
            path: learning_rate * total / max(count, 1)
            for path, (count, total) in self.totals.items()
        }

    def leaves(self, learning_rate: float) -> Leaves:
        return {
            path: value
            for path, value in self.values(learning_rate).items()
            if path not in self.splits
        }


class _SpeculativeSplits(NamedTuple):
    """A speculative tree's splits: ``cells`` maps each candidate node to its best allowed cell, or None if unsplit."""

    cells: dict[Path, int | None]
    is_allowed: np.ndarray
    leaves: Leaves


class SpeculativeRun(NamedTuple):
    """The splits of consecutive speculative trees, and the group ID of each combination in their outline."""

    rule: SplitRule
    claims: list[_SpeculativeSplits]
    groups: np.ndarray

    def sums(self, slices: Iterable[Block]) -> Iterator[np.ndarray]:
        """Yield each node's per-cell counts and residual sums after the preceding trees, or nothing for empty input."""
        bins, group_sums = self.rule.bins, None
        representatives = np.unique(self.groups, return_index=True)[1]
        cell_count = len(bins.features)
        for block in slices:
            inputs, combinations, codes = block.bundles[0]
            if group_sums is None:
                group_sums = np.zeros(len(representatives) * cell_count, complex)
            router = NodeRouter(block, bins)
            offsets = self.groups.take(codes).astype(np.intp) * cell_count
            row_stats = 1 + 1j * block.values
            for position in range(bins.input_count):
                np.add.at(group_sums, offsets + router.cells(position), row_stats)
        if group_sums is not None:
            masks, predictions = self._routes(
                NodeRouter(
                    Block.of_combinations(inputs, combinations[:, representatives]),
                    bins,
                )
            )
            counts, totals = np.stack([group_sums.real, group_sums.imag]).reshape(
                2, -1, cell_count
            )
            yield np.stack(
                [masks @ counts, masks @ totals - (masks * predictions) @ counts],
                axis=1,
            )

    def confirmed(self, histograms: np.ndarray) -> int:
        """Count the leading trees whose splits all match the best splits in the full-data ``histograms``."""
        bins = self.rule.bins
        stacked = histograms.swapaxes(0, 1)
        gains = iter(
            self.rule.gains(bins.totals(stacked), bins.sums_to_the_right(stacked))
        )
        for tree_index, splits in enumerate(self.claims):
            if any(
                _find_best_cell(next(gains) * splits.is_allowed) != cell
                for cell in splits.cells.values()
            ):
                return tree_index
        return len(self.claims)

    def _routes(self, router: NodeRouter) -> tuple[np.ndarray, np.ndarray]:
        """Return two node-by-group matrices: node membership, and the cumulative prediction of the preceding trees."""
        masks = []
        predictions = []
        cumulative = np.zeros(len(router.block.values))
        for cells, _, leaves in self.claims:
            masks += map(router.reaches, cells)
            predictions += [cumulative] * len(cells)
            cumulative = cumulative + np.take(
                list(leaves.values()), router.leaf_numbers(list(leaves))
            )
        return np.array(masks, float), np.array(predictions)


def build_speculative_run(
    outline: Outline,
    rule: SplitRule,
    cell_masks: Iterable[np.ndarray],
    max_depth: int,
    learning_rate: float,
    max_sums: int,
) -> tuple[list[Tree], SpeculativeRun]:
    """Build one tree per mask of allowed cells, stopping before ``max_sums`` or ``_MAX_GROUPED_SUMS`` is exceeded."""
    outline = outline.copy()
    trees = []
    speculative_splits = []
    node_count = 0
    groups = np.zeros(outline.size, np.intp)
    cell_count = len(rule.bins.features)
    for is_allowed in cell_masks:
        tree, cells = _draft(outline, rule, is_allowed, max_depth)
        leaves = tree.leaves(learning_rate)
        node_count = node_count + len(cells)
        group_keys, refined_groups = np.unique(
            groups * len(leaves) + outline.leaf_numbers(leaves), return_inverse=True
        )
        if (
            node_count * cell_count > max_sums
            or len(group_keys) * max(cell_count, node_count) > _MAX_GROUPED_SUMS
        ):
            break
        groups = refined_groups
        trees.append(tree)
        speculative_splits.append(_SpeculativeSplits(cells, is_allowed, leaves))
        outline.subtract(leaves, tree.counts())
    return trees, SpeculativeRun(
        rule, speculative_splits, groups.astype(np.min_scalar_type(groups.max()))
    )


def _draft(
    outline: Outline, rule: SplitRule, is_allowed: np.ndarray, max_depth: int
) -> tuple[Tree, dict]:
    """Greedily build a tree on the outline's inputs. Return it with the cell selected for each candidate node."""
    tree, cells, level = Tree({}, {}), {}, [()]
    for _ in range(max_depth):
        parents, level = level, []
        for path in parents:
            tree.totals[path], histogram = outline.sums(path)
            right_sums = rule.bins.sums_to_the_right(histogram)
            gains = rule.gains(tree.totals[path], right_sums) * is_allowed
            cells[path] = cell = _find_best_cell(gains)
            if cell is not None:
                tree.splits[path] = cell, gains[cell]
                left, right = children(path, cell)
                tree.totals[right] = right_sums[:, cell]
                tree.totals[left] = tree.totals[path] - right_sums[:, cell]
                level += [left, right]
    return tree, cells


def _find_best_cell(gains: np.ndarray) -> int | None:
    return int(find_best_cells(gains)) if gains.any() else None
