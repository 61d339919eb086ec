"""Candidate splits for histogram-based regression trees, and their gains."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np

from tillsight.operators.encoding import Encoder

# Root-to-node path: each ancestor's split bin, and whether the path takes its right branch.
Path = tuple[tuple[int, bool], ...]
Leaves = dict[Path, float]

_TIE, _NOISE = 1e-9, 1e-12


def children(path: Path, split_bin: int) -> tuple[Path, Path]:
    """Return the paths of the left and right children of a node that splits at ``split_bin``."""
    return (*path, (split_bin, False)), (*path, (split_bin, True))


def path_to_node_id(path: Path) -> int:
    return reduce(lambda node_id, step: 2 * node_id + step[1], path, 1)


def find_best_cells(gains: np.ndarray) -> np.ndarray:
    """Return the first bin along the last axis with the maximum gain, within floating-point tolerance."""
    return (gains >= gains.max(axis=-1, keepdims=True) * (1 - _TIE)).argmax(axis=-1)


class Bins:
    """Assigns a global bin index (a "cell") to each numeric bin and each category.

    A numeric split sends higher bins to the right; a categorical split sends the matching category to the right.
    """

    # The annotation is quoted so that tasks do not receive the encoder's code and import MLlib for it.
    def __init__(self, encoder: "Encoder", thresholds: Sequence[np.ndarray]):
        sizes = [len(edges) + 1 for edges in thresholds]
        indicators = np.arange(len(sizes), len(encoder.feature_names))
        self._edges = thresholds
        self._starts = np.cumsum([0, *sizes])
        self.features = np.concatenate(
            [np.repeat(np.arange(len(sizes)), sizes), indicators]
        ).astype(int)
        self.thresholds = np.concatenate(
            [*(np.append(edges, np.inf) for edges in thresholds), indicators * 0 + 0.5]
        )
        self.inputs = np.array(encoder.feature_inputs)[self.features]
        self.input_count = len(encoder.inputs)

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Map ``Encoder.compact`` rows to bin indices, with shape (inputs, rows)."""
        numeric = [
            start + np.searchsorted(edges, x)
            for start, edges, x in zip(self._starts, self._edges, rows.T)
        ]
        categorical = rows.T[len(numeric) :] - len(numeric) + self._starts[-1]
        return np.array(
            [*numeric, *categorical], np.min_scalar_type(len(self.features))
        )

    def goes_right(
        self, row_bins: np.ndarray, split_bin: int | np.ndarray
    ) -> np.ndarray:
        """Return whether each row goes right, given its bin for the split's input. ``split_bin`` may vary by row."""
        if np.ndim(split_bin):
            is_numeric = split_bin < int(self._starts[-1])
            return (is_numeric & (row_bins > split_bin)) | (
                ~is_numeric & (row_bins == split_bin)
            )
        return (
            row_bins > split_bin
            if split_bin < self._starts[-1]
            else row_bins == split_bin
        )

    def totals(self, histogram: np.ndarray) -> np.ndarray:
        """Return the totals over all rows from per-bin sums along the last axis.

        Each row falls into exactly one bin of the first input, so only those bins are summed.
        """
        return histogram[..., : np.count_nonzero(self.inputs == 0)].sum(axis=-1)

    def sums_to_the_right(self, histogram: np.ndarray) -> np.ndarray:
        """Return the right child's sums for a split at each bin, from per-bin sums along the last axis."""
        num_numeric = self._starts[-1]
        cumulative = histogram[..., :num_numeric].cumsum(axis=-1)
        last_bins = self._starts[self.inputs[:num_numeric] + 1] - 1
        return np.concatenate(
            [
                cumulative.take(last_bins, axis=-1) - cumulative,
                histogram[..., num_numeric:],
            ],
            axis=-1,
        )


class SplitRule(NamedTuple):
    """Constraints on valid splits. ``scale`` is the typical label magnitude, used to detect floating-point noise."""

    bins: Bins
    min_lines_to_split: int
    min_lines_per_leaf: int
    scale: float

    def gains(self, totals: np.ndarray, right_sums: np.ndarray) -> np.ndarray:
        """Return the squared error reduction for each node and split bin, or 0 where the split is invalid."""
        (count, total), (right_count, right_total) = totals[..., None], right_sums
        left_count = count - right_count
        mean_diff = right_total / np.maximum(right_count, 1) - (
            total - right_total
        ) / np.maximum(left_count, 1)
        has_min_rows = np.minimum(left_count, right_count) >= max(
            1, self.min_lines_per_leaf
        )
        is_valid = (
            has_min_rows
            & (count >= self.min_lines_to_split)
            & (np.abs(mean_diff) > _NOISE * self.scale)
        )
        return is_valid * left_count * right_count / np.maximum(count, 1) * mean_diff**2
