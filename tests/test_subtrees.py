"""Growing a subtree within a single task avoids unnecessary reads."""

import numpy as np

from tillsight.models.splits import Bins, SplitRule
from tillsight.models.subtrees import Subtree
from tillsight.operators.encoding import Encoder, Fills

BINS = Bins(Encoder(Fills({"x": 0.0}, {}), {}), [np.arange(99) + 0.5])


def make_subtree(values, labels) -> Subtree:
    binned_columns = BINS.cells(np.array(values, float)[:, None])
    sample_weights = np.ones(len(labels), np.uint8)
    return Subtree(
        binned_columns.T.copy(),
        binned_columns,
        np.array(labels, float),
        sample_weights,
        SplitRule(BINS, 2, 1, 1.0),
    )


def count_rows_read(tree: Subtree, field: str, depth: int) -> int:
    read_sizes = []

    class CountingArray(np.ndarray):
        def take(self, indices, **kwargs):
            read_sizes.append(len(indices))
            return np.asarray(self).take(indices, **kwargs)

    tree._replace(**{field: getattr(tree, field).view(CountingArray)}).grow(1, depth)
    return sum(read_sizes)


def test_reads_full_rows_only_for_root_and_smaller_children():
    assert (
        count_rows_read(make_subtree(range(96), range(96)), "cells", depth=3)
        == 96 + 48 + 48
    )


def test_only_non_empty_bins_are_split_candidates(monkeypatch):
    candidate_counts = []
    original_gains = SplitRule.gains
    monkeypatch.setattr(
        SplitRule,
        "gains",
        lambda *args: candidate_counts.append(args[2][0].size) or original_gains(*args),
    )
    nodes = make_subtree([3, 3, 40, 90], [0, 0, 1, 9]).grow(1, 1)
    assert (nodes.cells[0], candidate_counts) == (40, [3])


def test_purity_check_scans_all_labels_only_if_first_and_last_match():
    assert (
        count_rows_read(make_subtree(range(96), range(96)), "labels", depth=1) == 96 + 2
    )
    assert len(make_subtree(range(3), [0.1, 5, 0.1]).grow(1, 2).numbers) == 5
    assert make_subtree(range(3), [0.1] * 3).grow(1, 2).means.tolist() == [0.1]
