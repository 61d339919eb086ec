"""Gradient boosting with squared-error loss. Each round fits a tree to residual histograms aggregated by Spark.

MLlib's booster is not used because it applies no shrinkage to the first tree, samples features per split and has
no minimum row count for splitting a node.

Growing a tree normally takes one pass per level. However, most splits use only a few features, so a pass also
builds a sketch (``_outline``) of residual sums per bin combination of those features. The next tree is drafted from
the sketch, and one pass computes the histograms of all its nodes over all rows and features. If drafts often miss,
the pass also speculatively computes histograms below the previous best splits. Final splits and values depend only
on these histograms, so a misprediction costs an extra pass but never changes the tree.

Without row subsampling, the sketch stays exact as long as the trees split only on its features. A speculative run
of several trees is then drafted, and the executors verify in one pass how many of them have the best splits across
all features.
"""

import json
from collections import Counter, deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.models.binning import compute_split_thresholds
from tillsight.models.residuals import Residuals
from tillsight.models.runs import Tree, build_speculative_run
from tillsight.models.splits import (
    Bins,
    Path,
    SplitRule,
    find_best_cells,
    children,
    path_to_node_id,
)
from tillsight.models.trees import LEAF, NODE_SCHEMA, Ensemble
from tillsight.operators.encoding import Encoder

# Speculative splits per node, by depth below the confirmed nodes, and the cap on total speculative histogram bins.
_SPECULATION_WIDTHS = (6, 2, 1)
_MAX_GUESSED_SUMS = 100_000
# Approximate probability that a node's best split repeats, and task startup cost in rows aggregated per core.
_CHANCE_OF_FAVOURITE = 0.3
_LINES_PER_START = 3_000_000
# Routing rows to a node costs about as much as aggregating this fraction of all rows.
_ROUTING_FRACTION = 0.03
# At these tree counts, the sketch switches to features with at least this share of the splits subject to speculation.
_TREES_BEFORE_FOCUS = (1, 4, 16, 64, 160)
_MIN_SHARE_OF_SPLITS = 0.02
# Without row subsampling, one sketch is reused for this many trees.
_TREES_PER_SKETCH = 8
# Weight of the latest tree in the exponential moving average of the draft miss rate.
_RECENCY_WEIGHT = 0.2
# A pass for a speculative run costs about as much as the passes for this many individual trees.
_MIN_TREES_PER_RUN = 3
# One split outside the sketch ends a run, so while runs are active, a feature qualifies after this many splits.
_SPLITS_TO_JOIN_RUNS = 2


class _TreeSample(NamedTuple):
    """The features excluded from a tree and the salt used to sample its rows."""

    withheld: np.ndarray
    salt: int


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted trees initialized at the target mean, with optional per-tree row and feature subsampling."""

    name: str = "boosting"
    trees: int = 300
    learning_rate: float = 0.05
    max_depth: int = 3
    min_lines_to_split: int = 5
    min_lines_per_leaf: int = 2
    line_fraction: float = 1.0
    feature_fraction: float = 1.0
    max_bins: int = 256
    seed: int = 42
    # Number of boosted models fitted concurrently. Determines the task count but does not affect the trees.
    fits_at_once: int = field(default=1, compare=False)

    def fit(
        self, train_df: DataFrame, label: str, encoder: Encoder, line_count: int
    ) -> Ensemble:
        """Fit the ensemble on imputed rows, which are binned once. Every category, however rare, is a split candidate."""
        bins = Bins(
            encoder,
            compute_split_thresholds(
                train_df, list(encoder.fills.medians), self.max_bins
            ),
        )
        base_score, label_scale = train_df.agg(
            F.avg(label), F.avg(F.abs(label))
        ).first()
        compact_df = encoder.compact(train_df, [label])
        residuals = Residuals(
            compact_df,
            label,
            base_score,
            bins,
            line_count,
            self.line_fraction,
            self.fits_at_once,
        )
        builder = _BoostedTreeBuilder(
            self,
            SplitRule(
                bins, self.min_lines_to_split, self.min_lines_per_leaf, label_scale
            ),
            residuals,
        )
        rng = np.random.default_rng(self.seed)
        feature_names = encoder.feature_names
        nodes = []

        def draw_sample() -> _TreeSample:
            excluded_features = rng.permutation(len(feature_names))[
                : round((1 - self.feature_fraction) * len(feature_names))
            ]
            return _TreeSample(np.sort(excluded_features), int(rng.integers(2**63)))

        samples = [draw_sample() for _ in range(self.trees + 1)]
        try:
            for tree_id, (excluded_features, _) in enumerate(samples[:-1], start=1):
                root, *descendants = builder.grow(
                    samples[tree_id - 1 : -1], next_salt=samples[tree_id].salt
                )
                if self.feature_fraction < 1:
                    root["withheld"] = json.dumps(
                        [feature_names[feature] for feature in excluded_features],
                        ensure_ascii=False,
                    )
                nodes += [{"tree": tree_id, **node} for node in (root, *descendants)]
        finally:
            residuals.release()
        return Ensemble(pa.Table.from_pylist(nodes, NODE_SCHEMA), base_score)


class _BoostedTreeBuilder:
    """Builds trees sequentially, caching the best splits of every evaluated node."""

    def __init__(self, settings: Boosting, split_rule: SplitRule, residuals: Residuals):
        self._settings = settings
        self._rule = split_rule
        self._bins = split_rule.bins
        self._residuals = residuals
        # Maps each node to the smaller child and its row count for each of the node's best splits.
        self._favourites: dict[Path, list[tuple[Path, float]]] = {}
        self._outline = None
        self._trees = 0
        self._uses = Counter()
        self._miss_rate = 1.0
        # Verified trees from the latest speculative run (None marks a rejected tree), and the next run's length.
        self._ahead: deque[Tree | None] = deque()
        self._run_length, self._offered = 0, set()

    def grow(self, samples: Sequence[_TreeSample], next_salt: int) -> list[dict]:
        """Build the tree for ``samples[0]``, subtract its leaf values from the residuals and return its nodes, root first."""
        self._prepare_outline(next_salt)
        totals, splits = tree = self._from_run(samples) or self._choose_splits(
            self._allowed(samples[0]), samples[0].salt
        )
        values = tree.values(self._settings.learning_rate)
        leaves = tree.leaves(self._settings.learning_rate)
        self._residuals.subtract(leaves)
        self._outline, self._trees = (
            self._residuals.take_outline() or self._outline,
            self._trees + 1,
        )
        if self._outline:
            self._outline.subtract(leaves, tree.counts())
            self._run_length = (
                self._run_length + 1
                if self._outline.can_follow(leaves)
                else self._run_length // 2
            )
        # Last-level splits only need to be predicted for speculative runs.
        speculation_depth = self._settings.max_depth - (
            self._settings.line_fraction < 1
        )
        self._uses.update(
            int(self._bins.inputs[splits[path][0]])
            for path in splits
            if len(path) < speculation_depth
        )

        def build_node_record(path: Path) -> dict:
            split_bin, gain = splits.get(path, (0, 0.0))
            return {
                "node": path_to_node_id(path),
                "feature": self._bins.features[split_bin] if path in splits else LEAF,
                "threshold": self._bins.thresholds[split_bin],
                "line_count": int(totals[path][0]),
                "value": values[path],
                "gain": gain,
            }

        return list(map(build_node_record, totals))

    def _prepare_outline(self, next_salt: int) -> None:
        """Ensure that this tree's first pass computes the sketch needed by the next tree."""
        use_runs = (
            self._settings.line_fraction >= 1 and self._run_length >= _MIN_TREES_PER_RUN
        )
        min_splits = min(
            _MIN_SHARE_OF_SPLITS * self._uses.total(),
            _SPLITS_TO_JOIN_RUNS if use_runs else np.inf,
        )
        top_features = [
            position
            for position, split_count in self._uses.most_common()
            if split_count >= min_splits
        ]
        if top_features and (
            self._trees in _TREES_BEFORE_FOCUS
            or (use_runs and not self._offered.issuperset(top_features))
        ):
            self._residuals.focus(top_features)
            self._offered.update(top_features)
        is_refresh_due = use_runs or self._trees % _TREES_PER_SKETCH == 0
        if (
            self._settings.line_fraction < 1
            or not self._outline
            or (is_refresh_due and not self._has_exact_outline())
        ):
            self._residuals.request_outline(next_salt)

    def _has_exact_outline(self) -> bool:
        return (
            bool(self._outline)
            and self._outline.is_exact
            and self._outline.inputs == self._residuals.outlined
        )

    def _allowed(self, sample: _TreeSample) -> np.ndarray:
        return ~np.isin(self._bins.features, sample.withheld)

    def _from_run(self, samples: Sequence[_TreeSample]) -> Tree | None:
        """Return the next verified speculative tree, if any. Start a new run if recent trees used only sketch features."""
        if (
            not self._ahead
            and self._run_length >= _MIN_TREES_PER_RUN
            and self._has_exact_outline()
        ):
            max_depth = self._settings.max_depth
            learning_rate = self._settings.learning_rate
            allowed_masks = map(self._allowed, samples[: self._run_length])
            trees, run = build_speculative_run(
                self._outline,
                self._rule,
                allowed_masks,
                max_depth,
                learning_rate,
                _MAX_GUESSED_SUMS,
            )
            if len(trees) < _MIN_TREES_PER_RUN:
                self._run_length = 0
                return None
            num_verified = self._residuals.confirm(run)
            self._ahead.extend(
                trees if num_verified == len(trees) else [*trees[:num_verified], None]
            )
            self._miss_rate *= (1 - _RECENCY_WEIGHT) ** num_verified
        return self._ahead.popleft() if self._ahead else None

    def _choose_splits(self, is_allowed: np.ndarray, salt: int) -> Tree:
        """Build the next tree level by level from newly computed histograms."""
        totals, splits, histograms, gains, level, drafts = {}, {}, {}, {}, [()], []
        while level and len(level[0]) < self._settings.max_depth:
            if missing := [path for path in level if path not in histograms]:
                smaller_siblings = [
                    min(pair, key=lambda path: totals[path][0])
                    for pair in zip(missing[::2], missing[1::2])
                ]
                self._outline = self._outline or self._residuals.take_outline()
                drafts.append(
                    [
                        child
                        for path in level
                        for child in self._draft(path, histograms, is_allowed)
                    ]
                )
                candidates = (
                    path
                    for path in (*drafts[-1], *self._guesses(level, is_allowed))
                    if path not in histograms
                )
                speculative_paths = list(
                    {_parent_split(path): path for path in candidates}.values()
                )
                speculative_paths = speculative_paths[
                    : _MAX_GUESSED_SUMS // len(is_allowed)
                ]
                new_histograms = self._measure(
                    [*(smaller_siblings or missing), *speculative_paths],
                    histograms,
                    salt,
                )
                histograms, gains = histograms | new_histograms, gains | self._gains(
                    new_histograms
                )
                totals[()] = self._bins.totals(histograms[()])
            parents, level = level, []
            for path in parents:
                if (allowed_gains := gains[path] * is_allowed).any():
                    split_bin = int(find_best_cells(allowed_gains))
                    splits[path] = split_bin, allowed_gains[split_bin]
                    left, right = children(path, split_bin)
                    totals[right] = self._bins.sums_to_the_right(histograms[path])[
                        :, split_bin
                    ]
                    totals[left] = totals[path] - totals[right]
                    level += [left, right]
        if upper_splits := [
            (path, split_bin)
            for path, (split_bin, _) in splits.items()
            if len(path) + 1 < self._settings.max_depth
        ]:
            missed_splits = set(upper_splits).difference(map(_parent_split, drafts[0]))
            self._miss_rate += _RECENCY_WEIGHT * (
                len(missed_splits) / len(upper_splits) - self._miss_rate
            )
        return Tree(totals, splits)

    def _draft(
        self, path: Path, histograms: dict[Path, np.ndarray], is_allowed: np.ndarray
    ) -> Iterator[Path]:
        """Yield the smaller child of each best split in a subtree, using ``histograms`` or falling back to the sketch."""
        if len(path) + 1 < self._settings.max_depth and (
            path in histograms or self._outline
        ):
            totals, histogram = (
                (self._bins.totals(histograms[path]), histograms[path])
                if path in histograms
                else self._outline.sums(path)
            )
            right_sums = self._bins.sums_to_the_right(histogram)
            if (
                allowed_gains := self._rule.gains(totals, right_sums) * is_allowed
            ).any():
                child_paths = children(
                    path, split_bin := int(find_best_cells(allowed_gains))
                )
                yield child_paths[bool(2 * right_sums[0, split_bin] < totals[0])]
                for child in child_paths:
                    yield from self._draft(child, histograms, is_allowed)

    def _measure(
        self, paths: list[Path], cached: dict[Path, np.ndarray], salt: int
    ) -> dict[Path, np.ndarray]:
        """Compute node histograms and derive their siblings' by subtraction. Parents must be ``cached`` or computed earlier."""
        histograms = {}
        for path, histogram in zip(paths, self._residuals.measure(paths, salt)):
            histograms[path] = histogram
            if path:
                parent, (split_bin, is_right) = path[:-1], path[-1]
                histograms[children(parent, split_bin)[not is_right]] = (
                    cached if parent in cached else histograms
                )[parent] - histogram
        return histograms

    def _guesses(self, paths: list[Path], is_allowed: np.ndarray) -> list[Path]:
        """Return the smaller children of likely splits at and below ``paths`` whose expected savings cover their cost.

        Last-level children are skipped because their histograms are not needed to finish a tree.
        """
        line_count = self._residuals.line_count
        pass_cost = 2 * line_count + _LINES_PER_START * self._residuals.cores
        speculative_paths = []
        probabilities = dict.fromkeys(paths, self._miss_rate)
        for width in _SPECULATION_WIDTHS[
            : max(0, self._settings.max_depth - 1 - len(paths[0]))
        ]:
            parents, probabilities = probabilities, {}
            for path, parent_probability in parents.items():
                candidates = [
                    (child, num_rows)
                    for child, num_rows in self._favourites.get(path, ())
                    if is_allowed[child[-1][0]]
                ]
                for rank, (child, num_rows) in enumerate(candidates[:width], start=1):
                    probability = parent_probability * _CHANCE_OF_FAVOURITE / rank
                    if (
                        num_rows + _ROUTING_FRACTION * line_count
                        <= probability * pass_cost
                    ):
                        speculative_paths.append(child)
                        probabilities |= dict.fromkeys(
                            children(path, child[-1][0]), probability
                        )
        return speculative_paths

    def _gains(self, histograms: dict[Path, np.ndarray]) -> dict[Path, np.ndarray]:
        """Compute the split gain at each bin of each node, and cache each node's best splits."""
        stacked = np.stack(list(histograms.values()), axis=1)
        totals = self._bins.totals(stacked)
        right_sums = self._bins.sums_to_the_right(stacked)
        gains = self._rule.gains(totals, right_sums)
        top_bins = (-gains).argsort(axis=1, kind="stable")[
            :, : 2 * max(_SPECULATION_WIDTHS)
        ]
        right_counts = np.take_along_axis(right_sums[0], top_bins, axis=1).tolist()
        for path, count, split_bins, node_right_counts in zip(
            histograms, totals[0].tolist(), top_bins.tolist(), right_counts
        ):
            self._favourites[path] = [
                (
                    children(path, split_bin)[2 * num_right < count],
                    min(num_right, count - num_right),
                )
                for split_bin, num_right in zip(split_bins, node_right_counts)
            ]
        return dict(zip(histograms, gains))


def _parent_split(path: Path) -> tuple[Path, int]:
    return path[:-1], path[-1][0]
