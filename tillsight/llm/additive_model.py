"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds of a row are an intercept plus one lookup table entry per feature and per selected feature pair.
The tables are learned by cyclic boosting: each in turn gets a small update from a shallow tree fitted on its bins.
Main effects are boosted on random halves of the features and then averaged. Otherwise a single feature that happens
to correlate with all low-quality examples would dominate, and rare but highly predictive signals would not be learned.
"""

from dataclasses import dataclass, replace
from itertools import combinations

import numpy as np

_CONVERGENCE_GAIN = 0.5


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. The chi-square-like minimum split gains prevent overfitting to label noise."""

    rounds: int = 150
    pair_rounds: int = 40
    pairs: int = 6
    halvings: int = 3
    learning_rate: float = 0.05
    bins: int = 64
    pair_bins: int = 16
    l2: float = 0.2
    min_gain: float = 4.0
    min_pair_gain: float = 20.0
    seed: int = 42


@dataclass(frozen=True)
class Term:
    """A lookup table over the bins of one or two features."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, X: np.ndarray) -> np.ndarray:
        bin_indices = [
            np.searchsorted(edges, X[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...] = ()

    def probabilities(self, X: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each row of the feature matrix."""
        return _sigmoid(self.log_odds(X))

    def log_odds(self, X: np.ndarray) -> np.ndarray:
        return sum(
            (term.table.ravel()[term.cells(X)] for term in self.terms),
            np.full(len(X), self.intercept),
        )


def fit_additive_model(
    X: np.ndarray, y: np.ndarray, settings: BoostingSettings = BoostingSettings()
) -> AdditiveModel:
    """Fit main effects, then the interactions that best explain the residuals. An empty training set predicts 0.5."""
    intercept = float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
    if not len(X):
        return AdditiveModel(intercept)

    main_effects = _init_terms(X, 1, settings.bins)
    rng = np.random.default_rng(settings.seed)
    for _ in range(settings.halvings):
        for subset in np.array_split(rng.permutation(len(main_effects)), 2):
            subset_terms = [
                replace(
                    main_effects[index], table=np.zeros_like(main_effects[index].table)
                )
                for index in subset
            ]
            _boost_terms(
                subset_terms,
                X,
                y,
                np.full(len(X), intercept),
                settings.rounds,
                settings,
            )
            for index, term in zip(subset, subset_terms):
                main_effects[index].table[...] += term.table / (2 * settings.halvings)

    log_odds = AdditiveModel(intercept, tuple(main_effects)).log_odds(X)
    grad_hess = _gradients_and_hessians(y, log_odds)
    interactions = _init_terms(X, 2, settings.pair_bins)
    interactions.sort(
        key=lambda term: -_fit_interaction_tree(
            _sums(term, term.cells(X), grad_hess), settings
        )[0]
    )
    interactions = interactions[: settings.pairs]
    _boost_terms(interactions, X, y, log_odds, settings.pair_rounds, settings)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _init_terms(X: np.ndarray, features_per_term: int, num_bins: int) -> list[Term]:
    edges = [_bin_edges(values, num_bins) for values in X.T]
    return [
        Term(
            features,
            tuple(edges[i] for i in features),
            np.zeros([len(edges[i]) + 1 for i in features]),
        )
        for features in combinations(range(len(edges)), features_per_term)
    ]


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return midpoints between adjacent values, at the quantiles and in the widest gaps (to separate clusters)."""
    distinct = np.unique(values)
    quantile_idx = np.searchsorted(
        distinct, np.quantile(values, np.arange(1, num_bins) / num_bins, method="lower")
    )
    lower_idx = np.union1d(
        quantile_idx[quantile_idx < len(distinct) - 1],
        np.argsort(-np.diff(distinct))[: num_bins // 8],
    )
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _boost_terms(
    terms: list[Term],
    X: np.ndarray,
    y: np.ndarray,
    log_odds: np.ndarray,
    max_rounds: int,
    settings: BoostingSettings,
) -> None:
    """Update the term tables and ``log_odds`` in place until no tree finds a split or ``max_rounds`` is reached."""
    cells_by_term = [term.cells(X) for term in terms]
    grad_hess = _gradients_and_hessians(y, log_odds)
    for _ in range(max_rounds):
        converged = True
        for term, cells in zip(terms, cells_by_term):
            if len(term.features) == 1:
                has_split, tree = _fit_univariate_tree(
                    _sums(term, cells, grad_hess), term.table, settings
                )
            else:
                gain, tree = _fit_interaction_tree(
                    _sums(term, cells, grad_hess), settings
                )
                has_split = gain >= settings.min_pair_gain
            if has_split:
                term.table[...] += settings.learning_rate * tree
                log_odds += settings.learning_rate * tree.ravel()[cells]
                grad_hess = _gradients_and_hessians(y, log_odds)
                converged = False
        if converged:
            return


def _gradients_and_hessians(
    y: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    probs = _sigmoid(log_odds)
    return y - probs, probs * (1 - probs)


def _sums(
    term: Term, cells: np.ndarray, grad_hess: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Build a histogram of the log-likelihood gradients and Hessians, summed per cell of the term's table."""
    return np.stack(
        [
            np.bincount(cells, weights, term.table.size).reshape(term.table.shape)
            for weights in grad_hess
        ]
    )


def _fit_univariate_tree(
    hist: np.ndarray, table: np.ndarray, settings: BoostingSettings, depth: int = 2
) -> tuple[bool, np.ndarray]:
    """Fit a tree on one feature. Return whether it has any split, and its value in each bin.

    Only new split points must reach ``min_gain``. Those already in ``table`` need only ``_CONVERGENCE_GAIN``.
    """
    total = hist.sum(axis=1, keepdims=True)
    if depth and hist.shape[1] > 1:
        left = hist.cumsum(axis=1)[:, :-1]
        gains = (
            _leaf_score(left, settings)
            + _leaf_score(total - left, settings)
            - _leaf_score(total, settings)
        )
        gains *= gains >= np.where(
            table[1:] == table[:-1], settings.min_gain, _CONVERGENCE_GAIN
        )
        if gains.any():
            children = slice(gains.argmax() + 1), slice(gains.argmax() + 1, None)
            return True, np.concatenate(
                [
                    _fit_univariate_tree(
                        hist[:, child], table[child], settings, depth - 1
                    )[1]
                    for child in children
                ]
            )
    return False, np.full(hist.shape[1], total[0] / (total[1] + settings.l2))


def _fit_interaction_tree(
    hist: np.ndarray, settings: BoostingSettings
) -> tuple[float, np.ndarray]:
    """Fit the best tree with one split on each of two features. Return its gain and its value in each cell."""
    top_left = hist.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    quadrants = (
        top_left,
        top - top_left,
        left - top_left,
        total - top - left + top_left,
    )
    gains = sum(
        _leaf_score(quadrant, settings) for quadrant in quadrants
    ) - _leaf_score(total, settings)
    row, col = np.unravel_index(gains.argmax(), gains.shape)
    leaf_values = np.array(
        [
            quadrant[0, row, col] / (quadrant[1, row, col] + settings.l2)
            for quadrant in quadrants
        ]
    )
    row_idx, col_idx = np.indices(gains.shape)
    return gains[row, col], leaf_values[2 * (row_idx > row) + (col_idx > col)]


def _leaf_score(hist: np.ndarray, settings: BoostingSettings) -> np.ndarray:
    return hist[0] ** 2 / (hist[1] + settings.l2)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
