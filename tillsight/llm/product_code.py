"""Spherical-cap filters from a random product code (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a unit vector passes it if their inner product meets a threshold (``level``). The
directions are all concatenations of one codeword per block of randomly rotated coordinates. An inner product is
therefore a sum of per-block scores, so list decoding can find a vector's filters without an exhaustive search.
"""

import math
from dataclasses import dataclass

import numpy as np

from tillsight.llm.batches import concat_ranges
from tillsight.llm.vectors import l2_normalize, random_rotation

_MIN_BLOCK_WIDTH = 32
_MAX_CODEWORDS = 1024
_VECTOR_BATCH_SIZE = 1024
_SIMULATED_MISSES = 3
_CANDIDATE_CODEWORDS = 6


@dataclass(frozen=True)
class ProductCode:
    """A random product code, where ``codebooks[b]`` projects a vector onto the codewords of block ``b``."""

    codebooks: np.ndarray
    level: float

    @property
    def width(self) -> int:
        return self.codebooks.shape[1]

    @property
    def size(self) -> int:
        """The number of filters."""
        return self.codebooks.shape[2] ** len(self.codebooks)

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and the ids of the filters those rows pass, ordered by row."""
        rows = [np.empty(0, np.int64)]
        filter_ids = [np.empty(0, np.int64)]
        for start in range(0, len(unit_vectors), _VECTOR_BATCH_SIZE):
            batch_rows, batch_filter_ids = self._list_decode(
                unit_vectors[start : start + _VECTOR_BATCH_SIZE]
            )
            rows.append(start + batch_rows)
            filter_ids.append(batch_filter_ids)
        return np.concatenate(rows), np.concatenate(filter_ids)

    def filters_per_vector(self) -> float:
        """Estimate the average number of filters that a random unit vector passes."""
        unit_vectors = l2_normalize(
            np.random.default_rng(0).standard_normal((_VECTOR_BATCH_SIZE, self.width))
        )[0]
        return len(self.decode(unit_vectors)[0]) / len(unit_vectors)

    def _list_decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Extend codeword prefixes block by block, pruning those that can no longer reach the threshold."""
        scores = unit_vectors @ self.codebooks
        num_codewords = scores.shape[2]
        rows = np.arange(len(unit_vectors))
        prefixes = np.zeros(len(unit_vectors), np.int64)
        slack = scores.max(axis=2).sum(axis=0) - self.level
        # Losses lie in [0, 2], so these offsets make the per-row sorted losses globally sorted once flattened.
        row_offsets = 8.0 * rows
        for block_scores in scores:
            losses = block_scores.max(axis=1, keepdims=True) - block_scores
            order = losses.argsort(axis=1)
            losses = np.take_along_axis(losses, order, axis=1)
            ends = np.searchsorted(
                (losses + row_offsets[:, None]).ravel(),
                slack + row_offsets[rows],
                side="right",
            )
            counts = ends - rows * num_codewords
            selected = concat_ranges(rows * num_codewords, counts)
            prefixes = (
                np.repeat(prefixes, counts) * num_codewords + order.ravel()[selected]
            )
            rows = np.repeat(rows, counts)
            slack = np.repeat(slack, counts) - losses.ravel()[selected]
        return rows, prefixes


def build_product_code(
    dimensions: int,
    min_filters: int,
    min_cosine: float,
    miss_rate: float,
    seed: int = 42,
) -> ProductCode:
    """Build a code with at least ``min_filters`` filters, calibrated to ``miss_rate`` at similarity ``min_cosine``.

    A pair is missed if it shares no filter, which is far less likely for more similar pairs. The threshold is
    calibrated on simulated pairs rather than real data: after the random rotation, only a pair's angle matters.
    """
    rng = np.random.default_rng(seed)
    num_blocks = max(2, math.ceil(math.log(min_filters, _MAX_CODEWORDS)))
    block_width = math.ceil(max(dimensions, _MIN_BLOCK_WIDTH) / num_blocks)
    num_codewords = max(
        _CANDIDATE_CODEWORDS, math.ceil(min_filters ** (1 / num_blocks))
    )
    blocks = np.hsplit(random_rotation(num_blocks * block_width, rng), num_blocks)
    codebooks = np.stack(
        [
            block @ _generate_codewords(block_width, num_codewords, rng)
            for block in blocks
        ]
    ) / math.sqrt(num_blocks)

    num_batches = math.ceil(_SIMULATED_MISSES / miss_rate / _VECTOR_BATCH_SIZE)
    thresholds = np.concatenate(
        [
            _simulate_collision_thresholds(codebooks, min_cosine, rng)
            for _ in range(num_batches)
        ]
    )
    return ProductCode(
        codebooks, float(np.quantile(thresholds, miss_rate, method="lower"))
    )


def _generate_codewords(width: int, count: int, rng: np.random.Generator) -> np.ndarray:
    """Return unit column vectors from random orthogonal bases and their negations, which cover the sphere evenly."""
    bases = [random_rotation(width, rng) for _ in range(math.ceil(count / width / 2))]
    return np.hstack([sign * basis for basis in bases for sign in (1, -1)])[:, :count]


def _simulate_collision_thresholds(
    codebooks: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Simulate pairs with the given cosine similarity and return the highest threshold at which each shares a filter.

    Only the filters nearest a pair's midpoint are checked, so each result is a lower bound.
    """
    midpoint, tangent = rng.standard_normal((2, _VECTOR_BATCH_SIZE, codebooks.shape[1]))
    midpoint = l2_normalize(midpoint)[0]
    tangent = l2_normalize(
        tangent - midpoint * (tangent * midpoint).sum(axis=1, keepdims=True)
    )[0]
    means = math.sqrt((1 + cosine) / 2) * midpoint @ codebooks
    deltas = math.sqrt((1 - cosine) / 2) * tangent @ codebooks
    nearest = means.argpartition(-_CANDIDATE_CODEWORDS, axis=2)[
        :, :, -_CANDIDATE_CODEWORDS:
    ]

    def score_candidate_filters(scores: np.ndarray) -> np.ndarray:
        sums = np.zeros((_VECTOR_BATCH_SIZE, 1))
        for block_scores in np.take_along_axis(scores, nearest, axis=2):
            sums = (sums[:, :, None] + block_scores[:, None, :]).reshape(
                _VECTOR_BATCH_SIZE, -1
            )
        return sums

    return (
        score_candidate_filters(means) - np.abs(score_candidate_filters(deltas))
    ).max(axis=1)
