"""Maximum inner product search over inverted lists with adaptive dimension sampling (Gao and Long, 2023).

After a random rotation, the fraction of a squared distance that falls in the first ``d`` of ``D`` dimensions follows
Beta(d / 2, (D - d) / 2). To enter a query's top k, a candidate must lie within a known distance of the query, with
both L2-normalized. If the partial distance is too large for that, the hypothesis is rejected and the candidate is
pruned before its remaining dimensions are read. Only candidates that pass every test are scored, with exact scores.
"""

from dataclasses import dataclass

import numpy as np

from tillsight.llm.batches import run_starts
from tillsight.llm.vectors import l2_normalize, random_rotation

_FIRST_BLOCK, _LATER_BLOCKS = 32, 16
_CANDIDATE_BATCH_SIZE = 128
_MAX_COMPONENTS_PER_BATCH = 2**21
_ROUNDING_TOLERANCE = 1e-5


@dataclass(frozen=True)
class DimensionTests:
    """Pruning tests: the first ``ends[i]`` dimensions may use at most ``shares[i]`` of the maximum squared distance."""

    rotation: np.ndarray
    ends: tuple[int, ...]
    shares: tuple[float, ...]

    @classmethod
    def design(
        cls, dim: int, significance: float, rng: np.random.Generator
    ) -> "DimensionTests":
        """Build tests whose combined probability of pruning a true neighbour is at most ``significance``."""
        first_end = min(_FIRST_BLOCK, dim // 2)
        ends = tuple(range(first_end, dim, max(1, min(_LATER_BLOCKS, dim // 4))))
        fractions = (
            _beta_quantile(end / 2, (dim - end) / 2, 1 - significance / len(ends))
            for end in ends
        )
        return cls(random_rotation(dim, rng), ends, tuple(fractions))


class ColumnBlocks:
    """Vectors along with their normalized, rotated copies, which are stored in contiguous column blocks."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, tests: DimensionTests):
        self.ids, self.originals = ids, vectors
        unit_vectors, self.lengths = l2_normalize(vectors)
        rotated = (unit_vectors @ tests.rotation[:, : tests.ends[-1]]).astype(
            np.float32
        )
        self.blocks = [
            np.ascontiguousarray(block) for block in np.hsplit(rotated, tests.ends[:-1])
        ]


class TopKCandidates:
    """The running top ``k`` candidates per query, with ties broken by smaller ID. Empty slots score ``-inf``."""

    def __init__(self, num_queries: int, k: int):
        self.scores = np.full((num_queries, k), -np.inf)
        self.ids = np.zeros((num_queries, k), np.int64)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        qualifies = scores >= self.scores[query_idx, -1]
        k = self.scores.shape[1]
        affected_queries = np.unique(query_idx[qualifies])
        query_idx = np.concatenate(
            [np.repeat(affected_queries, k), query_idx[qualifies]]
        )
        ids = np.concatenate([self.ids[affected_queries].ravel(), ids[qualifies]])
        scores = np.concatenate(
            [self.scores[affected_queries].ravel(), scores[qualifies]]
        )
        order = np.lexsort((ids, -scores, query_idx))
        top_k = order[run_starts(query_idx[order])[:, None] + np.arange(k)]
        self.scores[affected_queries], self.ids[affected_queries] = (
            scores[top_k],
            ids[top_k],
        )

    def entries(self, query_ids: np.ndarray) -> dict[str, np.ndarray]:
        filled = self.scores > -np.inf
        return {
            "query_id": query_ids[filled.nonzero()[0]],
            "vec_id": self.ids[filled],
            "score": self.scores[filled],
        }


class Scan:
    """A search of one candidate shard for one block of queries. ``scored`` counts the pairs that passed every test."""

    def __init__(
        self,
        queries: ColumnBlocks,
        candidates: ColumnBlocks,
        tests: DimensionTests,
        k: int,
    ):
        self._queries = queries
        self._candidates = candidates
        self._shares = tests.shares
        self.best = TopKCandidates(len(queries.ids), k)
        self.scored = 0

    def visit(self, query_idx: np.ndarray, candidate_idx: np.ndarray) -> None:
        """Scan an inverted list for the queries that probe it, tightening the score thresholds after each batch."""
        for start in range(
            0, len(candidate_idx) if len(query_idx) else 0, _CANDIDATE_BATCH_SIZE
        ):
            left, right = self._survivors(
                query_idx, candidate_idx[start : start + _CANDIDATE_BATCH_SIZE]
            )
            is_not_self = self._queries.ids[left] != self._candidates.ids[right]
            left = left[is_not_self]
            right = right[is_not_self]
            scores = inner_products(
                self._queries.originals, left, self._candidates.originals, right
            )
            self.best.offer(left, self._candidates.ids[right], scores)
            self.scored += len(scores)

    def _survivors(
        self, query_idx: np.ndarray, candidate_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        queries = self._queries
        candidates = self._candidates
        thresholds = self.best.scores[query_idx, -1] / queries.lengths[query_idx]
        max_dist = (
            2
            + _ROUNDING_TOLERANCE
            - np.outer(2 * thresholds, 1 / candidates.lengths[candidate_idx])
        )

        q_block = queries.blocks[0][query_idx]
        c_block = candidates.blocks[0][candidate_idx]
        partial_dist = (
            (q_block * q_block).sum(axis=1)[:, None]
            + (c_block * c_block).sum(axis=1)
            - 2 * q_block @ c_block.T
        )
        passed = np.flatnonzero(partial_dist <= self._shares[0] * max_dist)
        left = query_idx[passed // len(candidate_idx)]
        right = candidate_idx[passed % len(candidate_idx)]
        partial_dist = partial_dist.ravel()[passed]
        max_dist = max_dist.ravel()[passed]

        for fraction, q_block, c_block in zip(
            self._shares[1:], queries.blocks[1:], candidates.blocks[1:]
        ):
            differences = q_block.take(left, axis=0) - c_block.take(right, axis=0)
            partial_dist += np.einsum("ij,ij->i", differences, differences)
            passed = np.flatnonzero(partial_dist <= fraction * max_dist)
            left = left[passed]
            right = right[passed]
            partial_dist = partial_dist[passed]
            max_dist = max_dist[passed]
        return left, right


def inner_products(
    left_vectors: np.ndarray,
    left: np.ndarray,
    right_vectors: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Compute each ``left_vectors[left[i]] . right_vectors[right[i]]``, in a fixed summation order so equal vectors tie."""
    products = np.empty(len(left))
    batch_size = max(1, _MAX_COMPONENTS_PER_BATCH // left_vectors.shape[1])
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = (left_vectors[left[batch]] * right_vectors[right[batch]]).sum(
            axis=1
        )
    return products


def _beta_quantile(a: float, b: float, probability: float) -> float:
    """Compute a Beta(a, b) quantile by numerical integration, substituting x = sin(angle)^2 to avoid singularities."""
    angles = np.linspace(0, np.pi / 2, 20_001)[1:-1]
    log_density = (2 * a - 1) * np.log(np.sin(angles)) + (2 * b - 1) * np.log(
        np.cos(angles)
    )
    cumulative = np.exp(log_density - log_density.max()).cumsum()
    return float(
        np.sin(angles[np.searchsorted(cumulative, probability * cumulative[-1])]) ** 2
    )
