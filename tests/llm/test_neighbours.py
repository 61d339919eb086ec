"""Tests for nearest-neighbour search, using exhaustive inner-product search as the reference."""

from collections import defaultdict

import numpy as np
import pytest

from tests.llm.brute_force import top_k_by_inner_product
from tests.support import assert_same_rows, rows
from tillsight.llm import neighbours, queries
from tillsight.llm.adaptive_scan import ColumnBlocks, DimensionTests, Scan
from tillsight.llm.neighbours import IndexSettings, VectorIndex
from tillsight.runtime import materialize, create_small_table

SCHEMA = "vec_id long, embedding array<double>"


def validate_and_compute_recall(
    results_df, vectors: dict[int, list[float]], k: int
) -> float:
    """Validate the neighbour ranks and scores for every 20th vector, and return recall@k."""
    ground_truth = top_k_by_inner_product(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], k
    )
    results_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(rows(results_df)):
        assert score == pytest.approx(
            np.dot(vectors[query_id], vectors[vec_id]), rel=1e-12
        )
        assert (rank, vec_id != query_id) == (len(results_by_query[query_id]) + 1, True)
        results_by_query[query_id].append((-score, vec_id))
    assert {
        query_id: len(entries) for query_id, entries in results_by_query.items()
    } == dict.fromkeys(ground_truth, k)
    assert all(entries == sorted(set(entries)) for entries in results_by_query.values())
    return np.mean(
        [
            vec_id in ground_truth[query_id]
            for query_id, entries in results_by_query.items()
            for _, vec_id in entries
        ]
    )


def test_recall_with_sharding_varying_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    points = rng.standard_normal((30, 24))[
        rng.integers(30, size=3000)
    ] + rng.standard_normal((3000, 24))
    points *= rng.lognormal(0, 0.5, (3000, 1))
    points[::3] = points[1]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = create_small_table(spark, vectors.items(), SCHEMA)
    index = VectorIndex(
        vectors_df,
        settings=IndexSettings(
            sample_rows=800, shard_rows=600, block_queries=60, recall_queries=80
        ),
    )
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    results_df = materialize(index.search(queries_df, 10), "found")
    recall = validate_and_compute_recall(results_df, vectors, 10)
    assert recall >= 0.95
    assert index.recall(queries_df, results_df, 10) == pytest.approx(recall, abs=0.03)


def test_results_are_independent_of_query_batch_size(spark, monkeypatch):
    vectors_df = create_small_table(
        spark,
        enumerate(np.random.default_rng(0).standard_normal((900, 16)).tolist()),
        SCHEMA,
    )
    index = VectorIndex(vectors_df, settings=IndexSettings(shard_rows=100))
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    expected = rows(index.search(queries_df, 5, probes=10))
    monkeypatch.setattr(neighbours, "_QUERIES_AT_ONCE", 7)
    assert_same_rows(index.search(queries_df, 5, probes=10), expected)


def test_adaptive_scan_prunes_most_candidates_with_high_recall():
    rng = np.random.default_rng(0)
    points = rng.standard_normal((8000, 128))
    dimension_tests = DimensionTests.design(128, 0.01, rng)
    query_blocks, candidate_blocks = (
        ColumnBlocks(np.arange(count), points[:count], dimension_tests)
        for count in (50, len(points))
    )
    scan = Scan(query_blocks, candidate_blocks, dimension_tests, k=10)
    scan.visit(query_blocks.ids, candidate_blocks.ids)
    ground_truth = top_k_by_inner_product(dict(enumerate(points)), range(50), 10)
    assert (
        np.mean(
            [
                np.isin(neighbour_ids, ground_truth[query_id])
                for query_id, neighbour_ids in enumerate(scan.best.ids)
            ]
        )
        >= 0.99
    )
    assert scan.scored < 0.1 * 50 * len(points)
