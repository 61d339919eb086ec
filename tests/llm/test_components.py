"""Tests for connected components and the helpers for skewed keys."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from tests.llm import brute_force
from tests.support import rows
from tillsight.llm.components import smallest_reachable
from tillsight.llm.sampling import bounded_sample
from tillsight.llm.skew import assign_pair_tiles
from tillsight.runtime import create_small_table


def test_components_match_reference_when_edges_span_multiple_tasks(spark):
    rng = random.Random(0)
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(1000, n) for n in range(1001, 1200)]
        + [(7, 6), (3000, 3000)]
    )
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    nodes_df = spark.range(3001).selectExpr("id as node", "-id as id")
    components_df = smallest_reachable(
        nodes_df,
        create_small_table(spark, edges, "node long, other long"),
        links_per_task=110,
    )
    expected = brute_force.connected_components(
        {-node for edge in edges for node in edge}, [(-a, -b) for a, b in edges]
    )
    assert {-node: root for node, root in rows(components_df)} == expected


def test_each_pair_is_assigned_to_exactly_one_bounded_tile(spark):
    members_by_tile = defaultdict(list)
    for row in assign_pair_tiles(
        spark.range(220).selectExpr("id", "id < 200 as is_large"),
        ["is_large"],
        "id",
        50,
    ).collect():
        members_by_tile[row.is_large, row.low, row.high].append((row.id, row.block))
    pair_counts = Counter(
        (left_id, right_id)
        for (_, low, high), members in members_by_tile.items()
        for (left_id, left_block), (right_id, right_block) in combinations(
            sorted(members), 2
        )
        if {left_block, right_block} == {low, high}
    )
    assert pair_counts == Counter(
        [*combinations(range(200), 2), *combinations(range(200, 220), 2)]
    )
    assert max(map(len, members_by_tile.values())) < 75


def test_bounded_sample_respects_limit_and_is_independent_of_partitioning(spark):
    first, second = (
        sorted(rows(bounded_sample(spark.range(0, 5000, 1, num_partitions), "id", 40)))
        for num_partitions in (1, 7)
    )
    assert first == second
    assert len(first) == 40
