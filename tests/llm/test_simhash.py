"""Tests for SimHash clustering, using all-pairs fingerprint comparison as the reference."""

from functools import reduce

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.support import rows
from tillsight.llm import queries, simhash
from tillsight.runtime import create_small_table


@pytest.fixture(scope="module")
def prints() -> np.ndarray:
    """Random fingerprints with neighbours 1 to 5 bits away, a long chain, and a dense cluster (a third of the total)."""
    rng = np.random.default_rng(0)

    def make_flip_masks(bit_counts) -> np.ndarray:
        return np.array(
            [sum(1 << int(bit) for bit in rng.permutation(64)[:n]) for n in bit_counts],
            np.uint64,
        )

    uniform = rng.integers(2**64, size=1500, dtype=np.uint64)
    chain = np.bitwise_xor.accumulate(make_flip_masks([3] * 200))
    cluster = uniform[0] ^ make_flip_masks(rng.integers(2, 6, 1600))
    return rng.permutation(
        np.concatenate(
            [
                uniform,
                uniform ^ make_flip_masks(rng.integers(1, 6, 1500)),
                chain,
                cluster,
            ]
        )
    )


@pytest.mark.parametrize("max_distance", [0, 3, 5])
def test_tree_search_matches_brute_force(prints, max_distance):
    expected = brute_force.hamming_components(dict(enumerate(prints)), max_distance)
    assert simhash.find_hamming_components(prints, max_distance).tolist() == list(
        expected.values()
    )


def test_overlapping_shards_and_tiles_match_brute_force(spark, prints, monkeypatch):
    fingerprints_df = create_small_table(
        spark,
        enumerate(prints.view(np.int64).tolist()),
        "doc_id long, fingerprint long",
    )
    monkeypatch.setattr(simhash, "fingerprints", lambda *_: fingerprints_df)
    components_df = simhash.simhash_components(fingerprints_df, shard_rows=500).select(
        "doc_id", "component_id"
    )
    assert dict(rows(components_df)) == brute_force.hamming_components(
        dict(enumerate(prints))
    )


def test_distinguishes_fingerprints_with_identical_low_32_bits(prints):
    shifted = prints << np.uint64(32)
    expected = brute_force.hamming_components(dict(enumerate(shifted)))
    assert simhash.find_hamming_components(
        shifted, simhash.MAX_HAMMING_DISTANCE
    ).tolist() == list(expected.values())


def test_deep_trees_limit_replication_and_skew_and_colocate_near_duplicates(spark):
    flip_masks = (
        F.expr(f"shiftleft(1L, int(pmod(xxhash64(id, {n}), 64)))") for n in range(3)
    )
    near_duplicate = reduce(
        lambda acc, mask: acc.bitwiseXOR(mask), flip_masks, F.xxhash64("id")
    )
    pairs_df = spark.range(25_000).select(
        F.xxhash64("id").alias("node"), near_duplicate.alias("other")
    )
    shards_df = simhash.assign_overlapping_shards(
        pairs_df.select(F.explode(F.array("node", "other")).alias("node")), 3, 200
    )

    replication_factor, max_shard_size = (
        shards_df.groupBy("half", "shard")
        .count()
        .agg(F.sum("count") / 50_000, F.max("count"))
        .first()
    )
    assert replication_factor < 8 and max_shard_size < 2 * 200
    colocated_df = pairs_df.join(shards_df, "node").join(
        shards_df.withColumnRenamed("node", "other"), ["other", "half", "shard"]
    )
    assert colocated_df.select("node").distinct().count() == 25_000
