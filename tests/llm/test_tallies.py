"""Tests for aggregating key counts across the shards of a host."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from tillsight.llm import tallies


def test_counts_are_exact_while_shuffling_only_prefixes_of_most_keys(spark):
    rng = np.random.default_rng(0)
    key_pool = rng.integers(2**64, size=1_000_000, dtype=np.uint64)
    keys = rng.choice(key_pool, (4, 10_000))
    counts = rng.choice([0, 1, 7], (4, 10_000), p=[0.02, 0.96, 0.02])
    shards = [
        tallies.HostShard("host", shard_id, host_bytes=8 * keys.size, buckets=3)
        for shard_id in range(4)
    ]

    def group_by_bucket(table):
        return tallies.group_by_bucket(spark.createDataFrame(table))

    def filter_by_shard(table, shard):
        return table.filter(pc.field("shard") == shard.number)

    prefixes = pa.concat_tables(shard.heads(keys[shard.number]) for shard in shards)
    duplicate_prefixes = tallies.find_duplicate_prefixes(
        group_by_bucket(prefixes)
    ).toArrow()
    suffixes = pa.concat_tables(
        shard.tails(*shard_data, filter_by_shard(duplicate_prefixes, shard))
        for shard, *shard_data in zip(shards, keys, counts)
    )
    duplicate_keys = tallies.find_duplicate_keys(
        group_by_bucket(prefixes), group_by_bucket(suffixes)
    ).toArrow()

    expected_counts = Counter(keys.ravel().repeat(counts.ravel()).tolist())
    for shard, shard_keys in zip(shards, keys):
        assert shard.look_up(
            shard_keys, filter_by_shard(duplicate_keys, shard)
        ).tolist() == [max(1, expected_counts[key]) for key in shard_keys.tolist()]
    assert (
        sum(
            table.nbytes
            for table in (prefixes, duplicate_prefixes, suffixes, duplicate_keys)
        )
        < 2.5 * keys.size
    )


@settings(max_examples=200)
@given(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 3)))
def test_rice_encoding_round_trips_small_and_large_values(values):
    assert (
        tallies._decoded(*tallies._rice_encode(np.array(values, np.int64))).tolist()
        == values
    )
