"""Tests that lookup joins return the same rows with broadcast and shuffle strategies."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, physical_plan
from tillsight.operators.joins import BROADCAST_THRESHOLD_BYTES, LookupTable

NUM_ROWS = 60_000


@pytest.fixture(scope="module")
def tables(spark):
    """Return a skewed table (half its rows share one join key) and a lookup, with auto-broadcast and AQE disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    key_expr = "case when id % 2 = 0 then 0 when id % 7 > 0 then id % 1000 end as key"
    skewed_df = session.range(NUM_ROWS, numPartitions=16).selectExpr(key_expr, "id")
    return skewed_df, session.range(500).selectExpr("id as key", "-id as label")


@pytest.mark.parametrize(
    "broadcast_bytes", [BROADCAST_THRESHOLD_BYTES, 0], ids=["broadcast", "shuffled"]
)
@pytest.mark.parametrize(
    ("method", "how"),
    [("attach", "left"), ("matching", "left_semi"), ("others", "left_anti")],
)
def test_lookup_join_matches_plain_join(tables, broadcast_bytes, method, how):
    skewed_df, lookup_df = tables
    joined_df = getattr(LookupTable(lookup_df, ["key"], broadcast_bytes), method)(
        skewed_df
    )
    assert ("BroadcastHashJoin" in physical_plan(joined_df)) == bool(broadcast_bytes)
    group_cols = [joined_df.columns[0], *joined_df.columns[2:]]
    expected_df = (
        skewed_df.join(lookup_df, "key", how)
        .groupBy(group_cols)
        .agg(F.count("*"), F.sum("id"))
    )
    assert_same_rows(
        joined_df.groupBy(group_cols).agg(F.count("*"), F.sum("id")),
        expected_df.collect(),
    )


def test_hot_key_is_spread_across_partitions(tables):
    skewed_df, lookup_df = tables
    joined_df = (
        LookupTable(lookup_df, ["key"], broadcast_bytes=0)
        .attach(skewed_df)
        .withColumn("task", F.spark_partition_id())
    )
    assert joined_df.filter("key = 0").select("task").distinct().count() > 1
