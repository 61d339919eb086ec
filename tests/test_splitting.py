"""Train/test splits."""

import hashlib
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import rows
from tillsight.operators.splitting import exact_size_split, train_test_split
from tillsight.queries import features
from tillsight.runtime import create_small_table
from tillsight.sources.tables import order_lines


def test_split_assignment_depends_only_on_key_hash(spark):
    keys = [None, -5, *range(200)]
    for key, dataset in rows(
        train_test_split(create_small_table(spark, zip(keys), "row_id bigint"))
    ):
        is_test = (
            key is not None
            and hashlib.md5(f"42:{key}".encode()).hexdigest() < "33333333"
        )
        assert dataset == ("Test" if is_test else "Train")


@pytest.mark.parametrize("split", [train_test_split, exact_size_split])
def test_rejects_out_of_range_test_fraction(spark, split):
    with pytest.raises(ValueError, match="test_fraction"):
        split(spark.range(1).toDF("row_id"), test_fraction=1.0)


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_exact_size_split_holds_out_one_fifth_and_preserves_all_rows(
    spark, request, tables
):
    folder = request.getfixturevalue(f"{tables}_folder")
    row_ids = [
        row_id for (row_id,) in rows(order_lines(spark, folder).select("row_id"))
    ]
    split_rows = rows(features.exact_size_split(spark, folder))
    assert Counter(row_id for row_id, _ in split_rows) == Counter(row_ids)
    assert sum(dataset == "Test" for _, dataset in split_rows) == math.ceil(
        len(row_ids) / 5
    )


def test_exact_size_split_is_uniform_and_independent_of_row_order(spark):
    ids_df = spark.range(15_000).union(spark.range(250_000).select(F.lit(None)))
    shuffled_df = ids_df.repartition(5)
    counts, shuffled_counts = (
        Counter(rows(exact_size_split(df))) for df in (ids_df, shuffled_df)
    )
    assert counts == shuffled_counts
    assert counts[None, "Test"] + counts[None, "Train"] == 250_000
    for start in range(0, 15_000, 5_000):
        assert (
            800
            <= sum(counts[key, "Test"] for key in range(start, start + 5_000))
            <= 1_200
        )
