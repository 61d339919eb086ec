"""Tests for feature selection, imputation and encoding."""

import math

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_lines, rows, run_sql
from tillsight.models.features import select_features
from tillsight.operators.encoding import MAX_CATEGORIES, Encoder, Fills
from tillsight.queries import features_sql
from tillsight.runtime import create_small_table
from tillsight.sources.tables import order_lines

SCHEMA = "x double, kind string"


def test_imputes_exact_median_and_smallest_mode(spark):
    train_df = create_small_table(
        spark,
        [(1.0, "b"), (2.0, "a"), (3.0, "c"), (10.0, None), (math.nan, None)],
        SCHEMA,
    )
    imputer = Fills.fit(train_df, ["x"], ["kind"])
    assert rows(
        imputer.apply(create_small_table(spark, [(None, None), (7.0, "")], SCHEMA))
    ) == [(2.5, "a"), (7.0, "")]


def test_unseen_category_is_encoded_as_all_zeros(spark):
    encoder = Encoder.fit(
        create_small_table(spark, [(1.0, "b"), (3.0, "")], SCHEMA), ["x"], ["kind"]
    )
    encoded_df = encoder.assemble(
        create_small_table(spark, [(5.0, "b"), (None, None), (0.0, "z")], SCHEMA)
    )
    assert encoder.feature_names == ["num__x", "cat__kind_", "cat__kind_b"]
    assert [list(row.features) for row in encoded_df.collect()] == [
        [5, 0, 1],
        [2, 1, 0],
        [0, 0, 0],
    ]


def test_drops_features_that_are_all_null_in_training_data(spark):
    encoder = Encoder.fit(
        create_small_table(spark, [(None, "only")], SCHEMA), ["x"], ["kind"]
    )
    assert encoder.feature_names == ["cat__kind_only"]
    assert list(
        encoder.assemble(create_small_table(spark, [(1.0, "only")], SCHEMA))
        .first()
        .features
    ) == [1]


def test_rejects_high_cardinality_categorical_feature(spark):
    tickets_df = spark.range(MAX_CATEGORIES + 1).select(
        F.col("id").cast("string").alias("ticket")
    )
    with pytest.raises(ValueError, match="ticket"):
        Encoder.fit(tickets_df, [], ["ticket"])


def test_assembled_vectors_match_sql_feature_matrix(spark, awkward_folder):
    features = select_features(order_lines(spark, awkward_folder))
    encoder = Encoder.fit(features.train(), features.numeric, features.categorical)
    nonzero_entries = [
        (row_id, dataset, name, float(value))
        for row_id, dataset, vector in encoder.assemble(
            features.split(), ["row_id", "dataset"]
        ).collect()
        for name, value in zip(encoder.feature_names, vector.toArray(), strict=True)
        if value
    ]
    assert_same_rows(
        nonzero_entries, run_sql(features_sql.FEATURE_MATRIX, awkward_folder)
    )


@pytest.mark.parametrize("target", ["profit", "sales"])
def test_sales_and_profit_are_excluded_from_features(spark, target):
    features = select_features(make_lines(spark), target, exclude=["region"])
    assert not {"sales", "profit", "region", "customer_id", "order_date"} & {
        *features.numeric,
        *features.categorical,
    }
