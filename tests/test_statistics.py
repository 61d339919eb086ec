"""Quantiles, correlations, histograms and scaling, verified against NumPy and pandas."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import numbers, rows
from tillsight.operators.quantiles import compute_quantiles
from tillsight.operators.statistics import (
    correlation_matrix,
    describe,
    histogram,
    scatter_density,
)
from tillsight.queries import features, quality
from tillsight.runtime import create_small_table

PROBABILITIES = (0, 0.25, 0.33, 0.5, 0.75, 1)


def assert_quantile_within_tolerance(values, estimate, probability):
    assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


@given(st.lists(st.floats(-1e300, 1e300) | st.integers(-3, 3), min_size=1, max_size=40))
def test_quantiles_match_numpy(spark, values):
    df = numbers(spark, [*values, None, math.nan, math.inf])
    expected = np.quantile(np.array(values, dtype=float), PROBABILITIES)
    assert compute_quantiles(df, ["x"], PROBABILITIES)["x"] == pytest.approx(
        expected, rel=1e-12
    )


def test_quantiles_of_closely_spaced_and_repeated_values(spark):
    closely_spaced = 1e9 + F.col("id") * 1e-6
    repeated = F.when(F.col("id") % 3 == 0, 0.5).otherwise(F.sin("id"))
    df = spark.range(60_000).select(
        closely_spaced.alias("crowded"), repeated.alias("repeated")
    )
    pdf = df.toPandas()
    for name, actual in compute_quantiles(df, df.columns, PROBABILITIES).items():
        assert actual == pytest.approx(
            np.quantile(pdf[name], PROBABILITIES), rel=2e-16, abs=1e-15
        )


def test_quantiles_reject_out_of_range_probabilities(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        compute_quantiles(numbers(spark, [1]), ["x"], [1.5])


def test_describe_interpolates_quartiles(spark):
    (actual,) = rows(describe(numbers(spark, [1, 2, 3, 10, None, math.inf]), ["x"]))
    assert actual == pytest.approx(("x", 4, 4.0, 4.082483, 1.0, 1.75, 2.5, 4.75, 10.0))


@pytest.mark.parametrize("tables", ["medium", "awkward"])
def test_approx_quartiles_are_within_rank_tolerance(spark, request, tables):
    folder = request.getfixturevalue(f"{tables}_folder")
    pdf = pd.read_parquet(f"{folder}/order_lines.parquet")
    for row in quality.approx_describe_measures(spark, folder).collect():
        values = pdf[row.column_name].dropna()
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for estimate, probability in (
            (row.q1, 0.25),
            (row.median, 0.5),
            (row.q3, 0.75),
        ):
            assert_quantile_within_tolerance(values, estimate, probability)


@pytest.mark.parametrize("tables", ["medium", "awkward"])
def test_outlier_counts_are_exact_for_approx_iqr_bounds(spark, request, tables):
    folder = request.getfixturevalue(f"{tables}_folder")
    pdf = features.line_features(spark, folder).toPandas()
    report = features.approx_capping_report(spark, folder).collect()
    assert len(report) == 13
    for row in report:
        values = pdf[row.column_name].dropna()
        assert_quantile_within_tolerance(values, row.q1, 0.25)
        assert_quantile_within_tolerance(values, row.q3, 0.75)
        assert row.upper_bound == row.q3 + 1.5 * (row.q3 - row.q1)
        assert row.outliers == (~values.between(row.lower_bound, row.upper_bound)).sum()


def test_correlation_uses_complete_pairs_and_handles_constant_column(spark):
    points = [(1.0, 1.0), (2.0, 5.0), (4.0, 2.0), (None, 9.0), (7.0, math.inf)]
    df = (
        create_small_table(spark, points, "a double, b double")
        .withColumn("c", F.lit(0.1))
        .repartition(3)
    )
    actual = {
        (x, y): (count, corr)
        for x, y, count, corr in rows(correlation_matrix(df, ["a", "b", "c"]))
    }
    assert (
        actual["a", "b"] == actual["b", "a"] == pytest.approx((3, 0.052414), abs=1e-6)
    )
    assert (actual["a", "a"], actual["a", "c"], actual["c", "c"]) == (
        (4, 1.0),
        (4, None),
        (5, None),
    )


def test_histogram_keeps_empty_bins_and_includes_max_in_last_bin(spark):
    counts = [row.row_count for row in histogram(spark.range(8), "id", 12).collect()]
    assert counts == [1, 1, 0, 1, 0, 1, 1, 0, 1, 0, 1, 1]


def test_constant_column_is_binned_over_unit_range(spark):
    df = numbers(spark, [3, 3, math.nan])
    assert rows(histogram(df, "x", 2)) == [(1, 2.5, 3.0, 0), (2, 3.0, 3.5, 2)]
    assert rows(scatter_density(df, {"x_bin": "x"})) == [(11, 2)]
