"""Tests for IQR fences, outlier capping and box plot statistics."""

import json
import math

from pyspark.sql import functions as F

from tests.support import numbers, read_output, rows
from tillsight.operators.outliers import (
    Fences,
    box_stats,
    cap_outliers,
    compute_iqr_bounds,
)
from tillsight.plans.regression import run_capping_report


def test_capping_keeps_all_rows_and_does_not_impute_nulls(spark):
    capped_df = cap_outliers(numbers(spark, [1, 2, 3, 10, None, math.inf]), ["x"])
    assert rows(capped_df) == [(1.0,), (2.0,), (3.0,), (9.25,), (None,), (None,)]


def test_report_counts_outliers_before_and_after_capping(spark):
    df = numbers(spark, [1, 2, 3, 10, None])
    assert rows(Fences.fit(df, ["x"]).report(df)) == [
        ("x", 1.75, 4.75, 3.0, -2.75, 9.25, 1, 0)
    ]


def test_zero_iqr_caps_all_values_to_quartile(spark):
    assert set(rows(cap_outliers(numbers(spark, [5, 5, 5, 5, 9]), ["x"]))) == {(5.0,)}


def test_tolerance_ignores_floating_point_error(spark):
    df = numbers(spark, [5, 5, 5, 5, 5 + 1e-12])
    fences = Fences.fit(df, ["x"])
    assert [
        fences.report(df, tolerance).first().outliers_before
        for tolerance in (0.0, 1e-9)
    ] == [1, 0]


def test_skips_missing_and_string_columns(spark):
    df = numbers(spark, [None]).withColumn("note", F.lit("a"))
    assert rows(compute_iqr_bounds(df, ["x", "note", "absent"])) == [("x", *[None] * 5)]


def test_whiskers_extend_at_least_to_quartiles(spark):
    stats = rows(box_stats(numbers(spark, [1, 2, 3, 10]), "x"))
    assert stats[0] == ("raw", 1.75, 2.5, 4.75, 1.0, 4.75, 1)
    assert stats[1] == ("capped", 1.75, 2.5, 4.5625, 1.0, 4.5625, 1)


def test_deserialized_fences_flag_outliers_in_new_data(spark):
    serialized = json.dumps(
        Fences.fit(numbers(spark, [1, 2, 3, 10]), ["x"]).to_document()
    )
    new_df = numbers(spark, [-3, 9.25, 50, None, math.inf])
    assert rows(
        Fences.from_document(json.loads(serialized)).violations(new_df, [])
    ) == [("x", -3, -2.75), ("x", 50, 9.25)]


def test_writes_separate_capping_reports_for_features_and_target(
    spark, lines, tmp_path
):
    run_capping_report(spark, lines, str(tmp_path))
    assert list(read_output(tmp_path, "capping_target").column_name) == ["profit"]
    assert len(read_output(tmp_path, "capping_features")) == 12
