"""Physical plan properties that the queries need in order to scale."""

import re

import pytest

from tests.support import make_lines, physical_plan
from tillsight.plans.cleaning import clean_order_lines
from tillsight.queries import customers, features, quality, sales


def get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", physical_plan(df), re.MULTILINE)


@pytest.mark.parametrize(
    "query",
    [
        quality.parse_dates,
        features.train_test_split,
        features.cap_line_outliers,
        features.impute_missing,
    ],
)
def test_row_level_queries_avoid_shuffles_joins_and_python_udfs(
    spark, small_folder, query
):
    assert set(get_plan_operators(query(spark, small_folder))) <= {
        "Scan",
        "ColumnarToRow",
        "Filter",
        "Project",
    }


@pytest.mark.parametrize(
    "query", [quality.quality_summary, sales.approx_distinct_counts, sales.headlines]
)
def test_multi_metric_queries_use_single_scan(spark, small_folder, query):
    assert physical_plan(query(spark, small_folder)).count("ReadSchema") == 1


def test_filters_and_projections_are_pushed_down(spark, small_folder):
    assert "LessThan(profit,0.0)" in physical_plan(
        sales.loss_lines(spark, small_folder)
    )
    read_schema = "struct<state_province:string,sales:double,profit:double>"
    assert read_schema in physical_plan(sales.state_summary(spark, small_folder))


def test_top_n_rankings_avoid_global_sort(spark, small_folder):
    operators = get_plan_operators(sales.product_rankings(spark, small_folder))
    assert operators.count("TakeOrderedAndProject") == 3
    assert "Sort" not in operators


def test_customer_features_partition_by_order_first_to_limit_skew(spark, small_folder):
    plan = physical_plan(customers.customer_features(spark, small_folder))
    first_shuffle, _ = re.findall(r"hashpartitioning\((.*?)\)", plan)
    assert "order_id" in first_shuffle


def test_duplicate_detection_does_not_shuffle_long_strings(spark, small_folder):
    (shuffle_input,) = re.findall(
        r"Exchange\nInput.*",
        physical_plan(quality.duplicate_lines(spark, small_folder)),
    )
    assert "product_name" not in shuffle_input


def test_cleaning_runs_distinct_only_on_duplicate_candidates(
    spark, tmp_path, monkeypatch
):
    lines = make_lines(spark, *({"row_id": max(i, 2)} for i in range(20)))
    input_counts = []
    original_distinct = type(lines).distinct
    monkeypatch.setattr(
        type(lines),
        "distinct",
        lambda df: input_counts.append(df.count()) or original_distinct(df),
    )
    cleaned = clean_order_lines(spark, lines, str(tmp_path))
    assert (input_counts, cleaned.kept, cleaned.collapsed) == ([3], 18, 2)
