"""Tests for validating, renaming and deriving columns."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import make_lines, rows
from tillsight.operators.columns import clean_column_names, require_columns
from tillsight.operators.dates import coerce_dates, shipping_days, with_calendar
from tillsight.operators.profiling import column_profile, count_duplicates
from tillsight.operators.ranking import with_row_number, preview, top_k
from tillsight.operators.statistics import describe
from tillsight.runtime import create_small_table


def test_column_names_are_trimmed_or_converted_to_snake_case(spark):
    df = create_small_table(
        spark, [], "` State/Province` string, `Sub-Category ` string"
    )
    assert clean_column_names(df).columns == ["State/Province", "Sub-Category"]
    assert clean_column_names(df, snake_case=True).columns == [
        "state_province",
        "sub_category",
    ]


def test_rejects_column_name_collisions(spark):
    with pytest.raises(ValueError, match="sales"):
        clean_column_names(
            create_small_table(spark, [], "sales double, `sales ` double")
        )


def test_require_columns_reports_all_missing_columns(spark):
    with pytest.raises(ValueError, match="sales, profit"):
        require_columns(
            make_lines(spark).drop("sales", "profit"), ["sales", "region", "profit"]
        )


def test_coerce_dates_preserves_date_typed_columns(spark):
    df = create_small_table(
        spark,
        [(date(2023, 1, 2), "1/3/2023", "x")],
        "order_date date, PaidDate string, note string",
    )
    assert rows(coerce_dates(df)) == [(date(2023, 1, 2), datetime(2023, 1, 3), "x")]


def test_derived_date_columns_handle_missing_ship_date(spark):
    order_dates_df = make_lines(spark, {}).select("order_date")
    assert with_calendar(order_dates_df).columns == [
        "order_date",
        "order_year",
        "order_month",
        "order_day",
    ]
    assert shipping_days(order_dates_df, default=0).first().days_to_ship == 0


def test_supports_dots_spaces_and_backticks_in_column_names(spark):
    name = "net.price `eur`"
    df = create_small_table(spark, [(1.0,), (3.0,), (3.0,), (None,)], "x double").toDF(
        name
    )
    assert rows(column_profile(df)) == [(1, name, "double", 4, 3, 1)]
    assert rows(count_duplicates(df)) == [(1,)]
    assert describe(df, [name]).first().median == 3.0


def test_top_k_treats_amounts_equal_to_four_decimals_as_ties(spark):
    df = create_small_table(
        spark,
        [("b", 5.00001), ("a", 5.0), ("c", None), ("d", 1.0)],
        "name string, x double",
    )
    assert [row.name for row in top_k(df, "x", 3, tie_break="name").collect()] == [
        "a",
        "b",
        "d",
    ]
    assert [
        row.name for row in top_k(df, "x", 9, "name", ascending=True).collect()
    ] == ["d", "a", "b", "c"]


def test_with_row_number_range_partitions_large_input(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = with_row_number(session.range(150_000), [F.desc("id")], "position")
    assert numbered_df.filter("position = 150000 - id").count() == 150_000
    assert numbered_df.rdd.getNumPartitions() > 1


def test_preview_falls_back_to_rows_with_null_keys(spark):
    lines = make_lines(
        spark,
        {"row_id": None},
        {"row_id": 7, "sales": 2.0},
        {"row_id": 7, "sales": 1.0},
    )
    assert rows(preview(lines, 1, ["row_id"], ["row_id", "sales"])) == [(7, 1.0)]
    assert rows(preview(lines, 5, ["row_id"], ["row_id"])) == [(7,), (7,), (None,)]
