"""Tests for date, arithmetic and label column expressions."""

import math
import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import numbers, rows
from tillsight.functions.columns import row_fingerprint
from tillsight.functions.csv_text import cast_field
from tillsight.functions.dates import elapsed_days, parse_timestamp
from tillsight.functions.labels import bin_label, format_amount, year_month_label
from tillsight.functions.numbers import finite, mean, safe_divide, total
from tillsight.reports.totals import DISCOUNT_BANDS, DISCOUNT_EDGES
from tillsight.runtime import create_small_table


def evaluate_expression(spark, inputs, schema, expression):
    return [
        value
        for (value,) in rows(
            create_small_table(spark, inputs, schema).select(expression)
        )
    ]


def test_parses_valid_dates(spark):
    expected = {
        "2021-01-03": datetime(2021, 1, 3),
        "  1/3/2021 ": datetime(2021, 1, 3),
        "02/29/2024": datetime(2024, 2, 29),
        "1678-01-01": datetime(1678, 1, 1),
        "2261-12-31 23:59:59": datetime(2261, 12, 31, 23, 59, 59),
        "2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30),
    }
    assert evaluate_expression(
        spark, zip(expected), "text string", parse_timestamp("text")
    ) == list(expected.values())


def test_invalid_dates_become_null(spark):
    # Synthetic dates that are malformed or out of range.
    invalid_dates = [
        *(
            None,
            "",
            "x",
            "44197",
            "2021",
            "2021-02-30",
            "2021-1-3",
            "2021-01-03T10:00:00",
            "2021-01-03 24:00:00",
        ),
        *(
            "2021-01-03 10:00",
            "2021-01-03 10:00:60",
            "\t2021-01-03",
            "2021-01-03\n",
            "13/1/2021",
            "0/1/2021",
        ),
        *("1/3/21", "1677-12-31", "2262-01-01", "1/1/9999", "２０２１-01-03"),
    ]
    assert set(
        evaluate_expression(
            spark, zip(invalid_dates), "text string", parse_timestamp("text")
        )
    ) == {None}


def test_custom_date_formats_ignore_session_time_zone(spark):
    parsed_col = parse_timestamp("text", ["dd.MM.yyyy HH:mm", "dd.MM.yyyy"])
    actual = evaluate_expression(
        spark,
        zip(["12.03.2023 02:30", "01.02.2023", "soon"]),
        "text string",
        parsed_col,
    )
    assert actual == [datetime(2023, 3, 12, 2, 30), datetime(2023, 2, 1), None]


def test_elapsed_days_rounds_down(spark):
    intervals = [
        ("2021-01-01 23:00:00", "2021-01-02 01:00:00"),
        ("2021-01-02 01:00:00", "2021-01-01 23:00:00"),
        ("2023-03-11", "2023-03-13"),
        ("2023-03-13", "2023-03-11"),
        ("2023-03-13", None),
    ]
    assert evaluate_expression(
        spark, intervals, "start string, end string", elapsed_days("start", "end")
    ) == [0, -1, 2, -2, None]


def test_monetary_totals_are_exact_regardless_of_partitioning(spark):
    rng = random.Random(1)
    amounts = [Decimal(rng.randrange(-(10**9), 10**9)) / 10**4 for _ in range(2000)]
    for num_partitions in (1, 7):
        df = numbers(spark, [*amounts, None, math.nan]).repartition(num_partitions)
        assert df.agg(total("x")).first()[0] == float(sum(amounts))


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([None, math.nan], (0.0, None)),
        ([0.1, 0.2, -0.3], (0.0, 0.0)),
        ([1e-7, 1e-7], (2e-7, 1e-7)),
        ([1e305, 1e305], (2e305, 1e305)),
        ([1, math.inf], (math.inf, math.inf)),
    ],
)
def test_total_and_mean_handle_edge_cases(spark, values, expected):
    assert tuple(numbers(spark, values).agg(total("x"), mean("x")).first()) == expected


def test_clipping_returns_null_for_non_finite_values(spark):
    values = zip([-5.0, 0.5, 5.0, math.inf, -math.inf, math.nan, None])
    assert evaluate_expression(
        spark, values, "x double", finite("x", within=(0, 1))
    ) == [0.0, 0.5, 1.0, *[None] * 4]


def test_safe_divide_returns_null_when_divisor_rounds_to_zero_at_four_decimals(spark):
    pairs = [(1.0, 0.0), (1.0, 0.00004), (1.0, -0.0001), (None, 2.0)]
    assert evaluate_expression(
        spark, pairs, "a double, b double", safe_divide("a", "b")
    ) == [None, None, -10000.0, None]


def test_bins_include_upper_edge(spark):
    discounts = zip([0.0, 0.1, 0.1001, 0.8, 0.81, -0.001, math.nan, None])
    actual = evaluate_expression(
        spark, discounts, "x double", bin_label("x", DISCOUNT_EDGES, DISCOUNT_BANDS)
    )
    assert actual == ["0-10%", "0-10%", "10-20%", "70-80%", *[None] * 4]
    with pytest.raises(ValueError, match="ascending"):
        bin_label("x", [1, 0], ["falling"])


def test_month_labels_are_zero_padded_but_not_truncated(spark):
    months = [(2023, 4), (2023, 123), (None, 4)]
    assert evaluate_expression(
        spark, months, "y long, m long", year_month_label("y", "m")
    ) == ["2023-04", "2023-123", None]


def test_format_amount_rounds_half_to_even(spark):
    amounts = zip([-12345.6, 2.675, 2.665, 0.12496, 1e9, math.nan])
    expected = ["-12,345.60", "2.68", "2.66", "0.12", "1,000,000,000.00", None]
    assert (
        evaluate_expression(spark, amounts, "x double", format_amount("x")) == expected
    )


def test_cast_field_parses_integers(spark):
    expected = {
        "3": 3,
        " -3.0 ": -3,
        "+007.": 7,
        "25e1": 250,
        "9007199254740993": 2**53 + 1,
    }
    expected |= dict.fromkeys(
        ["3.5", "25e-1", "1e-999999999", "9" * 20, "1,000", "NA", "", "0x1F"]
    )
    assert evaluate_expression(
        spark, zip(expected), "text string", cast_field("text", "bigint")
    ) == list(expected.values())


def test_fingerprints_distinguish_null_positions_and_field_boundaries(spark):
    pairs = [
        (None, "a"),
        ("a", None),
        ("a", ""),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
    ]
    fingerprints = evaluate_expression(
        spark, pairs, "a string, b string", F.array(*row_fingerprint(["a", "b"]))
    )
    assert len(
        {hash_value for fingerprint in fingerprints for hash_value in fingerprint}
    ) == 2 * len(pairs)
