"""Helpers for building small tables and comparing results."""

import io
import math
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillsight.runtime import create_small_table
from tillsight.schema import FEED_SCHEMA, LINE_COLUMNS, LINE_SCHEMA

TABLES = ("order_lines", "order_feed", "order_files", "outlet_lines")

# A typical valid order line. This row and all other customers, products and files in the tests are synthetic.
DEFAULT_LINE = {
    "row_id": 1,
    "order_id": "O1",
    "order_date": "2023-04-03",
    "ship_date": "2023-04-05",
    "ship_mode": "Road",
    "customer_id": "C1",
    "customer_name": "Ada",
    "segment": "Household",
    "state_province": "Upland",
    "postal_code": "00120",
    "region": "North",
    "product_id": "P1",
    "category": "Garden",
    "sub_category": "Hoses",
    "product_name": "Hose",
    "sales": 100.0,
    "quantity": 2,
    "discount": 0.1,
    "profit": 10.0,
    "year": 2023,
    "month": 4,
    "shipping_days": 2,
}


def make_lines(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    """Build one order line per mapping by applying its overrides to ``DEFAULT_LINE`` with a sequential ``row_id``."""
    lines = (
        {**DEFAULT_LINE, "row_id": row_id, **override}
        for row_id, override in enumerate(overrides, start=1)
    )
    return create_small_table(
        spark, ([line[name] for name in LINE_COLUMNS] for line in lines), LINE_SCHEMA
    )


def make_feed(spark: SparkSession, *messages: tuple[int, int, Mapping]) -> DataFrame:
    """Build one feed message per ``(feed_id, hours since 2025-01-01, DEFAULT_LINE overrides)`` tuple."""
    rows = (
        [
            feed_id,
            datetime(2025, 1, 1) + timedelta(hours=hours),
            *{**DEFAULT_LINE, **overrides}.values(),
        ]
        for feed_id, hours, overrides in messages
    )
    return create_small_table(spark, rows, FEED_SCHEMA)


def rows(table: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Collect the rows of a table as tuples, preserving their order."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns)))
    return [tuple(row) for row in table]


def numbers(spark: SparkSession, values: Iterable[float | None]) -> DataFrame:
    """Build a DataFrame with a single double column ``x``."""
    return create_small_table(
        spark,
        ((None if value is None else float(value),) for value in values),
        "x double",
    )


def read_output(folder: str | Path, name: str) -> pd.DataFrame:
    """Read a job's CSV output into pandas, without Spark."""
    parts = [
        pd.read_csv(path, keep_default_na=False, na_values=[""])
        for path in Path(folder, name).glob("*.csv")
    ]
    return pd.concat([part for part in parts if len(part)] or parts, ignore_index=True)


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_sql(statement: str, folder: str | Path) -> pa.Table:
    """Run a SQL statement with in-process DuckDB against the tables in a data folder."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(folder, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(statement))


def assert_same_rows(actual, expected, tolerance: float = 1e-8) -> None:
    """Assert that two tables contain the same rows in any order, comparing doubles within ``tolerance``."""
    if isinstance(actual, DataFrame):
        actual = actual.toArrow()
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        assert actual.column_names == expected.column_names, (
            actual.column_names,
            expected.column_names,
        )
    actual_rows = sorted(rows(actual), key=_row_sort_key)
    expected_rows = sorted(rows(expected), key=_row_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:5]}"
    for left, right in zip(actual_rows, expected_rows):
        rows_match = len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        )
        assert rows_match, f"{left} differs from {right}"


def _row_sort_key(row: tuple) -> tuple:
    exact = [repr(value) for value in row if not isinstance(value, float)]
    # The arbitrary offset moves round amounts off rounding boundaries, where floating-point error could change the key.
    rounded = [
        f"{index}:{value + 1.23456e-7:.5e}"
        for index, value in enumerate(row)
        if isinstance(value, float)
    ]
    return exact, rounded


def _values_match(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right
