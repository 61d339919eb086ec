"""DuckDB SQL equivalents of the queries in ``quality``."""

from tillsight.queries import shared_sql as sql
from tillsight.schema import LINE_COLUMNS, LINE_TYPES

_LINES = sql.with_nan_as_null("order_lines")
_LINES_WITH_CALENDAR = sql.with_date_features("order_lines")
_LINES_WITH_PARSED_DATES = f"""(SELECT * REPLACE ({sql.parse_timestamp("order_date")} AS order_date, {sql.parse_timestamp("ship_date")} AS ship_date)
    FROM {_LINES})"""

PREVIEW = "SELECT * FROM order_lines ORDER BY ALL NULLS LAST LIMIT 5"

PARSED_DATES = f"""
    SELECT row_id, order_ts, ship_ts, order_year, order_month, order_day, ship_year, ship_month, ship_day,
        days_to_ship
    FROM {_LINES_WITH_CALENDAR}"""

COERCED_OUTLET_DATES = f"""
    SELECT * REPLACE ({sql.parse_timestamp("order_date")} AS order_date, {sql.parse_timestamp("paid_date")} AS paid_date,
        {sql.parse_timestamp("updated_by")} AS updated_by)
    FROM outlet_lines"""

COLUMN_PROFILE = sql.union_all(
    f"""SELECT {position} AS position, '{name}' AS column_name, '{data_type}' AS data_type, count(*) AS row_count,
        count({name}) AS non_null, row_count - non_null AS null_count FROM {_LINES}"""
    for position, (name, data_type) in enumerate(LINE_TYPES.items(), start=1)
)

OUTLET_NULL_COUNTS = f"""
    SELECT * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM {sql.with_nan_as_null("outlet_lines", "weight_kg")})
        ON COLUMNS(*) INTO NAME column_name VALUE null_count)"""

OUTLET_DUPLICATE_COUNT = f"""
    SELECT (SELECT count(*) FROM outlet_lines) - count(*) AS duplicate_rows
    FROM (SELECT DISTINCT * FROM {sql.with_nan_as_null("outlet_lines", "weight_kg")})"""

DUPLICATE_LINES = f"""
    SELECT row_id, order_id, customer_id, product_id, count(*) - 1 AS extra_copies
    FROM {_LINES} GROUP BY {sql.ALL_COLUMNS} HAVING count(*) > 1"""

COMPLETE_LINES = """
    SELECT * FROM order_lines
    WHERE COLUMNS(*) IS NOT NULL AND isfinite(sales) AND isfinite(discount) AND isfinite(profit)"""

DATE_AUDIT = sql.union_all(
    f"""SELECT '{name}' AS column_name, count({name}) AS valid_count, count(*) - count({name}) AS invalid_count,
        min({name}) AS earliest, max({name}) AS latest FROM {_LINES_WITH_PARSED_DATES}"""
    for name in ("order_date", "ship_date")
)

QUALITY_SUMMARY = sql.union_all(
    f"SELECT '{stage}' AS stage, '{metric}' AS metric, ({metric_sql})::BIGINT AS value"
    for stage, table in {"raw": _LINES, "parsed": _LINES_WITH_PARSED_DATES}.items()
    for metric, metric_sql in {
        "rows": f"SELECT count(*) FROM {table}",
        "columns": "22",
        "missing_cells": f"SELECT coalesce(sum({sql.null_count(LINE_COLUMNS)}), 0) FROM {table}",
        "duplicate_rows": f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))",
    }.items()
)

STORED_CALENDAR_AUDIT = sql.union_all(
    f"""SELECT '{stored}' AS column_name, count(*) FILTER (s = d) AS agree, count(*) FILTER (s <> d) AS disagree,
        count(s) FILTER (d IS NULL) AS only_stored, count(d) FILTER (s IS NULL) AS only_derived,
        count(*) FILTER (s IS NULL AND d IS NULL) AS neither
    FROM (SELECT {stored} AS s, {derived} AS d FROM {_LINES_WITH_CALENDAR})"""
    for stored, derived in {
        "year": "order_year",
        "month": "order_month",
        "shipping_days": "days_to_ship",
    }.items()
)

MEASURE_STATISTICS = sql.union_all(
    f"""SELECT '{name}' AS column_name, count(v) AS value_count, avg(v) AS mean, stddev_samp(v) AS std,
        min(v) AS min_value, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
        quantile_cont(v, 0.75) AS q3, max(v) AS max_value
    FROM (SELECT {sql.finite_or_null(name)} AS v FROM order_lines)"""
    for name in ("sales", "profit", "quantity", "discount", "shipping_days")
)

CORRELATION_MATRIX = sql.union_all(
    f"""SELECT '{x}' AS column_x, '{y}' AS column_y, count(*) AS pair_count,
        CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS corr
    FROM (SELECT {sql.finite_or_null(x)} AS x, {sql.finite_or_null(y)} AS y FROM order_lines) WHERE x + y IS NOT NULL"""
    for x in ("discount", "profit", "sales", "quantity")
    for y in ("discount", "profit", "sales", "quantity")
)

SHIPPING_DAYS_HISTOGRAM = sql.histogram(
    "SELECT shipping_days AS v FROM order_lines", 12
)

DISCOUNT_PROFIT_DENSITY = f"""
    SELECT *, count(*) AS row_count
    FROM (SELECT {sql.grid_bin("discount")} AS discount_bin, {sql.grid_bin("profit")} AS profit_bin
          FROM order_lines WHERE isfinite(discount) AND isfinite(profit))
    GROUP BY ALL"""
