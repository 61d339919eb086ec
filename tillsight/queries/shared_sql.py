"""DuckDB SQL fragments shared by multiple queries."""

from collections.abc import Iterable

from tillsight.schema import LINE_COLUMNS, LINE_TYPES

ALL_COLUMNS = ", ".join(LINE_COLUMNS)


def union_all(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def nan_to_null(column: str) -> str:
    return f"(CASE WHEN NOT isnan({column}) THEN {column} END)"


def finite_or_null(column: str) -> str:
    return f"(CASE WHEN isfinite({column}::DOUBLE) THEN {column}::DOUBLE END)"


def total(column: str) -> str:
    return f"coalesce(fsum({nan_to_null(column)}), 0)"


def format_money(column: str) -> str:
    return (
        f"format('{{:,.2f}}', round_even(round({column} * 10000) / 100, 0) / 100 + 0)"
    )


def parse_timestamp(column: str) -> str:
    trimmed = f"trim({column}, ' ')"
    parsed = rf"""CASE
        WHEN regexp_full_match({trimmed}, '\d{{4}}-\d\d-\d\d') THEN try_strptime({trimmed}, '%Y-%m-%d')
        WHEN regexp_full_match({trimmed}, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime({trimmed}, '%Y-%m-%d %H:%M:%S')
        WHEN regexp_full_match({trimmed}, '\d\d?/\d\d?/\d{{4}}') THEN try_strptime({trimmed}, '%m/%d/%Y')
    END"""
    return f"(CASE WHEN year({parsed}) BETWEEN 1678 AND 2261 THEN {parsed} END)"


def null_count(columns: Iterable[str]) -> str:
    return " + ".join(f"({column} IS NULL)::INT" for column in columns)


def iqr_bound(column: str, sign: str) -> str:
    """Build a whole-table window expression for a column's lower (``-``) or upper (``+``) IQR outlier bound."""
    q1, q3 = (f"quantile_cont({column}::DOUBLE, {p}) OVER ()" for p in (0.25, 0.75))
    return f"({q1 if sign == '-' else q3} {sign} 1.5 * ({q3} - {q1}))"


def clip_outliers(column: str) -> str:
    return f"CASE WHEN {column} IS NOT NULL THEN least(greatest({column}, {iqr_bound(column, '-')}), {iqr_bound(column, '+')}) END"


def capping_report(table: str, columns: Iterable[str], tolerance: float = 0.0) -> str:
    return union_all(
        f"""SELECT '{column}' AS column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3,
            q3 - q1 AS iqr, min(low) AS lower_bound, min(high) AS upper_bound,
            count(*) FILTER (v < low - {tolerance} OR v > high + {tolerance}) AS outliers_before,
            0::BIGINT AS outliers_after
        FROM (SELECT {column}::DOUBLE AS v, {iqr_bound(column, "-")} AS low, {iqr_bound(column, "+")} AS high FROM {table})"""
        for column in columns
    )


def _axis_bounds(column: str) -> tuple[str, str]:
    padding = f"CASE WHEN min({column}) OVER () = max({column}) OVER () THEN 0.5 ELSE 0 END::DOUBLE"
    return (
        f"(min({column}) OVER () - {padding})",
        f"(max({column}) OVER () + {padding})",
    )


def grid_bin(column: str) -> str:
    low, high = _axis_bounds(column)
    return f"least(floor(({column} - {low}) / ({high} - {low}) * 20) + 1, 20)::INT"


def histogram(values_query: str, num_bins: int) -> str:
    """Build a query for an equal-width histogram of column ``v`` in ``values_query``."""
    low, high = _axis_bounds("v")
    return f"""
        SELECT bin::INT AS bin, min(low + (bin - 1) * (high - low) / {num_bins}) AS lower_edge,
            min(low + bin * (high - low) / {num_bins}) AS upper_edge,
            count(*) FILTER (least(floor((v - low) * {num_bins} / (high - low)) + 1, {num_bins}) = bin) AS row_count
        FROM (SELECT *, unnest(range(1, {num_bins + 1})) AS bin
              FROM (SELECT v, {low} AS low, {high} AS high FROM ({values_query}) WHERE v IS NOT NULL))
        GROUP BY bin"""


def with_date_features(table: str) -> str:
    return f"""(
        SELECT *, year(order_ts)::INT AS order_year, month(order_ts)::INT AS order_month,
            day(order_ts)::INT AS order_day, year(ship_ts)::INT AS ship_year,
            month(ship_ts)::INT AS ship_month, day(ship_ts)::INT AS ship_day,
            floor((epoch(ship_ts) - epoch(order_ts)) / 86400)::BIGINT AS days_to_ship
        FROM (SELECT *, {parse_timestamp("order_date")} AS order_ts, {parse_timestamp("ship_date")} AS ship_ts FROM {table}))"""


def with_nan_as_null(table: str, *extra_double_columns: str) -> str:
    double_columns = [
        *(column for column, data_type in LINE_TYPES.items() if data_type == "double"),
        *extra_double_columns,
    ]
    return f"(SELECT * REPLACE ({', '.join(f'{nan_to_null(column)} AS {column}' for column in double_columns)}) FROM {table})"


def customer_features(table: str) -> str:
    """Build a subquery that computes customer features from ``table``, which must include ``days_to_ship``."""
    return f"""(
        SELECT customer_id, customer_name, segment, {total("sales")} AS total_sales,
            {total("profit")} AS total_profit, coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
            favg({nan_to_null("discount")}) AS avg_discount, avg(days_to_ship) AS avg_shipping_days,
            count(DISTINCT order_id) AS order_count, total_sales / order_count AS sales_per_order,
            total_profit / order_count AS profit_per_order, total_profit / total_sales AS profit_margin
        FROM {table}
        WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL AND segment IS NOT NULL
        GROUP BY customer_id, customer_name, segment
        HAVING order_count > 0 AND round(total_sales, 4) <> 0
            AND isfinite(total_sales + total_profit + avg_discount + avg_shipping_days))"""


SALES = f"{total('sales')} AS sales"
PROFIT = f"{total('profit')} AS profit"
QUANTITY = "coalesce(sum(quantity), 0)::BIGINT AS quantity"
ORDERS = "count(DISTINCT order_id) AS orders"
CUSTOMERS = "count(DISTINCT customer_id) AS customers"
LOSS_LINES = "count(*) FILTER (profit < 0) AS loss_lines"
DATASET_SPLIT = "CASE WHEN md5('42:' || row_id) < '33333333' THEN 'Test' ELSE 'Train' END AS dataset"

LATEST_VERSIONS = """(
    SELECT * FROM order_feed
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, feed_id DESC) = 1)"""
