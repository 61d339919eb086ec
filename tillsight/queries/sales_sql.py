"""DuckDB SQL equivalents of the queries in ``sales``."""

from tillsight.queries import shared_sql as sql
from tillsight.queries.shared_sql import CUSTOMERS, ORDERS, PROFIT, QUANTITY, SALES

_LOSS_TOTAL = "coalesce(fsum(profit) FILTER (profit < 0), 0) AS loss_total"
_AVG_PROFIT = f"avg({sql.nan_to_null('profit')}) AS avg_profit"
_PROFIT_LINE_COUNT = f"count({sql.nan_to_null('profit')}) AS line_count"
_YEAR_MONTH = "printf('%d-%02d', year, month)"
_DISCOUNT_BANDS = """(VALUES
    (1, '0-10%', -1e-3, 1e-1), (2, '10-20%', 1e-1, 2e-1), (3, '20-30%', 2e-1, 3e-1), (4, '30-40%', 3e-1, 4e-1),
    (5, '40-50%', 4e-1, 5e-1), (6, '50-60%', 5e-1, 6e-1), (7, '60-70%', 6e-1, 7e-1), (8, '70-80%', 7e-1, 8e-1)
) AS bands(band_number, band, low, high)"""
_RANKING_ORDERS = {
    "top_sales": "round(sales, 4) DESC",
    "top_profit": "round(profit, 4) DESC",
    "bottom_profit": "round(profit, 4)",
}


def _group_by_query(key: str, *measures: str) -> str:
    return f"SELECT {key}, {', '.join(measures)} FROM order_lines WHERE {key} IS NOT NULL GROUP BY {key}"


def _ratio(numerator: str, denominator: str) -> str:
    return (
        f"CASE WHEN round({denominator}, 4) <> 0 THEN {numerator} / {denominator} END"
    )


def _rankings_query(key: str, ranking_names: list[str], *extra_measures: str) -> str:
    return sql.union_all(
        f"""SELECT '{name}' AS ranking, row_number() OVER (ORDER BY {_RANKING_ORDERS[name]}, {key})::INT AS position, *
        FROM ({_group_by_query(key, SALES, PROFIT, *extra_measures)}) QUALIFY position <= 10"""
        for name in ranking_names
    )


def _digest_section_query(section: str, member_expr: str) -> str:
    return f"""SELECT '{section}' AS section, ({member_expr})::VARCHAR AS member, {SALES}, {PROFIT}, {ORDERS}
        FROM order_lines WHERE member IS NOT NULL GROUP BY member"""


REPORT_DIGEST = sql.union_all(
    [
        f"SELECT 'total' AS section, 'all' AS member, {SALES}, {PROFIT}, {ORDERS} FROM order_lines",
        _digest_section_query("month", _YEAR_MONTH),
        *(
            _digest_section_query(key, key)
            for key in (
                "year",
                "region",
                "state_province",
                "category",
                "sub_category",
                "segment",
                "ship_mode",
            )
        ),
        *(
            f"SELECT * FROM ({_digest_section_query(key, key)}) ORDER BY round(sales, 4) DESC, member LIMIT 10"
            for key in ("product_name", "customer_name")
        ),
    ]
)

OVERVIEW_KPIS = f"""
    SELECT {SALES}, {PROFIT}, {QUANTITY}, {ORDERS}, {CUSTOMERS}, count(DISTINCT product_id) AS products,
        {sql.LOSS_LINES}, {_LOSS_TOTAL}
    FROM order_lines"""

_FORMATTED_AMOUNTS = (
    f"{sql.format_money(name)} AS {name}" for name in ("sales", "profit", "loss_total")
)
_FORMATTED_COUNTS = (
    f"format('{{:,}}', {name}) AS {name}"
    for name in ("quantity", "orders", "customers", "products", "loss_lines")
)
FORMATTED_KPIS = f"SELECT * REPLACE ({', '.join([*_FORMATTED_AMOUNTS, *_FORMATTED_COUNTS])}) FROM ({OVERVIEW_KPIS})"

YEARLY_SUMMARY = _group_by_query("year", SALES, PROFIT, QUANTITY, ORDERS)
REGION_SUMMARY = _group_by_query("region", SALES, PROFIT, QUANTITY, ORDERS, CUSTOMERS)
STATE_SUMMARY = _group_by_query("state_province", SALES, PROFIT)
SUBCATEGORY_SUMMARY = _group_by_query("sub_category", SALES, PROFIT, QUANTITY)
PRODUCT_SUMMARY = _group_by_query("product_name", SALES, PROFIT)
CUSTOMER_SUMMARY = _group_by_query("customer_name", SALES, PROFIT, ORDERS)
SHIP_MODE_SUMMARY = _group_by_query(
    "ship_mode", "avg(shipping_days) AS avg_shipping_days", ORDERS, SALES, PROFIT
)
LOSS_LINES = "SELECT * FROM order_lines WHERE profit < 0"

MONTHLY_SUMMARY = f"""
    SELECT year, month, {_YEAR_MONTH} AS year_month, {SALES}, {PROFIT}
    FROM order_lines WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY year, month"""

CATEGORY_SUMMARY = f"""
    SELECT *, row_number() OVER (ORDER BY round(sales, 4) DESC, category)::INT AS sales_position,
        row_number() OVER (ORDER BY round(profit, 4) DESC, category)::INT AS profit_position
    FROM ({_group_by_query("category", SALES, PROFIT, QUANTITY, ORDERS)})"""

SEGMENT_SUMMARY = f"""
    SELECT *, {_ratio("sales", "orders")} AS sales_per_order, {_ratio("profit", "orders")} AS profit_per_order,
        {_ratio("sales", "customers")} AS sales_per_customer, {_ratio("profit", "sales")} AS profit_margin
    FROM ({_group_by_query("segment", SALES, PROFIT, QUANTITY, ORDERS, CUSTOMERS)})"""

DISCOUNT_LEVEL_SUMMARY = f"""
    SELECT discount, {_AVG_PROFIT}, {sql.total("profit")} AS total_profit, {SALES}, {_PROFIT_LINE_COUNT}
    FROM order_lines WHERE NOT isnan(discount) GROUP BY discount"""

DISCOUNT_BAND_SUMMARY = f"""
    SELECT band_number, band, {SALES}, {PROFIT}, {_AVG_PROFIT}, {ORDERS}, {_PROFIT_LINE_COUNT}
    FROM {_DISCOUNT_BANDS} LEFT JOIN order_lines ON discount > low AND discount <= high
    GROUP BY band_number, band"""

DISCOUNT_LOSS_HOTSPOTS = f"""
    SELECT sub_category, band, {SALES}, {PROFIT}, {_PROFIT_LINE_COUNT}, {sql.LOSS_LINES}, {_LOSS_TOTAL}
    FROM {_DISCOUNT_BANDS} JOIN order_lines ON discount > low AND discount <= high
    WHERE sub_category IS NOT NULL GROUP BY sub_category, band"""

SALES_CUBE = f"""
    SELECT *, {_ratio("profit", "sales")} AS profit_margin
    FROM (
        SELECT year, region, category, segment, {SALES}, {PROFIT}, {QUANTITY}, {ORDERS}, {CUSTOMERS}
        FROM order_lines GROUP BY CUBE (year, region, category, segment)
        HAVING count(*) > 0 AND bit_count(grouping(year, region, category, segment))
            = {sql.null_count(["year", "region", "category", "segment"])})"""

STATE_RANKINGS = _rankings_query(
    "state_province", ["top_sales", "top_profit", "bottom_profit"]
)
SUBCATEGORY_RANKINGS = _rankings_query("sub_category", ["top_profit", "bottom_profit"])
PRODUCT_RANKINGS = _rankings_query(
    "product_name", ["top_sales", "top_profit", "bottom_profit"]
)
CUSTOMER_RANKINGS = _rankings_query(
    "customer_name", ["top_sales", "top_profit"], ORDERS
)

KEY_FINDINGS = sql.union_all(
    f"""SELECT '{rank_type}_{key}_by_{measure}' AS finding, {key}::VARCHAR AS member, value,
        {sql.format_money("value")} AS value_text
    FROM ({_group_by_query(key, sql.total(measure) + " AS value")})
    ORDER BY round(value, 4) {"DESC" if rank_type == "best" else "ASC"}, {key} LIMIT 1"""
    for rank_type, key, measure in (
        ("best", "year", "sales"),
        ("best", "region", "sales"),
        ("best", "region", "profit"),
        ("best", "category", "sales"),
        ("best", "category", "profit"),
        ("best", "segment", "sales"),
        ("worst", "sub_category", "profit"),
    )
)
