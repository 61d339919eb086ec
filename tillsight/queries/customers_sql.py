"""DuckDB reference SQL for the ``customers`` queries that do not require fitting k-means."""

from tillsight.queries import shared_sql as sql
from tillsight.segments.customers import CUSTOMER_FEATURES as _FEATURES

_KEY_COLUMNS = "customer_id, customer_name, segment"

CUSTOMER_FEATURES = (
    f"SELECT * FROM {sql.customer_features(sql.with_date_features('order_lines'))}"
)
OUTLET_CUSTOMER_FEATURES = f"SELECT * FROM {sql.customer_features('(SELECT *, 0 AS days_to_ship FROM outlet_lines)')}"


def _standardize_sql(table: str) -> str:
    scaled_exprs = (
        f"""CASE WHEN stddev_pop({name}) OVER () > 1e-13 * abs(avg({name}) OVER ())
            THEN ({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER () ELSE 0 END AS {name}"""
        for name in _FEATURES
    )
    return f"(SELECT {_KEY_COLUMNS}, {', '.join(scaled_exprs)} FROM {table})"


_CUSTOMERS_CTE = f"""
    WITH customers AS MATERIALIZED ({CUSTOMER_FEATURES}),
    capped AS (
        SELECT {_KEY_COLUMNS}, least(order_count, 4)::INT AS cluster,
            {", ".join(f"{sql.clip_outliers(name)} AS {name}" for name in _FEATURES)}
        FROM customers),
    tiers AS (SELECT *, least(order_count, 15)::INT AS cluster FROM customers),
    profiles AS (
        SELECT *, CASE
            WHEN avg_total_sales >= quantile_cont(avg_total_sales, 0.66) OVER ()
                AND avg_total_profit >= quantile_cont(avg_total_profit, 0.66) OVER () THEN 'high_value'
            WHEN avg_total_profit < 0 OR avg_profit_margin < 0 THEN 'low_profit_or_loss'
            WHEN avg_total_sales <= quantile_cont(avg_total_sales, 0.33) OVER () THEN 'low_value'
            ELSE 'mid_value' END AS cluster_description
        FROM (
            SELECT cluster, count(*) AS customer_count, avg(total_sales) AS avg_total_sales,
                avg(total_profit) AS avg_total_profit, avg(total_quantity) AS avg_total_quantity,
                avg(avg_discount) AS avg_discount, avg(order_count) AS avg_order_count,
                avg(sales_per_order) AS avg_sales_per_order, avg(profit_per_order) AS avg_profit_per_order,
                avg(profit_margin) AS avg_profit_margin
            FROM tiers GROUP BY cluster))
"""

CAPPING_REPORT = _CUSTOMERS_CTE + sql.capping_report(
    "customers", _FEATURES, tolerance=1e-9
)

SCALED_FEATURES = _CUSTOMERS_CTE + sql.union_all(
    f"SELECT '{case}' AS outlier_case, * FROM {_standardize_sql(table)}"
    for case, table in {"raw": "customers", "capped": "capped"}.items()
)

SEGMENT_INERTIA = f"""{_CUSTOMERS_CTE}
    SELECT segment, count(*) AS customer_count, sum(squared_distance) AS inertia
    FROM (
        SELECT segment,
            {" + ".join(f"({name} - avg({name}) OVER (PARTITION BY segment)) ** 2" for name in _FEATURES)}
            AS squared_distance
        FROM {_standardize_sql("capped")})
    GROUP BY segment"""

CLUSTER_PROFILES = f"{_CUSTOMERS_CTE} SELECT * FROM profiles"

SALES_BY_LABEL = f"""{_CUSTOMERS_CTE}
    SELECT coalesce(cluster_description, 'unlabelled') AS cluster_description, category, count(*) AS line_count,
        {sql.SALES}, {sql.PROFIT}, {sql.CUSTOMERS}
    FROM order_lines LEFT JOIN tiers USING ({_KEY_COLUMNS}) LEFT JOIN profiles USING (cluster)
    WHERE category IS NOT NULL GROUP BY 1, 2"""

CLUSTER_DENSITY = f"""{_CUSTOMERS_CTE}
    SELECT *, count(*) AS customer_count
    FROM (SELECT cluster, {sql.grid_bin("total_sales")} AS sales_bin, {sql.grid_bin("total_profit")} AS profit_bin
          FROM capped)
    GROUP BY ALL"""
