"""DuckDB reference SQL for the ``loading`` queries that take tables as input."""

from tillsight.queries import shared_sql as sql
from tillsight.schema import LINE_TYPES

_EMPTY_AS_NULL = ", ".join(
    f"nullif({name}, '') AS {name}"
    for name, dtype in LINE_TYPES.items()
    if dtype == "string"
)

EXPORTED_LINES = (
    f"SELECT * REPLACE ({_EMPTY_AS_NULL}) FROM {sql.with_nan_as_null('order_lines')}"
)

CLEANED_LINES = f"""
    SELECT {sql.ALL_COLUMNS} FROM (
        SELECT * REPLACE (order_ts AS order_date, ship_ts AS ship_date, order_year::BIGINT AS year,
            order_month::BIGINT AS month, days_to_ship AS shipping_days)
        FROM {sql.with_date_features(f"(SELECT DISTINCT * FROM {sql.with_nan_as_null('order_lines')})")}
        WHERE days_to_ship IS NOT NULL)"""

MERGED_LINES = f"""
    SELECT * FROM order_lines ANTI JOIN order_feed USING (row_id)
    UNION ALL SELECT {sql.ALL_COLUMNS} FROM {sql.LATEST_VERSIONS}"""

REFRESHED_MONTHS = f"""
    SELECT year, month, count(*) AS line_count, {sql.SALES}, {sql.PROFIT}
    FROM ({MERGED_LINES}) WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY year, month"""

REFRESHED_CUSTOMERS = f"SELECT * FROM {sql.customer_features(sql.with_date_features(f'({MERGED_LINES})'))}"
