"""DuckDB SQL equivalents of the final tables produced by ``streams``."""

from tillsight.queries import shared_sql as sql
from tillsight.schema import LINE_COLUMNS

_MONITORED_MEASURES = ("profit", "quantity", "discount", "shipping_days")

CURRENT_LINES = f"SELECT * FROM {sql.LATEST_VERSIONS}"

MONTHLY_REGION_SUMMARY = f"""
    SELECT year, month, region, count(*) AS line_count, {sql.LOSS_LINES}, {sql.SALES}, {sql.PROFIT}
    FROM {sql.LATEST_VERSIONS} WHERE year IS NOT NULL AND month IS NOT NULL AND region IS NOT NULL
    GROUP BY year, month, region"""

DAILY_QUALITY = f"""
    SELECT changed_at::DATE AS change_day, sum(copies)::BIGINT AS deliveries, count(*) AS messages,
        deliveries - messages AS redeliveries, sum({sql.null_count(LINE_COLUMNS)})::BIGINT AS missing_cells,
        count(*) - count(order_ts) AS bad_order_dates, count(*) - count(ship_ts) AS bad_ship_dates
    FROM {sql.with_date_features(f"(SELECT *, count(*) AS copies FROM {sql.with_nan_as_null('order_feed')} GROUP BY ALL)")}
    GROUP BY change_day"""

_FINITE_MEASURES = ", ".join(
    f"{sql.finite_or_null(name)} AS {name}" for name in _MONITORED_MEASURES
)

OUTLIER_ALERTS = f"""
    WITH history AS (SELECT {_FINITE_MEASURES} FROM order_lines),
    messages AS (SELECT DISTINCT feed_id, row_id, {_FINITE_MEASURES} FROM order_feed)
    SELECT feed_id, column_name, row_id, value,
        CASE WHEN value < lower_bound THEN lower_bound ELSE upper_bound END AS capped_value
    FROM (UNPIVOT messages ON {", ".join(_MONITORED_MEASURES)} INTO NAME column_name VALUE value)
    JOIN ({sql.capping_report("history", _MONITORED_MEASURES)}) USING (column_name)
    WHERE value < lower_bound OR value > upper_bound"""
