"""DuckDB reference SQL for the baseline queries in ``profit``."""

from tillsight.queries import shared_sql as sql

_SCORED_LINES = f"""(
    WITH split AS (
        SELECT row_id, {sql.DATASET_SPLIT}, {sql.nan_to_null("discount")} AS discount, profit AS actual
        FROM order_lines WHERE isfinite(profit)),
    train AS (SELECT * FROM split WHERE dataset = 'Train')
    SELECT row_id, dataset, actual, coalesce(level_mean, overall_mean) AS predicted, actual - predicted AS residual
    FROM (SELECT *, (SELECT favg(actual) FROM train) AS overall_mean FROM split)
    LEFT JOIN (SELECT discount, favg(actual) AS level_mean FROM train GROUP BY discount) USING (discount)
    WHERE overall_mean IS NOT NULL)"""

BASELINE_PREDICTIONS = f"SELECT row_id, actual, predicted, residual FROM {_SCORED_LINES} WHERE dataset = 'Test'"

BASELINE_METRICS = f"""
    SELECT dataset, count(*) AS line_count, avg(abs(residual)) AS mae, avg(residual * residual) AS mse,
        sqrt(mse) AS rmse,
        CASE WHEN min(actual) < max(actual) THEN 1 - mse / var_pop(actual) ELSE (mse = 0)::DOUBLE END AS r2
    FROM {_SCORED_LINES} GROUP BY dataset"""

RESIDUAL_HISTOGRAM = sql.histogram(
    f"SELECT residual AS v FROM ({BASELINE_PREDICTIONS})", 30
)

ACTUAL_PREDICTED_DENSITY = f"""
    SELECT *, count(*) AS row_count
    FROM (SELECT {sql.grid_bin("actual")} AS actual_bin, {sql.grid_bin("predicted")} AS predicted_bin
          FROM ({BASELINE_PREDICTIONS}))
    GROUP BY ALL"""
