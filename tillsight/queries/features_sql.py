"""DuckDB reference SQL for the ``features`` queries."""

from tillsight.queries import shared_sql as sql

_NUMERIC_COLUMNS = (
    *("quantity", "discount", "year", "month", "shipping_days"),
    *(
        "order_year",
        "order_month",
        "order_day",
        "ship_year",
        "ship_month",
        "ship_day",
        "days_to_ship",
    ),
)
_CATEGORICAL_COLUMNS = (
    "ship_mode",
    "segment",
    "state_province",
    "region",
    "category",
    "sub_category",
)

LINE_FEATURES = f"""
    SELECT row_id, {", ".join(f"{sql.finite_or_null(name)} AS {name}" for name in _NUMERIC_COLUMNS)},
        {", ".join(_CATEGORICAL_COLUMNS)}, {sql.finite_or_null("profit")} AS profit
    FROM {sql.with_date_features("order_lines")}"""

_FEATURES_CTE = f"WITH features AS MATERIALIZED ({LINE_FEATURES})"
_IMPUTED_NUMERIC_EXPRS = (
    f"coalesce({name}, (SELECT median({name}) FROM train)) AS {name}"
    for name in _NUMERIC_COLUMNS
)
_IMPUTED_CATEGORICAL_EXPRS = (
    f"""coalesce({name}, (
        SELECT {name} FROM train WHERE {name} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS {name}"""
    for name in _CATEGORICAL_COLUMNS
)
_IMPUTED_CTE = f"""{_FEATURES_CTE},
    split AS (SELECT *, {sql.DATASET_SPLIT} FROM features WHERE profit IS NOT NULL),
    train AS MATERIALIZED (SELECT * FROM split WHERE dataset = 'Train'),
    filled AS MATERIALIZED (
        SELECT row_id, dataset, {", ".join(_IMPUTED_NUMERIC_EXPRS)}, {", ".join(_IMPUTED_CATEGORICAL_EXPRS)} FROM split)"""


def _column_roles_sql(table: str, derived_columns: list[str]) -> str:
    return f"""
        SELECT '{table}' AS table_name, column_name,
            CASE WHEN column_name = 'profit' THEN 'target'
                 WHEN column_name IN ('sales', 'order_date', 'ship_date', 'row_id', 'order_id', 'customer_id',
                    'customer_name', 'product_id', 'product_name', 'postal_code') THEN 'dropped'
                 WHEN column_name ILIKE '%date%' THEN 'unused'
                 WHEN column_type IN ('BIGINT', 'DOUBLE') THEN 'numeric'
                 WHEN column_type = 'VARCHAR' THEN 'categorical' ELSE 'unused' END AS role,
            CASE WHEN role = 'categorical' THEN coalesce(distinct_values, 0) END AS categories
        FROM (SELECT column_name, column_type FROM (DESCRIBE {table}) UNION ALL SELECT unnest({derived_columns}), 'BIGINT')
        LEFT JOIN (
            SELECT name AS column_name, count(DISTINCT value) AS distinct_values
            FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {table}) ON COLUMNS(*)) GROUP BY name
        ) USING (column_name)"""


FEATURE_ROLES = sql.union_all(
    [
        _column_roles_sql("order_lines", list(_NUMERIC_COLUMNS[5:])),
        _column_roles_sql("outlet_lines", list(_NUMERIC_COLUMNS[5:8])),
    ]
)

_OUTLET_MEASURES = ("sales", "profit", "quantity", "discount")
OUTLET_IQR_BOUNDS = f"""
    WITH measures AS (SELECT {", ".join(f"{sql.finite_or_null(name)} AS {name}" for name in _OUTLET_MEASURES)} FROM outlet_lines)
    SELECT * EXCLUDE (outliers_before, outliers_after) FROM ({sql.capping_report("measures", _OUTLET_MEASURES)})"""

CAPPING_REPORT = (
    f"{_FEATURES_CTE} {sql.capping_report('features', [*_NUMERIC_COLUMNS, 'profit'])}"
)

CAPPED_LINES = f"""{_FEATURES_CTE}
    SELECT row_id, {", ".join(f"{sql.clip_outliers(name)} AS {name}" for name in [*_NUMERIC_COLUMNS, "profit"])} FROM features"""

BOX_STATS = sql.union_all(
    f"""SELECT '{case}' AS outlier_case, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
        quantile_cont(v, 0.75) AS q3, least(min(v) FILTER (v >= low), q1) AS whisker_low,
        greatest(max(v) FILTER (v <= high), q3) AS whisker_high, count(*) FILTER (v < low OR v > high) AS outliers
    FROM (SELECT v, {sql.iqr_bound("v", "-")} AS low, {sql.iqr_bound("v", "+")} AS high
          FROM (SELECT ({expr})::DOUBLE AS v FROM order_lines))"""
    for case, expr in {
        "raw": "quantity",
        "capped": sql.clip_outliers("quantity"),
    }.items()
)

TRAIN_TEST_SPLIT = f"SELECT row_id, {sql.DATASET_SPLIT} FROM order_lines"

IMPUTED_FEATURES = f"{_IMPUTED_CTE} SELECT * FROM filled"

_CATEGORY_COUNTS = sql.union_all(
    f"""SELECT {index} AS column_index, '{name}' AS column_name, {name} AS value,
        count(*) FILTER (dataset = 'Train') AS train_lines, count(*) FILTER (dataset = 'Test') AS test_lines
    FROM filled WHERE {name} IS NOT NULL GROUP BY {name} HAVING train_lines > 0"""
    for index, name in enumerate(_CATEGORICAL_COLUMNS)
)
ONE_HOT_VOCABULARY = f"""{_IMPUTED_CTE}
    SELECT column_name, value, 'cat__' || column_name || '_' || value AS feature,
        (row_number() OVER (ORDER BY column_index, value) - 1)::INT AS position, train_lines, test_lines
    FROM ({_CATEGORY_COUNTS})"""

FEATURE_MATRIX = _IMPUTED_CTE + sql.union_all(
    [
        *(
            f"SELECT row_id, dataset, 'num__{name}' AS feature, {name} AS value FROM filled WHERE {name} <> 0"
            for name in _NUMERIC_COLUMNS
        ),
        *(
            f"SELECT row_id, dataset, 'cat__{name}_' || {name}, 1 FROM filled SEMI JOIN train USING ({name})"
            for name in _CATEGORICAL_COLUMNS
        ),
    ]
)
