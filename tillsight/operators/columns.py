"""Validate, rename and derive columns. Nothing here triggers a Spark job."""

import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillsight.functions.columns import all_not_null, column, quote_identifier, record
from tillsight.functions.labels import format_amount
from tillsight.functions.numbers import double_sql, finite, nan_to_null, safe_divide

_FLOAT_TYPES = ("double", "float")


def clean_column_names(df: DataFrame, snake_case: bool = False) -> DataFrame:
    """Trim every column name. With ``snake_case``, ``State/Province`` becomes ``state_province``."""
    names = [name.strip() for name in df.columns]
    if snake_case:
        names = [
            re.sub(r"[\W_]+", "_", name).strip("_").lower() or name for name in names
        ]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ValueError(
            f"Columns share a name after cleaning: {', '.join(duplicates)}"
        )
    return df.toDF(*names)


def require_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Return ``df``, or raise ``ValueError`` listing all required columns that are missing."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"Required columns are absent: {', '.join(missing)}")
    return df


def get_numeric_columns(df: DataFrame, names: Iterable[str] | None = None) -> list[str]:
    """Return the columns in ``names`` (default: all columns) that exist and have a numeric type."""
    numeric = {
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    }
    return [
        name for name in (df.columns if names is None else names) if name in numeric
    ]


def missing_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns, so missing values have a single representation."""
    return df.withColumns(
        {name: nan_to_null(name) for name, dtype in df.dtypes if dtype in _FLOAT_TYPES}
    )


def as_finite_doubles(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Cast the given numeric columns to double, replacing NaN and infinite values with null."""
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            n: finite(n) if dtypes[n] in _FLOAT_TYPES else column(n).cast("double")
            for n in names
        }
    )


def drop_non_finite(df: DataFrame) -> DataFrame:
    """Drop rows that contain a null, NaN or infinite value."""
    filters = [
        f"abs({quote_identifier(name)}) < double('inf')"
        for name, dtype in df.dtypes
        if dtype in _FLOAT_TYPES
    ]
    return df.filter(all_not_null(df.columns)).filter(" and ".join(filters) or "true")


def with_ratios(df: DataFrame, definitions: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Add one column per ``name: (numerator, denominator)`` entry. Division by zero yields null."""
    return df.withColumns(
        {name: safe_divide(*operands) for name, operands in definitions.items()}
    )


def format_measures(df: DataFrame, names: Iterable[str], digits: int = 2) -> DataFrame:
    """Format the given measures as strings with thousands separators."""
    return df.withColumns({name: format_amount(name, digits) for name in names})


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_as_text(
    df: DataFrame, names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the given columns into rows of ``keep``, ``column_name`` and a string ``value``."""
    id_cols = [column(name) for name in keep]
    if not names:
        return df.select(
            *id_cols, F.lit("").alias("column_name"), F.lit("").alias("value")
        ).limit(0)
    return df.unpivot(
        id_cols,
        [column(name).cast("string").alias(name) for name in names],
        "column_name",
        "value",
    )


def unpivot_numeric(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Unpivot the given columns into rows of ``source`` (an index into ``names``) and ``value`` (finite or null)."""
    return df.select(
        F.posexplode(F.array(*map(finite, names))).alias("source", "value")
    )


def value_by_source(values: Sequence[float | None]) -> Column:
    """Look up the entry of ``values`` for the source column of each ``unpivot_numeric`` row."""
    return F.expr(f"array({', '.join(map(double_sql, values))})[source]")


def summary_agg(rows: Iterable[Mapping[str, object]]) -> Column:
    """Build an aggregate expression that returns an array of structs, one per mapping.

    All mappings must have the same keys. Each value is an aggregate or a literal.
    """
    structs = [record(row) for row in rows]
    if not structs:
        raise ValueError("There is no column to summarise")
    return F.array(*structs)


def compute_summary_rows(
    df: DataFrame, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Compute the ``summary_agg`` rows over the whole DataFrame in one scan, even if it is empty."""
    # The count forces an aggregation even when all values are literals.
    return df.agg(summary_agg(rows).alias("rows"), F.count("*")).select(
        F.inline("rows")
    )
