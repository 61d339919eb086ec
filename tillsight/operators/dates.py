"""Parse date columns and derive calendar features from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.dates import elapsed_days, parse_timestamp
from tillsight.schema import DATE_COLUMNS

_DATE_TYPES = ("date", "timestamp", "timestamp_ntz")
_DATE_PART_FUNCTIONS = {"year": F.year, "month": F.month, "day": F.dayofmonth}


def is_date_name(name: str) -> bool:
    """Return whether a column name contains "date". This also matches names such as ``updated_by``."""
    return "date" in name.lower()


def coerce_dates(
    df: DataFrame,
    names: Sequence[str] | None = None,
    formats: Sequence[str] | None = None,
) -> DataFrame:
    """Parse the given columns (default: all with date-like names) as timestamps. Invalid values become null.

    Columns that are missing or already have a date or timestamp type are skipped.
    """
    candidates = list(filter(is_date_name, df.columns)) if names is None else names
    unparsed = [
        name
        for name, dtype in df.dtypes
        if name in candidates and dtype not in _DATE_TYPES
    ]
    return df.withColumns({name: parse_timestamp(name, formats) for name in unparsed})


def with_date_parts(df: DataFrame) -> DataFrame:
    """Add ``order_year``, ``order_month``, ``order_day`` and their ship date equivalents from parsed dates.

    Missing date columns are skipped.
    """
    return df.withColumns(
        {
            date_col.replace("date", part): extract(date_col)
            for date_col in DATE_COLUMNS
            if date_col in df.columns
            for part, extract in _DATE_PART_FUNCTIONS.items()
        }
    )


def shipping_days(df: DataFrame, default: int | None = None) -> DataFrame:
    """Add ``days_to_ship``, the whole days between the parsed order and ship dates. It may be negative.

    If either date column is missing, keep any existing ``days_to_ship``; otherwise use ``default``, if given.
    """
    if set(DATE_COLUMNS) <= set(df.columns):
        return df.withColumn("days_to_ship", elapsed_days(*DATE_COLUMNS))
    if default is None or "days_to_ship" in df.columns:
        return df
    return df.withColumn("days_to_ship", F.lit(default).cast("bigint"))


def with_calendar(df: DataFrame) -> DataFrame:
    """Parse the order and ship dates and add all derived calendar columns."""
    return shipping_days(with_date_parts(coerce_dates(df, DATE_COLUMNS)))
