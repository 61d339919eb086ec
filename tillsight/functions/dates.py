"""Date parsing and arithmetic. Results are timezone-naive and do not depend on the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsight.functions.columns import ColumnOrName, column

# Matches the years 1678 to 2261. Other years are treated as sentinel values, such as 0001-01-01 and 9999-12-31.
_YEAR_PATTERN = r"(?:2[01]\d\d|22[0-5]\d|226[01]|1[7-9]\d\d|16[89]\d|167[89])"
_ISO_DATE_PATTERN = rf"\A{_YEAR_PATTERN}-\d\d-\d\d(?: \d\d:\d\d:\d\d)?\z"
_MONTH_FIRST_PATTERN = rf"\A(0?\d|1[0-2])/(\d\d?)/({_YEAR_PATTERN})\z"


def parse_timestamp(text: ColumnOrName, formats: Sequence[str] | None = None) -> Column:
    """Parse a string as a timestamp, ignoring surrounding spaces. Unparseable values become null.

    By default the string must match ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss`` or ``M/d/yyyy`` and be a valid
    timestamp in the years 1678 to 2261. ``formats`` overrides that rule with Spark datetime patterns; the
    first one that matches is used.
    """
    trimmed = F.trim(column(text).cast("string"))
    if formats:
        return F.coalesce(
            *(_parse_with_format(trimmed, pattern) for pattern in formats)
        )
    iso = F.when(trimmed.rlike(_ISO_DATE_PATTERN), trimmed).when(
        trimmed.rlike(_MONTH_FIRST_PATTERN),
        F.regexp_replace(trimmed, _MONTH_FIRST_PATTERN, "$3-$1-$2"),
    )
    return iso.try_cast("timestamp_ntz")


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time floored to whole days: 23:00 to 01:00 the next day is 0, and the reverse is -1."""
    elapsed = column(end).cast("timestamp_ntz") - column(start).cast("timestamp_ntz")
    truncated_days = F.extract(F.lit("DAY"), elapsed)
    return truncated_days - (elapsed < F.make_dt_interval(truncated_days)).cast(
        "bigint"
    )


def _parse_with_format(text: Column, pattern: str) -> Column:
    # Parse as UTC to preserve times that fall in a daylight saving gap in the session time zone.
    instant = F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X"))
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)
