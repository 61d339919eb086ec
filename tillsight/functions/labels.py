"""Display labels for months, bins and amounts."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsight.functions.columns import ColumnOrName, column
from tillsight.functions.numbers import DECIMALS, nan_to_null


def year_month_label(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Format a year and month like ``2023-04``, zero-padding the month to at least two digits."""
    month_str = column(month).cast("string")
    padded = F.lpad(month_str, F.greatest(F.length(month_str), F.lit(2)), "0")
    return F.concat(column(year).cast("string"), F.lit("-"), padded)


def bin_label(
    value: ColumnOrName, edges: Sequence[float], labels: Sequence[object]
) -> Column:
    """Return the label of the bin that contains the value, or null if it is out of range.

    Each bin excludes its lower edge and includes its upper edge.
    """
    if len(labels) != len(edges) - 1 or list(edges) != sorted(set(edges)):
        raise ValueError(
            "Bands need ascending edges and one label for each pair of neighbouring edges"
        )
    value_col = column(value)
    label_expr = F.when(value_col <= edges[0], None)
    for upper, label in zip(edges[1:], labels):
        label_expr = label_expr.when(value_col <= upper, label)
    return label_expr


def format_amount(name: str, digits: int = 2) -> Column:
    """Format an amount with thousands separators, such as ``-12,345.60``, using half-even rounding.

    The value is first rounded to at least ``DECIMALS`` places, so floating-point error in a sum cannot
    break a tie. Infinities and amounts that overflow the decimal type fall back to a plain string cast.
    """
    amount = nan_to_null(name)
    decimal_amount = F.bround(amount.try_cast("decimal(38, 12)"), max(DECIMALS, digits))
    return F.coalesce(
        F.format_number(F.bround(decimal_amount, digits), digits), amount.cast("string")
    )
