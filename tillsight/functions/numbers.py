"""Arithmetic on numeric columns. Null and NaN both mean missing, and nothing here raises under ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsight.functions.columns import quote_identifier

# Amounts are recorded, and therefore compared, to this many decimal places.
DECIMALS = 4

_NOISE_TOLERANCE = 1e-13
_FIXED_POINT_SCALE = f"1e{DECIMALS}"
_MAX_FIXED_POINT_AMOUNT = 2**53 // 10**DECIMALS


def nan_to_null(name: str) -> Column:
    """Cast the column to double, replacing NaN with null."""
    return F.expr(_nan_to_null_sql(name))


def finite(name: str, within: tuple[float, float] | None = None) -> Column:
    """Cast the column to double, replacing NaN and infinities with null and clipping to ``within`` if given."""
    number = clipped = f"double({quote_identifier(name)})"
    if within:
        clipped = f"least(greatest({number}, {double_sql(within[0])}), {double_sql(within[1])})"
    return F.expr(f"if(abs({number}) < double('inf'), {clipped}, null)")


def round_for_comparison(name: str) -> Column:
    """Round an amount to ``DECIMALS`` places, the precision at which totals are compared for equality."""
    return F.expr(f"round({_nan_to_null_sql(name)}, {DECIMALS})")


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two totals, returning null where the denominator rounds to zero at ``DECIMALS`` places."""
    divisor = f"double({quote_identifier(denominator)})"
    return F.expr(
        f"try_divide({quote_identifier(numerator)}, if(abs({divisor}) >= 0.5 / {_FIXED_POINT_SCALE}, {divisor}, null))"
    )


def clip(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clip values to the given bounds. Null values stay null, and a null bound is ignored."""
    return F.when(
        F.isnotnull(value), F.least(F.greatest(value, F.lit(lower)), F.lit(upper))
    )


def total(name: str) -> Column:
    """Aggregate function: return the sum of the non-missing values, or 0 if there are none.

    Each value is split into a fixed-point part (whole ten-thousandths) and a remainder, which are summed
    separately. Integer-valued doubles add without rounding error, so monetary totals up to 9e11 are exact
    and independent of partitioning, at the speed of doubles. Larger totals are as accurate as a plain sum.
    """
    scaled, remainder = _split_fixed_point_sql(name)
    return F.expr(
        f"coalesce(sum({scaled}) / {_FIXED_POINT_SCALE} + sum({remainder}), 0D)"
    )


def mean(name: str) -> Column:
    """Aggregate function: return the mean of the non-missing values, summed as in ``total``; null if there are none."""
    scaled, remainder = _split_fixed_point_sql(name)
    return F.expr(
        f"try_divide(sum({scaled}), count({remainder}) * {_FIXED_POINT_SCALE}) + avg({remainder})"
    )


def is_non_constant(value: Column) -> Column:
    """Aggregate function: check whether the values differ. Unlike a variance check, this has no rounding error."""
    return F.max(value) > F.min(value)


def stable_stddev_pop(value: Column) -> Column:
    """Aggregate function: return the population standard deviation, or 0 if it is only floating-point noise."""
    stddev = F.stddev_pop(value)
    return F.when(stddev > F.abs(F.min(value)) * _NOISE_TOLERANCE, stddev).otherwise(
        0.0
    )


def double_sql(number: float | None) -> str:
    """Return a SQL expression for this double, without loss of precision."""
    return "double(null)" if number is None else f"double('{float(number)!r}')"


def _nan_to_null_sql(name: str) -> str:
    return f"nanvl(double({quote_identifier(name)}), null)"


def _split_fixed_point_sql(name: str) -> tuple[str, str]:
    number = _nan_to_null_sql(name)
    scaled = f"if(abs({number}) < {_MAX_FIXED_POINT_AMOUNT}, rint({number} * {_FIXED_POINT_SCALE}), 0D)"
    return scaled, f"{number} - {scaled} / {_FIXED_POINT_SCALE}"
