"""Descriptive statistics and binned data for distribution charts. Non-finite values are ignored."""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations_with_replacement, pairwise, product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillsight.functions.columns import all_not_null, column
from tillsight.functions.numbers import clip, stable_stddev_pop, finite, is_non_constant
from tillsight.operators.columns import compute_summary_rows
from tillsight.operators.quantiles import QUARTILES, compute_quantiles
from tillsight.runtime import create_small_table

GRID_BINS = 20

_HISTOGRAM_SCHEMA = "bin int, lower_edge double, upper_edge double, row_count bigint"


def describe(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.0
) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and quartiles, one row per column.

    Quartiles are exact by default. ``rank_error`` sets the allowed rank error as a fraction of the value count.
    """
    return compute_summary_rows(df, describe_exprs(df, columns, rank_error))


def describe_exprs(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.0
) -> Iterator[dict[str, object]]:
    """Yield the ``summary_agg`` expressions for each ``describe`` row. Runs separate Spark jobs for the quartiles."""
    quartiles = compute_quantiles(df, columns, QUARTILES, rank_error)
    for name in columns:
        value = finite(name)
        q1, median, q3 = (
            F.lit(q).cast("double") for q in quartiles.get(name, [None] * 3)
        )
        yield {
            "column_name": name,
            "value_count": F.count(value),
            "mean": F.avg(value),
            "std": F.stddev_samp(value),
            "min_value": F.min(value),
            "q1": q1,
            "median": median,
            "q3": q3,
            "max_value": F.max(value),
        }


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every ordered pair of columns in a single scan.

    Each pair uses the rows where both values are finite. The correlation is null if either column is
    constant over those rows.
    """
    finite_df = df.select(*(finite(name).alias(name) for name in columns))
    (pair_stats,) = finite_df.agg(
        correlation_agg([column(name) for name in columns])
    ).first()
    return build_correlation_table(df.sparkSession, columns, pair_stats)


def correlation_agg(values: Sequence[Column]) -> Column:
    """Aggregate the non-null pair count and correlation of each unordered pair of finite-valued columns."""
    return F.array(
        *(_correlation(x, y) for x, y in combinations_with_replacement(values, 2))
    )


def build_correlation_table(
    spark: SparkSession, columns: Sequence[str], pair_stats: Sequence[Sequence]
) -> DataFrame:
    """Build the ``correlation_matrix`` output from the result of ``correlation_agg``."""
    stats_by_pair = dict(zip(combinations_with_replacement(columns, 2), pair_stats))
    rows = (
        (x, y, *(stats_by_pair.get((x, y)) or stats_by_pair[y, x]))
        for x, y in product(columns, columns)
    )
    return create_small_table(
        spark, rows, "column_x string, column_y string, pair_count bigint, corr double"
    )


@dataclass(frozen=True)
class Axis:
    """Equal-width bins, numbered from 1, between a column's min and max. ``edges`` is empty if there are no values."""

    edges: Sequence[Fraction]

    @classmethod
    def between(cls, low: float | None, high: float | None, num_bins: int) -> "Axis":
        """Create an axis from ``low`` to ``high``. If they are equal, pad the range by 0.5 on each side."""
        if low is None:
            return cls([])
        margin = Fraction(1, 2) if low == high else 0
        low, high = Fraction(low) - margin, Fraction(high) + margin
        return cls(
            [low + (high - low) * step / num_bins for step in range(num_bins + 1)]
        )

    def exact_bin(self, value: Column, is_integral: bool) -> Column:
        """Return the bin number using exact rational edges, so rounding never misplaces a boundary value."""
        lower_bounds = [
            math.ceil(edge) if is_integral else _ceil_to_double(edge)
            for edge in self.edges[:-1]
        ]
        bin_cases = (
            F.when(value >= bound, number)
            for number, bound in reversed(list(enumerate(lower_bounds, start=1)))
        )
        return F.coalesce(*bin_cases, F.lit(None).cast("int"))

    def grid_bin(self, value: Column) -> Column:
        """Return the bin number using floating-point arithmetic."""
        low, *inner_edges, high = map(float, self.edges or (0, 1))
        return clip(
            F.floor((value - low) / (high - low) * (len(inner_edges) + 1)) + 1,
            1,
            len(inner_edges) + 1,
        ).cast("int")

    def histogram(self, spark: SparkSession, counts: Mapping[int, int]) -> DataFrame:
        """Return one row per bin with its edges and count."""
        intervals = enumerate(pairwise(map(float, self.edges)), start=1)
        return create_small_table(
            spark,
            ((n, *bounds, counts.get(n, 0)) for n, bounds in intervals),
            _HISTOGRAM_SCHEMA,
        )


def min_max_agg(value: Column) -> Column:
    """Aggregate ``value`` into a ``[min, max]`` array."""
    return F.array(F.min(value), F.max(value))


def get_histogram_values(df: DataFrame, name: str) -> tuple[Column, bool]:
    """Return the column expression to bin and whether the column has an integral type."""
    is_integral = isinstance(df.schema[name].dataType, IntegralType)
    return column(name) if is_integral else finite(name), is_integral


def histogram(df: DataFrame, name: str, num_bins: int) -> DataFrame:
    """Count values in ``num_bins`` equal-width bins, including empty bins. Return no rows if there are no values.

    Each bin includes its lower edge, and the last bin also includes its upper edge.
    """
    value, is_integral = get_histogram_values(df, name)
    values_df = df.select(value.alias("value")).dropna()
    axis = Axis.between(
        *values_df.agg(min_max_agg(F.col("value"))).first()[0], num_bins
    )
    counts_df = values_df.groupBy(axis.exact_bin(F.col("value"), is_integral)).count()
    return axis.histogram(df.sparkSession, dict(counts_df.collect()))


def scatter_density(
    df: DataFrame,
    axes: Mapping[str, str],
    num_bins: int = GRID_BINS,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Count rows per grid cell, which keeps the output small compared with one point per row.

    ``axes`` maps each output column to the input column it bins, numbered 1 to ``num_bins``. All ``group_by``
    groups share the same grid. Empty cells are omitted.
    """
    points_df = df.select(
        *map(column, group_by),
        *(finite(name).alias(axis) for axis, name in axes.items())
    )
    points_df = points_df.filter(all_not_null(axes))
    ranges = points_df.agg(*(min_max_agg(column(axis)) for axis in axes)).first()
    bin_exprs = (
        Axis.between(*bounds, num_bins).grid_bin(column(axis)).alias(axis)
        for axis, bounds in zip(axes, ranges)
    )
    return points_df.groupBy(*map(column, group_by), *bin_exprs).agg(
        F.count("*").alias("row_count")
    )


def _correlation(x: Column, y: Column) -> Column:
    if x is y:
        return F.struct(F.count(x), F.when(is_non_constant(x), 1.0))
    x, y = F.when(F.isnotnull(y), x), F.when(F.isnotnull(x), y)
    # Under ANSI mode, Spark's corr raises on a constant column.
    pearson = F.nanvl(
        F.try_divide(F.covar_pop(x, y), stable_stddev_pop(x) * stable_stddev_pop(y)),
        F.lit(None),
    )
    return F.struct(F.count(x), clip(pearson, -1.0, 1.0))


def _ceil_to_double(edge: Fraction) -> float:
    nearest = float(edge)
    return nearest if nearest >= edge else math.nextafter(nearest, math.inf)
