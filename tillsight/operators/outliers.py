"""Outlier detection and capping with interquartile range (IQR) fences.

Fences are fitted once and stored as scalars. Clipping to them is a projection, so it needs no join and
also works on streaming data or later batches.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.columns import column, record
from tillsight.functions.numbers import clip, finite
from tillsight.operators.columns import (
    unpivot_numeric,
    get_numeric_columns,
    value_by_source,
    compute_summary_rows,
)
from tillsight.operators.quantiles import QUARTILES, compute_quantiles
from tillsight.runtime import create_small_table

IQR_FACTOR = 1.5

_BOUNDS_SCHEMA = "column_name string, q1 double, q3 double, iqr double, lower_bound double, upper_bound double"


def outlier_case(capped: bool) -> str:
    """Return the label that distinguishes results with capped outliers from raw results."""
    return "capped" if capped else "raw"


class Bounds(NamedTuple):
    """The quartiles and fences of one column; all ``None`` if it had no values."""

    q1: float | None = None
    q3: float | None = None
    iqr: float | None = None
    lower_bound: float | None = None
    upper_bound: float | None = None

    @classmethod
    def from_quartiles(
        cls, q1: float, q3: float, factor: float = IQR_FACTOR
    ) -> "Bounds":
        iqr = q3 - q1
        return cls(q1, q3, iqr, q1 - factor * iqr, q3 + factor * iqr)

    def clip(self, name: str) -> Column:
        """Clip a column to the fences. Non-finite values become null."""
        return finite(
            name,
            within=None if self.iqr is None else (self.lower_bound, self.upper_bound),
        )

    def excludes(self, value: Column) -> Column:
        """Return a predicate that is true where the value is strictly outside the fences."""
        return (
            F.lit(False)
            if self.iqr is None
            else ~value.between(self.lower_bound, self.upper_bound)
        )


@dataclass(frozen=True)
class Fences:
    """Outlier fences for multiple columns."""

    bounds: dict[str, Bounds]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        names: Sequence[str],
        factor: float = IQR_FACTOR,
        rank_error: float = 0.0,
    ) -> "Fences":
        """Fit fences at ``factor`` times the IQR beyond the quartiles of the finite values.

        Missing and non-numeric columns are skipped. ``rank_error`` is passed to ``compute_quantiles``.
        """
        bounds = dict.fromkeys(get_numeric_columns(df, names), Bounds())
        for name, (q1, q3) in compute_quantiles(
            df, list(bounds), (0.25, 0.75), rank_error
        ).items():
            bounds[name] = Bounds.from_quartiles(q1, q3, factor)
        return cls(bounds)

    def only(self, names: Sequence[str]) -> "Fences":
        """Return the fences for a subset of the columns."""
        return Fences({name: self.bounds[name] for name in names})

    def cap(self, df: DataFrame) -> DataFrame:
        """Clip each column to its fences, as doubles. No rows are dropped; non-finite values become null."""
        return df.withColumns(
            {name: bounds.clip(name) for name, bounds in self.bounds.items()}
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the quartiles and fences as a DataFrame with one row per column."""
        return create_small_table(
            spark,
            ((name, *bounds) for name, bounds in self.bounds.items()),
            _BOUNDS_SCHEMA,
        )

    def report(
        self, df: DataFrame, tolerance: float = 0.0, count_values: bool = False
    ) -> DataFrame:
        """Return the fences with outlier counts for ``df`` before and after clipping, computed in one scan.

        An outlier must exceed a fence by more than ``tolerance``. ``count_values`` adds a ``value_count`` column.
        """
        counts = self._count_outliers(df, tolerance)
        rows = (
            (name, *bounds, *counts.get(name, (0, 0, 0)))
            for name, bounds in self.bounds.items()
        )
        schema = f"{_BOUNDS_SCHEMA}, outliers_before bigint, outliers_after bigint, value_count bigint"
        report_df = create_small_table(df.sparkSession, rows, schema)
        return report_df if count_values else report_df.drop("value_count")

    def violations(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return one row per outlier value, with ``keep``, ``column_name``, ``value`` and ``capped_value``."""
        structs = (
            record(
                {
                    "column_name": name,
                    "value": finite(name),
                    "capped_value": bounds.clip(name),
                }
            )
            for name, bounds in self.bounds.items()
        )
        long_df = df.select(*map(column, keep), F.inline(F.array(*structs)))
        return long_df.filter(F.col("value") != F.col("capped_value"))

    def to_document(self) -> dict:
        return {name: bounds._asdict() for name, bounds in self.bounds.items()}

    @classmethod
    def from_document(cls, document: dict) -> "Fences":
        return cls({name: Bounds(**bounds) for name, bounds in document.items()})

    def _count_outliers(self, df: DataFrame, tolerance: float) -> dict[str, list[int]]:
        # Unpivot first: one aggregate per column would generate a method too large for the JVM to compile.
        names = list(self.bounds)
        if not names:
            return {}
        value = F.col("value")
        lower = value_by_source([bounds.lower_bound for bounds in self.bounds.values()])
        upper = value_by_source([bounds.upper_bound for bounds in self.bounds.values()])
        outlier_flags = (
            (v < lower - tolerance) | (v > upper + tolerance)
            for v in (value, clip(value, lower, upper))
        )
        counts_df = (
            unpivot_numeric(df, names)
            .groupBy("source")
            .agg(*map(F.count_if, outlier_flags), F.count(value))
        )
        return {names[source]: counts for source, *counts in counts_df.collect()}


def compute_iqr_bounds(
    df: DataFrame, names: Sequence[str], factor: float = IQR_FACTOR
) -> DataFrame:
    """Compute the exact quartiles and fences of each column."""
    return Fences.fit(df, names, factor).table(df.sparkSession)


def cap_outliers(
    df: DataFrame, names: Sequence[str], factor: float = IQR_FACTOR
) -> DataFrame:
    """Fit fences on ``df`` and clip each column to them."""
    return Fences.fit(df, names, factor).cap(df)


def box_stats(df: DataFrame, name: str) -> DataFrame:
    """Compute a column's box plot statistics before and after capping.

    Whiskers extend to the most extreme values within the fences, but never end inside the box.
    """
    raw_stats, raw_bounds = _compute_box_stats(df, finite(name))
    capped_stats, _ = _compute_box_stats(df, raw_bounds.clip(name))
    stats_by_case = {outlier_case(False): raw_stats, outlier_case(True): capped_stats}
    return compute_summary_rows(
        df, ({"outlier_case": case, **stats} for case, stats in stats_by_case.items())
    )


def _compute_box_stats(
    df: DataFrame, value: Column
) -> tuple[dict[str, Column], Bounds]:
    quartiles = compute_quantiles(
        df.select(value.alias("value")), ["value"], QUARTILES
    ).get("value")
    bounds = (
        Bounds.from_quartiles(quartiles[0], quartiles[2]) if quartiles else Bounds()
    )
    q1, median, q3 = (F.lit(q).cast("double") for q in quartiles or [None] * 3)
    inliers = F.when(~bounds.excludes(value), value)
    stats = {
        "q1": q1,
        "median": median,
        "q3": q3,
        "whisker_low": F.least(F.min(inliers), q1),
        "whisker_high": F.greatest(F.max(inliers), q3),
        "outliers": F.count_if(bounds.excludes(value)),
    }
    return stats, bounds
