"""Data quality checks for missing values, duplicate rows and invalid dates. Issues are counted, not removed."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.columns import (
    ColumnOrName,
    column,
    row_fingerprint,
    quote_identifier,
)
from tillsight.operators.columns import missing_as_null, compute_summary_rows
from tillsight.operators.dates import coerce_dates


def column_profile(df: DataFrame) -> DataFrame:
    """Return the position, data type, and non-null and null counts of each column."""
    return compute_summary_rows(missing_as_null(df), column_profile_exprs(df))


def column_profile_exprs(df: DataFrame) -> Iterator[dict[str, object]]:
    """Yield the ``summary_agg`` expressions for each ``column_profile`` row. Assumes the input has no NaN."""
    for position, (name, data_type) in enumerate(df.dtypes, start=1):
        yield {
            "position": position,
            "column_name": name,
            "data_type": data_type,
            "row_count": F.count("*"),
            "non_null": F.count(column(name)),
            "null_count": F.count("*") - F.count(column(name)),
        }


def null_counts(df: DataFrame) -> DataFrame:
    """Count the null and NaN values in each column."""
    return column_profile(df).select("column_name", "null_count")


def null_count_per_row(columns: Sequence[str]) -> Column:
    """Return an expression that counts the nulls across ``columns`` in each row."""
    return F.expr(
        " + ".join(f"int(isnull({quote_identifier(name)}))" for name in columns) or "0"
    )


def find_duplicate_groups(df: DataFrame, display_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per group of exact duplicates, with ``display_cols`` and an ``extra_copies`` count.

    Missing values compare as equal. Row fingerprints are shuffled instead of full rows.
    """
    return (
        missing_as_null(df)
        .groupBy(*row_fingerprint(df.columns), *map(column, display_cols))
        .agg((F.count("*") - 1).alias("extra_copies"))
        .filter(F.col("extra_copies") > 0)
        .select(*map(column, display_cols), "extra_copies")
    )


def count_duplicates(df: DataFrame) -> DataFrame:
    """Count duplicate rows, excluding the first occurrence: three identical rows count as two."""
    return find_duplicate_groups(df).agg(
        _sum_or_zero("extra_copies").alias("duplicate_rows")
    )


def quality_summary(df: DataFrame) -> DataFrame:
    """Return the row, column, missing cell and duplicate row counts as ``metric`` and ``value`` pairs."""
    hashed_df = missing_as_null(df).select(
        *row_fingerprint(df.columns), null_count_per_row(df.columns).alias("missing")
    )
    return _summarize_quality(
        hashed_df.withColumn("stage", F.lit(0)), ["raw"], len(df.columns)
    ).drop("stage")


def quality_by_stage(df: DataFrame, date_cols: Sequence[str]) -> DataFrame:
    """Compute ``quality_summary`` before (``raw``) and after (``parsed``) date parsing, in a single scan.

    Parsing turns invalid dates into nulls and makes different formats of the same timestamp compare as equal.
    """
    non_date_cols = [name for name in df.columns if name not in date_cols]
    raw_date_cols = [f"_unparsed_{name}" for name in date_cols]
    projected_df = missing_as_null(df).select(
        F.struct(*row_fingerprint(non_date_cols)).alias("_others"),
        null_count_per_row(non_date_cols).alias("_others_missing"),
        *map(column, date_cols),
        *(
            column(name).alias(raw_name)
            for name, raw_name in zip(date_cols, raw_date_cols)
        ),
    )

    def build_stage_struct(stage: int, stage_cols: Sequence[str]) -> Column:
        null_count = F.col("_others_missing") + null_count_per_row(stage_cols)
        return F.struct(
            F.lit(stage).alias("stage"),
            *row_fingerprint(["_others", *stage_cols]),
            null_count.alias("missing"),
        )

    hashed_df = coerce_dates(projected_df, date_cols).select(
        F.inline(
            F.array(
                build_stage_struct(0, raw_date_cols), build_stage_struct(1, date_cols)
            )
        )
    )
    return _summarize_quality(hashed_df, ["raw", "parsed"], len(df.columns))


def date_audit(df: DataFrame, date_cols: Sequence[str]) -> DataFrame:
    """Return the valid and invalid counts and the date range of each date column. Nulls count as invalid."""
    return compute_summary_rows(
        coerce_dates(df, date_cols),
        date_audit_exprs({name: column(name) for name in date_cols}),
    )


def date_audit_exprs(parsed_dates: Mapping[str, Column]) -> Iterator[dict[str, object]]:
    """Yield the ``summary_agg`` expressions for each ``date_audit`` row, given parsed dates by column name."""
    for name, date in parsed_dates.items():
        yield {
            "column_name": name,
            "valid_count": F.count(date),
            "invalid_count": F.count("*") - F.count(date),
            "earliest": F.min(date),
            "latest": F.max(date),
        }


def audit_derived_columns(
    df: DataFrame, derived_by_stored: Mapping[str, str]
) -> DataFrame:
    """Reconcile each stored column with its derived counterpart, counting matches, mismatches and nulls."""

    def build_comparison_exprs(name: str) -> dict[str, object]:
        stored = column(name)
        derived = column(derived_by_stored[name])
        return {
            "column_name": name,
            "agree": F.count_if(stored == derived),
            "disagree": F.count_if(stored != derived),
            "only_stored": F.count_if(stored.isNotNull() & derived.isNull()),
            "only_derived": F.count_if(stored.isNull() & derived.isNotNull()),
            "neither": F.count_if(stored.isNull() & derived.isNull()),
        }

    return compute_summary_rows(df, map(build_comparison_exprs, derived_by_stored))


def _summarize_quality(
    hashed_df: DataFrame, stages: Sequence[str], column_count: int
) -> DataFrame:
    """Aggregate quality metrics from rows with a fingerprint, a ``missing`` count and an index into ``stages``."""
    distinct_df = hashed_df.groupBy(*hashed_df.drop("missing").columns).agg(
        F.count("*").alias("copies"), F.sum("missing").alias("missing")
    )

    def build_metrics(stage: int) -> dict[str, Column]:
        def sum_for_stage(value: Column) -> Column:
            return _sum_or_zero(F.when(F.col("stage") == stage, value))

        return {
            "rows": sum_for_stage(F.col("copies")),
            "columns": F.lit(column_count).cast("bigint"),
            "missing_cells": sum_for_stage(F.col("missing")),
            "duplicate_rows": sum_for_stage(F.col("copies") - 1),
        }

    return compute_summary_rows(
        distinct_df,
        (
            {"stage": name, "metric": metric, "value": value}
            for stage, name in enumerate(stages)
            for metric, value in build_metrics(stage).items()
        ),
    )


def _sum_or_zero(value: ColumnOrName) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))
