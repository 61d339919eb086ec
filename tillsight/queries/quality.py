"""Data quality queries for order lines: missing values, duplicates, invalid dates and measure distributions."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import columns, dates, profiling, ranking, statistics
from tillsight.reports import measures
from tillsight.schema import DATE_COLUMNS
from tillsight.sources.tables import order_lines, outlet_lines


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five order lines, sorted by ``row_id``."""
    return ranking.preview(order_lines(spark, data_dir), 5, order_by=["row_id"])


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse order and ship dates as timestamps, and derive their date parts and the days to ship."""
    lines = order_lines(spark, data_dir).select("row_id", *DATE_COLUMNS)
    return dates.with_calendar(lines).withColumnsRenamed(
        {"order_date": "order_ts", "ship_date": "ship_ts"}
    )


def coerce_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outlet lines with every column that has a date-like name parsed as a timestamp."""
    return dates.coerce_dates(outlet_lines(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and the non-null and null counts of each column."""
    return profiling.column_profile(order_lines(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column of the outlet lines."""
    return profiling.null_counts(outlet_lines(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate outlet lines, excluding the first occurrence of each."""
    return profiling.count_duplicates(outlet_lines(spark, data_dir))


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duplicated order line with its number of extra copies."""
    output_columns = ["row_id", "order_id", "customer_id", "product_id"]
    return profiling.find_duplicate_groups(order_lines(spark, data_dir), output_columns)


def drop_non_finite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop order lines that contain a null, NaN or infinite value."""
    return columns.drop_non_finite(order_lines(spark, data_dir))


def date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid count, invalid count and date range of the order and ship dates."""
    return profiling.date_audit(order_lines(spark, data_dir), DATE_COLUMNS)


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, columns, missing cells and duplicate rows before and after date parsing."""
    return profiling.quality_by_stage(order_lines(spark, data_dir), DATE_COLUMNS)


def stored_calendar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored year, month and shipping days with the values derived from the dates."""
    return measures.stored_calendar_audit(order_lines(spark, data_dir))


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of the five main measures."""
    return measures.describe_measures(order_lines(spark, data_dir))


def approx_describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``describe_measures`` in fewer passes, using approximate quartiles (rank error within 0.1%)."""
    return measures.describe_measures(order_lines(spark, data_dir), rank_error=0.0009)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairwise correlations of discount, profit, sales and quantity."""
    return statistics.correlation_matrix(
        order_lines(spark, data_dir), measures.CORRELATED_MEASURES
    )


def shipping_days_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of shipping days with twelve equal-width bins."""
    return measures.shipping_days_histogram(order_lines(spark, data_dir))


def discount_profit_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 2D histogram of order lines by discount and profit."""
    return measures.discount_profit_density(order_lines(spark, data_dir))
