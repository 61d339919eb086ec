"""Queries for the individual sales report tables and the full report job."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.plans.sales_report import run_sales_report
from tillsight.reports import digest, rankings, summaries
from tillsight.runtime import create_scratch_folder
from tillsight.sources.tables import order_lines


def sales_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full sales report and return its digest."""
    return run_sales_report(
        spark, order_lines(spark, data_dir), create_scratch_folder(spark, "report")
    )


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales, profit, units, orders, customers, products and losses."""
    return summaries.overview_kpis(order_lines(spark, data_dir))


def overview_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overview KPIs formatted as strings for display."""
    return summaries.overview_text(order_lines(spark, data_dir))


def yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, profit, quantity and orders by year."""
    return summaries.yearly_summary(order_lines(spark, data_dir))


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and profit by month."""
    return summaries.monthly_summary(order_lines(spark, data_dir))


def region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, profit, quantity, orders and customers by region."""
    return summaries.region_summary(order_lines(spark, data_dir))


def state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and profit by state or province."""
    return summaries.state_summary(order_lines(spark, data_dir))


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank product categories by sales and by profit."""
    return summaries.category_summary(order_lines(spark, data_dir))


def subcategory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, profit and quantity by sub-category."""
    return summaries.subcategory_summary(order_lines(spark, data_dir))


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and profit by product name."""
    return summaries.product_summary(order_lines(spark, data_dir))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals, average spend and profit margin by customer segment."""
    return summaries.segment_summary(order_lines(spark, data_dir))


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, profit and orders by customer name."""
    return summaries.customer_summary(order_lines(spark, data_dir))


def discount_level_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and profit by discount level."""
    return summaries.discount_level_summary(order_lines(spark, data_dir))


def discount_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and profit for each of the eight discount bands."""
    return summaries.discount_band_summary(order_lines(spark, data_dir))


def discount_loss_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate profit and losses by sub-category and discount band."""
    return summaries.discount_loss_hotspots(order_lines(spark, data_dir))


def ship_mode_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average shipping days, orders, sales and profit by ship mode."""
    return summaries.ship_mode_summary(order_lines(spark, data_dir))


def loss_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines with negative profit."""
    return summaries.loss_lines(order_lines(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the main measures over a cube of year, region, category and segment."""
    return summaries.sales_cube(order_lines(spark, data_dir))


def state_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten states by sales and by profit, and the bottom ten by profit."""
    return rankings.rankings(order_lines(spark, data_dir), "state_province")


def subcategory_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten and bottom ten sub-categories by profit."""
    return rankings.rankings(order_lines(spark, data_dir), "sub_category")


def product_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by sales and by profit, and the bottom ten by profit."""
    return rankings.rankings(order_lines(spark, data_dir), "product_name")


def customer_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by sales and by profit."""
    return rankings.rankings(order_lines(spark, data_dir), "customer_name")


def headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key findings: the best year, regions, categories and segment, and the worst sub-category."""
    return rankings.headlines(order_lines(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of orders, customers and products by report dimension."""
    return digest.estimated_distinct_counts(order_lines(spark, data_dir))
