"""Readers for the Parquet source tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.schema import FEED_SCHEMA, LINE_SCHEMA
from tillsight.sources import files


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exported order lines, with dates as strings."""
    return spark.read.schema(LINE_SCHEMA).parquet(
        files.join(data_dir, "order_lines.parquet")
    )


def order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed of new and corrected order lines. Each message holds a full version of a line."""
    return spark.read.schema(FEED_SCHEMA).parquet(
        files.join(data_dir, "order_feed.parquet")
    )


def order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV exports sent by shops, one row per file with its ``file_id`` and ``content``."""
    return spark.read.parquet(files.join(data_dir, "order_files.parquet"))


def outlet_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order lines from outlet point-of-sale systems, which use a different schema."""
    return spark.read.parquet(files.join(data_dir, "outlet_lines.parquet"))
