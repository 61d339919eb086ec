"""Backfills for the streaming jobs. Each replays a stored table in micro-batches and returns the result."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.plans.ingest import Ingested
from tillsight.queries.loading import landed_exports
from tillsight.queries.profit import saved_boosting_model
from tillsight.runtime import create_scratch_folder
from tillsight.sources import files
from tillsight.sources.stored_table import StoredTable
from tillsight.sources.tables import order_feed, order_files, order_lines
from tillsight.streaming import customers, exports, feed, scoring
from tillsight.streaming.running import replay_as_stream

REPLAY_BATCHES = 3


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed CSV exports incrementally and return the resulting order lines."""
    output_dir = create_scratch_folder(spark, "stream")
    files_per_batch = order_files(spark, data_dir).count() // REPLAY_BATCHES + 1
    exports.start_csv_ingest(
        spark, landed_exports(spark, data_dir), output_dir, files_per_batch
    ).awaitTermination()
    return Ingested(spark, output_dir).lines()


def stream_upsert_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change feed and return the latest version of each order line."""
    output_dir = create_scratch_folder(spark, "stream")
    feed.start_line_upserts(
        _replay_as_stream(order_feed(spark, data_dir)), output_dir
    ).awaitTermination()
    return StoredTable(spark, files.join(output_dir, feed.LINES)).read()


def stream_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and profit by month and region, using the latest version of each line in the feed."""
    output_dir = create_scratch_folder(spark, "stream")
    feed.start_monthly_summary(
        _replay_as_stream(order_feed(spark, data_dir)), output_dir
    ).awaitTermination()
    return StoredTable(spark, files.join(output_dir, feed.MONTHLY_SUMMARY)).read()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of redeliveries, missing values and invalid dates in the feed."""
    output_dir = create_scratch_folder(spark, "stream")
    feed.start_quality_monitor(
        _replay_as_stream(order_feed(spark, data_dir)), output_dir
    ).awaitTermination()
    return StoredTable(spark, files.join(output_dir, feed.DAILY_QUALITY)).read()


def stream_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update customer features incrementally from a stream of order lines and return the final table."""
    output_dir = create_scratch_folder(spark, "stream")
    customers.start_customer_features(
        _replay_as_stream(order_lines(spark, data_dir)), output_dir
    ).awaitTermination()
    return StoredTable(
        spark, files.join(output_dir, customers.CUSTOMER_FEATURES_TABLE)
    ).read()


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed values that fall outside the IQR bounds computed from the order lines."""
    output_dir = create_scratch_folder(spark, "stream")
    feed_stream = _replay_as_stream(order_feed(spark, data_dir))
    scoring.start_outlier_alerts(
        feed_stream, order_lines(spark, data_dir), output_dir
    ).awaitTermination()
    return spark.read.parquet(files.join(output_dir, scoring.ALERTS))


def stream_profit_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict profit for each feed message using a model trained on the order lines."""
    output_dir = create_scratch_folder(spark, "stream")
    feed_stream = _replay_as_stream(order_feed(spark, data_dir))
    scoring.start_profit_scoring(
        feed_stream, saved_boosting_model(spark, data_dir), output_dir
    ).awaitTermination()
    return spark.read.parquet(files.join(output_dir, scoring.SCORES))


def _replay_as_stream(df: DataFrame) -> DataFrame:
    return replay_as_stream(
        df,
        files.join(create_scratch_folder(df.sparkSession, "replay"), "arrivals"),
        REPLAY_BATCHES,
    )
