"""Score change feed messages using outlier fences and models fitted on historical data.

Every version of a line is scored, and redelivered messages are deduplicated. Each job pins its fences or model
version on first start and reuses them after a restart.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillsight.models.line_model import LineModel
from tillsight.operators.outliers import Fences
from tillsight.sources import files
from tillsight.sources.journal import Journal
from tillsight.streaming.running import deduplicate_stream, start_parquet_append

ALERTS, SCORES = "alerts", "scores"
MONITORED_MEASURES = ("profit", "quantity", "discount", "shipping_days")


def start_outlier_alerts(
    feed: DataFrame, history: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append one row to ``<output>/alerts`` per message and measure outside the fences fitted on ``history``."""
    journal = Journal(feed.sparkSession, files.join(output, "fences"))
    fences = Fences.from_document(
        journal.latest_or_append(
            lambda: Fences.fit(history, MONITORED_MEASURES).to_document()
        )
    )
    # Deduplicate after filtering so that state is kept only for the few messages that raise an alert.
    alerts_df = deduplicate_stream(
        fences.violations(feed, keep=["feed_id", "row_id"]), ["feed_id", "column_name"]
    )
    return start_parquet_append(
        alerts_df.select("feed_id", "column_name", "row_id", "value", "capped_value"),
        output,
        ALERTS,
        interval,
    )


def start_profit_scoring(
    feed: DataFrame, model_dir: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append the saved model's prediction for each message to ``<output>/scores``, flagging likely losses."""
    spark = feed.sparkSession
    pinned_version = Journal(spark, files.join(output, "model")).latest_or_append(
        Journal(spark, model_dir).require_latest
    )
    predictions_df = LineModel.load(spark, model_dir, pinned_version).predict(
        feed, keep=["feed_id", "row_id"]
    )
    scores_df = predictions_df.drop("residual").withColumn(
        "likely_loss", F.col("predicted") < 0
    )
    return start_parquet_append(
        deduplicate_stream(scores_df, ["feed_id"]), output, SCORES, interval
    )
