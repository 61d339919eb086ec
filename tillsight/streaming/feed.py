"""Maintain tables from a change feed. Results are independent of arrival order, batch boundaries and restarts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillsight.functions.dates import parse_timestamp
from tillsight.operators.changes import get_versions_to_upsert
from tillsight.operators.columns import missing_as_null
from tillsight.operators.profiling import null_count_per_row
from tillsight.plans.refresh import AggregateTable, refresh_tables
from tillsight.reports.totals import totals
from tillsight.schema import DATE_COLUMNS, LINE_COLUMNS
from tillsight.sources import files
from tillsight.sources.stored_table import StoredTable
from tillsight.streaming.running import deduplicate_stream, start_foreach_batch

LINES = "lines"
MONTHLY_SUMMARY = "monthly_summary"
DAILY_QUALITY = "daily_quality"

_MONTH_KEYS = ("year", "month", "region")
_MONTH_MEASURES = ("line_count", "loss_lines", "sales", "profit")
_MONTHLY_SUMMARY_TABLE = AggregateTable(
    _MONTH_KEYS, lambda lines_df: totals(lines_df, _MONTH_KEYS, _MONTH_MEASURES)
)


def start_line_upserts(
    feed: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest version of each order line into the ``StoredTable`` ``<output>/lines``."""
    table = _get_or_create_line_table(feed, output)
    return start_foreach_batch(
        feed,
        output,
        lambda batch_df, _: table.update(
            get_versions_to_upsert(table.read(), batch_df)
        ),
        interval,
    )


def start_monthly_summary(
    feed: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain sales and profit by month and region in the ``StoredTable`` ``<output>/monthly_summary``.

    Only the latest version of each line is counted. Groups affected by a batch are recomputed, which retracts
    the values replaced by corrections and, unlike subtracting them, is idempotent.
    """
    messages_df = feed.select(
        "feed_id", "changed_at", "row_id", *_MONTH_KEYS, "sales", "profit"
    )
    line_table = _get_or_create_line_table(messages_df, output)
    summary_table = StoredTable(feed.sparkSession, files.join(output, MONTHLY_SUMMARY))
    summary_table.create_if_absent(
        _MONTHLY_SUMMARY_TABLE.compute(messages_df).schema, _MONTHLY_SUMMARY_TABLE.keys
    )

    def refresh_summary(batch_df: DataFrame, _: int) -> None:
        line_table.update(
            refresh_tables(
                {_MONTHLY_SUMMARY_TABLE: summary_table}, line_table.read(), batch_df
            )
        )

    return start_foreach_batch(messages_df, output, refresh_summary, interval)


def start_quality_monitor(
    feed: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain daily counts of redeliveries, missing values and invalid dates in ``<output>/daily_quality``.

    Messages are grouped by the date of ``changed_at``. Redelivered messages count once, except in ``deliveries``.
    """
    quality_metrics = {
        "missing_cells": null_count_per_row(LINE_COLUMNS),
        **{
            f"bad_{name}s": parse_timestamp(name).isNull().cast("int")
            for name in DATE_COLUMNS
        },
    }
    change_day = F.col("changed_at").cast("date").alias("change_day")
    deliveries_df = feed.select(change_day, F.lit(1).alias("deliveries"))
    metrics_df = missing_as_null(feed).select(
        "feed_id",
        change_day,
        *(expr.alias(name) for name, expr in quality_metrics.items()),
    )
    messages_df = deduplicate_stream(metrics_df, ["feed_id"]).withColumn(
        "messages", F.lit(1)
    )

    count_columns = ["deliveries", "messages", *quality_metrics]
    daily_counts_df = (
        deliveries_df.unionByName(messages_df, allowMissingColumns=True)
        .groupBy("change_day")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .withColumn("redeliveries", F.col("deliveries") - F.col("messages"))
        .select(
            "change_day", "deliveries", "messages", "redeliveries", *quality_metrics
        )
    )
    table = StoredTable(feed.sparkSession, files.join(output, DAILY_QUALITY))
    table.create_if_absent(daily_counts_df.schema, ["change_day"])
    return start_foreach_batch(
        daily_counts_df, output, lambda batch_df, _: table.update(batch_df), interval
    )


def _get_or_create_line_table(messages_df: DataFrame, output: str) -> StoredTable:
    return StoredTable(
        messages_df.sparkSession, files.join(output, LINES)
    ).create_if_absent(messages_df.schema, ["row_id"])
