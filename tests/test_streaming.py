"""Streaming jobs match the batch result regardless of arrival order and recover from mid-batch failures."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import awkward, brute_force
from tests.support import assert_same_rows, run_sql
from tillsight.models.ensembles import FOREST
from tillsight.models.features import select_features
from tillsight.models.line_model import LineModel
from tillsight.plans.ingest import Ingested
from tillsight.queries import customers_sql, streams_sql
from tillsight.sources.stored_table import StoredTable
from tillsight.sources.tables import order_feed, order_lines
from tillsight.streaming import customers, exports, feed, scoring
from tillsight.streaming.running import read_parquet_stream


def halves(df):
    """Split a DataFrame into two unordered batches, with duplicate rows spread across both."""
    shuffled_df = df.repartition(2).withColumn("half", F.spark_partition_id())
    return [shuffled_df.filter(F.col("half") == half).drop("half") for half in (0, 1)]


def write_and_read_stream(df, folder: Path):
    df.write.mode("append").parquet(str(folder / "in"))
    return read_parquet_stream(df.sparkSession, str(folder / "in"), df.schema)


def inject_failure_after(patch, cls: type, method_name: str, calls: int = 1) -> None:
    """Patch a method to raise after completing ``calls`` calls, so the job fails before Spark commits the batch."""
    original = getattr(cls, method_name)
    remaining_calls = iter(range(calls - 1))

    def call_then_fail(*args, **kwargs):
        original(*args, **kwargs)
        if next(remaining_calls, None) is None:
            raise InterruptedError

    patch.setattr(cls, method_name, call_then_fail)


@pytest.mark.parametrize(
    ("start", "source", "table", "sql"),
    [
        (feed.start_line_upserts, order_feed, feed.LINES, streams_sql.CURRENT_LINES),
        (
            feed.start_monthly_summary,
            order_feed,
            feed.MONTHLY_SUMMARY,
            streams_sql.MONTHLY_REGION_SUMMARY,
        ),
        (
            feed.start_quality_monitor,
            order_feed,
            feed.DAILY_QUALITY,
            streams_sql.DAILY_QUALITY,
        ),
        (
            customers.start_customer_features,
            order_lines,
            "customer_features",
            customers_sql.CUSTOMER_FEATURES,
        ),
    ],
    ids=["lines", "months", "quality", "customers"],
)
def test_batch_replay_is_idempotent(
    spark, awkward_folder, tmp_path, monkeypatch, start, source, table, sql
):
    first_batch, second_batch = halves(source(spark, awkward_folder))
    start(
        write_and_read_stream(first_batch, tmp_path), str(tmp_path)
    ).awaitTermination()
    stream = write_and_read_stream(second_batch, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        inject_failure_after(patch, StoredTable, "update")
        start(stream, str(tmp_path)).awaitTermination()
    start(stream, str(tmp_path)).awaitTermination()
    assert_same_rows(
        StoredTable(spark, str(tmp_path / table)).read(), run_sql(sql, awkward_folder)
    )


def test_each_export_is_ingested_exactly_once(spark, tmp_path, monkeypatch):
    (tmp_path / "in").mkdir()
    for i, content in enumerate(awkward.EDGE_CASE_EXPORTS):
        (tmp_path / "in" / f"{i}.csv").write_bytes(content)

    def run_ingest() -> None:
        options = {"files_per_batch": 6, "piece_bytes": 140}
        exports.start_csv_ingest(
            spark, str(tmp_path / "in"), str(tmp_path), **options
        ).awaitTermination()

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        inject_failure_after(patch, Ingested, "write", calls=2)
        run_ingest()
    run_ingest()
    ingested = Ingested(spark, str(tmp_path))
    expected = [
        line
        for content in awkward.EDGE_CASE_EXPORTS
        for line in brute_force.read_export(content).lines()
    ]
    assert_same_rows(ingested.lines().drop("file_id"), expected)
    assert ingested.quarantine().count() == 10


def test_alerts_reuse_original_outlier_bounds_after_restart(
    spark, awkward_folder, tmp_path
):
    history_df = order_lines(spark, awkward_folder)
    for batch_df, reference_df in zip(
        halves(order_feed(spark, awkward_folder)), [history_df, history_df.limit(1)]
    ):
        scoring.start_outlier_alerts(
            write_and_read_stream(batch_df, tmp_path), reference_df, str(tmp_path)
        ).awaitTermination()
    alerts_df = spark.read.parquet(str(tmp_path / scoring.ALERTS))
    assert_same_rows(alerts_df, run_sql(streams_sql.OUTLIER_ALERTS, awkward_folder))


def test_scoring_reuses_original_model_after_restart(
    spark, lines, awkward_folder, tmp_path
):
    messages = order_feed(spark, awkward_folder)
    model_folder = str(tmp_path / "saved")
    models = [
        LineModel.fit(select_features(lines), replace(FOREST, trees=1, max_depth=depth))
        for depth in (4, 1)
    ]
    for batch_df, model in zip(halves(messages), models):
        model.save(spark, model_folder)
        scoring.start_profit_scoring(
            write_and_read_stream(batch_df, tmp_path), model_folder, str(tmp_path)
        ).awaitTermination()
    expected = models[0].predict(
        messages.dropDuplicates(["feed_id"]), keep=["feed_id", "row_id"]
    )
    expected = expected.selectExpr(
        "* except (residual)", "predicted < 0 as likely_loss"
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / scoring.SCORES)), expected.toArrow()
    )


def test_csv_ingest_uses_fewer_tasks_than_files(spark, tmp_path):
    file_count = 40 * spark.sparkContext.defaultParallelism
    tracker = spark.sparkContext.statusTracker()
    (tmp_path / "in").mkdir()
    for i in range(file_count):
        (tmp_path / "in" / f"{i}.csv").write_text("a\n1\n")
    query = exports.start_csv_ingest(spark, str(tmp_path / "in"), str(tmp_path))
    query.awaitTermination()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(query.runId)))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert 0 < sum(stage.numTasks for stage in stages if stage) < file_count
    assert Ingested(spark, str(tmp_path)).quarantine().count() == file_count
