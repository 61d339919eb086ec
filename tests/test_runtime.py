"""Scratch storage, materialization of intermediate results and concurrent actions."""

from pathlib import Path

import pytest

from tests.support import rows
from tillsight.runtime import materialize_small, materialize, run_concurrently


@pytest.fixture
def session(spark, tmp_path):
    """Return a new session that uses ``tmp_path`` as its checkpoint directory."""
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    new_session.conf.set("spark.checkpoint.dir", str(tmp_path))
    return new_session


def test_materialize_writes_to_checkpoint_dir(session, tmp_path):
    materialized_df = materialize(session.range(3), "numbers")
    assert all(
        Path(uri.removeprefix("file://")).is_relative_to(tmp_path)
        for uri in materialized_df.inputFiles()
    )
    assert sorted(rows(materialized_df)) == [(0,), (1,), (2,)]


@pytest.mark.parametrize(
    ("row_count", "is_written"), [(0, False), (10, False), (20_000, True)]
)
def test_materialize_small_inlines_only_small_results(session, row_count, is_written):
    result = materialize_small(session.range(row_count), "numbers")
    assert (result.count(), bool(result.inputFiles())) == (row_count, is_written)


def test_materialize_small_computes_large_result_once(session):
    rows_computed = session.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(batch.num_rows)
            yield batch

    assert (
        materialize_small(
            session.range(20_000).mapInArrow(count_rows, "id long"), "numbers"
        ).count()
        == rows_computed.value
    )


def test_failed_action_does_not_cancel_remaining_actions(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            [lambda: 1 / 0, lambda: results.append(spark.range(5).count())],
            limit=1,
        )
    assert results == [5]
