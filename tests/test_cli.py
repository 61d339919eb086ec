"""Tests that CLI commands run their jobs and that one command's output can be the next one's input."""

import pytest

from tests.awkward import HEADER
from tests.support import make_feed, make_lines, read_output
from tillsight.cli import main


@pytest.fixture
def run(spark, tmp_path, small_folder):
    """Return a CLI runner that expands ``{out}`` to a temporary folder and ``{data}`` to the test data folder."""
    return lambda command: main(
        [arg.format(out=tmp_path, data=small_folder) for arg in command.split()]
    )


def test_audit_ingest_and_export(run, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "shop.csv").write_text(f"{HEADER}\nO1,C1,Ada,Home,9.5,1,0,2\n")
    run("audit {out}/in {out}")
    run("ingest {out}/in {out}/ingested")
    run("export {out}/ingested {out}")
    assert list(read_output(tmp_path, "file_audit").accepted) == [True]
    assert list(read_output(tmp_path, "lines").sales) == [9.5]


def test_store_refresh_and_clean(spark, run, tmp_path, capsys):
    make_lines(spark, {}, {}).write.parquet(str(tmp_path / "history"))
    make_feed(spark, (1, 0, {"row_id": 3})).write.parquet(str(tmp_path / "feed"))
    run("store {out}/history {out}/store")
    run("refresh {out}/feed {out}/store")
    run("clean {out}/store/lines {out}")
    assert "1 lines inserted, 0 replaced" in capsys.readouterr().out
    assert read_output(tmp_path, "counts").kept[0] == 3


def test_fit_save_and_score(spark, run, tmp_path, lines):
    run(
        "model {data}/order_lines.parquet {out} --algorithm boosting --trees 2 --exclude year --save-model {out}/model"
    )
    run("score {data}/order_lines.parquet {out} --model {out}/model")
    assert "num__year" not in set(read_output(tmp_path, "feature_importance").feature)
    assert spark.read.parquet(str(tmp_path / "scores")).count() == lines.count()


def test_segment_save_and_assign(run, tmp_path):
    run(
        "segment {data}/order_lines.parquet {out} --cap-outliers --clusters 3 --save-model {out}/model"
    )
    run(
        "assign {data}/order_feed.parquet {out} --model {out}/model --history {data}/order_lines.parquet"
    )
    assert read_output(tmp_path, "metrics").best_k[0] == 3
    assert {0, 1, 2} >= set(read_output(tmp_path, "new_customers").cluster) != set()


def test_stream_without_trigger_interval_stops_after_available_data(
    spark, run, tmp_path
):
    make_feed(spark, (1, 0, {}), (2, 1, {"sales": 5.0})).write.parquet(
        str(tmp_path / "feed")
    )
    run("stream-lines {out}/feed {out}/stream")
    run("export {out}/stream/lines {out}")
    assert list(read_output(tmp_path, "lines").sales) == [5.0]


def test_invalid_input_exits_with_error_message(run):
    with pytest.raises(
        SystemExit, match="Required columns are absent: ship_date, ship_mode"
    ):
        run("report {data}/outlet_lines.parquet {out}")
