"""Tree ensemble models of line profit. These tests train few trees and compensate with a higher learning rate."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import assert_same_rows, make_lines, read_output, rows, run_sql
from tillsight.models.ensembles import BOOSTING, FOREST, STOCHASTIC_BOOSTING
from tillsight.models.evaluation import regression_metrics
from tillsight.models.features import select_features
from tillsight.models.line_model import LineModel, Preparation
from tillsight.operators.splitting import train_test_split
from tillsight.plans import regression
from tillsight.queries import features_sql, shared_sql
from tillsight.runtime import create_small_table
from tillsight.sources.tables import order_feed, order_lines

QUICK_FOREST = replace(FOREST, trees=4)
QUICK_BOOSTING = replace(BOOSTING, trees=10, learning_rate=0.5)
QUICK_STOCHASTIC = replace(STOCHASTIC_BOOSTING, trees=10, learning_rate=0.5)


def get_test_rows(lines_sql: str, target: str, folder: str):
    split_sql = f"SELECT *, {shared_sql.DATASET_SPLIT} FROM ({lines_sql}) WHERE isfinite({target})"
    return rows(
        run_sql(
            f"SELECT row_id, {target} FROM ({split_sql}) WHERE dataset = 'Test'", folder
        )
    )


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        (
            [(1.0, 2.0), (2.0, 2.0), (3.0, 2.0), (10.0, 8.0), (None, 1.0)],
            (4, 12.5, 1, 1.5, 1.224745, 0.88),
        ),
        ([(0.1, 0.1)] * 3, (3, 0, 0, 0, 0, 1)),
        ([(0.1, 1.1)] * 3, (3, 0, 1, 1, 1, 0)),
    ],
)
def test_regression_metrics(spark, pairs, expected):
    scored_df = create_small_table(spark, pairs, "actual double, predicted double")
    assert tuple(regression_metrics(scored_df, by=[]).first()) == pytest.approx(
        expected
    )


def test_capped_job_outputs_are_consistent_with_predictions(
    spark, awkward_folder, tmp_path
):
    lines = order_lines(spark, awkward_folder)
    run = regression.run_regression(
        spark, lines, str(tmp_path), QUICK_FOREST, cap_outliers=True
    )
    expected = get_test_rows(features_sql.CAPPED_LINES, "profit", awkward_folder)
    assert_same_rows(run.predictions.select("row_id", "actual"), expected)

    predictions = read_output(tmp_path, "predictions")
    metrics = read_output(tmp_path, "metrics").set_index(
        ["model", "outlier_case", "dataset"]
    )
    assert list(predictions.residual) == pytest.approx(
        list(predictions.actual - predictions.predicted)
    )
    assert metrics.r2["forest", "capped", "Test"] == pytest.approx(
        brute_force.r2(predictions.actual, predictions.predicted)
    )
    assert (
        metrics.line_count.sum() + read_output(tmp_path, "lines_left_out").left_out[0]
        == lines.count()
    )
    for chart in ("residual_histogram", "actual_predicted_density"):
        assert read_output(tmp_path, chart).row_count.sum() == len(expected)

    importance = read_output(tmp_path, "feature_importance")
    one_hot_features = run_sql(features_sql.ONE_HOT_VOCABULARY, awkward_folder)[
        "feature"
    ].to_pylist()
    assert set(importance.feature[importance.feature.str.startswith("cat__")]) == set(
        one_hot_features
    )
    assert importance.importance.sum() == pytest.approx(1)
    assert importance.importance.is_monotonic_decreasing
    assert {"capping_features", "capping_target", "box_stats", "null_counts"} <= {
        p.name for p in tmp_path.iterdir()
    }


def test_infers_features_for_different_schema_and_target(
    spark, awkward_folder, tmp_path
):
    source = f"{awkward_folder}/outlet_lines.parquet"
    run = regression.run_regression(
        spark, source, str(tmp_path), QUICK_STOCHASTIC, target="sales"
    )
    input_columns = set(run.model.preparation.encoder.inputs)
    assert {"weight_kg", "city", "order_day"} <= input_columns
    assert not {"profit", "gift_wrap", "paid_date", "updated_by"} & input_columns
    assert_same_rows(
        run.predictions.select("row_id", "actual"),
        get_test_rows("FROM outlet_lines", "sales", awkward_folder),
    )


def test_training_rejects_missing_or_all_null_target(spark, lines, tmp_path):
    with pytest.raises(ValueError, match="absent: profit"):
        regression.run_regression(
            spark, lines.drop("profit"), str(tmp_path), QUICK_FOREST
        )
    with pytest.raises(ValueError, match="No training line"):
        LineModel.fit(
            select_features(make_lines(spark, {"profit": None})), QUICK_FOREST
        )


def test_held_out_rows_do_not_leak_into_training(lines):
    is_test = F.col("dataset") == "Test"
    overrides = {
        "profit": F.lit(1e6),
        "quantity": F.lit(999),
        "region": F.lit("Elsewhere"),
    }
    test_overrides = {
        name: F.when(is_test, value).otherwise(F.col(name))
        for name, value in overrides.items()
    }
    modified_df = train_test_split(lines).withColumns(test_overrides).drop("dataset")
    original_model, modified_model = (
        LineModel.fit(select_features(df), QUICK_FOREST) for df in (lines, modified_df)
    )
    assert original_model.preparation == modified_model.preparation
    assert_same_rows(
        original_model.predict(lines), modified_model.predict(lines).toArrow()
    )


@pytest.mark.parametrize(
    "algorithm", [QUICK_FOREST, QUICK_BOOSTING], ids=lambda algorithm: algorithm.name
)
def test_save_and_load_preserves_predictions(
    spark, lines, awkward_folder, tmp_path, algorithm
):
    features = select_features(lines)
    new_lines = order_feed(spark, awkward_folder)
    model = LineModel.fit(
        features, algorithm, Preparation.fit(features, cap_outliers=True)
    )
    model.save(spark, str(tmp_path / "model"))
    scored_df = regression.score_lines(
        new_lines, str(tmp_path / "model"), str(tmp_path)
    )
    assert np.isfinite(scored_df.toPandas().predicted).sum() == new_lines.count()
    expected_df = model.predict(new_lines.drop("profit")).select("row_id", "predicted")
    assert_same_rows(
        scored_df.select("row_id", "predicted"), expected_df.toArrow(), tolerance=0
    )


def test_compared_models_beat_baseline_on_held_out_lines(
    spark, medium_folder, tmp_path
):
    algorithms = [QUICK_FOREST, replace(QUICK_BOOSTING, trees=20)]
    metrics = regression.run_comparison(
        spark, order_lines(spark, medium_folder), str(tmp_path), algorithms
    )
    metrics = metrics.toPandas().set_index(["model", "outlier_case", "dataset"])
    assert len(metrics) == 8
    assert metrics.r2.min() > max(
        0.5, read_output(tmp_path, "baseline_metrics").r2.max()
    )

    for case, curve in read_output(tmp_path, "learning_curves").groupby("outlier_case"):
        assert list(curve.rounds) == [10, 20]
        assert curve.train_mse.is_monotonic_decreasing
        assert curve.test_mse.iloc[-1] == pytest.approx(
            metrics.mse["boosting", case, "Test"]
        )
        assert list(curve.index[curve.is_best]) == [curve.test_mse.idxmin()]
    for _, importance in read_output(tmp_path, "feature_importance").groupby(
        ["model", "outlier_case"]
    ):
        assert {"num__discount", "num__quantity"} <= set(
            importance.feature[importance.position <= 10]
        )
