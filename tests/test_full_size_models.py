"""Tests for the model queries with full-size ensembles, evaluated on held-out data."""

import pytest

from tests import brute_force
from tests.support import run_sql
from tillsight.queries import profit, profit_sql, streams

pytestmark = pytest.mark.slow


@pytest.mark.parametrize(
    ("query", "tables", "least_r2"),
    [
        (profit.forest_profit_job, "medium", 0.6),
        (profit.forest_profit_capped_job, "medium", 0.6),
        (profit.forest_sales_job, "medium", 0.6),
        (profit.boosting_profit_job, "medium", 0.6),
        (profit.boosting_profit_capped_job, "medium", 0.6),
        (profit.stochastic_boosting_profit_job, "medium", 0.6),
        (profit.stochastic_boosting_profit_capped_job, "medium", 0.6),
        (profit.outlet_profit_job, "large", 0.6),
        (profit.score_new_lines, "medium", 0.5),
        (streams.stream_profit_scoring, "medium", 0.5),
    ],
)
def test_predictions_meet_minimum_r2(spark, request, query, tables, least_r2):
    scored = query(spark, request.getfixturevalue(f"{tables}_folder")).toPandas()
    labeled = scored.dropna(subset="actual")
    assert scored.predicted.notna().all()
    assert brute_force.r2(labeled.actual, labeled.predicted) >= least_r2


def test_training_error_decreases_every_ten_trees(spark, medium_folder):
    curve = profit.boosting_learning_curve(spark, medium_folder).toPandas()
    test_actuals = run_sql(profit_sql.BASELINE_PREDICTIONS, medium_folder)[
        "actual"
    ].to_numpy()
    assert list(curve.rounds) == list(range(10, 301, 10))
    assert set(curve.test_lines) == {len(test_actuals)}
    assert curve.train_mse.is_monotonic_decreasing
    assert curve.test_mse.iloc[-1] <= 0.4 * test_actuals.var()


def test_discount_and_quantity_are_top_features_in_all_models(spark, medium_folder):
    by_model = (
        profit.feature_importance(spark, medium_folder).toPandas().groupby("model")
    )
    assert list(by_model.importance.sum()) == pytest.approx([1, 1, 1])
    for _, ranked in by_model:
        assert {"num__discount", "num__quantity"} <= set(
            ranked.feature[ranked.position <= 10]
        )


def test_compared_models_meet_minimum_r2_on_train_and_test_sets(spark, medium_folder):
    metrics = profit.model_comparison(spark, medium_folder).toPandas()
    assert (
        metrics.groupby(["model", "outlier_case", "dataset"]).ngroups
        == len(metrics)
        == 12
    )
    assert metrics.r2.min() >= 0.6
