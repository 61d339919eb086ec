"""Tests for every tree model query against independent reference results, using fewer trees and a higher learning rate."""

import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.support import assert_same_rows, rows, run_sql
from tests.test_csv_exports import read_file_contents
from tests.test_profit_models import get_test_rows
from tillsight.models.boosting import Boosting
from tillsight.models.ensembles import ALGORITHMS, BOOSTING, FOREST, STOCHASTIC_BOOSTING
from tillsight.models.forest import Forest
from tillsight.queries import features_sql, profit, shared_sql, streams
from tillsight.schema import LINE_HEADERS
from tillsight.sources.tables import order_lines

ROUNDS, RATE = 4, 0.5
RAW = "FROM order_lines"
CAPPED = features_sql.CAPPED_LINES


@pytest.fixture(autouse=True)
def fitted(monkeypatch) -> list:
    """Record the algorithms that a query requests, and fit them with fewer trees than configured."""
    requested = []

    def patch_fit(algorithm_cls: type, **overrides) -> None:
        def fit(algorithm, *args, original_fit=algorithm_cls.fit):
            requested.append(algorithm)
            return original_fit(replace(algorithm, **overrides), *args)

        monkeypatch.setattr(algorithm_cls, "fit", fit)

    patch_fit(Forest, trees=1)
    patch_fit(Boosting, trees=ROUNDS, learning_rate=RATE)
    return requested


def build_train_matrix(folder: str) -> tuple[pd.DataFrame, np.ndarray]:
    """Return the encoded feature matrix and the profit target for the training set."""
    sql = f"FROM (SELECT *, {shared_sql.DATASET_SPLIT} FROM ({features_sql.LINE_FEATURES})) WHERE dataset = 'Train'"
    train = (
        run_sql(sql, folder)
        .to_pandas()
        .dropna(subset="profit")
        .drop(columns=["row_id", "dataset"])
    )
    numeric = train.drop(columns="profit").select_dtypes("number")
    categorical = train.select_dtypes("object")
    one_hot = pd.get_dummies(
        categorical.fillna(categorical.mode().iloc[0]), dtype=float
    ).add_prefix("cat__")
    return (
        numeric.fillna(numeric.median()).add_prefix("num__").join(one_hot),
        train.profit.to_numpy(),
    )


def test_default_hyperparameters():
    assert FOREST == Forest("forest", 200, 15, 5, 2)
    assert BOOSTING == Boosting("boosting", 300, 0.05, 3, 5, 2, 1.0, 1.0)
    assert STOCHASTIC_BOOSTING == Boosting(
        "stochastic_boosting", 300, 0.05, 4, 2, 1, 0.9, 0.9
    )


@pytest.mark.parametrize(
    ("query", "algorithm", "lines_sql", "target"),
    [
        (profit.forest_profit_job, FOREST, RAW, "profit"),
        (profit.forest_profit_capped_job, FOREST, CAPPED, "profit"),
        (profit.forest_sales_job, FOREST, RAW, "sales"),
        (profit.boosting_profit_job, BOOSTING, RAW, "profit"),
        (profit.boosting_profit_capped_job, BOOSTING, CAPPED, "profit"),
        (profit.stochastic_boosting_profit_job, STOCHASTIC_BOOSTING, RAW, "profit"),
        (
            profit.stochastic_boosting_profit_capped_job,
            STOCHASTIC_BOOSTING,
            CAPPED,
            "profit",
        ),
        (profit.outlet_profit_job, BOOSTING, "FROM outlet_lines", "profit"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_job_uses_expected_algorithm_and_target(
    spark, small_folder, fitted, query, algorithm, lines_sql, target
):
    predictions = query(spark, small_folder).toArrow()
    assert fitted == [algorithm]
    assert_same_rows(
        predictions.select(["row_id", "actual"]),
        get_test_rows(lines_sql, target, small_folder),
    )
    assert np.isfinite(predictions["predicted"]).all()


def test_model_comparison_evaluates_raw_and_capped_profit(spark, small_folder, fitted):
    metrics = (
        profit.model_comparison(spark, small_folder)
        .toPandas()
        .set_index(["model", "outlier_case", "dataset"])
    )
    assert (len(metrics), set(fitted)) == (12, set(ALGORITHMS))
    for case, lines_sql in (("raw", RAW), ("capped", CAPPED)):
        variance = np.var(
            [actual for _, actual in get_test_rows(lines_sql, "profit", small_folder)]
        )
        assert list(metrics.target_variance[:, case, "Test"]) == pytest.approx(
            [variance] * 3
        )


def test_feature_importance_covers_all_encoded_features(spark, small_folder):
    by_model = (
        profit.feature_importance(spark, small_folder).toPandas().groupby("model")
    )
    assert by_model.importance.sum().to_dict() == pytest.approx(
        {algorithm.name: 1 for algorithm in ALGORITHMS}
    )
    assert all(
        sorted(ranked.feature) == sorted(build_train_matrix(small_folder)[0])
        for _, ranked in by_model
    )


def test_learning_curve_matches_job_test_error(spark, small_folder, fitted):
    (final_point,) = profit.boosting_learning_curve(spark, small_folder).collect()
    residuals = profit.boosting_profit_job(spark, small_folder).toPandas().residual
    assert (final_point.rounds, final_point.test_lines, fitted) == (
        ROUNDS,
        len(residuals),
        [BOOSTING] * 2,
    )
    assert final_point.test_mse == pytest.approx((residuals**2).mean())


def test_batch_and_streaming_scores_match_for_same_line_version(
    spark, small_folder, fitted
):
    stream_scores = (
        streams.stream_profit_scoring(spark, small_folder)
        .toPandas()
        .set_index("feed_id")
    )
    assert sorted(zip(stream_scores.index)) == sorted(
        rows(run_sql("SELECT DISTINCT feed_id FROM order_feed", small_folder))
    )
    sql = f"SELECT feed_id, row_id, {shared_sql.finite_or_null('profit')} FROM {shared_sql.LATEST_VERSIONS}"
    latest_versions = run_sql(sql, small_folder)
    expected = [
        (row_id, actual, stream_scores.predicted[feed_id])
        for feed_id, row_id, actual in rows(latest_versions)
    ]
    assert_same_rows(
        profit.score_new_lines(spark, small_folder).drop("residual"), expected
    )
    assert fitted == [BOOSTING] * 2


def test_exported_trees_can_be_replayed_and_have_optimal_splits(spark, small_folder):
    exported, (matrix, target) = profit.profit_model_trees(
        spark, small_folder
    ).toPandas(), build_train_matrix(small_folder)
    assert exported.groupby("model").tree.max().to_dict() == {
        "forest": 1,
        "boosting": 4,
        "stochastic_boosting": 4,
    }
    for withheld in exported.withheld.dropna():
        assert len(set(json.loads(withheld)) & set(matrix)) == pytest.approx(
            len(matrix.columns) / 10, abs=1
        )

    def compute_split_sse(values: np.ndarray, left_mask: np.ndarray) -> float:
        children = values[left_mask], values[~left_mask]
        return (
            sum(child.var() * len(child) for child in children)
            if min(map(len, children)) >= 2
            else np.inf
        )

    residuals = target - target.mean()
    for _, tree in (
        exported[exported.model == "boosting"].sort_values("node").groupby("tree")
    ):
        node_masks, prev_residuals = {1: np.ones(len(target), bool)}, residuals.copy()
        for node in tree.itertuples():
            mask = node_masks[node.node]
            assert node.line_count == mask.sum()
            if node.feature is None:
                assert node.value == pytest.approx(RATE * prev_residuals[mask].mean())
                residuals[mask] -= node.value
                continue
            goes_left = matrix[node.feature].to_numpy() <= node.threshold
            node_masks |= {
                2 * node.node: mask & goes_left,
                2 * node.node + 1: mask & ~goes_left,
            }
            candidate_splits = (
                values <= threshold
                for values in matrix.to_numpy()[mask].T
                for threshold in np.unique(values)
            )
            best_sse = min(
                compute_split_sse(prev_residuals[mask], candidate)
                for candidate in candidate_splits
            )
            assert compute_split_sse(
                prev_residuals[mask], goes_left[mask]
            ) == pytest.approx(best_sse)


def test_cross_validation_evaluates_raw_profit_with_fences_from_training_folds(
    spark, small_folder, fitted
):
    metrics = (
        profit.profit_cross_validation_job(spark, small_folder)
        .toPandas()
        .set_index(["outlier_case", "fold"])
    )
    fold_offset_sql = " + ".join(
        f"('{digit * 8}' < md5('42:' || row_id))::INT" for digit in "369c"
    )
    sql = f"SELECT coalesce(1 + {fold_offset_sql}, 5) AS fold, profit FROM order_lines WHERE isfinite(profit)"
    lines = run_sql(sql, small_folder).to_pandas()
    assert fitted == [BOOSTING] * len(metrics) == [BOOSTING] * 10
    for (case, fold), fold_metrics in metrics.iterrows():
        fold_profit, (q1, q3) = lines.profit[lines.fold == fold], lines.profit[
            lines.fold != fold
        ].quantile([0.25, 0.75])
        fences = (
            (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
            if case == "capped"
            else (np.nan, np.nan)
        )
        assert list(fold_metrics[:4]) == pytest.approx(
            [len(fold_profit), *fences, fold_profit.var(ddof=0)], nan_ok=True
        )


def test_scenarios_cover_all_lines_and_predict_lower_profit_at_higher_discount(
    spark, small_folder
):
    scenarios = profit.discount_scenarios_job(spark, small_folder).toPandas()
    totals_sql = f"SELECT sub_category, count(*), {shared_sql.PROFIT} FROM order_lines WHERE sub_category NOTNULL GROUP BY 1"
    for _, scenario in scenarios.groupby("scenario"):
        totals = scenario[["sub_category", "line_count", "actual_profit"]].itertuples(
            index=False
        )
        assert_same_rows(totals, run_sql(totals_sql, small_folder))
    overall = scenarios.groupby("scenario")[["predicted_profit", "profit_change"]].sum()
    assert list(overall.index) == [*(f"{n}%" for n in range(0, 90, 10)), "as_sold"]
    predicted = overall.predicted_profit
    assert predicted["0%"] > predicted["as_sold"] > predicted["80%"]
    assert list(overall.profit_change) == pytest.approx(
        list(predicted - predicted["as_sold"])
    )


def test_csv_job_uses_extra_columns_as_features(spark, medium_folder):
    feature_stats = (
        profit.profit_job_from_csv(spark, medium_folder).toPandas().set_index("feature")
    )
    exports = (
        brute_force.read_export(content)
        for _, content in read_file_contents(medium_folder)
    )
    records = pd.DataFrame(
        [
            record
            for export in exports
            if not export.absent
            for record in export.padded()
        ]
    )
    extra_cols = {
        name.lower().replace(" ", "_")
        for name in records
        if name not in LINE_HEADERS.values()
    }
    used_cols = {
        name
        for name in extra_cols
        if any(feature_stats.index.str.match(f"(num|cat)__{name}"))
    }
    assert used_cols == {name for name in extra_cols if "date" not in name} != set()
    region_stats = feature_stats[feature_stats.index.str.startswith("cat__region_")]
    assert [
        region_stats.train_mean.sum(),
        region_stats.test_mean.sum(),
        feature_stats.importance.sum(),
    ] == pytest.approx([1, 1, 1])
    assert feature_stats.test_r2.nunique() == 1
