"""Tests that tree ensembles respect their hyperparameters and can split on any category, however rare."""

import json
from dataclasses import replace
from itertools import product
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark import RDD

from tests.support import assert_same_rows
from tillsight.models import blocks, boosting, forest, residuals, subtrees, trees
from tillsight.models.binning import compute_split_thresholds
from tillsight.models.ensembles import (
    BOOSTING,
    FOREST,
    STOCHASTIC_BOOSTING,
    configure_for_parallel_fit,
)
from tillsight.models.features import select_features
from tillsight.models.line_model import LineModel
from tillsight.plans import regression


def make_train_lines(spark, num_rows: int, *column_exprs: str):
    """Build lines with a null ``row_id``, so that all of them fall in the training split."""
    return spark.range(0, num_rows, 1, 2).selectExpr(
        "bigint(null) as row_id", *column_exprs
    )


def fit_tree_rules(lines, algorithm) -> pd.DataFrame:
    model = LineModel.fit(select_features(lines), algorithm)
    rules = (
        model.ensemble.rules(lines.sparkSession, model.preparation.encoder)
        .toArrow()
        .to_pandas()
    )
    return rules.sort_values(["tree", "node"], ignore_index=True)


@pytest.mark.parametrize("count", [10_000, 300_000])
@pytest.mark.parametrize(
    "algorithm",
    [replace(FOREST, trees=2), replace(BOOSTING, trees=4, learning_rate=1.0)],
    ids=lambda algo: algo.name,
)
def test_splits_on_all_rare_categories(spark, algorithm, count):
    kind_expr = "if(id < 80, string(id % 10), 'usual' || id % 3) as kind"
    lines = make_train_lines(
        spark, count, kind_expr, "if(id < 80, 100D + id % 10, 0) as profit"
    )
    assert {f"cat__kind_{n}" for n in range(10)} <= set(
        fit_tree_rules(lines, algorithm).feature
    )


@pytest.mark.parametrize("algorithm", [FOREST, BOOSTING], ids=lambda algo: algo.name)
def test_nodes_with_fewer_than_five_rows_are_not_split(spark, algorithm):
    rules = fit_tree_rules(
        make_train_lines(spark, 16, "id as x", "double(id) as profit"),
        replace(algorithm, trees=3),
    )
    is_split = rules.feature.notna()
    assert rules.line_count[is_split].min() >= 5
    assert {4} <= set(rules.line_count[~is_split]) <= {2, 3, 4, 5, 6}


def test_boosting_starts_from_mean_and_applies_learning_rate_each_round(spark):
    lines = make_train_lines(spark, 16, "id % 2 as x", "x * 100D as profit")
    for rounds in (1, 23):
        model = LineModel.fit(select_features(lines), replace(BOOSTING, trees=rounds))
        residual = 50 * 0.95**rounds
        assert_same_rows(
            model.predict(lines).select("predicted").distinct(),
            [(residual,), (100 - residual,)],
        )


def test_each_tree_uses_its_own_feature_and_row_subsample(lines):
    by_tree = fit_tree_rules(
        lines, replace(STOCHASTIC_BOOSTING, trees=8, feature_fraction=0.5)
    ).groupby("tree")
    roots = by_tree.first()
    for tree_id, tree in by_tree:
        assert not set(json.loads(roots.withheld[tree_id])) & set(tree.feature)
    assert roots.withheld.nunique() == 8
    assert list(
        roots.line_count / select_features(lines).train().count()
    ) == pytest.approx([0.9] * 8, abs=0.03)
    assert roots.line_count.nunique() > 4


def test_boosted_trees_are_invariant_to_speculation_partitioning_and_merge_strategy(
    lines, monkeypatch
):
    algorithm = replace(STOCHASTIC_BOOSTING, trees=4)
    expected = fit_tree_rules(lines, algorithm)
    monkeypatch.setattr(boosting, "_MAX_GUESSED_SUMS", 0)
    monkeypatch.setattr(residuals, "_MAX_LINES_PER_TASK", 500)
    monkeypatch.setattr(residuals, "_DIRECT_MERGE_TASKS", 0)
    pd.testing.assert_frame_equal(fit_tree_rules(lines, algorithm), expected)


def test_forest_splits_one_hot_features_identically_as_numeric_and_categorical(
    spark, monkeypatch
):
    lines = make_train_lines(
        spark,
        300,
        "string(id % 7) as kind",
        "pow(3, id % 7) * pow(-1, id % 7) as profit",
    )
    algorithm = replace(FOREST, trees=1, max_depth=4)
    numeric_rules = fit_tree_rules(lines, algorithm)
    monkeypatch.setattr(forest, "_MAX_LINES_SAMPLED", 100)
    pd.testing.assert_frame_equal(fit_tree_rules(lines, algorithm), numeric_rules)


def test_driver_collects_one_partition_per_pass_with_many_tasks(lines, monkeypatch):
    partition_counts = []
    original_collect = RDD.collect
    monkeypatch.setattr(
        RDD,
        "collect",
        lambda rdd: partition_counts.append(rdd.getNumPartitions())
        or original_collect(rdd),
    )
    monkeypatch.setattr(residuals, "_MAX_LINES_PER_TASK", 200)
    fit_tree_rules(lines, replace(BOOSTING, trees=1))
    assert set(partition_counts) == {1}


def test_boosting_never_recomputes_a_node_histogram(lines, monkeypatch):
    measured_nodes = []
    original_measure = residuals.Residuals.measure

    def measure_spy(self, paths, salt):
        measured_nodes.extend((salt, path) for path in paths)
        return original_measure(self, paths, salt)

    monkeypatch.setattr(residuals.Residuals, "measure", measure_spy)
    fit_tree_rules(lines, replace(STOCHASTIC_BOOSTING, trees=3))
    assert len(measured_nodes) == len(set(measured_nodes)) > 3


def test_bundled_features_yield_per_feature_histograms():
    rng = np.random.default_rng(0)
    bin_ids = (rng.integers(4, size=(6, 20_000)) + 4 * np.arange(6)[:, None]).astype(
        np.uint8
    )
    block = blocks.Block(blocks._bundle_features(bin_ids), rng.normal(size=20_000))
    assert len(block.bundles) == 2
    for rows in (
        np.arange(0),
        np.arange(9),
        np.arange(0, 20_000, 3),
        np.arange(20_000),
    ):
        in_bin = np.array(
            [(bin_ids[:, rows] == bin_id).any(axis=0) for bin_id in range(24)]
        )
        expected = np.stack([in_bin.sum(axis=1), in_bin @ block.values[rows]])
        assert block.sums(rows, (None, block.values[rows]), 24) == pytest.approx(
            expected
        )


def test_columnar_and_row_wise_predictions_match_for_shallow_trees(lines, monkeypatch):
    model = LineModel.fit(
        select_features(lines), replace(BOOSTING, trees=2, max_depth=5)
    )
    columnar_predictions = model.predict(lines).select("predicted").collect()
    monkeypatch.setattr(trees, "_SHALLOW_DEPTH", -1)
    assert sorted(model.predict(lines).select("predicted").collect()) == sorted(
        columnar_predictions
    )


def test_distributed_and_task_local_training_build_the_same_forest(lines, monkeypatch):
    algorithm = replace(FOREST, trees=3, max_depth=6)
    task_local_rules = fit_tree_rules(lines, algorithm)
    monkeypatch.setattr(forest, "_MAX_LINES_SAMPLED", 200)
    monkeypatch.setattr(subtrees, "_SUMS_AT_ONCE", 1)
    monkeypatch.setattr(subtrees, "_LINES_AT_ONCE", 7)
    pd.testing.assert_frame_equal(fit_tree_rules(lines, algorithm), task_local_rules)


def test_split_thresholds_are_midpoints_or_quantiles_depending_on_cardinality(spark):
    lines = make_train_lines(
        spark, 4000, "if(id = 7, 9D, id % 2) as few", "1e9 + id / 1000 as many"
    )
    midpoints, quantiles = compute_split_thresholds(lines, ["few", "many"], max_bins=8)
    assert list(midpoints) == [0.5, 5]
    assert quantiles - 1e9 == pytest.approx(np.arange(1, 8) / 2, abs=0.13)


def test_node_router_evaluates_each_split_once():
    bin_ids = (
        np.random.default_rng(0).integers(2, size=(4, 500)) + 2 * np.arange(4)[:, None]
    ).astype(np.uint8)
    calls = []
    bins = SimpleNamespace(
        inputs=np.arange(8) // 2,
        goes_right=lambda row_bins, split_bin: calls.append(split_bin)
        or row_bins > split_bin,
    )
    router = blocks.NodeRouter(
        blocks.Block(blocks._bundle_features(bin_ids), np.zeros(500)), bins
    )
    leaves = [
        tuple(zip((0, 2, 4, 6), sides)) for sides in product((False, True), repeat=4)
    ]
    assert list(router.leaf_numbers(leaves)) == list([8, 4, 2, 1] @ (bin_ids % 2))
    assert len(calls) == 15


def test_boosted_trees_are_invariant_to_slice_size(lines, monkeypatch):
    algorithm = replace(STOCHASTIC_BOOSTING, trees=8)
    expected = fit_tree_rules(lines, algorithm)
    monkeypatch.setattr(blocks, "_LINES_PER_SLICE", 300)
    pd.testing.assert_frame_equal(fit_tree_rules(lines, algorithm), expected)


def test_parallel_fits_share_cores_and_build_the_same_trees(spark, lines, monkeypatch):
    task_counts = []
    original_binned_blocks = residuals.binned_blocks
    monkeypatch.setattr(
        residuals,
        "binned_blocks",
        lambda *args, **kwargs: task_counts.append(args[3])
        or original_binned_blocks(*args),
    )
    monkeypatch.setattr(residuals, "_MIN_LINES_PER_TASK", 1)
    algorithm = replace(BOOSTING, trees=2)
    cores = spark.sparkContext.defaultParallelism
    pd.testing.assert_frame_equal(
        fit_tree_rules(lines, algorithm),
        fit_tree_rules(lines, *configure_for_parallel_fit([algorithm], 4)),
    )
    assert task_counts == [cores, max(1, cores // 4)]


def test_fit_models_sets_concurrency_for_boosted_fits(lines, monkeypatch):
    monkeypatch.setattr(regression.Preparation, "fit", lambda features, capped: capped)
    monkeypatch.setattr(
        LineModel, "fit", lambda features, algorithm, preparation: algorithm
    )
    fitted = regression.fit_models(select_features(lines))
    assert fitted[::2] == [FOREST, BOOSTING, STOCHASTIC_BOOSTING]
    assert [algorithm.fits_at_once for algorithm in fitted[2:]] == [4] * 4


def test_packed_histograms_round_trip_and_omit_empty_bins():
    histograms = np.zeros((3, 2, 1000))
    histograms[1, :, 7], histograms[2, :, 999] = (2**40 + 1, 0.0), (1, -0.1)
    assert np.array_equal(
        residuals._unpack_histograms(residuals._pack_histograms(histograms)), histograms
    )
    assert len(residuals._pack_histograms(histograms)) < histograms.nbytes / 50


def test_large_histograms_are_merged_on_executors_even_with_few_tasks(
    lines, monkeypatch
):
    partition_counts = []
    original_collect = RDD.collect
    monkeypatch.setattr(
        RDD,
        "collect",
        lambda rdd: partition_counts.append(rdd.getNumPartitions())
        or original_collect(rdd),
    )
    monkeypatch.setattr(residuals, "_MAX_LINES_PER_TASK", 500)
    monkeypatch.setattr(residuals, "_DIRECT_SUMS", 100)
    fit_tree_rules(lines, replace(BOOSTING, trees=1))
    assert set(partition_counts) == {1}
