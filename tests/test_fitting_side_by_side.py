"""Tests that models fitted concurrently do not block each other."""

import gc
from dataclasses import replace
from threading import Event

import numpy as np
import pandas as pd
import pyarrow as pa

from tests.test_subtrees import BINS
from tests.test_trees import fit_tree_rules, make_train_lines
from tillsight.models import forest, residuals
from tillsight.models.ensembles import BOOSTING, FOREST, configure_for_parallel_fit
from tillsight.models.features import select_features
from tillsight.models.line_model import LineModel
from tillsight.models.subtrees import NodeBatch
from tillsight.models.trees import Ensemble
from tillsight.operators.encoding import Encoder, Fills
from tillsight.plans import regression


def test_forest_reserves_core_for_boosting_without_changing_trees(spark, monkeypatch):
    lines = make_train_lines(spark, 60, "id as x", "sin(id) as profit")
    num_cores = spark.sparkContext.defaultParallelism
    partition_counts = []
    original_repartition = type(lines).repartitionById
    monkeypatch.setattr(
        type(lines),
        "repartitionById",
        lambda *args: partition_counts.append(args[1]) or original_repartition(*args),
    )
    monkeypatch.setattr(forest, "_MIN_DRAWS_PER_TASK", 1)
    monkeypatch.setattr(forest, "_TREES_PER_COPY", 1)
    standalone_forest = replace(FOREST, trees=num_cores)
    concurrent_forest, _ = configure_for_parallel_fit([standalone_forest, BOOSTING], 1)
    pd.testing.assert_frame_equal(
        fit_tree_rules(lines, *configure_for_parallel_fit([standalone_forest], 1)),
        fit_tree_rules(lines, concurrent_forest),
    )
    assert partition_counts == [num_cores, max(1, num_cores - 1)]


def test_when_fitted_callback_runs_while_other_models_are_still_fitting(
    spark, monkeypatch
):
    callback_called = Event()
    monkeypatch.setattr(regression.Preparation, "fit", lambda features, capped: capped)
    monkeypatch.setattr(
        LineModel,
        "fit",
        lambda features, algorithm, _: algorithm == FOREST or callback_called.wait(20),
    )
    features = select_features(make_train_lines(spark, 1, "id as x", "1D as profit"))
    assert (
        regression.fit_models(
            features, capping=[False], when_fitted=lambda _: callback_called.set()
        )
        == [True] * 3
    )


def test_large_forest_rules_use_few_partitions(spark):
    node_ids = np.arange(1, 30_001)
    tree = NodeBatch(node_ids, node_ids, node_ids / 2, 0 * node_ids, 0 * node_ids)
    ensemble = Ensemble(
        pa.concat_tables(tree.table(tree_id, BINS) for tree_id in range(1, 41))
    )
    rules_df = ensemble.rules(spark, Encoder(Fills({"x": 0.0}, {}), {})).selectExpr(
        "spark_partition_id() as part"
    )
    assert tuple(rules_df.selectExpr("count(*)", "count(distinct part)").first()) == (
        1_200_000,
        5,
    )


def test_histogram_pass_leaves_few_gc_tracked_objects_on_worker(spark):
    compute_histograms = residuals._compute_task_histograms

    def count_objects_after_pass(_) -> int:
        list(compute_histograms(BINS, 1.0, [], [()], 0, None, []))
        return len(gc.get_objects())

    assert (
        max(
            spark.sparkContext.parallelize(range(2), 2)
            .map(count_objects_after_pass)
            .collect()
        )
        < 21_000
    )
