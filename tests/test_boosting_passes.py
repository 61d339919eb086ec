"""Tests that boosting needs few passes over the data and that speculative splits never change the fitted trees."""

from dataclasses import replace

import pandas as pd
import pytest

from tests.support import assert_same_rows
from tests.test_trees import fit_tree_rules, make_train_lines
from tillsight.models import blocks, boosting, residuals
from tillsight.models.ensembles import STOCHASTIC_BOOSTING
from tillsight.models.features import select_features


def make_priced_lines(spark, num_rows: int):
    """Build synthetic lines whose profit depends on kind, quantity and discount, and weakly on the day."""
    feature_exprs = [
        f"pmod(hash(id, {size}), {size}) as {name}"
        for name, size in (("quantity", 6), ("cut", 5), ("day", 31))
    ]
    profit_expr = "(quantity + 1) * sin(id % 12) * (1.5 - cut) + day / 20 + hash(id) / 1e9 as profit"
    return make_train_lines(
        spark, num_rows, "string(id % 12) as kind", *feature_exprs, profit_expr
    )


@pytest.fixture
def passes(monkeypatch) -> list[int]:
    """Record the number of nodes measured in each pass."""
    node_counts = []
    original_measure = residuals.Residuals.measure
    monkeypatch.setattr(
        residuals.Residuals,
        "measure",
        lambda *args: node_counts.append(len(args[1])) or original_measure(*args),
    )
    return node_counts


def test_most_subsampled_trees_need_one_pass(spark, passes):
    fit_tree_rules(
        make_priced_lines(spark, 20_000), replace(STOCHASTIC_BOOSTING, trees=24)
    )
    assert len(passes) <= 1.5 * 24


def test_speculation_does_not_change_trees_that_split_outside_candidate_features(
    spark, monkeypatch
):
    lines = make_priced_lines(spark, 3_000)
    algorithm = replace(STOCHASTIC_BOOSTING, trees=9, learning_rate=1.0)
    with monkeypatch.context() as patch:
        patch.setattr(residuals, "_MAX_LINES_PER_TASK", 600)
        patch.setattr(blocks, "_LINES_PER_SLICE", 250)
        speculative_rules = fit_tree_rules(lines, algorithm)
    monkeypatch.setattr(boosting, "_TREES_BEFORE_FOCUS", ())
    monkeypatch.setattr(boosting, "_MAX_GUESSED_SUMS", 0)
    assert "num__day" in set(speculative_rules.feature)
    pd.testing.assert_frame_equal(speculative_rules, fit_tree_rules(lines, algorithm))


def test_stored_features_do_not_recompute_train_test_split(spark):
    features = select_features(
        spark.range(50).selectExpr(
            "nullif(id, 3) row_id", "id x", "nullif(id, 7) profit"
        )
    )
    stored = features.stored()
    assert "md5" not in stored.train()._jdf.queryExecution().optimizedPlan().toString()
    assert stored.table.columns == features.table.columns
    assert_same_rows(stored.split(), features.split().collect())


def test_stored_features_preserve_existing_dataset_column(spark):
    features = select_features(
        spark.range(1).selectExpr("id row_id", "'own' dataset", "1D profit")
    )
    assert_same_rows(features.stored().table, [(0, "own", 1.0)])
