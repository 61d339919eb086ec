"""Tests for exact and approximate distinct counts over multiple grouping sets."""

import re

import pandas as pd
import pytest

from tests.support import assert_same_rows, make_lines, physical_plan
from tillsight.reports import totals
from tillsight.reports.summaries import sales_cube


def test_large_cube_repartitions_to_limit_expanded_rows_per_task(spark, monkeypatch):
    monkeypatch.setattr(totals, "MAX_GROUPS", 1)
    monkeypatch.setattr(totals, "_MAX_COPIES_PER_TASK", 16)
    cube_df = sales_cube(
        make_lines(spark, *({"order_id": str(i % 2)} for i in range(5)))
    )
    assert re.search(r"hashpartitioning\(order_id#\d+, 5\)", physical_plan(cube_df))
    assert_same_rows(cube_df.select("orders", "customers"), [(2, 1)] * 16)
