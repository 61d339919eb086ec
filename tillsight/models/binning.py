"""Compute candidate split thresholds for numeric features from the full training set."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.operators.columns import unpivot_numeric
from tillsight.operators.quantiles import compute_order_statistics


def compute_split_thresholds(
    train_df: DataFrame, columns: Sequence[str], max_bins: int
) -> list[np.ndarray]:
    """Return thresholds per imputed column: midpoints between distinct values, or quantiles if over ``max_bins``."""
    if not columns:
        return []
    row_number = F.row_number().over(Window.partitionBy("source").orderBy("value"))
    smallest_df = (
        unpivot_numeric(train_df, columns)
        .distinct()
        .withColumn("place", row_number)
        .filter(F.col("place") <= max_bins + 1)
    )
    sorted_table = smallest_df.toArrow().sort_by("value")
    distinct_values = {
        name: sorted_table["value"].to_numpy()[sorted_table["source"].to_numpy() == i]
        for i, name in enumerate(columns)
    }
    thresholds = {
        name: values[:-1] / 2 + values[1:] / 2
        for name, values in distinct_values.items()
    }

    def get_quantile_ranks(count: int) -> set[int]:
        return {count * step // max_bins for step in range(1, max_bins)}

    high_cardinality_cols = [
        name for name in columns if len(distinct_values[name]) > max_bins
    ]
    for name, (_, quantiles) in compute_order_statistics(
        train_df, high_cardinality_cols, get_quantile_ranks, rank_error=0.25 / max_bins
    ).items():
        thresholds[name] = np.unique(list(quantiles.values()))
    return list(thresholds.values())
