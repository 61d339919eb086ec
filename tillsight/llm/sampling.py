"""Deterministic, size-bounded sampling for model training."""

import math

from pyspark.sql import DataFrame

from tillsight.functions.columns import deterministic_uniform

_SEED = 42


def bounded_sample(
    df: DataFrame, key: str, max_rows: int, total_rows: int | None = None
) -> DataFrame:
    """Return the ``max_rows`` rows with the smallest hash of ``key``, independent of partitioning.

    Rows are pre-filtered by a hash threshold so that the top-k merge stays small regardless of the number of tasks.
    Pass ``total_rows`` to avoid counting ``df``.
    """
    total_rows = df.count() if total_rows is None else total_rows
    uniform_hash = deterministic_uniform(_SEED, key)
    oversample_size = max_rows + 6 * math.sqrt(max_rows) + 20
    return (
        df.filter(uniform_hash < oversample_size / max(total_rows, 1))
        .orderBy(uniform_hash)
        .limit(max_rows)
    )
