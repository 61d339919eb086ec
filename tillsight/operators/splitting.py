"""Deterministic train/test splits that are independent of row order and partitioning."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.columns import column, deterministic_uniform
from tillsight.operators.quantiles import compute_order_statistics
from tillsight.runtime import materialize

TRAIN, TEST = "Train", "Test"
TEST_FRACTION = 0.2
FOLDS = 5
SEED = 42

_COPIES_PER_CHUNK = 100_000


def train_test_split(
    df: DataFrame,
    key: str = "row_id",
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``dataset`` column that is ``Test`` for about ``test_fraction`` of the keys and ``Train`` otherwise.

    Assignment depends only on the MD5 of ``<seed>:<key>``. Rows with the same key share a split, adding rows
    never reassigns existing ones, and any SQL engine can reproduce the result. Null keys go to ``Train``.
    """
    _validate_test_fraction(test_fraction)
    return df.withColumn(
        "dataset", _split_label(_is_hash_below_fraction(test_fraction, key, seed))
    )


def fold_number(
    num_folds: int = FOLDS, key: str = "row_id", seed: int = SEED
) -> Column:
    """Return each row's 1-based fold, using the same hash as ``train_test_split``. Null keys go to the last fold."""
    fold_cases = (
        F.when(_is_hash_below_fraction(fold / num_folds, key, seed), fold)
        for fold in range(1, num_folds)
    )
    return F.coalesce(*fold_cases, F.lit(num_folds))


def filter_split(split_df: DataFrame, dataset: str) -> DataFrame:
    """Return the ``Train`` or ``Test`` rows of a split DataFrame."""
    return split_df.filter(F.col("dataset") == dataset)


def exact_size_split(
    df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a ``dataset`` column that is ``Test`` for exactly ``test_fraction`` of the rows, rounded up.

    Each row, including each duplicate, gets its own pseudorandom value, and the lowest values go to ``Test``.
    The threshold is found by bucket counting rather than sorting.
    """
    _validate_test_fraction(test_fraction)
    key_cols = [*df.columns, "_copy"]
    draws_df = materialize(
        _number_duplicates(df).withColumn(
            "_draw", deterministic_uniform(seed, *key_cols)
        ),
        "draws",
    )

    exact_fraction = Fraction(str(test_fraction))
    order_stats = compute_order_statistics(
        draws_df, ["_draw"], lambda count: [math.ceil(count * exact_fraction) - 1]
    )
    if not order_stats:
        return df.withColumn("dataset", F.lit(TRAIN))
    _, values_by_rank = order_stats["_draw"]
    threshold_rank, threshold = values_by_rank.popitem()

    # Ties at the threshold only arise from rare hash collisions, so the window processes very few rows.
    draw = F.col("_draw")
    remaining_test_count = (
        threshold_rank + 1 - draws_df.filter(draw < threshold).count()
    )
    tie_rank = F.row_number().over(
        Window.partitionBy(draw).orderBy(*map(column, key_cols))
    )
    tied_df = draws_df.filter(draw == threshold).withColumn(
        "dataset", _split_label(tie_rank <= remaining_test_count)
    )
    untied_df = draws_df.filter(draw != threshold).withColumn(
        "dataset", _split_label(draw < threshold)
    )
    return untied_df.unionByName(tied_df).drop("_copy", "_draw")


def _number_duplicates(df: DataFrame) -> DataFrame:
    """Number each row's duplicates in ``_copy``. Large groups are expanded across multiple tasks to avoid skew."""
    copy_count = F.col("_copies")
    chunk_start = F.col("_first")
    counts_df = df.groupBy(*map(column, df.columns)).agg(F.count("*").alias("_copies"))
    chunks_df = counts_df.withColumn(
        "_first", F.explode(F.sequence(F.lit(1), copy_count, F.lit(_COPIES_PER_CHUNK)))
    )
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    rebalanced_df = chunks_df.filter(chunk_start == 1).unionByName(
        chunks_df.filter(chunk_start > 1).repartition(num_partitions)
    )
    copy_numbers = F.sequence(
        chunk_start, F.least(chunk_start + (_COPIES_PER_CHUNK - 1), copy_count)
    )
    return rebalanced_df.withColumn("_copy", F.explode(copy_numbers)).drop(
        "_copies", "_first"
    )


def _is_hash_below_fraction(fraction: float, key: str, seed: int) -> Column:
    return (
        F.md5(F.concat(F.lit(f"{seed}:"), column(key).cast("string")))
        < f"{int(fraction * 16**8):08x}"
    )


def _split_label(is_test: Column) -> Column:
    return F.when(is_test, TEST).otherwise(TRAIN)


def _validate_test_fraction(test_fraction: float) -> None:
    if not 0 < test_fraction < 1:
        raise ValueError("test_fraction must lie strictly between 0 and 1")
