"""Row numbering, top-k queries and previews that avoid sorting large tables in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.columns import column
from tillsight.functions.numbers import round_for_comparison
from tillsight.runtime import checkpoint, materialize_small

_MAX_SINGLE_PARTITION_ROWS = 100_000


def amount_sort_keys(
    amount_col: str, tie_break: str, ascending: bool = False
) -> list[Column]:
    """Return sort keys: the amount rounded for comparison with nulls last, then ``tie_break`` ascending."""
    amount = round_for_comparison(amount_col)
    return [
        amount.asc_nulls_last() if ascending else amount.desc_nulls_last(),
        column(tie_break).asc(),
    ]


def with_row_number(
    df: DataFrame, sort_keys: Sequence[Column | str], output_col: str, first: int = 1
) -> DataFrame:
    """Add ``output_col`` with the row number in ``sort_keys`` order, starting at ``first``.

    Large tables are range-partitioned, numbered per partition, and offset by the row count of earlier partitions.
    """
    materialized_df = materialize_small(df, "positions")
    if materialized_df.count() <= _MAX_SINGLE_PARTITION_ROWS:
        return materialized_df.withColumn(
            output_col, F.row_number().over(Window.orderBy(*sort_keys)) + (first - 1)
        )

    # Range boundaries are sampled, so checkpoint to keep the partitions stable between counting and numbering.
    partitioned_df = checkpoint(
        materialized_df.repartitionByRange(*sort_keys).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    sizes = dict(partitioned_df.groupBy("_range").count().collect())
    offsets = list(
        accumulate(
            (sizes.get(partition_id, 0) for partition_id in range(max(sizes))),
            initial=first - 1,
        )
    )
    local_row_number = F.row_number().over(
        Window.partitionBy("_range").orderBy(*sort_keys)
    )
    return partitioned_df.withColumn(
        output_col, F.lit(offsets)[F.col("_range")] + local_row_number
    ).drop("_range")


def top_k(
    df: DataFrame, amount_col: str, n: int, tie_break: str, ascending: bool = False
) -> DataFrame:
    """Return the top ``n`` rows by ``amount_col`` (bottom ``n`` if ``ascending``), with a 1-based ``position``.

    Each task keeps only its local top ``n`` rows, and only the final ``n`` are numbered.
    """
    sort_keys = amount_sort_keys(amount_col, tie_break, ascending)
    position = F.row_number().over(Window.orderBy(*sort_keys))
    return df.orderBy(*sort_keys).limit(n).select(position.alias("position"), "*")


def preview(
    df: DataFrame, n: int, order_by: Sequence[str], names: Sequence[str] | None = None
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, nulls last. The other selected columns break ties.

    The leading sort key is scanned first to build a filter, so predicate pushdown can skip most Parquet data.
    """
    leading_key = column(order_by[0])
    first_keys = (
        df.select(leading_key)
        .filter(leading_key.isNotNull())
        .orderBy(leading_key)
        .take(n)
    )
    if (
        n
        and len(first_keys) == n
        and isinstance(last_key := first_keys[-1][0], int | str)
    ):
        df = df.filter(leading_key <= last_key)
    selected_cols = names or df.columns
    sort_keys = (
        column(name).asc_nulls_last()
        for name in dict.fromkeys([*order_by, *selected_cols])
    )
    return df.orderBy(*sort_keys).limit(n).select(*map(column, selected_cols))
