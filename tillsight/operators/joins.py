"""Join a large DataFrame with potentially skewed keys to a lookup table of unknown size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.columns import column

BROADCAST_THRESHOLD_BYTES = 32 * 2**20

_BYTES_PER_FIELD = 16
_MAX_HOT_KEYS = 256
_HOT_KEY_SAMPLE_FRACTION = 0.001


class LookupTable:
    """A table with one row per join key. It is read several times, so it should be materialized or cached.

    Its size is estimated once, and it is broadcast if it fits within ``broadcast_bytes``. Otherwise a shuffle
    join is used, with hot keys salted to spread their rows across tasks.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
    ):
        self.table = table
        self.keys = list(keys)
        self._fits = _estimate_size_bytes(table) <= broadcast_bytes

    def attach(self, df: DataFrame) -> DataFrame:
        """Left join the lookup columns onto ``df``. They are null for unmatched keys."""
        return self._join(df, "left")

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the lookup table (left semi join)."""
        return self._join(df, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is null or not in the lookup table (left anti join)."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        if self._fits:
            joined_df = df.join(F.broadcast(self.table), self.keys, how)
        else:
            joined_df = self._salted_join(df, how)
        return joined_df.select(
            *map(column, dict.fromkeys(df.columns + joined_df.columns))
        )

    def _salted_join(self, df: DataFrame, how: str) -> DataFrame:
        # Sampling only determines which keys are salted; it never affects the join result.
        key_hash = F.xxhash64(*map(column, self.keys))
        key_counts_df = (
            df.select(key_hash.alias("key"))
            .sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)
            .groupBy("key")
            .count()
        )
        is_hot = key_hash.isin(
            [
                row.key
                for row in key_counts_df.orderBy(F.desc("count")).take(_MAX_HOT_KEYS)
            ]
        )

        num_salts = df.sparkSession.sparkContext.defaultParallelism
        salted_df = df.withColumn(
            "_salt", F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
        )
        all_salts = F.explode(
            F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
        )
        return salted_df.join(
            self.table.withColumn("_salt", all_salts), [*self.keys, "_salt"], how
        ).drop("_salt")


def _estimate_size_bytes(table: DataFrame) -> int:
    size_aggs = [
        F.sum(F.octet_length(column(name)))
        for name, dtype in table.dtypes
        if dtype in ("string", "binary")
    ]
    row_count, *column_bytes = table.agg(F.count("*"), *size_aggs).first()
    return row_count * len(table.columns) * _BYTES_PER_FIELD + sum(
        size or 0 for size in column_bytes
    )
