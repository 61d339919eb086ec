"""Skew-resistant joins and partitioning for pairwise comparisons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.joins import LookupTable
from tillsight.runtime import materialize

_SALTS_PER_CORE = 64
_BITMAP_WORDS = 2**19


def salted_lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Left-join ``df`` to a ``lookup`` table of any size that has one row per join key.

    Rows are salted by a hash of the ``salt_by`` column. Each lookup row is replicated only for the salts that occur
    with its key, so rare keys need just one copy and hot keys do not have to be identified in advance.
    """
    num_salts = _SALTS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), F.lit(num_salts)).cast("int")
    )
    salted_lookup = salted.select(*keys, "_salt").distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, [*keys, "_salt"], "left").drop("_salt")


def bloom_semi_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return all rows whose ``key`` is in ``keys_df``, plus some false positives, without shuffling ``df``.

    The keys are hashed into a broadcast Bloom filter of at most 4 MiB. The false positive rate rises as it fills.
    """
    return _join_bitmap(df, keys_df, key, "left_semi")


def bloom_anti_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return exactly the rows of ``df`` that ``bloom_semi_join`` filters out."""
    return _join_bitmap(df, keys_df, key, "left_anti")


def with_partition_count(
    df: DataFrame, large_groups: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Add ``count_col``, the partition count for each row's group from ``large_groups``, defaulting to 1."""
    joined = LookupTable(
        materialize(large_groups.hint("rebalance"), "large-groups"), keys
    ).attach(df)
    return joined.withColumn(count_col, F.coalesce(count_col, F.lit(1)))


def assign_pair_tiles(
    df: DataFrame, keys: Sequence[str], id_col: str, max_rows: int
) -> DataFrame:
    """Partition groups into tiles of at most about ``max_rows`` rows, so that any two rows of a group share a tile.

    Adds each row's ``block`` and the block pair ``(low, high)`` that identifies its tile. A pair of rows belongs to
    the tile of its two blocks. A group with at most ``max_rows`` rows has a single block and a single tile.
    """
    large_groups = df.groupBy(*keys).count().filter(F.col("count") > max_rows)
    block_counts = large_groups.select(
        *keys, F.ceil(F.col("count") * 2 / max_rows).alias("blocks")
    )
    blocked = with_partition_count(df, block_counts, keys, "blocks").withColumn(
        "block", F.pmod(F.xxhash64(id_col), "blocks")
    )
    replicated = blocked.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    tile_cols = {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    return replicated.withColumns(tile_cols).drop("blocks", "other")


def _join_bitmap(df: DataFrame, keys_df: DataFrame, key: str, how: str) -> DataFrame:
    key_hash = F.xxhash64(key)
    word = F.pmod(F.shiftright(key_hash, 6), F.lit(_BITMAP_WORDS))
    bit = F.pmod(key_hash, F.lit(64)).cast("int")
    bitmask = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    bitmap = keys_df.groupBy(word.alias("_word")).agg(F.bit_or(bitmask).alias("_bits"))
    return df.join(
        F.broadcast(bitmap),
        (word == F.col("_word")) & (F.bit_get("_bits", bit) == 1),
        how,
    )
