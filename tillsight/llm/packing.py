"""Bin-pack document pieces into as few training sequences as possible.

A single packing plan is computed for the whole table from its length histogram. Each piece's placement is then derived
from its length and its rank among pieces of that length, so no task needs more than its own partition of the pieces.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.columns import column
from tillsight.llm.batches import sizes_to_offsets
from tillsight.llm.expressions import literal_array
from tillsight.llm.packing_plan import Pattern, find_best_plan
from tillsight.runtime import materialize

DEFAULT_NUM_GROUPS = 256
SMALL_PIECE_FRACTIONS = (1 / 4, 1 / 3, 2 / 5)
PIECES_PER_SLICE = 1_000

_MAX_SLICES = 100_000


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    keys: Sequence[str] = ("doc_id", "piece"),
    num_groups: int = DEFAULT_NUM_GROUPS,
    small_fractions: Sequence[float] = SMALL_PIECE_FRACTIONS,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``. Sequences are filled contiguously from offset 0.

    Large lengths are rounded up within ``num_groups`` groups of equal cardinality, the best mix of configurations is
    found for those few sizes, and the actual pieces fill the slots. Small pieces, and the few left over from rounding
    the mix, are then placed by best fit. Each of ``small_fractions`` of the capacity is tried as the small-piece cutoff.

    ``keys`` break ties between pieces of equal length, so the result does not depend on partitioning. Duplicate rows
    are placed separately. A length that is null, below 1 or above the capacity gets a null placement. Other columns
    are passed through, but existing ``sequence_id`` and ``offset`` columns are replaced. Empty input yields no rows.
    """
    input_df = pieces.drop("sequence_id", "offset")
    length = (
        F.when(F.col("length").between(1, capacity), F.col("length"))
        .otherwise(0)
        .cast("long")
    )
    key = F.struct(*map(column, keys))
    rows = materialize(
        input_df.select(
            F.struct("*").alias("row"), length.alias("size"), key.alias("key")
        ),
        "pieces",
    )

    histogram = dict(rows.groupBy("size").count().collect())
    patterns = find_best_plan(
        {size: n for size, n in histogram.items() if size},
        capacity,
        num_groups,
        small_fractions,
    )
    placement = _compute_placement(patterns, F.col("size"), F.col("rank"))
    return (
        _add_rank_within_size(rows, histogram)
        .select("row", placement.alias("place"))
        .select("row.*", "place.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return ``(sequence_id, doc_ids, offsets, ids)`` per training sequence, with the start offset of each piece."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = (
        packed.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(parts)
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    return sequences.select(
        "sequence_id",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
        ids.alias("ids"),
    )


def _add_rank_within_size(rows: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Add each row's ``rank`` within its size. Frequent sizes are salted into slices that are ranked in parallel."""
    counts = (histogram.get(size, 0) for size in range(max(histogram, default=0) + 1))
    slices_per_size = [
        min(_MAX_SLICES, max(1, math.ceil(count / PIECES_PER_SLICE)))
        for count in counts
    ]
    slice_count = literal_array(slices_per_size, "array<int>")[F.col("size")]
    salted = rows.withColumn("slice", F.pmod(F.xxhash64("key"), slice_count))

    running_total = F.sum("count").over(Window.partitionBy("size").orderBy("slice"))
    slice_offsets = (
        salted.groupBy("size", "slice")
        .count()
        .select("size", "slice", (running_total - F.col("count")).alias("before"))
    )
    rank_in_slice = (
        F.row_number().over(Window.partitionBy("size", "slice").orderBy("key")) - 1
    )
    return salted.join(slice_offsets, ["size", "slice"]).withColumn(
        "rank", F.col("before") + rank_in_slice
    )


def _compute_placement(patterns: list[Pattern], size: Column, rank: Column) -> Column:
    """Return the ``sequence_id`` and ``offset`` of a piece, given its size and its rank among pieces of that size."""
    runs, first_sequence = [], 0
    for pattern in patterns:
        offset = 0
        for length, copies in pattern.runs:
            runs.append((length, first_sequence, offset, copies, pattern.count))
            offset += length * copies
        first_sequence += pattern.count
    lengths, first_sequences, starts, copies, counts = np.array(
        sorted(runs) or [(0, 0, 0, 1, 1)], np.int64
    ).T
    pieces_before = sizes_to_offsets(copies * counts)[:-1]

    @F.arrow_udf("sequence_id long, offset long")
    def lookup_placement(sizes: pa.Array, ranks: pa.Array) -> pa.Array:
        is_unplaced = sizes.to_numpy() == 0
        position = (
            pieces_before[np.searchsorted(lengths, sizes.to_numpy())] + ranks.to_numpy()
        )
        run = np.searchsorted(pieces_before, position, side="right") - 1
        sequence_index, copy_index = np.divmod(
            position - pieces_before[run], copies[run]
        )
        fields = (
            first_sequences[run] + sequence_index,
            starts[run] + copy_index * lengths[run],
        )
        return pa.StructArray.from_arrays(
            [pa.array(field, mask=is_unplaced) for field in fields],
            ["sequence_id", "offset"],
        )

    return lookup_placement(size, rank)
