"""Near-duplicate detection for embeddings, using a self-join on the spherical-cap filters that each vector passes.

The join is partitioned by cell, a range of filters within one group, so a vector is shuffled once per cell rather than
once per filter. Within a cell, vectors that share a filter are compared exactly. A pair is counted only at its first
shared filter, and tasks emit only per-node counts and spanning links, never one row per pair.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.columns import column, row_fingerprint
from tillsight.llm.batches import (
    split_batches_by_size,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
)
from tillsight.llm.components import union_sets, smallest_reachable
from tillsight.llm.product_code import ProductCode, build_product_code
from tillsight.llm.skew import (
    salted_lookup_join,
    assign_pair_tiles,
    with_partition_count,
)
from tillsight.llm.vectors import l2_normalize, is_valid_vector, to_padded_matrix
from tillsight.runtime import materialize

MIN_COSINE = 0.93
MISS_RATE = 1e-4
CELL_ROWS = 8_192

_MIN_FILTERS, _FILTERS_PER_VECTOR = 4_096, 2
_SMALL_BUCKET_SIZE = 256
_MAX_PAIRS_PER_BATCH = 2**20
_MAX_COMPONENTS_PER_BATCH = 2**15


def group_similar_embeddings(
    embeddings_df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    group_col: str | None = "label",
    min_cosine: float = MIN_COSINE,
    miss_rate: float = MISS_RATE,
    rows_per_cell: int = CELL_ROWS,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id)`` per row: its direct link count and the minimum ID in its component.

    Vectors are linked if they have the same dimension and ``group_col`` value, and a double-precision cosine similarity
    of at least ``min_cosine``. Pairs at the threshold are missed with probability ``miss_rate``; equal vectors never are.

    A row has no links if its ID or ``group_col`` is null, or its vector is null, zero, or has a null or non-finite
    component. Duplicate rows are linked to each other and are all returned. Other columns are ignored, and empty
    input returns an empty DataFrame.
    """
    label = (column(group_col) if group_col else F.lit(0)).alias("label")
    input_df = embeddings_df.select(
        column(id_col).cast("long").alias("id"),
        label,
        column(vector_col).alias("vector"),
    )
    is_valid = (
        F.col("id").isNotNull()
        & F.col("label").isNotNull()
        & is_valid_vector(F.col("vector"))
    )
    valid_df = input_df.filter(is_valid).select(
        "id",
        F.struct("label", F.size("vector").alias("dimensions")).alias("group"),
        "vector",
        F.struct(*row_fingerprint(["label", "vector"])).alias("content"),
    )
    distinct_df = valid_df.groupBy("content", "group", "vector").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    nodes_df = materialize(
        distinct_df.withColumn("node", F.monotonically_increasing_id()),
        "distinct-vectors",
    )

    links_df = materialize(
        _build_similarity_links(nodes_df, min_cosine, miss_rate, rows_per_cell), "links"
    )
    link_counts_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
    enriched_df = nodes_df.join(link_counts_df, "node", "left").join(
        smallest_reachable(nodes_df, links_df), "node", "left"
    )
    node_results_df = enriched_df.select(
        "content",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )
    valid_results_df = salted_lookup_join(
        valid_df.select("id", "content"), node_results_df, ["content"], "id"
    ).drop("content")
    invalid_results_df = input_df.filter(~is_valid).select(
        "id", F.lit(0).alias("n_links"), F.col("id").alias("component_id")
    )
    return valid_results_df.unionByName(invalid_results_df).withColumnRenamed(
        "id", "vec_id"
    )


def _build_similarity_links(
    nodes_df: DataFrame, min_cosine: float, miss_rate: float, rows_per_cell: int
) -> DataFrame:
    """Return spanning links as ``(node, other, links)``, where ``links`` sums per node to its number of linked rows."""
    group_sizes_df = nodes_df.groupBy("group").count()
    max_group_size, max_dimensions = group_sizes_df.agg(
        F.max("count"), F.max("group.dimensions")
    ).first()
    code = build_product_code(
        max_dimensions or 1,
        max(_MIN_FILTERS, _FILTERS_PER_VECTOR * (max_group_size or 0)),
        min_cosine,
        miss_rate,
    )

    def get_cell_ids(filters: np.ndarray, num_cells: np.ndarray | int) -> np.ndarray:
        return filters // -(-code.size // num_cells)

    def replicate_to_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(
            batches, "vector", _MAX_COMPONENTS_PER_BATCH
        ):
            row_idx, filters = code.decode(
                l2_normalize(to_padded_matrix(batch["vector"], code.width))[0]
            )
            row_cell_keys = np.unique(
                row_idx * code.size
                + get_cell_ids(filters, batch["cells"].to_numpy()[row_idx])
            )
            yield batch.take(row_cell_keys // code.size).append_column(
                "cell", pa.array(row_cell_keys % code.size)
            )

    def find_tile_links(tile: pa.Table) -> pa.Table:
        cell_id, num_cells, low, high = (
            tile[name][0].as_py() for name in ("cell", "cells", "low", "high")
        )
        sides = tile["block"].to_numpy() if low != high else np.arange(tile.num_rows)
        join = _FilterJoin(
            l2_normalize(to_padded_matrix(tile["vector"], code.width))[0],
            tile["copies"].to_numpy(),
            sides,
            code,
        )
        join.verify(get_cell_ids(join.filters, num_cells) == cell_id, min_cosine)
        linked_idx = np.flatnonzero(join.links)
        node_ids = tile["node"].to_numpy()
        return pa.table(
            {
                "node": node_ids[linked_idx],
                "other": node_ids[join.roots[linked_idx]],
                "links": join.links[linked_idx],
            }
        )

    cell_count = F.ceil(
        F.col("count") * code.filters_per_vector() / rows_per_cell
    ).alias("cells")
    large_groups_df = group_sizes_df.filter(F.col("count") > rows_per_cell).select(
        "group", cell_count
    )
    vectors_df = with_partition_count(
        nodes_df.select("group", "node", "vector", "copies"),
        large_groups_df,
        ["group"],
        "cells",
    )
    replicated_df = vectors_df.mapInArrow(
        replicate_to_cells, vectors_df.withColumn("cell", F.col("cells")).schema
    )
    tiles = assign_pair_tiles(
        replicated_df, ["group", "cell"], "node", rows_per_cell
    ).groupBy("group", "cell", "low", "high")
    tile_links_df = tiles.applyInArrow(
        find_tile_links, "node long, other long, links long"
    )
    return tile_links_df.groupBy("node", "other").agg(F.sum("links").alias("links"))


class _FilterJoin:
    """A similarity self-join of one tile's vectors on their filters. Only pairs from different ``sides`` are linked."""

    def __init__(
        self,
        unit_vectors: np.ndarray,
        copy_counts: np.ndarray,
        sides: np.ndarray,
        code: ProductCode,
    ):
        self._units = unit_vectors
        self._copies = copy_counts
        self._sides = sides
        self._rows, self.filters = code.decode(unit_vectors)
        self._filter_counts = np.bincount(self._rows, minlength=len(unit_vectors))
        self._first_filters = sizes_to_offsets(self._filter_counts)
        self.links = np.zeros(len(unit_vectors), np.int64)
        self.roots = np.arange(len(unit_vectors))

    def verify(self, is_in_cell: np.ndarray, min_cosine: float) -> None:
        """Compare the candidate pairs of each filter selected by ``is_in_cell``, updating ``links`` and ``roots``."""
        order = np.flatnonzero(is_in_cell)[self.filters[is_in_cell].argsort()]
        row_idx = self._rows[order]
        filters = self.filters[order]
        offsets = [*run_starts(filters).tolist(), len(filters)]
        for start, end in zip(offsets, offsets[1:]):
            if (
                end - start > _SMALL_BUCKET_SIZE
                or end - start > 1
                and self._has_close_pair(row_idx[start:end], min_cosine)
            ):
                self._link_first_meetings(
                    row_idx[start:end], filters[start], min_cosine
                )

    def _has_close_pair(self, members: np.ndarray, min_cosine: float) -> bool:
        unit_vectors = self._units[members]
        cosines = unit_vectors @ unit_vectors.T
        cosines.flat[:: len(members) + 1] = -np.inf
        return cosines.max() >= min_cosine

    def _link_first_meetings(
        self, members: np.ndarray, current_filter: int, min_cosine: float
    ) -> None:
        incidence = self._earlier_filters(members, current_filter)
        # Skip pairs already compared in the most common earlier filter, so a large cluster is compared only about once.
        in_top_filter = incidence[:, incidence.sum(axis=0).argmax()] > 0
        order = in_top_filter.argsort()
        num_to_compare = np.count_nonzero(~in_top_filter)
        members, incidence = members[order], incidence[order]
        unit_vectors = self._units[members]
        batch_size = max(1, _MAX_PAIRS_PER_BATCH // len(members))
        for start in range(0, num_to_compare, batch_size):
            end = min(start + batch_size, num_to_compare)
            is_new_match = (
                unit_vectors[start:end] @ unit_vectors[start:].T >= min_cosine
            ) & (incidence[start:end] @ incidence[start:].T == 0)
            left, right = (
                members[start + idx] for idx in np.triu(is_new_match, 1).nonzero()
            )
            is_in_tile = self._sides[left] != self._sides[right]
            left, right = left[is_in_tile], right[is_in_tile]
            np.add.at(self.links, left, self._copies[right])
            np.add.at(self.links, right, self._copies[left])
            union_sets(self.roots, left, right)

    def _earlier_filters(self, members: np.ndarray, current_filter: int) -> np.ndarray:
        """Return the 0/1 incidence matrix of members by filters before ``current_filter``, with at least one column."""
        counts = self._filter_counts[members]
        filters = self.filters[concat_ranges(self._first_filters[members], counts)]
        earlier_filters, col_idx = np.unique(
            filters[filters < current_filter], return_inverse=True
        )
        incidence = np.zeros((len(members), len(earlier_filters) + 1), np.float32)
        incidence[
            np.repeat(np.arange(len(members)), counts)[filters < current_filter],
            col_idx,
        ] = 1
        return incidence
