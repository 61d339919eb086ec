"""Distributed connected components, using per-task union-find and randomised graph contraction."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.skew import salted_lookup_join
from tillsight.runtime import materialize

LINKS_PER_TASK = 250_000


def smallest_reachable(
    nodes: DataFrame, links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return ``(node, component_id)`` for every linked node, using the minimum ``id`` in its connected component.

    ``nodes`` has one ``(node, id)`` row per node. ``links`` holds undirected ``(node, other)`` edges and may contain
    duplicates; it is read more than once, so it should be materialised.
    """
    members_df = _label_components(links.select("node", "other"), links_per_task).join(
        nodes.select("node", "id"), "node"
    )
    members_df = materialize(members_df, "members")
    component_ids_df = members_df.groupBy("label").agg(
        F.min("id").alias("component_id")
    )
    return salted_lookup_join(members_df, component_ids_df, ["label"], "node").select(
        "node", "component_id"
    )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each ``left``/``right`` pair in place. ``roots`` maps each index to the smallest in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _label_components(
    links: DataFrame, links_per_task: int, level: int = 0
) -> DataFrame:
    """Return ``(node, label)``, where two nodes share a label if and only if they are connected.

    Each task first replaces its edges with star graphs. Every node is then contracted into its minimum-hash neighbour,
    which shrinks the graph by a constant factor regardless of its shape, and the result is labelled recursively.
    """
    num_partitions = max(1, math.ceil(links.count() / links_per_task))
    partitioned_df = links.withColumn(
        "part", F.pmod(F.xxhash64("node", "other"), F.lit(num_partitions))
    )
    stars_df = partitioned_df.groupBy("part").applyInArrow(
        _contract_to_stars, "node long, other long"
    )
    if num_partitions == 1:
        return stars_df.withColumnRenamed("other", "label")

    stars_df = materialize(stars_df, "stars")
    endpoints = F.array("node", "other")
    neighbours_df = stars_df.select(F.explode(endpoints).alias("end"), "*").select(
        "end", F.explode(endpoints).alias("near")
    )
    leader = F.min_by("near", F.xxhash64("near", F.lit(level))).alias("leader")
    leaders_df = materialize(
        neighbours_df.groupBy(F.col("end").alias("node")).agg(leader), "leaders"
    )

    def relabel_and_swap_endpoints(edges_df: DataFrame) -> DataFrame:
        joined_df = salted_lookup_join(edges_df, leaders_df, ["node"], "other")
        return joined_df.select(
            F.col("other").alias("node"), F.col("leader").alias("other")
        )

    leader_edges_df = relabel_and_swap_endpoints(
        relabel_and_swap_endpoints(stars_df)
    ).filter(F.col("node") != F.col("other"))
    contracted_df = leader_edges_df.select(
        F.array_max(endpoints).alias("node"), F.array_min(endpoints).alias("other")
    ).distinct()
    leader_labels_df = _label_components(
        materialize(contracted_df, "links"), links_per_task, level + 1
    ).withColumnRenamed("node", "leader")
    labelled_df = salted_lookup_join(leaders_df, leader_labels_df, ["leader"], "node")
    return materialize(
        labelled_df.select("node", F.coalesce("label", "leader").alias("label")),
        "labels",
    )


def _contract_to_stars(links: pa.Table) -> pa.Table:
    endpoints = np.concatenate([links["node"].to_numpy(), links["other"].to_numpy()])
    nodes, node_idx = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    union_sets(roots, node_idx[: links.num_rows], node_idx[links.num_rows :])
    return pa.table({"node": nodes, "other": nodes[roots]})
