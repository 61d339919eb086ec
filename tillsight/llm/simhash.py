"""Near-duplicate detection using SimHash fingerprints and vantage-point trees.

If two fingerprints are within ``max_distance`` of each other, their low or high 32 bits are within half that
distance (the slack), so one tree is built per half. Each node splits fingerprints by Hamming distance to a vantage
point. By the triangle inequality, the two distances of such a pair differ by at most the slack. The inner branch
covers distances up to ``radius + slack`` and the outer branch covers those above ``radius``, so every matching pair
shares a branch in at least one tree. Spark applies the upper levels to partition the data into overlapping shards.
A task then builds the remaining levels within each shard and compares full fingerprints at the leaves. No matching
pair is missed.

At a distance of 3 bits, each level replicates about one seventh of its fingerprints. A single tree over all 64 bits
would replicate about 30% and need more levels.
"""

from collections.abc import Iterator, Sequence
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.columns import column
from tillsight.llm.batches import split_batches_by_size, to_utf8_bytes
from tillsight.llm.components import union_sets, smallest_reachable
from tillsight.llm.skew import salted_lookup_join, assign_pair_tiles
from tillsight.operators.columns import union_by_name
from tillsight.runtime import materialize

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
SHARD_ROWS = 32_768

_BITS, _HALF_BITS = 64, 32
_HALVES = (0, 1)
_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535
_MAX_LEAF_ROWS = 384
_PAIR_BATCH_SIZE = 2**20


def simhash_components(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Cluster documents into connected components of fingerprints within ``max_distance`` of each other.

    Returns ``(doc_id, fingerprint, component_id)`` for each input row, including duplicates, where ``component_id``
    is the smallest key in the component. Fingerprints are deduplicated before the tree search.

    Null and blank texts have fingerprint 0 and are matched like any other. Rows with a null key are assigned to a
    component but never supply its id. Texts are not truncated, other columns are ignored, and empty input produces
    empty output.
    """
    doc_fingerprints = materialize(
        fingerprints(docs, key, text, shingle_words), "fingerprints"
    )
    distinct = doc_fingerprints.groupBy(F.col("fingerprint").alias("node")).agg(
        F.min("doc_id").alias("id")
    )
    nodes = materialize(distinct, "distinct-fingerprints")

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        values = np.sort(shard["node"].to_numpy())
        roots = find_hamming_components(
            values.view(np.uint64), max_distance, [shard["half"][0].as_py()]
        )
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.table({"node": values[non_roots], "other": values[roots[non_roots]]})

    shards = assign_overlapping_shards(nodes.select("node"), max_distance, shard_rows)
    tiled = assign_pair_tiles(shards, ["half", "shard"], "node", 2 * shard_rows).drop(
        "block"
    )
    edges = tiled.groupBy("half", "shard", "low", "high").applyInArrow(
        find_shard_edges, "node long, other long"
    )
    components = smallest_reachable(nodes, materialize(edges.distinct(), "links"))

    component_lookup = nodes.join(components, "node", "left").select(
        F.col("node").alias("fingerprint"),
        F.coalesce("component_id", "id").alias("component_id"),
    )
    return salted_lookup_join(
        doc_fingerprints, component_lookup, ["fingerprint"], "doc_id"
    ).select("doc_id", "fingerprint", "component_id")


def fingerprints(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return ``(doc_id, fingerprint)`` with each document's SimHash as a signed 64-bit integer.

    A bit is set if more than half of the text's shingle hashes set it. Shingles are word n-grams with ASCII letters
    lowercased. A text with fewer than ``shingle_words`` words forms a single shingle.
    """

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text"):
            values = [
                _fingerprint(content, shingle_words)
                for content in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": pa.array(values, pa.int64())}
            )

    texts = docs.select(
        column(key).cast("long").alias("doc_id"), to_utf8_bytes(text).alias("text")
    )
    return texts.mapInArrow(hash_texts, "doc_id long, fingerprint long")


def assign_overlapping_shards(
    nodes: DataFrame, max_distance: int, shard_rows: int
) -> DataFrame:
    """Route each fingerprint through the upper levels of both trees, returning ``(node, half, shard)`` per leaf."""
    slack = max_distance // 2
    assignments = []
    for half, levels in zip(_HALVES, _fit_upper_levels(nodes, slack, shard_rows)):
        routed = nodes.select(
            "node", F.lit(half).alias("half"), F.lit(0).cast("long").alias("shard")
        )
        for vantage, radius in levels:
            distance = _half_hamming_distance(half, vantage)
            first, last = (
                F.col("shard") * 2 + (distance > bound).cast("long")
                for bound in (radius + slack, radius)
            )
            routed = routed.withColumn("shard", F.explode(F.sequence(first, last)))
        assignments.append(routed)
    return union_by_name(assignments)


def find_hamming_components(
    values: np.ndarray, max_distance: int, halves: Sequence[int] = _HALVES
) -> np.ndarray:
    """Return the smallest index in each unsigned fingerprint's connected component.

    Only the trees for ``halves`` are searched. Both are needed to find every edge.
    """
    roots = np.arange(len(values))
    rng = np.random.default_rng(_SEED)
    stack = [(half, np.arange(len(values))) for half in halves]
    while stack:
        half, indices = stack.pop()
        subset = values[indices]
        if len(subset) > _MAX_LEAF_ROWS and (
            masks := _branch_masks(subset ^ rng.choice(subset), half, max_distance)
        ):
            stack += [(half, indices[mask]) for mask in masks]
            continue
        batch_size = max(1, _PAIR_BATCH_SIZE // len(subset))
        for start in range(0, len(subset), batch_size):
            is_match = (
                np.bitwise_count(
                    subset[start : start + batch_size, None] ^ subset[start:]
                )
                <= max_distance
            )
            left, right = np.divmod(np.flatnonzero(is_match), is_match.shape[1])
            union_sets(roots, indices[start + left], indices[start + right])
    return roots


def _fingerprint(content: bytes, shingle_words: int) -> int:
    words = content.lower().split()
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        batch = np.fromiter(
            hashes, np.uint64, min(_SHINGLE_BATCH_SIZE, num_shingles - start)
        )
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def _branch_masks(
    diff_bits: np.ndarray, half: int, max_distance: int
) -> list[np.ndarray]:
    """Return boolean masks for the inner and outer branches, given each fingerprint's XOR with the vantage point.

    Falls back to all 64 bits if the tree's half does not separate the fingerprints. Returns no masks for a tight
    cluster, which would land in both branches either way, so splitting it would only add comparisons.
    """
    half_diff_bits = (diff_bits >> half * _HALF_BITS).astype(np.uint32)
    for bits, slack in ((half_diff_bits, max_distance // 2), (diff_bits, max_distance)):
        distances = np.bitwise_count(bits)
        radius, inner_fraction, outer_fraction = _find_best_radius(
            np.bincount(distances, minlength=_BITS + 1), slack
        )
        if inner_fraction**2 + outer_fraction**2 < 1:
            return [distances <= radius + slack, distances > radius]
    return []


def _fit_upper_levels(
    nodes: DataFrame, slack: int, shard_rows: int
) -> list[list[tuple[int, int]]]:
    """Choose a ``(vantage point, radius)`` for each level of each tree from distance histograms of all fingerprints."""
    num_nodes = nodes.count()
    if num_nodes <= shard_rows:
        return [[] for _ in _HALVES]
    vantages = [
        _vantage_point(level)
        for level in range(
            min(_HALF_BITS, 2 * (num_nodes // shard_rows).bit_length() + 2)
        )
    ]
    distances = F.array(
        *(
            _half_hamming_distance(half, vantage)
            for half in _HALVES
            for vantage in vantages
        )
    )
    histograms = np.zeros((len(_HALVES) * len(vantages), _BITS + 1), np.int64)
    for index, distance, count in (
        nodes.select(F.posexplode(distances)).groupBy("pos", "col").count().collect()
    ):
        histograms[index, distance] = count

    def select_levels(tree_histograms: np.ndarray) -> Iterator[tuple[int, int]]:
        expected_rows = num_nodes
        for vantage, histogram in zip(vantages, tree_histograms):
            radius, inner_fraction, outer_fraction = _find_best_radius(histogram, slack)
            if expected_rows > shard_rows and inner_fraction**2 + outer_fraction**2 < 1:
                yield vantage, radius
                expected_rows *= max(inner_fraction, outer_fraction)

    return [
        list(select_levels(tree_histograms))
        for tree_histograms in np.split(histograms, len(_HALVES))
    ]


def _vantage_point(level: int) -> int:
    """Return a Hadamard matrix row as the vantage point for ``level``.

    Distances to these rows are uncorrelated, so one radius works for all nodes of a level. Alternate rows have one
    bit flipped. Otherwise, fingerprints of the same parity would lie on the boundary at every level.
    """
    return (
        sum((level & bit).bit_count() % 2 << bit for bit in range(_HALF_BITS))
        ^ level % 2
    )


def _half_hamming_distance(half: int, vantage: int) -> Column:
    bits = F.shiftrightunsigned("node", half * _HALF_BITS).bitwiseAND(2**_HALF_BITS - 1)
    return F.bit_count(bits.bitwiseXOR(F.lit(vantage).cast("long")))


def _find_best_radius(histogram: np.ndarray, slack: int) -> tuple[int, float, float]:
    """Return the radius that minimizes pairwise comparisons, and the row fractions of the inner and outer branches."""
    cdf = np.cumsum(histogram) / histogram.sum()
    inner_fractions = cdf[np.minimum(np.arange(_BITS + 1) + slack, _BITS)]
    outer_fractions = 1 - cdf
    radius = int((inner_fractions**2 + outer_fractions**2).argmin())
    return radius, inner_fractions[radius], outer_fractions[radius]
