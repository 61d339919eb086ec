"""Approximate nearest neighbour search by inner product, using an inverted file index and an adaptive dimension scan.

Each vector is assigned to the inverted list of its nearest centroid, and lists are packed into shards of bounded size.
A task processes one shard and one bounded block of the queries that probe it. A shard is shuffled once per block, so
blocks are as large as shards and are scanned in batches. The number of lists a query probes is tuned by measuring
recall against brute-force search.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.columns import column, deterministic_uniform
from tillsight.llm.adaptive_scan import (
    ColumnBlocks,
    DimensionTests,
    Scan,
    TopKCandidates,
    inner_products,
)
from tillsight.llm.batches import split_batches_by_size, sizes_to_offsets
from tillsight.llm.expressions import literal_array
from tillsight.llm.sampling import bounded_sample
from tillsight.llm.vectors import l2_normalize, is_valid_vector, to_padded_matrix
from tillsight.runtime import materialize

_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_VECTORS_AT_ONCE, _QUERIES_AT_ONCE = 1024, 2048
_KMEANS_ITERATIONS = 10


@dataclass(frozen=True)
class IndexSettings:
    """Centroids are fitted on at most ``sample_rows`` vectors, and recall is measured on ``recall_queries`` queries."""

    max_lists: int = 2_048
    sample_rows: int = 32_768
    shard_rows: int = 16_384
    block_queries: int = 16_384
    significance: float = 0.01
    target_recall: float = 0.98
    recall_queries: int = 256
    seed: int = 42


class VectorIndex:
    """An index over every row of a table that has a non-null key and a valid vector.

    Vectors that are null, zero, or contain a null or non-finite component are skipped, both as rows and as queries.
    Shorter vectors are zero-padded. Other columns are ignored. An empty index returns no results.
    """

    def __init__(
        self,
        embeddings: DataFrame,
        key: str = "vec_id",
        vector: str = "embedding",
        settings: IndexSettings = IndexSettings(),
    ):
        self._key = key
        self._vector = vector
        self._settings = settings
        rows = self._usable(embeddings)
        num_rows, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
        self._width = width = max(2, width or 0)

        rng = np.random.default_rng(settings.seed)
        sample = (
            bounded_sample(rows, "id", settings.sample_rows, num_rows)
            .toArrow()
            .sort_by("id")["vector"]
        )
        num_lists = min(settings.max_lists, math.isqrt(num_rows), len(sample))
        self._centres = centroids = _fit_spherical_kmeans(
            l2_normalize(to_padded_matrix(sample, width))[0], num_lists, rng
        )
        self._tests = DimensionTests.design(width, settings.significance, rng)

        @F.arrow_udf("long")
        def nearest_list(vectors: pa.Array) -> pa.Array:
            return pa.array(
                _assign_nearest_centre(
                    l2_normalize(to_padded_matrix(vectors, width))[0], centroids
                )
            )

        self._rows = materialize(
            rows.withColumn("list", nearest_list("vector")), "vector-index"
        )
        list_sizes = dict(self._rows.groupBy("list").count().collect())
        self._sizes = np.array(
            [list_sizes.get(list_id, 0) for list_id in range(len(centroids))]
        )

    def search(
        self, queries: DataFrame, k: int, probes: int | None = None
    ) -> DataFrame:
        """Return ``(query_id, rank, vec_id, score)`` for each query's top ``k`` inner products; smaller keys win ties.

        ``queries`` has the same columns as the indexed table. A query never matches its own key, and matches all other
        rows if there are at most ``k``. Scores are exact. Queries are deduplicated by key, keeping the smallest
        vector; duplicate rows in the indexed table remain separate candidates.
        """
        unique_queries = materialize(self._asked(queries), "queries")
        num_queries = unique_queries.count()
        strategy = _ProbeStrategy(
            self._centres,
            self._sizes,
            probes or self._probes_needed(unique_queries, num_queries, k),
            k,
        )
        tests = self._tests
        width = self._width
        shard_rows = self._settings.shard_rows
        num_blocks = self._block_count(num_queries)

        def route_to_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_size(
                batches, "vector", _VECTORS_AT_ONCE * width
            ):
                for shard, query_indices in strategy.shard_visitors(
                    to_padded_matrix(batch["vector"], width), shard_rows
                ):
                    yield batch.take(query_indices).append_column(
                        "shard", pa.array(np.full(len(query_indices), shard))
                    )

        def to_column_blocks(rows: pa.Table) -> ColumnBlocks:
            return ColumnBlocks(
                np.asarray(rows["id"]), to_padded_matrix(rows["vector"], width), tests
            )

        def scan_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
            candidates, results = to_column_blocks(shard), []
            for start in range(0, max(block.num_rows, 1), _QUERIES_AT_ONCE):
                query_batch = to_column_blocks(block.slice(start, _QUERIES_AT_ONCE))
                scan = Scan(query_batch, candidates, tests, k)
                for query_indices, row_indices in strategy.visits(
                    query_batch.originals, np.asarray(shard["list"])
                ):
                    scan.visit(query_indices, row_indices)
                results.append(pa.table(scan.best.entries(query_batch.ids)))
            return pa.concat_tables(results)

        blocked_queries = unique_queries.withColumn(
            "block", F.pmod(F.xxhash64("id"), F.lit(num_blocks))
        )
        routed_queries = blocked_queries.mapInArrow(
            route_to_shards, blocked_queries.withColumn("shard", F.col("block")).schema
        )
        shard_replicas = self._sharded().withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1).cast("long")))
        )
        cogrouped = routed_queries.groupBy("shard", "block").cogroup(
            shard_replicas.groupBy("shard", "block")
        )
        return _top_k_per_query(cogrouped.applyInArrow(scan_shard, _RESULT_SCHEMA), k)

    def recall(self, queries: DataFrame, results: DataFrame, k: int) -> float:
        """Return recall@k of the ``results`` of ``search``, measured against brute force on a sample of ``queries``."""
        ground_truth = self._brute_force(self._sample(self._asked(queries)), k)
        hits = results.join(
            F.broadcast(ground_truth), ["query_id", "vec_id"], "left_semi"
        ).count()
        return hits / total if (total := ground_truth.count()) else 1.0

    def _usable(self, df: DataFrame) -> DataFrame:
        rows = df.select(
            column(self._key).cast("long").alias("id"),
            column(self._vector).alias("vector"),
        )
        return rows.filter(F.col("id").isNotNull() & is_valid_vector(F.col("vector")))

    def _asked(self, queries: DataFrame) -> DataFrame:
        truncated = self._usable(queries).withColumn(
            "vector", F.slice("vector", 1, self._width)
        )
        return (
            truncated.filter(is_valid_vector(F.col("vector")))
            .groupBy("id")
            .agg(F.min("vector").alias("vector"))
        )

    def _sample(self, queries: DataFrame, count: int | None = None) -> pa.Table:
        return (
            bounded_sample(queries, "id", self._settings.recall_queries, count)
            .toArrow()
            .sort_by("id")
        )

    def _block_count(self, num_queries: int) -> int:
        """Return the fewest query blocks that ``block_queries`` allows, or more if that would leave cores idle."""
        num_shards = max(1, math.ceil(self._sizes.sum() / self._settings.shard_rows))
        blocks_to_fill_cores = math.ceil(
            self._rows.sparkSession.sparkContext.defaultParallelism / num_shards
        )
        parallel_blocks = min(
            blocks_to_fill_cores, math.ceil(num_queries / _QUERIES_AT_ONCE)
        )
        return max(
            1, parallel_blocks, math.ceil(num_queries / self._settings.block_queries)
        )

    def _sharded(self) -> DataFrame:
        """Concatenate the lists and split them into shards. Each row gets a pseudorandom position within its list."""
        start, size = (
            literal_array(n.tolist(), "array<long>")[F.col("list")]
            for n in (sizes_to_offsets(self._sizes), self._sizes)
        )
        position = start + F.floor(
            deterministic_uniform(self._settings.seed + 1, "id") * size
        )
        return self._rows.withColumn(
            "shard", F.floor(position / self._settings.shard_rows)
        )

    def _probes_needed(self, queries: DataFrame, count: int, k: int) -> int:
        """Return the minimum number of lists to probe per query to reach the target recall on a sample of queries."""
        sample = self._sample(queries, count)
        ground_truth = self._brute_force(sample, k).select(
            "query_id", F.col("vec_id").alias("id")
        )
        neighbour_lists = (
            self._rows.join(F.broadcast(ground_truth), "id")
            .select("query_id", "id", "list")
            .distinct()
            .toArrow()
        )
        if not neighbour_lists.num_rows:
            return 1
        ranks = (
            (-to_padded_matrix(sample["vector"], self._width) @ self._centres.T)
            .argsort(axis=1)
            .argsort(axis=1)
        )
        required_probes = (
            ranks[
                np.searchsorted(sample["id"], neighbour_lists["query_id"]),
                neighbour_lists["list"],
            ]
            + 1
        )
        return int(
            np.quantile(required_probes, self._settings.target_recall, method="higher")
        )

    def _brute_force(self, sample: pa.Table, k: int) -> DataFrame:
        width = self._width
        query_ids = np.asarray(sample["id"])
        queries = to_padded_matrix(sample["vector"], width)

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_k = TopKCandidates(len(query_ids), k)
            for batch in split_batches_by_size(
                batches, "vector", _VECTORS_AT_ONCE * width
            ):
                ids = batch["id"].to_numpy()
                vectors = to_padded_matrix(batch["vector"], width)
                not_self = query_ids[:, None] != ids
                scores = np.where(not_self, queries @ vectors.T, -np.inf)
                thresholds = np.partition(
                    np.hstack([scores, top_k.scores]), -k, axis=1
                )[:, -k, None]
                query_indices, row_indices = (
                    not_self & (scores >= thresholds - 1e-12 * np.abs(thresholds))
                ).nonzero()
                top_k.offer(
                    query_indices,
                    ids[row_indices],
                    inner_products(queries, query_indices, vectors, row_indices),
                )
            yield pa.record_batch(top_k.entries(query_ids))

        return _top_k_per_query(
            self._rows.select("id", "vector").mapInArrow(
                score_partition, _RESULT_SCHEMA
            ),
            k,
        )


@dataclass(frozen=True)
class _ProbeStrategy:
    """Selects each query's ``probes`` nearest lists, and more if those contain fewer than ``k`` other rows."""

    centres: np.ndarray
    sizes: np.ndarray
    probes: int
    k: int

    def nearness(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's cosine similarity to the centroids of the lists it probes, and ``-inf`` for the rest."""
        similarities = l2_normalize(queries)[0] @ self.centres.T
        order = (-similarities).argsort(axis=1)
        required_probes = (self.sizes[order].cumsum(axis=1) <= self.k).sum(axis=1) + 1
        last_probed = np.take_along_axis(
            order,
            np.clip(required_probes, self.probes, len(self.centres))[:, None] - 1,
            axis=1,
        )
        return np.where(
            similarities
            >= np.take_along_axis(similarities, last_probed, axis=1) - 1e-9,
            similarities,
            -np.inf,
        )

    def shard_visitors(
        self, queries: np.ndarray, shard_rows: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each shard ID with the indices of the queries that probe at least one of its lists."""
        is_probed = self.nearness(queries) > -np.inf
        list_ends = self.sizes.cumsum()
        for shard in range(math.ceil(list_ends[-1] / shard_rows)):
            first, last = np.searchsorted(
                list_ends,
                [shard * shard_rows, (shard + 1) * shard_rows - 1],
                side="right",
            )
            yield shard, np.flatnonzero(is_probed[:, first : last + 1].any(axis=1))

    def visits(
        self, queries: np.ndarray, list_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield query and row indices per list in a shard, nearest list first to raise the pruning threshold early."""
        if not len(queries) or not len(list_ids):
            return
        shard_lists = np.unique(list_ids)
        similarities = self.nearness(queries)[:, shard_lists]
        is_nearest = np.arange(len(shard_lists)) == similarities.argmax(
            axis=1, keepdims=True
        )
        for pass_mask in (is_nearest, ~is_nearest):
            for list_id, query_mask in zip(
                shard_lists, (pass_mask & (similarities > -np.inf)).T
            ):
                yield np.flatnonzero(query_mask), np.flatnonzero(list_ids == list_id)


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _fit_spherical_kmeans(
    unit_vectors: np.ndarray, count: int, rng: np.random.Generator
) -> np.ndarray:
    if not count:
        return np.eye(1, unit_vectors.shape[1])
    centroids = unit_vectors[rng.choice(len(unit_vectors), count, replace=False)]
    for _ in range(_KMEANS_ITERATIONS):
        # Start from a tiny multiple of the old centroid so it is unchanged if its cluster is empty or sums to zero.
        sums = 1e-6 * centroids
        np.add.at(sums, _assign_nearest_centre(unit_vectors, centroids), unit_vectors)
        centroids = l2_normalize(sums)[0]
    return centroids


def _assign_nearest_centre(
    unit_vectors: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    batches = np.array_split(unit_vectors, len(unit_vectors) // _VECTORS_AT_ONCE + 1)
    return np.concatenate([(batch @ centroids.T).argmax(axis=1) for batch in batches])
