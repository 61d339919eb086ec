"""Exact quantiles at any scale, without a global sort.

Spark's ``percentile`` collects every distinct value in a single task. Here, each pass counts values per bucket,
and the next pass subdivides only the buckets that contain a target rank. Each pass is an aggregation with a
bounded number of groups, regardless of table size or skew. Low-cardinality columns need one pass; a trillion
continuous values need about four. All columns are processed in the same passes.
"""

import math
from bisect import bisect_right
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.numbers import clip
from tillsight.operators.columns import unpivot_numeric, value_by_source

QUARTILES = (0.25, 0.5, 0.75)

# The value range is unknown in the first pass, so it uses a log scale with this many buckets per factor of e.
_LOG_BUCKETS = 256
# Integers up to this magnitude each get their own bucket, so counts, days and years need only one pass.
_MAX_BUCKETED_MAGNITUDE = 3_000.0
# Later passes split a bucket into this many equal-width sub-buckets.
_SUBDIVISIONS = 2048


class _Bucket(NamedTuple):
    """A column's values from ``low`` to ``high``, covering ranks ``first`` to ``last`` inclusive."""

    name: str
    low: float
    high: float
    first: int
    last: int

    def value_at(self, rank: int, slack: int) -> float | None:
        """Return a bucket bound within ``slack`` ranks of ``rank``, or ``None`` if neither is close enough."""
        if self.low == self.high or rank - self.first <= slack:
            return self.low
        return self.high if self.last - rank <= slack else None


def compute_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float = 0.0,
) -> dict[str, list[float]]:
    """Return the quantiles of each column's finite values. Columns with no finite values are omitted.

    Quantile ``p`` of ``n`` values is interpolated at the zero-based position ``p * (n - 1)``. A positive
    ``rank_error`` allows a position error of up to ``rank_error * n`` in exchange for fewer passes.
    """
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("Probabilities must lie between 0 and 1")

    def get_adjacent_ranks(count: int) -> set[int]:
        return {
            round_fn(p * (count - 1))
            for p in probabilities
            for round_fn in (math.floor, math.ceil)
        }

    def interpolate(values_by_rank: dict[int, float], position: float) -> float:
        lower = values_by_rank[math.floor(position)]
        upper = values_by_rank[math.ceil(position)]
        return lower + (upper - lower) * (position % 1)

    return {
        name: [interpolate(values_by_rank, p * (count - 1)) for p in probabilities]
        for name, (count, values_by_rank) in compute_order_statistics(
            df, columns, get_adjacent_ranks, rank_error
        ).items()
    }


def compute_order_statistics(
    df: DataFrame,
    columns: Sequence[str],
    get_ranks: Callable[[int], Iterable[int]],
    rank_error: float = 0.0,
) -> dict[str, tuple[int, dict[int, float]]]:
    """Return each column's finite value count ``n`` and its values at the zero-based ranks ``get_ranks(n)``."""
    order_stats: dict[str, tuple[int, dict[int, float]]] = {}
    pending: list[tuple[int, list[_Bucket]]] = []
    for name, buckets in _build_initial_buckets(df, columns).items():
        count = buckets[-1].last + 1
        order_stats[name] = (count, {})
        pending += [(rank, buckets) for rank in get_ranks(count)]

    while pending:
        unresolved = []
        for rank, buckets in pending:
            bucket = buckets[
                bisect_right(buckets, rank, key=lambda candidate: candidate.first) - 1
            ]
            count, values_by_rank = order_stats[bucket.name]
            value = bucket.value_at(rank, slack=int(rank_error * count))
            if value is None:
                unresolved.append((rank, bucket))
            else:
                values_by_rank[rank] = value
        sub_buckets = _subdivide_buckets(
            df, sorted({bucket for _, bucket in unresolved})
        )
        pending = [(rank, sub_buckets[bucket]) for rank, bucket in unresolved]
    return order_stats


def _build_initial_buckets(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, list[_Bucket]]:
    if not columns:
        return {}
    value = F.col("value")
    log_term = F.signum(value) * F.log1p(F.abs(value)) * _LOG_BUCKETS
    linear_term = clip(value, -_MAX_BUCKETED_MAGNITUDE, _MAX_BUCKETED_MAGNITUDE)
    stats = _count_slots(
        unpivot_numeric(df, columns).filter(value.isNotNull()), log_term + linear_term
    )
    return {
        name: _build_ranked_buckets(name, 0, stats[index])
        for index, name in enumerate(columns)
        if index in stats
    }


def _subdivide_buckets(
    df: DataFrame, buckets: Sequence[_Bucket]
) -> dict[_Bucket, list[_Bucket]]:
    if not buckets:
        return {}
    value = F.col("value")
    low = value_by_source([bucket.low for bucket in buckets])
    high = value_by_source([bucket.high for bucket in buckets])
    values_df = unpivot_numeric(df, [bucket.name for bucket in buckets]).filter(
        value.between(low, high)
    )
    stats = _count_slots(values_df, (value - low) / (high - low) * _SUBDIVISIONS)
    return {
        bucket: _build_ranked_buckets(bucket.name, bucket.first, stats[index])
        for index, bucket in enumerate(buckets)
    }


def _count_slots(
    values_df: DataFrame, bucket_expr: Column
) -> dict[int, list[tuple[float, float, int]]]:
    """Return the min, max and count of each non-empty bucket by source. ``bucket_expr`` must increase with the value."""
    stats_df = values_df.groupBy("source", F.floor(bucket_expr)).agg(
        F.min("value"), F.max("value"), F.count("*")
    )
    stats: dict[int, list[tuple[float, float, int]]] = {}
    for source, _, low, high, count in stats_df.collect():
        stats.setdefault(source, []).append((low, high, count))
    return stats


def _build_ranked_buckets(
    name: str, first_rank: int, stats: Iterable[tuple[float, float, int]]
) -> list[_Bucket]:
    buckets = []
    for low, high, count in sorted(stats):
        buckets.append(_Bucket(name, low, high, first_rank, first_rank + count - 1))
        first_rank += count
    return buckets
