"""Aggregate hashed key counts across all shards of a host and return the totals to each shard.

Almost every word of a page starts a distinct key, so keys are shuffled as packed sorted arrays instead of one row
per key. The shuffle has two phases. Key prefixes (the leading bits, or "heads") are compared first, which shows
that most keys are unique. Only the remaining keys send their suffixes ("tails") and counts. Results identify a key
by its index in the sorted array.
"""

import math
import pickle
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

TALLY_SCHEMA = "host string, shard long, bucket long, tally binary"
_ARROW_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "shard": pa.int64(),
        "bucket": pa.int64(),
        "tally": pa.binary(),
    }
)
EMPTY_TALLIES = _ARROW_SCHEMA.empty_table()
# At one key per eight bytes, about 1 in 30 keys has a prefix collision.
_PREFIXES_PER_BYTE = 4


class HostShard(NamedTuple):
    """One shard of a host. The host size sets the prefix length, and prefixes are range-partitioned into ``buckets``."""

    host: str
    number: int
    host_bytes: int
    buckets: int

    def heads(self, keys: np.ndarray) -> pa.Table:
        """Encode the prefixes of this shard's 64-bit keys as one row per bucket."""
        sorted_keys = np.sort(keys)
        prefixes, _, slices = self._split(
            np.append(
                sorted_keys[:1], sorted_keys[1:][sorted_keys[1:] != sorted_keys[:-1]]
            )
        )
        return self._rows(
            {
                bucket: _pack_arrays(prefixes[span][:1], np.diff(prefixes[span]))
                for bucket, span in slices.items()
            }
        )

    def tails(
        self, keys: np.ndarray, counts: np.ndarray, duplicate_prefixes: pa.Table
    ) -> pa.Table:
        """Encode the index, suffix and count of each key whose total may exceed 1, using this shard's rows from ``find_duplicate_prefixes``."""
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        counts, (_, suffixes, slices) = np.bincount(inverse, counts), self._split(
            unique_keys
        )
        payloads = {}
        for bucket, (deltas,) in _unpack_rows(duplicate_prefixes, "bucket"):
            is_candidate = counts[slices[bucket]] > 1
            is_candidate[deltas.cumsum()] = True
            candidates = (
                values[slices[bucket]][is_candidate] for values in (suffixes, counts)
            )
            payloads[bucket] = _pack_arrays(
                _delta_encode_mask(is_candidate), *candidates, [self._tail_bits]
            )
        return self._rows(payloads)

    def look_up(self, keys: np.ndarray, duplicate_keys: pa.Table) -> np.ndarray:
        """Return the host-wide total for each of ``keys``, using this shard's rows from ``find_duplicate_keys``."""
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        totals, (*_, slices) = np.ones(len(unique_keys), np.int64), self._split(
            unique_keys
        )
        for bucket, (deltas, bucket_totals) in _unpack_rows(duplicate_keys, "bucket"):
            totals[slices[bucket].start + deltas.cumsum()] = bucket_totals
        return totals[inverse]

    @property
    def _tail_bits(self) -> int:
        return 64 - round(math.log2(_PREFIXES_PER_BYTE * max(1, self.host_bytes)))

    def _split(
        self, unique_keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, dict[int, slice]]:
        """Split sorted keys into prefixes and suffixes, and return them with the slice of each non-empty bucket."""
        prefixes = (unique_keys >> self._tail_bits).view(np.int64)
        suffixes = unique_keys & (2**self._tail_bits - 1)
        bounds = np.searchsorted(
            prefixes,
            np.arange(self.buckets + 1)
            * (2 ** (64 - self._tail_bits) // self.buckets + 1),
        )
        return (
            prefixes,
            suffixes,
            {
                n: slice(bounds[n], bounds[n + 1])
                for n in np.flatnonzero(np.diff(bounds)).tolist()
            },
        )

    def _rows(self, payloads: Mapping[int, bytes]) -> pa.Table:
        shard_columns = [self.host] * len(payloads), [self.number] * len(payloads)
        return pa.table(
            [*shard_columns, list(payloads), list(payloads.values())],
            schema=_ARROW_SCHEMA,
        )


def group_by_bucket(tallies_df: DataFrame) -> GroupedData:
    """Group rows by host and bucket, repartitioning first so that all consumers reuse one shuffle."""
    return tallies_df.repartition("host", "bucket").groupBy("host", "bucket")


def find_duplicate_prefixes(prefix_groups: GroupedData) -> DataFrame:
    """For each ``HostShard.heads`` row, return the indices of prefixes that occur more than once in the host."""

    def find_duplicates(bucket_rows: pa.Table) -> pa.Table:
        shard_prefixes = list(_decode_prefixes(bucket_rows).values())
        return _replace_tallies(
            bucket_rows,
            [
                _pack_arrays(_delta_encode_mask(counts > 1))
                for counts in _sums(shard_prefixes)
            ],
        )

    return prefix_groups.applyInArrow(find_duplicates, TALLY_SCHEMA)


def find_duplicate_keys(
    prefix_groups: GroupedData, suffix_groups: GroupedData
) -> DataFrame:
    """For each ``HostShard.tails`` row, return the key indices and host-wide totals, omitting keys with a total of 1."""

    def aggregate_counts(prefix_rows: pa.Table, suffix_rows: pa.Table) -> pa.Table:
        prefixes_by_shard = _decode_prefixes(prefix_rows)
        indices = []
        keys = []
        counts = []
        for shard, (deltas, shard_suffixes, shard_counts, suffix_bits) in _unpack_rows(
            suffix_rows, "shard"
        ):
            indices.append(deltas.cumsum())
            keys.append(
                prefixes_by_shard[shard][indices[-1]] << suffix_bits | shard_suffixes
            )
            counts.append(shard_counts)
        shard_totals = zip(indices, _sums(keys, np.concatenate(counts)))
        return _replace_tallies(
            suffix_rows,
            [
                _pack_arrays(np.diff(idx[totals > 1], prepend=0), totals[totals > 1])
                for idx, totals in shard_totals
            ],
        )

    return prefix_groups.cogroup(suffix_groups).applyInArrow(
        aggregate_counts, TALLY_SCHEMA
    )


def compress(content: bytes) -> bytes:
    return len(content).to_bytes(8, "little") + pa.compress(
        content, "zstd", asbytes=True
    )


def decompress(compressed: bytes) -> bytes:
    return pa.decompress(
        compressed[8:], int.from_bytes(compressed[:8], "little"), "zstd", asbytes=True
    )


def _sums(
    arrays: Sequence[np.ndarray], counts: np.ndarray | None = None
) -> list[np.ndarray]:
    """Map each value to the sum of its ``counts`` across all arrays, or to its frequency if ``counts`` is None."""
    inverse = np.unique(np.concatenate(arrays), return_inverse=True)[1]
    return np.split(
        np.bincount(inverse, counts)[inverse],
        np.cumsum([len(array) for array in arrays])[:-1],
    )


def _decode_prefixes(bucket_rows: pa.Table) -> dict[int, np.ndarray]:
    return {
        shard: np.concatenate(deltas).cumsum()
        for shard, deltas in _unpack_rows(bucket_rows, "shard")
    }


def _delta_encode_mask(mask: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(mask), prepend=0)


def _replace_tallies(rows: pa.Table, payloads: Sequence[bytes]) -> pa.Table:
    return rows.drop_columns("tally").append_column(
        "tally", pa.array(payloads, pa.binary())
    )


def _unpack_rows(
    rows: pa.Table, key_col: str
) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Yield the ``key_col`` value and decoded arrays of each row."""
    for key, payload in zip(rows[key_col].to_pylist(), rows["tally"].to_pylist()):
        yield key, [_decoded(*encoded) for encoded in pickle.loads(payload)]


def _pack_arrays(*arrays: Sequence[int] | np.ndarray) -> bytes:
    return pickle.dumps(
        [_rice_encode(np.ascontiguousarray(values, "<i8")) for values in arrays]
    )


def _rice_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Rice-encode non-negative integers as a bit width, fixed-width remainders and unary quotients."""
    width = (int(values.mean()) // 2).bit_length() if len(values) else 0
    remainder_bits = np.unpackbits(values.view(np.uint8), bitorder="little").reshape(
        -1, 64
    )[:, :width]
    ends = np.cumsum((values >> width) + 1)
    quotient_bits = np.zeros(ends.max(initial=0), bool)
    quotient_bits[ends - 1] = True
    return (
        width,
        np.packbits(remainder_bits).tobytes(),
        np.packbits(quotient_bits).tobytes(),
    )


def _decoded(width: int, remainders: bytes, quotients: bytes) -> np.ndarray:
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, np.uint8)).view(bool))
    bits = np.zeros((len(ends), 64), np.uint8)
    bits[:, :width] = np.unpackbits(np.frombuffer(remainders, np.uint8))[
        : len(ends) * width
    ].reshape(len(ends), width)
    return (np.diff(ends, prepend=-1) - 1) << width | np.packbits(
        bits, bitorder="little"
    ).view("<i8")
