"""An inverted index that maps each document to the earlier reference blocks it shares a word n-gram with.

A window is a word n-gram, and a block holds the windows that start in one segment of a document. A window is
indexed by its hash and bucketed by its anchor (a minimizer): the smallest hash among its half-length n-grams.
Equal windows have equal anchors and adjacent ones often do, so a repeated passage is reported by few buckets.

Adjacent windows with the same anchor form a phrase. Phrases are matched across all documents first, as there are far
fewer of them, which resolves the interior of every repeated passage. Individual windows are matched only for ambiguous
anchors, where documents have different phrases around the same anchor, as they do at the ends of such a passage.

Two measures limit bucket skew. Repeated windows are deduplicated within their batch where possible, so a passage found
in most documents is shuffled once per batch. Windows around a very common phrase are partitioned by their own hash.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.batches import (
    binary_array,
    binary_values,
    split_batches_by_size,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
    slices,
)
from tillsight.llm.factoring import reduce_windows, window_hashes, word_hashes
from tillsight.llm.skew import bloom_semi_join
from tillsight.runtime import checkpoint

TEXT_BYTES_PER_BUCKET = 8 * 2**20

_TEXT_BYTES_PER_BATCH = 4 * 2**20
# Hashing makes many passes over its arrays, which fit in the CPU cache at this size.
_TEXT_BYTES_PER_HASH_SLICE = 256 * 2**10
_CHUNK_BYTES, _MAX_CHUNKED_BYTES = 8, 24
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
# An anchor counts as skewed if its windows would fill about a tenth of a bucket.
_BYTES_PER_CROWDED_WINDOW = 64
_SAMPLE = 0.002
_MAX_CROWDED = 100_000
# Hashes only need to be distinct within a bucket, so 48 bits are enough regardless of corpus size.
_LOWER_BITS_DTYPE = np.dtype([("low", "<u4"), ("middle", "<u2")])
_SOURCE_DTYPE = np.dtype([("doc_id", "<i8"), ("source_id", "<i8"), ("block", "<i4")])
_PHRASE_DTYPES = {
    "hashes": np.uint64,
    "anchors": np.uint32,
    "doc_ids": np.int64,
    "blocks": np.int32,
    "spans": np.int32,
}
# Ambiguous anchors are stored in an 8 MiB bitmap. As it fills, false positives cause more windows to be indexed.
_BITMAP_WORDS = 2**20


class _ShuffleSpec(NamedTuple):
    """A map-reduce step: ``post`` maps text batches to postings with binary ``fields``; ``settle`` reduces a bucket."""

    post: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
    fields: tuple[str, ...]
    settle: Callable[[pa.Table], pa.Table]
    schema: str


def find_source_blocks(
    docs_df: DataFrame, window_size: int, windows_per_block: int, bucket_bytes: int
) -> DataFrame:
    """Return ``(doc_id, source_id, block)`` for blocks of earlier documents that together cover every repeated window.

    ``docs_df`` has ``doc_id`` and binary ``text``. Hashes only select candidates, so a collision never removes a word.
    Collisions hide the true source of a repeated window about once in 100 million. A row may appear twice.
    """
    total_bytes = docs_df.agg(F.sum(F.length("text"))).first()[0] or 0
    num_buckets = max(
        docs_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / bucket_bytes),
    )
    phrases_df = _find_repeated_phrases(
        docs_df, window_size, windows_per_block, total_bytes / bucket_bytes
    )
    candidates_df = bloom_semi_join(
        docs_df,
        phrases_df.select(F.explode(F.array("doc_id", "source_id")).alias("doc_id")),
        "doc_id",
    )
    bitmap_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        _build_anchor_bitmap(phrases_df.dropna(subset="anchor"))
    )
    skewed_anchors = _find_skewed_anchors(
        docs_df, window_size, bucket_bytes // _BYTES_PER_CROWDED_WINDOW
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", _TEXT_BYTES_PER_BATCH):
            hashes, anchors, doc_ids, positions = _apply_in_slices(
                _extract_windows, batch, window_size, bitmap_broadcast.value
            )
            if len(hashes):
                is_skewed = pc.is_in(anchors, pa.array(skewed_anchors)).to_numpy(
                    zero_copy_only=False
                )
                partition_keys = np.where(
                    is_skewed, hashes >> 32, anchors.astype(np.uint32)
                )
                yield _build_window_postings(
                    hashes,
                    doc_ids,
                    (positions // windows_per_block).astype(np.int32),
                    partition_keys,
                    num_buckets,
                )

    fields = ("hashes", "doc_ids", "blocks", "settled")
    schema = "doc_id long, source_id long, block int"
    window_sources_df = _find_first_occurrences(
        candidates_df,
        _ShuffleSpec(emit_postings, fields, _resolve_window_bucket, schema),
    )
    bitmap_broadcast.unpersist()
    return window_sources_df.unionByName(
        phrases_df.filter(F.col("anchor").isNull()).drop("anchor")
    )


def _find_repeated_phrases(
    docs_df: DataFrame,
    window_size: int,
    windows_per_block: int,
    num_window_buckets: float,
) -> DataFrame:
    """Return the source blocks of repeated phrases, plus a row for each document involved in an ambiguous ``anchor``."""
    windows_per_anchor = min(max(1, window_size // 8), 8)
    num_buckets = max(
        docs_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(num_window_buckets / windows_per_anchor),
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", _TEXT_BYTES_PER_BATCH):
            phrases = dict(
                zip(
                    _PHRASE_DTYPES,
                    _apply_in_slices(
                        _extract_phrases, batch, window_size, windows_per_block
                    ),
                )
            )
            if len(phrases["hashes"]):
                yield _build_phrase_postings(phrases, num_buckets)

    schema = "doc_id long, source_id long, block int, anchor long"
    return _find_first_occurrences(
        docs_df,
        _ShuffleSpec(
            emit_postings, (*_PHRASE_DTYPES, "settled"), _resolve_phrase_bucket, schema
        ),
    )


def _build_anchor_bitmap(anchors_df: DataFrame) -> np.ndarray:
    word_index = (
        F.pmod(F.shiftright("anchor", 6), F.lit(_BITMAP_WORDS))
        .cast("int")
        .alias("word")
    )
    nonzero_words = (
        anchors_df.groupBy(word_index)
        .agg(F.expr("bit_or(shiftleft(1L, int(anchor % 64))) as bits"))
        .toArrow()
    )
    bitmap = np.zeros(_BITMAP_WORDS, np.int64)
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitmap


def _find_first_occurrences(docs_df: DataFrame, spec: _ShuffleSpec) -> DataFrame:
    """Return ``(doc_id, source_id, block)`` for the first occurrence of every hash shared by two or more documents."""
    postings_df = docs_df.mapInArrow(
        spec.post, "bucket long" + "".join(f", {name} binary" for name in spec.fields)
    )
    matches_df = (
        postings_df.groupBy("bucket").applyInArrow(spec.settle, spec.schema).distinct()
    )
    sources_df = checkpoint(matches_df)
    # The postings are the job's largest shuffle, and Spark would otherwise keep its files until garbage collection.
    matches_df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return sources_df


def _apply_in_slices(
    extract_fn: Callable, batch: pa.RecordBatch, *args
) -> list[np.ndarray]:
    results = (
        extract_fn(batch_slice, *args)
        for batch_slice in slices(batch, "text", _TEXT_BYTES_PER_HASH_SLICE)
    )
    return [np.concatenate(arrays) for arrays in zip(*results)]


def _extract_windows(
    batch: pa.RecordBatch, window_size: int, bitmap: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return each window's hash, anchor, document ID and position, optionally filtered by an anchor ``bitmap``."""
    half_hashes, *windows = _compute_window_anchors(batch, window_size)
    if bitmap is not None:
        bit_indices = windows[1].view(np.int64) & (64 * len(bitmap) - 1)
        selected = np.flatnonzero(
            bitmap.take(bit_indices >> 6) >> (bit_indices & 63) & 1
        )
        windows = [field[selected] for field in windows]
    starts, anchors, doc_ids, positions = windows
    return (
        _combine_half_window_hashes(half_hashes, starts, window_size),
        anchors,
        doc_ids,
        positions,
    )


def _extract_phrases(
    batch: pa.RecordBatch, window_size: int, windows_per_block: int
) -> tuple[np.ndarray, ...]:
    """Return each phrase's hash, anchor, document ID, first block and number of blocks spanned."""
    half_hashes, starts, anchors, doc_ids, positions = _compute_window_anchors(
        batch, window_size
    )
    first_idx = run_starts(anchors, starts - positions)
    sizes = np.diff(first_idx, append=len(starts))
    last_idx = first_idx + sizes - 1
    first_hashes, last_hashes = (
        _combine_half_window_hashes(half_hashes, starts[idx], window_size)
        for idx in (first_idx, last_idx)
    )
    hashes = _mix_hash(_mix_hash(first_hashes + sizes.view(np.uint64)) + last_hashes)
    # Periodic text keeps one anchor for longer than two windows cover, so salt those hashes to prevent false matches.
    is_long = sizes > window_size
    hashes[is_long] += _mix_hash(doc_ids[first_idx[is_long]].view(np.uint64))
    first_block, last_block = (
        positions[idx] // windows_per_block for idx in (first_idx, last_idx)
    )
    return (
        hashes,
        anchors[first_idx],
        doc_ids[first_idx],
        first_block,
        last_block - first_block + 1,
    )


def _compute_window_anchors(
    batch: pa.RecordBatch, window_size: int
) -> tuple[np.ndarray, ...]:
    """Return all half-window hashes, followed by each window's first word index, anchor, document ID and position."""
    hashed_words, starts, counts = _hash_words_and_locate_windows(batch, window_size)
    half_hashes = window_hashes(hashed_words, (window_size + 1) // 2)
    anchors = reduce_windows(half_hashes, window_size // 2 + 1, np.minimum)[starts]
    return (
        half_hashes,
        starts,
        anchors,
        np.repeat(batch["doc_id"].to_numpy(), counts),
        concat_ranges(np.zeros_like(counts), counts),
    )


def _combine_half_window_hashes(
    half_hashes: np.ndarray, starts: np.ndarray, window_size: int
) -> np.ndarray:
    return _mix_hash(
        _mix_hash(half_hashes[starts]) + half_hashes[starts + window_size // 2]
    )


def _hash_words_and_locate_windows(
    batch: pa.RecordBatch, window_size: int
) -> tuple[np.ndarray, ...]:
    """Return the word hashes, the word index at which each window starts, and the window count per document."""
    texts = batch["text"].to_pylist()
    joined = b" ".join([b"", *texts, b" " * _CHUNK_BYTES])
    byte_values = np.frombuffer(joined, np.uint8)
    is_whitespace = (byte_values == ord(" ")) | (
        (byte_values >= ord("\t")) & (byte_values <= ord("\r"))
    )
    starts, ends = (
        (np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1)
        .reshape(-1, 2)
        .T.copy()
    )
    doc_offsets = np.searchsorted(
        starts, sizes_to_offsets([len(text) + 1 for text in texts])
    )
    counts = np.maximum(np.diff(doc_offsets) - window_size + 1, 0)
    return (
        _hash_byte_ranges(joined, starts, ends),
        concat_ranges(doc_offsets[:-1], counts),
        counts,
    )


def _hash_byte_ranges(
    padded: bytes, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each word. For words up to ``_MAX_CHUNKED_BYTES`` long, hashing is vectorised over eight-byte chunks."""
    chunks = np.ndarray(len(padded) - _CHUNK_BYTES + 1, "<u8", padded, strides=1)
    lengths = ends - starts

    def read_chunk(word_idx: np.ndarray | slice, offset: int) -> np.ndarray:
        excess_bytes = np.maximum(offset + _CHUNK_BYTES - lengths[word_idx], 0)
        return chunks[starts[word_idx] + offset] << (8 * excess_bytes).view(np.uint64)

    hashes = _mix_hash(
        read_chunk(slice(None), 0) + lengths.view(np.uint64) * _HASH_MULTIPLIER
    )
    for offset in range(_CHUNK_BYTES, _MAX_CHUNKED_BYTES, _CHUNK_BYTES):
        remaining_idx = np.flatnonzero(lengths > offset)
        hashes[remaining_idx] = _mix_hash(
            hashes[remaining_idx] + read_chunk(remaining_idx, offset)
        )
    oversized_idx = np.flatnonzero(lengths > _MAX_CHUNKED_BYTES)
    hashes[oversized_idx] = word_hashes(
        [
            padded[start:end]
            for start, end in zip(starts[oversized_idx], ends[oversized_idx])
        ]
    )
    return hashes


def _mix_hash(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values = (values ^ (values >> 32)) * _HASH_MULTIPLIER
    return values ^ (values >> 32)


def _find_skewed_anchors(
    docs_df: DataFrame, window_size: int, min_windows: int
) -> np.ndarray:
    """Estimate which anchors have at least ``min_windows`` distinct windows. Sampling affects skew, never results."""

    def count_windows_per_anchor(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", _TEXT_BYTES_PER_BATCH):
            hashes, anchors, *_ = _extract_windows(batch, window_size)
            distinct_anchors, counts = np.unique(
                anchors[np.unique(hashes, return_index=True)[1]], return_counts=True
            )
            yield pa.record_batch(
                {"anchor": distinct_anchors.view(np.int64), "windows": counts}
            )

    counts_df = docs_df.sample(_SAMPLE, seed=0).mapInArrow(
        count_windows_per_anchor, "anchor long, windows long"
    )
    totals_df = counts_df.groupBy("anchor").agg(F.sum("windows").alias("windows"))
    skewed_df = (
        totals_df.filter(F.col("windows") >= _SAMPLE * min_windows)
        .orderBy(F.desc("windows"))
        .limit(_MAX_CROWDED)
    )
    return skewed_df.toArrow()["anchor"].to_numpy().view(np.uint64)


def _build_phrase_postings(
    phrases: dict[str, np.ndarray], num_buckets: int
) -> pa.RecordBatch:
    """Pack each phrase's first occurrence into one row per anchor bucket, along with sources resolved in the batch."""
    earliest_idx, resolved = _resolve_phrase_sources(phrases)
    order, bucket_ids, offsets = _partition_by_bucket(
        earliest_idx, _mix_hash(phrases["anchors"]) >> 32, num_buckets
    )
    fields = {
        name: binary_array(phrases[name][order].astype(dtype), offsets)
        for name, dtype in _PHRASE_DTYPES.items()
    }
    resolved_offsets = np.arange(len(offsets)) * len(resolved) // len(bucket_ids)
    return pa.record_batch(
        {
            "bucket": bucket_ids,
            **fields,
            "settled": binary_array(resolved, resolved_offsets),
        }
    )


def _resolve_phrase_bucket(postings: pa.Table) -> pa.Table:
    phrases = {
        name: binary_values(postings[name], dtype)
        for name, dtype in _PHRASE_DTYPES.items()
    }
    earliest_idx, resolved = _resolve_phrase_sources(phrases)
    sources = np.concatenate(
        [binary_values(postings["settled"], _SOURCE_DTYPE), resolved]
    )
    # Later occurrences of a phrase are already resolved and cannot contain the first occurrence of any window.
    earliest_idx = earliest_idx[phrases["anchors"][earliest_idx].argsort()]
    anchors = phrases["anchors"][earliest_idx].astype(np.int64)
    doc_ids = phrases["doc_ids"][earliest_idx]
    starts = run_starts(anchors)
    is_shared = np.minimum.reduceat(doc_ids, starts) < np.maximum.reduceat(
        doc_ids, starts
    )
    is_ambiguous = is_shared.repeat(np.diff(starts, append=len(anchors)))
    ambiguous = {
        "doc_id": doc_ids[is_ambiguous],
        "source_id": doc_ids[is_ambiguous],
        "anchor": anchors[is_ambiguous],
    }
    matches = {
        name: np.ascontiguousarray(sources[name]) for name in _SOURCE_DTYPE.names
    }
    return pa.concat_tables(
        [pa.table(matches), pa.table(ambiguous)], promote_options="default"
    ).combine_chunks()


def _resolve_phrase_sources(
    phrases: dict[str, np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Apply ``_resolve_sources`` to phrases, expanding each match to every block spanned by the first occurrence."""
    earliest_idx, matches = _resolve_sources(
        phrases["hashes"], phrases["doc_ids"], np.arange(len(phrases["hashes"]))
    )
    spans = phrases["spans"][matches.block]
    fields = (
        matches.doc_id.repeat(spans),
        matches.source_id.repeat(spans),
        concat_ranges(phrases["blocks"][matches.block], spans),
    )
    distinct_idx = run_starts(*fields)
    return earliest_idx, np.rec.fromarrays(
        [field[distinct_idx] for field in fields], _SOURCE_DTYPE
    )


def _partition_by_bucket(
    indices: np.ndarray, partition_keys: np.ndarray, num_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket ``indices`` by 32-bit partition key. Return them in bucket order, with non-empty bucket IDs and offsets."""
    indices = np.sort(indices)
    bucket_ids = (partition_keys[indices] * num_buckets >> 32).astype(
        np.min_scalar_type(num_buckets)
    )
    order = bucket_ids.argsort(kind="stable")
    starts = run_starts(bucket_ids[order])
    return (
        indices[order],
        bucket_ids[order[starts]].astype(np.int64),
        np.append(starts, len(order)),
    )


def _build_window_postings(
    hashes: np.ndarray,
    doc_ids: np.ndarray,
    blocks: np.ndarray,
    partition_keys: np.ndarray,
    num_buckets: int,
) -> pa.RecordBatch:
    """Pack each hash's first occurrence into one row per bucket of the 32-bit keys, along with resolved sources."""
    earliest_idx, resolved = _resolve_sources(hashes, doc_ids, blocks)
    earliest_idx, bucket_ids, offsets = _partition_by_bucket(
        earliest_idx, partition_keys, num_buckets
    )

    lower_bits = np.empty(len(earliest_idx), _LOWER_BITS_DTYPE)
    lower_bits["low"], lower_bits["middle"] = (
        hashes[earliest_idx],
        hashes[earliest_idx] >> 32,
    )
    return pa.record_batch(
        {
            "bucket": bucket_ids,
            "hashes": binary_array(lower_bits, offsets),
            "doc_ids": binary_array(doc_ids[earliest_idx], offsets),
            "blocks": binary_array(blocks[earliest_idx], offsets),
            "settled": binary_array(
                resolved, np.arange(len(offsets)) * len(resolved) // len(bucket_ids)
            ),
        }
    )


def _resolve_window_bucket(postings: pa.Table) -> pa.Table:
    lower_bits = binary_values(postings["hashes"], _LOWER_BITS_DTYPE)
    hashes = lower_bits["middle"].astype(np.uint64) << 32 | lower_bits["low"]
    doc_ids = binary_values(postings["doc_ids"], np.int64)
    blocks = binary_values(postings["blocks"], np.int32)
    sources = np.concatenate(
        [
            binary_values(postings["settled"], _SOURCE_DTYPE),
            _resolve_sources(hashes, doc_ids, blocks)[1],
        ]
    )
    return pa.table(
        {name: np.ascontiguousarray(sources[name]) for name in _SOURCE_DTYPE.names}
    )


def _resolve_sources(
    hashes: np.ndarray, doc_ids: np.ndarray, blocks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each hash's first occurrence, and the source records for duplicates in later documents."""
    order = hashes.argsort()
    starts = run_starts(hashes[order])
    counts = np.diff(starts, append=len(order))
    sorted_doc_ids = doc_ids[order]
    is_duplicate = sorted_doc_ids > np.repeat(
        np.minimum.reduceat(sorted_doc_ids, starts), counts
    )
    earliest_idx = np.minimum.reduceat(
        np.where(is_duplicate, len(order), order), starts
    )

    duplicate_idx = order[is_duplicate]
    source_idx = np.repeat(earliest_idx, counts)[is_duplicate]
    text_order = duplicate_idx.argsort()
    duplicate_idx = duplicate_idx[text_order]
    source_idx = source_idx[text_order]
    fields = (doc_ids[duplicate_idx], doc_ids[source_idx], blocks[source_idx])
    distinct_idx = run_starts(*fields)
    return earliest_idx, np.rec.fromarrays(
        [field[distinct_idx] for field in fields], _SOURCE_DTYPE
    )
