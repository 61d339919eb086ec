"""Find common substrings across token streams using a suffix array."""

import numpy as np

from tillsight.llm.batches import sizes_to_offsets, concat_ranges


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort all suffixes by their first ``depth`` tokens using prefix doubling. Tokens are small non-negative integers.

    Returns the suffix offsets (ties in text order) and a mask of the suffixes whose first ``depth`` tokens match
    those of the previous suffix.
    """
    keys = tokens.astype(np.int64) + 1
    prefix_length = 1
    while prefix_length < depth:
        shift = min(prefix_length, depth - prefix_length)
        ranks = _compress_keys(keys, 2**31)
        keys = ranks * (ranks.max(initial=0) + 1)
        keys[:-shift] += ranks[shift:]
        prefix_length += shift
    # Pack the offset into the low bits of each key to make the default sort stable.
    suffixes = np.sort(_compress_keys(keys, 2**31) << 32 | np.arange(len(keys))) & (
        2**32 - 1
    )
    return suffixes, np.diff(keys[suffixes], prepend=-1) == 0


def compute_stream_support(
    tokens: np.ndarray, sizes: np.ndarray, min_tokens: int
) -> np.ndarray:
    """Return, per token, the maximum number of streams sharing a covering substring of at least ``min_tokens``.

    ``tokens`` holds the concatenated streams and ``sizes`` their lengths. A longer repeat consists of overlapping
    repeats of exactly ``min_tokens``, so only that length needs to be counted.
    """
    substring_ids, counts = substring_counts(
        tokens, sizes, min_tokens, np.ones(len(sizes), bool)
    )
    return max_covering_counts(counts[substring_ids], min_tokens)


def substring_counts(
    tokens: np.ndarray, sizes: np.ndarray, length: int, is_counted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ID of the substring starting at each token, and the number of counted streams containing each ID."""
    # Append a unique separator to each stream so that matches cannot cross stream boundaries.
    positions = concat_ranges(sizes_to_offsets(sizes + 1)[:-1], sizes)
    stream_ids = np.repeat(np.arange(len(sizes)), sizes + 1)
    text = stream_ids.copy()
    text[positions] = tokens + len(sizes)

    suffixes, matches_previous = build_suffix_array(text, length)
    interval_ids = np.cumsum(~matches_previous) - 1
    suffix_streams = stream_ids[suffixes]
    is_new_stream = ~matches_previous | (np.diff(suffix_streams, prepend=-1) != 0)
    substring_ids = np.empty(len(text), np.int64)
    substring_ids[suffixes] = interval_ids
    return substring_ids[positions], np.bincount(
        interval_ids[is_new_stream & is_counted[suffix_streams]],
        minlength=interval_ids[-1] + 1,
    )


def max_covering_counts(start_counts: np.ndarray, length: int) -> np.ndarray:
    """Return the maximum count among substrings covering each token, given counts indexed by substring start."""
    max_counts = start_counts.copy()
    for shift in range(1, length):
        np.maximum(max_counts[shift:], start_counts[:-shift], out=max_counts[shift:])
    return max_counts


def _compress_keys(keys: np.ndarray, limit: int) -> np.ndarray:
    """Return positive keys unchanged if all are below ``limit``, otherwise their 1-based dense ranks."""
    return (
        keys
        if keys.max(initial=0) < limit
        else np.unique(keys, return_inverse=True)[1] + 1
    )
