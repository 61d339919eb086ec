"""Word-level relative Lempel-Ziv (RLZ) factorization of a document against reference blocks."""

from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from itertools import chain
from operator import eq

import numpy as np
import xxhash

Span = tuple[int, int]
Parser = Callable[[list[bytes], Sequence[bytes], int], Iterator[Span]]

_BLOCK_SEPARATOR = b""
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORDS_PER_COMPARISON = 64
# Up to this reference size, a substring search per factor is faster than indexing every n-gram.
_MAX_SEARCHED_BYTES = 128 * 2**10


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash for each sliding window of ``window_size`` words."""

    def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mixed = left * _HASH_MULTIPLIER
        return (mixed ^ (mixed >> 29)) * _HASH_MULTIPLIER + right

    return reduce_windows(hashes, window_size, combine_hashes)


def reduce_windows(
    values: np.ndarray,
    window_size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window to one value by combining the results of two smaller, possibly overlapping windows."""
    current_size = 1
    while current_size < window_size:
        shift = min(current_size, window_size - current_size)
        values = combine(values[:-shift], values[shift:])
        current_size += shift
    return values


def long_factors(
    words: list[bytes], blocks: Sequence[bytes], min_words: int
) -> Iterator[Span]:
    """Greedily factorize ``words`` against ``blocks`` and yield the factors of at least ``min_words`` words.

    The blocks are indexed by their n-grams of ``min_words`` words. A factor starts at an index hit and extends as far
    as the actual words match; words between factors are literals. Resuming at the end of a factor, as standard
    parsing does, would miss a match that starts inside the factor and ends after it. Each boundary is therefore
    checked for an overlapping match, which becomes the next factor if one exists.
    """
    reference = list(
        chain.from_iterable([*block.split(), _BLOCK_SEPARATOR] for block in blocks)
    )
    ref_hashes = window_hashes(word_hashes(reference), min_words)
    sort_order = ref_hashes.argsort()
    ref_hashes = ref_hashes[sort_order]
    query_hashes = window_hashes(word_hashes(words), min_words)
    low = np.searchsorted(ref_hashes, query_hashes)
    high = np.searchsorted(ref_hashes, query_hashes, side="right")
    hits = np.flatnonzero(low < high).tolist()

    end = 0
    while hits and hits[-1] + min_words > end:
        hit_index = bisect_right(hits, end)
        if hit_index and hits[hit_index - 1] + min_words > end:
            hit_index -= 1
        start = hits[hit_index]
        length = _longest_match(
            words, start, reference, sort_order[low[start] : high[start]].tolist()
        )
        if length < min_words:
            del hits[hit_index]
        else:
            end = start + length
            yield start, end


def searched_factors(
    words: list[bytes], blocks: Sequence[bytes], min_words: int
) -> Iterator[Span]:
    """Factorize like ``long_factors``, using substring search. Words in ``blocks`` must be joined by single spaces."""
    reference = b" %b \n" % b" \n ".join(blocks)

    def find_match_end(start: int, end: int) -> int:
        """Return the reference offset just past the first occurrence of ``words[start:end]``, or 0 if not found."""
        phrase = b" %b " % b" ".join(words[start:end])
        match_start = reference.find(phrase)
        return 0 if match_start < 0 else match_start + len(phrase)

    start = 0
    while (end := start + min_words) <= len(words):
        if offset := find_match_end(start, end):
            ref_tail = reference[offset : reference.index(b"\n", offset)].split()
            doc_tail = words[end : end + len(ref_tail)]
            end += (
                len(doc_tail)
                if doc_tail == ref_tail[: len(doc_tail)]
                else list(map(eq, doc_tail, ref_tail)).index(False)
            )
            yield start, end
            start = end - min_words + 1
        else:
            # Skip ahead: no factor can contain a suffix of this window that is missing from the reference.
            suffix_lengths = (
                length
                for length in (min_words // 8, min_words // 2, min_words - 4)
                if length > 0
            )
            start = (
                end
                + 1
                - next(
                    (
                        length
                        for length in suffix_lengths
                        if not find_match_end(end - length, end)
                    ),
                    min_words,
                )
            )


def select_parser(blocks: Sequence[bytes]) -> Parser:
    """Return the faster parser for the size of ``blocks``. The factors of both parsers cover the same words."""
    return (
        searched_factors
        if sum(map(len, blocks)) <= _MAX_SEARCHED_BYTES
        else long_factors
    )


def find_duplicate_spans(
    words: list[bytes],
    blocks: Sequence[bytes],
    min_words: int,
    parser: Parser = long_factors,
) -> list[Span]:
    """Return the word spans covered by long factors, merging spans that overlap or are adjacent."""
    spans: list[Span] = []
    for start, end in parser(words, blocks, min_words):
        if spans and start <= spans[-1][1]:
            start = spans.pop()[0]
        spans.append((start, end))
    return spans


def _longest_match(
    words: list[bytes], start: int, reference: list[bytes], ref_starts: list[int]
) -> int:
    max_length = 0
    for ref_start in ref_starts:
        if (
            words[start : start + max_length + 1]
            != reference[ref_start : ref_start + max_length + 1]
        ):
            continue
        step = _WORDS_PER_COMPARISON
        while step:
            chunk = words[start + max_length : start + max_length + step]
            if (
                chunk
                and chunk
                == reference[
                    ref_start + max_length : ref_start + max_length + len(chunk)
                ]
            ):
                max_length += len(chunk)
            else:
                step //= 2
    return max_length
