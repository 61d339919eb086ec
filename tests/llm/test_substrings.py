"""Tests for substring deduplication, using an exhaustive set of word windows as the reference."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import dedup_words, sha256
from tests.support import rows
from tillsight.llm import block_index, factoring, queries, substrings

small_vocab_texts = st.lists(st.sampled_from("ab"), max_size=25).map(" ".join)


def test_word_hashes_match_only_for_equal_words_of_any_length():
    words = [
        b"a" * prefix_len + byte + b"a" * suffix_len
        for prefix_len in range(30)
        for suffix_len in range(9)
        for byte in (b"\0", b"a")
    ]
    batch = pa.record_batch({"text": [b" ".join(words), b"", b"\x0b\r".join(words)]})
    hashes, _, counts = block_index._hash_words_and_locate_windows(batch, 1)
    assert counts.tolist() == [len(words), 0, len(words)]
    assert len(set(zip(words * 2, hashes))) == len(set(words)) == len(set(hashes))


def test_finds_duplicate_across_factor_boundary():
    assert list(
        factoring.long_factors(b"a b c d e f g".split(), [b"a b c d e", b"c d e f"], 4)
    ) == [(0, 5), (2, 6)]


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        factoring, "word_hashes", lambda words: np.zeros(len(words), np.uint64)
    )
    assert factoring.find_duplicate_spans(
        b"a b c d e f".split(), [b"x y z", b"c d e"], 3
    ) == [(2, 5)]


@settings(max_examples=300)
@given(small_vocab_texts, st.lists(small_vocab_texts, max_size=3), st.integers(1, 7))
def test_duplicate_spans_cover_exactly_the_shared_windows(text, blocks, width):
    words = text.split()
    spans = factoring.find_duplicate_spans(
        text.encode().split(), [block.encode() for block in blocks], width
    )
    remaining_words = [
        word
        for position, word in enumerate(words)
        if not any(start <= position < end for start, end in spans)
    ]
    assert (
        remaining_words
        == dedup_words(dict(enumerate([*blocks, text])), width)[len(blocks)]
    )


@settings(max_examples=500)
@given(small_vocab_texts, st.lists(small_vocab_texts, max_size=3), st.integers(1, 10))
def test_search_and_index_strategies_find_the_same_spans(text, blocks, width):
    words, blocks = text.encode().split(), [block.encode() for block in blocks]
    search_spans = factoring.find_duplicate_spans(
        words, blocks, width, factoring.searched_factors
    )
    assert search_spans == factoring.find_duplicate_spans(
        words, blocks, width, factoring.long_factors
    )
