"""Tests for byte-level BPE, using tiktoken on unchunked text as the reference."""

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import sha256
from tests.support import rows
from tillsight.llm import queries
from tillsight.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, read_ranks, split_into_chunks
from tillsight.llm.tables import resolve_tokenizer_path
from tillsight.runtime import create_small_table


@pytest.fixture(scope="module")
def plain() -> tiktoken.Encoding:
    ranks = read_ranks(resolve_tokenizer_path(queries.RANK_FILE))
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec(spark) -> ByteBpe:
    return ByteBpe(spark, resolve_tokenizer_path(queries.RANK_FILE), chunk_chars=16)


@settings(max_examples=1500)
@given(st.text(" \n\t\u00a0\x1c'slre1.é日\u0301", max_size=40), st.integers(1, 6))
def test_chunking_preserves_pretokenization(text, chunk_size):
    matches = [
        [chunk] if is_single_match else regex.findall(SPLIT_PATTERN, chunk)
        for chunk, is_single_match in split_into_chunks(text, chunk_size)
    ]
    assert sum(matches, []) == regex.findall(SPLIT_PATTERN, text)


def test_decode_returns_raw_bytes_or_null(spark, codec, plain):
    partial_utf8_token = plain.encode_single_token(b"\xf0")
    token_ids_df = create_small_table(
        spark,
        zip([[partial_utf8_token], [], None, [None], [-1], [10**6]]),
        "ids array<int>",
    )
    assert rows(codec.decode(token_ids_df)) == [(b"\xf0",), (b"",), *[(None,)] * 4]
