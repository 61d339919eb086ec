"""Tokenize documents and split the token ids into pieces that each fit in one training sequence."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillsight.functions.columns import column
from tillsight.llm.batches import (
    binary_array,
    split_batches_by_size,
    sizes_to_offsets,
    concat_ranges,
    to_utf8_bytes,
)

TOKEN_DTYPE = np.dtype("<u4")

_TEXT_BYTES_AT_ONCE = 2 * 2**20
_WORDS_AT_ONCE = 2_048
_MAX_CACHED_WORDS = 650_000
_MAX_CACHED_WORD_BYTES = 64
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
_IS_PUNCTUATION = np.array([chr(byte) in string.punctuation for byte in range(256)])
# The four excluded values are the UTF-8 lead bytes of non-ASCII whitespace characters.
_IS_VISIBLE_LEAD_BYTE = np.array(
    [byte > ord(" ") and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    eos_id: int,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split the result into pieces of at most ``capacity`` tokens.

    Returns ``(doc_id, piece, start, length, ids)``, where ``ids`` is packed as little-endian uint32 and ``start`` is
    the piece's token offset in the document. Only a document's first piece can be shorter than ``capacity``.

    Null or empty text produces only ``eos_id``, and special-token strings are encoded as ordinary text. Rows are
    processed independently, even with null or duplicate keys. Other columns are ignored, and empty input produces
    no pieces.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Each Python worker gets its own copy of the initially empty word cache and reuses it across tasks.
    encoder_state = docs.sparkSession.sparkContext.broadcast((tokenizer, {}))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _CachingEncoder(*encoder_state.value)
        for batch in split_batches_by_size(batches, "text", _TEXT_BYTES_AT_ONCE):
            ids, offsets = encoder.encode(batch["text"].to_pylist())
            ids = np.insert(ids, offsets[1:], eos_id)
            sizes = np.diff(offsets) + 1
            counts = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), counts)
            piece = concat_ranges(np.zeros_like(counts), counts)
            end = sizes[row] - (counts[row] - 1 - piece) * capacity
            start = np.maximum(end - capacity, 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row),
                    "piece": piece.astype(np.int32),
                    "start": start,
                    "length": end - start,
                    "ids": binary_array(ids, sizes_to_offsets(end - start)),
                }
            )

    texts = docs.select(
        column(key).cast("long").alias("doc_id"), to_utf8_bytes(text).alias("text")
    )
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


class _CachingEncoder:
    """Encoder that caches token ids per word, falling back to whole texts if the tokenizer may merge across words."""

    def __init__(self, tokenizer: Tokenizer, cache: dict[bytes, bytes]):
        tokenizer.encode_special_tokens = True
        pre_tokenizer = tokenizer.pre_tokenizer
        self._by_word = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )
        self._tokenizer, self._known = tokenizer, cache

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = sizes_to_offsets([len(text) for text in texts])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._by_word:
            is_boundary[_find_safe_split_points(data)] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = binary_array(data, word_offsets).dictionary_encode()
        encoded = self._encode_distinct(words.dictionary.to_pylist())
        sizes = (
            np.fromiter(map(len, encoded), np.int64, len(encoded))
            // TOKEN_DTYPE.itemsize
        )
        codes = words.indices.to_numpy()
        ids = np.frombuffer(b"".join(encoded), TOKEN_DTYPE)[
            concat_ranges(sizes_to_offsets(sizes)[codes], sizes[codes])
        ]
        return (
            ids,
            sizes_to_offsets(sizes[codes])[np.searchsorted(word_offsets, text_offsets)],
        )

    def _encode_distinct(self, words: list[bytes]) -> list[bytes]:
        encoded = list(map(self._known.get, words))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        for start in range(0, len(cache_misses), _WORDS_AT_ONCE):
            batch_indices = cache_misses[start : start + _WORDS_AT_ONCE]
            for index, ids in zip(
                batch_indices, self._tokenize([words[index] for index in batch_indices])
            ):
                encoded[index] = ids
                if (
                    len(self._known) < _MAX_CACHED_WORDS
                    and len(words[index]) <= _MAX_CACHED_WORD_BYTES
                ):
                    self._known[words[index]] = ids
        return encoded

    def _tokenize(self, words: list[bytes]) -> list[bytes]:
        texts = [word.decode(errors="replace") for word in words]
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return binary_array(np.array(encoding.ids, TOKEN_DTYPE), offsets).to_pylist()


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets where a byte-level tokenizer starts a new word regardless of context.

    These occur before a word's leading space, between an alphanumeric character and punctuation, and after a single
    newline that follows punctuation.
    """
    inner = data[1:-1]
    spaces, punct, newlines = (
        np.flatnonzero(mask) + 1
        for mask in (inner == 32, _IS_PUNCTUATION[inner], inner == 10)
    )
    return np.concatenate(
        [
            spaces[_IS_VISIBLE_LEAD_BYTE[data[spaces + 1]]],
            punct[_IS_ALPHANUMERIC[data[punct - 1]]],
            newlines[
                _IS_PUNCTUATION[data[newlines - 1]]
                & _IS_VISIBLE_LEAD_BYTE[data[newlines + 1]]
            ]
            + 1,
        ]
    )
