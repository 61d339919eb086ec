"""Byte-level BPE using tiktoken and a local rank file: encode text to token IDs and decode IDs to raw bytes."""

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegerType,
    StructField,
    StructType,
)

from tillsight.functions.columns import column
from tillsight.llm.batches import split_batches_by_size, list_array, to_utf8_bytes

# The standard byte-level BPE pre-tokenisation pattern: contractions, letters, digits, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_CHARS = 16_384

# SPLIT_PATTERN has no lookbehind, and no match crosses from non-whitespace into whitespace, or from a letter or digit
# into another character class. Splitting text at these boundaries therefore gives the same matches as the full text.
_SAFE_SPLIT_PATTERN = regex.compile(
    r"\S(?=\s)|\p{L}(?=[\p{N}\p{P}])|\p{N}(?=[\p{L}\p{P}])"
)
_WHITESPACE_PATTERN = regex.compile(r"\s*")
_MATCH_ALL_PATTERN = r"[\s\S]+"


class ByteBpe:
    """A tokeniser for one rank file. The file is read on the driver and broadcast, so executors need no local copy."""

    def __init__(
        self, spark: SparkSession, rank_file: str, chunk_chars: int = CHUNK_CHARS
    ):
        vocabulary = {"mergeable_ranks": read_ranks(rank_file), "special_tokens": {}}
        broadcast = spark.sparkContext.broadcast
        self._splitting = broadcast(
            tiktoken.Encoding("splitting", pat_str=SPLIT_PATTERN, **vocabulary)
        )
        self._unsplit = broadcast(
            tiktoken.Encoding("unsplit", pat_str=_MATCH_ALL_PATTERN, **vocabulary)
        )
        self._chunk_chars = chunk_chars

    def encode(
        self, df: DataFrame, text_col: str = "text", output_col: str = "ids"
    ) -> DataFrame:
        """Replace ``text_col`` with its token IDs in ``output_col``, overwriting any existing column of that name.

        Rows are encoded independently and other columns are preserved. Null or empty text yields no IDs, and
        special-token strings are treated as ordinary text. Long texts are encoded in chunks, giving the same IDs
        as a single pass. Empty input returns an empty DataFrame.
        """
        split_encoding = self._splitting
        unsplit_encoding = self._unsplit
        chunk_chars = self._chunk_chars

        def encode_text(content: bytes) -> np.ndarray:
            chunk_tokens = [
                (
                    unsplit_encoding if is_single_match else split_encoding
                ).value.encode_to_numpy(chunk, disallowed_special=())
                for chunk, is_single_match in split_into_chunks(
                    content.decode(errors="replace"), chunk_chars
                )
            ]
            return np.concatenate([np.empty(0, np.uint32), *chunk_tokens]).view(
                np.int32
            )

        def encode_batch(texts: pa.Array) -> pa.Array:
            token_ids = [encode_text(content) for content in texts.to_pylist()]
            return list_array(
                np.concatenate(token_ids), [len(row) for row in token_ids]
            )

        return _map_column(
            df,
            text_col,
            to_utf8_bytes(text_col),
            encode_batch,
            output_col,
            ArrayType(IntegerType()),
        )

    def decode(
        self, df: DataFrame, ids_col: str = "ids", output_col: str = "decoded"
    ) -> DataFrame:
        """Replace ``ids_col`` with the decoded bytes in ``output_col``, which may not end on a character boundary.

        A list that is null, or contains a null or an unknown ID, decodes to null.
        """
        split_encoding = self._splitting

        def decode_ids(row: pa.ListScalar) -> bytes | None:
            if not row.is_valid or row.values.null_count:
                return None
            try:
                return split_encoding.value.decode_bytes(row.values.to_numpy().tolist())
            except (KeyError, OverflowError):
                return None

        def decode_batch(rows: pa.Array) -> pa.Array:
            return pa.array([decode_ids(row) for row in rows], pa.binary())

        return _map_column(
            df, ids_col, column(ids_col), decode_batch, output_col, BinaryType()
        )


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in filter(None, map(bytes.split, lines))
        }


def split_into_chunks(text: str, chunk_chars: int) -> Iterator[tuple[str, bool]]:
    """Split ``text`` between matches of ``SPLIT_PATTERN``, yielding ``(chunk, is_single_match)`` pairs.

    Whitespace runs longer than ``chunk_chars`` are yielded as single matches, as they overflow tiktoken's regex engine.
    """
    start = 0
    while len(text) - start > chunk_chars:
        whitespace_end = _WHITESPACE_PATTERN.match(text, start).end()
        if whitespace_end - start > chunk_chars:
            end = whitespace_end if whitespace_end == len(text) else whitespace_end - 1
            yield text[start:end], True
        else:
            stripped_end = start + len(text[start : start + chunk_chars].rstrip())
            boundary = _SAFE_SPLIT_PATTERN.search(text, max(start, stripped_end - 1))
            end = boundary.end() if boundary else len(text)
            yield text[start:end], False
        start = end
    if start < len(text):
        yield text[start:], False


def _map_column(
    df: DataFrame,
    input_col: str,
    input_expr: Column,
    convert: Callable[[pa.Array], pa.Array],
    output_col: str,
    output_type: DataType,
) -> DataFrame:
    passthrough_schema = df.drop(input_col, output_col).schema

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, output_col):
            yield pa.record_batch(
                [*batch.columns[:-1], convert(batch[output_col])], batch.schema.names
            )

    input_df = df.select(
        *map(column, passthrough_schema.names), input_expr.alias(output_col)
    )
    return input_df.mapInArrow(
        convert_batches,
        StructType([*passthrough_schema, StructField(output_col, output_type)]),
    )
