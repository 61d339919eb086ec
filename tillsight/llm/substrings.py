"""Substring deduplication across documents using relative Lempel-Ziv (RLZ) parsing.

A document's reference is every document with a smaller key, split into overlapping blocks. An index over all
blocks identifies those that can yield a long factor (match), so only they are joined to the document. The document
is then factorized against their words, and its long factors are the duplicate spans.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.columns import column
from tillsight.llm.batches import to_utf8_bytes
from tillsight.llm.block_index import TEXT_BYTES_PER_BUCKET, find_source_blocks
from tillsight.llm.factoring import Span, find_duplicate_spans, select_parser
from tillsight.llm.skew import bloom_anti_join, bloom_semi_join
from tillsight.operators.joins import LookupTable
from tillsight.runtime import checkpoint

MIN_WORDS = 50
BLOCK_WINDOWS = 128

_BLOCKS_PER_PARTITION = 2_000
_RESULT_COLUMNS = ("n_words", "n_removed", "spans")
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_CLEANED_TYPE = pa.struct(
    [
        ("text", pa.binary()),
        ("n_words", pa.int64()),
        ("n_removed", pa.int64()),
        ("spans", _SPANS_TYPE),
    ]
)
_IS_WHITESPACE = np.array([bytes([byte]).isspace() for byte in range(256)])


def remove_repeated_passages(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    min_words: int = MIN_WORDS,
    block_windows: int = BLOCK_WINDOWS,
    bucket_bytes: int = TEXT_BYTES_PER_BUCKET,
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs in a document with a smaller key.

    Returns the columns of ``docs`` with ``text`` cleaned, plus ``n_words`` (before removal), ``n_removed`` and
    ``spans`` (the removed word ranges, end-exclusive). Existing columns with those three names are overwritten.
    Words are matched exactly against the original input. Whitespace between words that remain adjacent is preserved.

    A null text has zero words and stays null. Rows with the same key are cleaned independently and never
    deduplicated against each other. A row with a null key cannot be ordered, so its text is unchanged and never
    used as a source. Long texts are not truncated, and empty input produces empty output.
    """
    input_df = docs.drop(*_RESULT_COLUMNS)
    rows_df = input_df.select(
        column(key).cast("long").alias("doc_id"), F.struct("*").alias("row")
    )
    texts_df = docs.select(
        column(key).cast("long").alias("doc_id"), to_utf8_bytes(text).alias("text")
    ).dropna()

    sources_df = find_source_blocks(texts_df, min_words, block_windows, bucket_bytes)
    blocks_df = _fetch_source_blocks(texts_df, sources_df, min_words, block_windows)
    references_df = blocks_df.groupBy("doc_id").agg(
        F.collect_list("words").alias("blocks")
    )
    # Apply a Bloom filter so that only documents that may have source blocks are shuffled.
    candidates_df = bloom_semi_join(rows_df, sources_df, "doc_id").join(
        references_df.hint("merge"), "doc_id", "left"
    )
    all_rows_df = candidates_df.unionByName(
        bloom_anti_join(rows_df, sources_df, "doc_id"), allowMissingColumns=True
    )

    original_text = F.col("row")[text]
    result = _clean_text(
        F.coalesce(original_text, F.lit("")).cast("binary"), F.col("blocks"), min_words
    )
    cleaned_df = all_rows_df.select("row", result.alias("result"))
    output_cols = {name: F.col("row")[name] for name in input_df.columns}
    output_cols[text] = F.coalesce(F.col("result.text").cast("string"), original_text)
    output_cols |= {name: F.col("result")[name] for name in _RESULT_COLUMNS}
    return cleaned_df.select(*(col.alias(name) for name, col in output_cols.items()))


def remove_spans(content: bytes, spans: list[Span]) -> bytes:
    """Remove word ranges from ``content``. The whitespace before each span separates the remaining words."""
    is_whitespace = np.concatenate(
        [[True], _IS_WHITESPACE[np.frombuffer(content, np.uint8)]]
    )
    word_starts = np.append(
        np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(content)
    )
    bounds = [0, *word_starts[np.ravel(spans)], len(content)]
    cleaned = b"".join(
        content[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
    return cleaned.rstrip() if bounds[-2] == len(content) else cleaned


def _fetch_source_blocks(
    texts_df: DataFrame, sources_df: DataFrame, min_words: int, block_windows: int
) -> DataFrame:
    """Return ``(doc_id, words)`` for each block that a document must be factorized against.

    Block requests are joined to their source text. To mitigate skew, hot sources are salted: the text is replicated
    and each replica handles a subset of the requests.
    """

    def extract_blocks(content: bytes, block_ids: list[int]) -> list[bytes]:
        words = content.split()
        return [
            b" ".join(
                words[n * block_windows : (n + 1) * block_windows + min_words - 1]
            )
            for n in block_ids
        ]

    @F.arrow_udf("array<binary>")
    def extract_blocks_udf(contents: pa.Array, block_ids: pa.Array) -> pa.Array:
        return pa.array(
            [extract_blocks(c.as_py(), n.as_py()) for c, n in zip(contents, block_ids)],
            pa.list_(pa.binary()),
        )

    salt_counts_df = sources_df.groupBy("source_id").agg(
        F.ceil(F.count("*") / _BLOCKS_PER_PARTITION).alias("parts")
    )
    hot_sources = LookupTable(
        checkpoint(salt_counts_df.filter(F.col("parts") > 1)), ["source_id"]
    )
    num_salts = F.coalesce("parts", F.lit(1))
    salted_df = hot_sources.attach(sources_df).withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), num_salts)
    )
    by_block_df = salted_df.groupBy("source_id", "part", "block").agg(
        F.collect_set("doc_id").alias("readers")
    )
    requests_df = by_block_df.groupBy("source_id", "part").agg(
        F.collect_list(F.struct("block", "readers")).alias("wanted")
    )
    candidates_df = bloom_semi_join(
        texts_df.withColumnRenamed("doc_id", "source_id"), sources_df, "source_id"
    )
    replicated_df = hot_sources.attach(candidates_df).withColumn(
        "part", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    joined_df = replicated_df.join(requests_df.hint("merge"), ["source_id", "part"])
    blocks_df = joined_df.select(
        "wanted.readers", extract_blocks_udf("text", "wanted.block").alias("words")
    )
    return blocks_df.select(F.inline(F.arrays_zip("readers", "words"))).select(
        F.explode("readers").alias("doc_id"), "words"
    )


def _clean_text(content: Column, blocks: Column, min_words: int) -> Column:
    """Return a struct of the cleaned text (null if nothing is removed), word counts and duplicate spans."""

    def deduplicate(content: bytes, blocks: list[bytes] | None) -> tuple:
        words = content.split()
        spans = (
            find_duplicate_spans(words, blocks, min_words, select_parser(blocks))
            if blocks
            else []
        )
        num_removed = sum(end - start for start, end in spans)
        return (
            remove_spans(content, spans) if spans else None,
            len(words),
            num_removed,
            spans,
        )

    @F.arrow_udf(
        "text binary, n_words long, n_removed long, spans array<struct<start: long, end: long>>"
    )
    def deduplicate_udf(contents: pa.Array, references: pa.Array) -> pa.Array:
        return pa.array(
            [deduplicate(c.as_py(), r.as_py()) for c, r in zip(contents, references)],
            _CLEANED_TYPE,
        )

    return deduplicate_udf(content, blocks)
