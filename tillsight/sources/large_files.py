"""Split large CSV files at record boundaries so they can be parsed in parallel.

Spark's text reader splits a file into lines, but a line break inside a quoted field does not end a record. Lines
are therefore grouped into chunks, and each chunk is scanned for both possible start states: outside and inside a
quoted field. Window functions then resolve the actual state, and the remainder of any record that crosses a chunk
boundary is moved to the chunk where the record started. Quoting rules are the same as for unsplit files.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.csv_text import (
    BOM,
    LATIN1,
    closes_quotes,
    ends_in_quotes,
    first_record,
    split_records,
)
from tillsight.operators.joins import LookupTable
from tillsight.runtime import materialize

_LATIN1_BOM = BOM.decode(LATIN1)
_CHUNK_KEYS = ["source_file", "chunk"]


def select_line_columns(text_df: DataFrame) -> DataFrame:
    """Select the columns ``build_splits`` needs from a batch or streaming text source read with LF as ``lineSep``."""
    metadata = F.col("_metadata")
    return text_df.select(
        metadata.file_path.alias("source_file"),
        metadata.file_size.alias("length"),
        metadata.file_block_start.alias("split"),
        F.col("value").cast("binary").alias("line"),
    )


def build_splits(lines: DataFrame, lines_per_split: int) -> DataFrame:
    """Return ``(source_file, is_utf8, content)`` rows, where each content is the file header plus complete records."""
    chunks_df = materialize(_group_into_chunks(lines, lines_per_split), "chunks")
    aligned_df = _align_to_record_boundaries(
        LookupTable(
            materialize(_resolve_chunk_context(chunks_df), "places"), _CHUNK_KEYS
        ).attach(chunks_df.select(*_CHUNK_KEYS, "text"))
    )
    records = split_records(F.col("body"))
    is_header_chunk = F.col("opens_file")
    headers_df = aligned_df.filter(is_header_chunk).select(
        "source_file", F.concat_ws("", F.get(records, 0)).alias("header")
    )
    with_header_df = LookupTable(
        materialize(headers_df, "headers"), ["source_file"]
    ).attach(aligned_df)

    # A split with no records would be mistaken for a file with no records, so keep one only for such files.
    header_line_count = F.size(F.filter(F.split("header", "\n"), _is_non_empty))
    has_records = F.when(is_header_chunk, F.size(records) > 1).otherwise(
        ~F.col("body").rlike(r"\A(?:\r?\n)*+\z")
    )
    splits_df = with_header_df.filter(
        has_records | is_header_chunk & (F.col("filled_lines") <= header_line_count)
    )

    bom_prefix = F.when(F.col("has_bom"), _LATIN1_BOM)
    content = F.concat_ws(
        "",
        bom_prefix,
        F.when(~is_header_chunk, F.concat("header", F.lit("\r\n"))),
        "body",
    )
    return splits_df.select(
        "source_file", "is_utf8", F.encode(content, LATIN1).alias("content")
    )


def _align_to_record_boundaries(chunks_df: DataFrame) -> DataFrame:
    """Add ``body``: the chunk text with any leading partial record removed and its last record completed."""
    trimmed_text = F.left("text", F.length("text") - F.col("added_line_ends"))
    restored_df = chunks_df.withColumn(
        "text", F.concat_ws("", F.when(F.col("lacks_mark"), _LATIN1_BOM), trimmed_text)
    )
    record_remainder = F.substring(
        first_record(F.concat(F.lit('"'), "text")), 2, F.length("text")
    )
    overflow = F.when(
        F.col("starts_inside"),
        F.coalesce(F.nullif(record_remainder, F.lit("")), "text"),
    ).otherwise("")
    with_overflow_df = restored_df.withColumn("spill", overflow)
    overflow_by_owner = with_overflow_df.filter("starts_inside").groupBy(
        "source_file", F.col("owner").alias("chunk")
    )
    tails_df = overflow_by_owner.agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("chunk", "spill"))).spill, ""
        ).alias("tail")
    )
    with_tail_df = LookupTable(materialize(tails_df, "tails"), _CHUNK_KEYS).attach(
        with_overflow_df
    )
    return with_tail_df.withColumn(
        "body", F.concat_ws("", F.substr("text", F.length("spill") + 1), "tail")
    )


def _is_non_empty(line: Column) -> Column:
    return ~line.isin("", "\r")


def _group_into_chunks(lines: DataFrame, lines_per_split: int) -> DataFrame:
    """Group consecutive lines into ``text`` (one character per byte), with the final quote state per start state."""
    numbered_df = lines.withColumn("number", F.monotonically_increasing_id())
    chunk_id = F.array("split", F.expr(f"number div {lines_per_split}")).alias("chunk")
    sorted_lines = F.sort_array(F.collect_list(F.struct("number", "line")))
    text = F.array_join(
        F.transform(
            sorted_lines.line,
            lambda line: F.concat(F.decode(line, LATIN1), F.lit("\n")),
        ),
        "",
    )
    chunks_df = numbered_df.groupBy("source_file", "length", chunk_id).agg(
        text.alias("text"),
        F.every(F.is_valid_utf8(F.col("line").cast("string"))).alias("is_utf8"),
        F.sum(F.length("line") + 1).alias("bytes"),
        F.count_if(_is_non_empty(F.col("line").cast("string"))).alias("filled_lines"),
    )
    quote_state_columns = {
        "from_outside": ends_in_quotes(F.col("text")),
        "after_mark": F.when(
            F.col("chunk")[0] == 0, ends_in_quotes(F.concat(F.lit(_LATIN1_BOM), "text"))
        ),
        "from_inside": ends_in_quotes(F.concat(F.lit('"'), "text")),
        "ends_a_record": first_record(F.concat(F.lit('"'), "text")) != "",
        "closes": closes_quotes(F.col("text")),
    }
    return chunks_df.withColumns(quote_state_columns)


def _resolve_chunk_context(chunks_df: DataFrame) -> DataFrame:
    """Resolve each chunk's starting quote state, file metadata and ``owner`` (the chunk a continued record began in)."""
    file_window = Window.partitionBy("source_file")
    ordered_window = file_window.orderBy("chunk")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)

    # The text reader strips the BOM and hides whether the file ends in a newline; infer both from the file size.
    # In a single-byte encoding the BOM bytes are ordinary text, so they are restored before the first line.
    size_diff = F.sum("bytes").over(file_window) - F.col("length")
    is_utf8 = F.every("is_utf8").over(file_window)
    is_first, is_last = (
        F.col("chunk") == agg_func("chunk").over(file_window)
        for agg_func in (F.min, F.max)
    )
    metadata_columns = {
        "is_utf8": is_utf8,
        "has_bom": is_utf8 & (size_diff < 0),
        "lacks_mark": ~is_utf8 & (size_diff < 0) & is_first,
        "added_line_ends": F.when(is_last, F.pmod(size_diff, F.lit(len(BOM))))
        .otherwise(0)
        .cast("int"),
    }
    with_metadata_df = chunks_df.withColumns(metadata_columns).withColumn(
        "from_outside", F.expr("if(lacks_mark, after_mark, from_outside)")
    )

    # Each chunk either resets the quote state regardless of its start state, preserves it or toggles it.
    toggle_count = F.sum(
        (F.col("from_outside") & ~F.col("from_inside")).cast("int")
    ).over(ordered_window)
    reset_offset = F.when(
        F.col("from_outside") == F.col("from_inside"),
        F.col("from_inside").cast("int") + F.col("flips"),
    )
    ends_inside = (
        F.coalesce(
            F.last(reset_offset, ignorenulls=True).over(ordered_window), F.lit(0)
        )
        + F.col("flips")
    ) % 2 == 1
    # A quote that is never closed in the rest of the file is treated as a literal character.
    has_closing_quote = F.col("chunk") <= F.max(
        F.when(F.col("closes"), F.col("chunk"))
    ).over(file_window)
    starts_inside = F.coalesce(
        F.lag("ends_inside").over(ordered_window) & has_closing_quote, F.lit(False)
    )
    states_df = with_metadata_df.withColumn("flips", toggle_count).withColumn(
        "ends_inside", ends_inside
    )

    has_record_start = ~F.col("starts_inside") | F.col("ends_a_record")
    first_non_empty_chunk = F.min_by(
        "chunk", F.expr("(filled_lines = 0 and not lacks_mark, chunk)")
    ).over(file_window)
    return states_df.withColumn("starts_inside", starts_inside).select(
        *_CHUNK_KEYS,
        *metadata_columns,
        "starts_inside",
        F.last(F.when(has_record_start, F.col("chunk")), ignorenulls=True)
        .over(preceding_window)
        .alias("owner"),
        (F.col("chunk") == first_non_empty_chunk).alias("opens_file"),
        F.sum("filled_lines").over(file_window).alias("filled_lines"),
    )
