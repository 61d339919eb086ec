"""Parse order lines from CSV exports whose encoding and column order vary by file.

Spark's CSV reader applies one encoding and one header to a whole folder and cannot distinguish a short record
from empty fields, so the splits from ``export_files`` are parsed with column expressions instead. Parsing
splits into order lines requires no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.csv_text import (
    BOM,
    INFERRED_TYPES,
    LATIN1,
    UTF8,
    parse_header_names,
    header_record,
    split_fields,
    split_records,
    infer_type_rank,
    cast_field,
)
from tillsight.schema import ESSENTIAL_COLUMNS, LINE_HEADERS, LINE_TYPES
from tillsight.sources.export_files import DELIVERY_ID_PATTERN

ACCEPTED, QUARANTINED = "accepted", "quarantined"
MAX_COLUMNS = 2_000


def validate_records(splits_df: DataFrame, all_columns: bool = False) -> DataFrame:
    """Return one row per record with its ``status``, ``file_id``, ``source_file`` and the typed order-line columns.

    Unknown columns are ignored, missing columns are null and short records are padded. A record is
    quarantined, with a ``reason`` and its raw text in ``record``, if it has more fields than the header or if its
    file lacks a required column. A rejected file with no records still produces one quarantined row.

    With ``all_columns``, headers may also use the schema column names, as this library's exports do, and the
    ``extras`` map holds the values of unknown columns, keyed by lowercase name with spaces replaced by ``_``.
    """
    positions = F.transform(
        F.lit(list(LINE_HEADERS.values())),
        lambda name: F.array_position("header", name) - 1,
    )
    parsed_df = _parse_splits(splits_df, all_columns).withColumn(
        "positions", positions.cast("array<int>")
    )
    records_df = _records(parsed_df.withColumn("extras", _unknown_column_positions()))
    records_df = records_df.withColumn(
        "extras",
        F.transform_values("extras", lambda _, position: F.get("fields", position)),
    )
    extra_columns = ["extras"] if all_columns else []

    is_rejected = F.col("missing_columns") != ""
    too_long_reason = F.format_string(
        "%d fields under a header of %d", F.size("fields"), "column_count"
    )
    reason = F.when(
        is_rejected, F.concat(F.lit("file lacks "), "missing_columns")
    ).when(_extra_field_count() > 0, too_long_reason)
    fields_df = records_df.filter(is_rejected | F.col("record").isNotNull()).select(
        "file_id",
        "source_file",
        "record",
        reason.alias("reason"),
        *(
            F.expr(f"get(fields, get(positions, {index})) as {name}")
            for index, name in enumerate(LINE_HEADERS)
        ),
        *extra_columns,
    )

    is_accepted = F.col("reason").isNull()
    return fields_df.select(
        F.when(is_accepted, ACCEPTED).otherwise(QUARANTINED).alias("status"),
        "file_id",
        "source_file",
        "reason",
        F.when(~is_accepted, F.col("record")).alias("record"),
        *(
            cast_field(name, data_type).alias(name)
            for name, data_type in LINE_TYPES.items()
        ),
        *extra_columns,
    )


def detect_line_columns(splits_df: DataFrame) -> dict[str, bool]:
    """Map each order-line column found, by export header or schema name, to whether an accepted file contains it."""
    known_headers = F.array_intersect("header", F.lit(list(LINE_HEADERS.values())))
    headers_df = _parse_splits(splits_df, own_names=True).select(
        F.explode(known_headers).alias("name"), "missing_columns"
    )
    accepted_by_header = dict(
        headers_df.groupBy("name")
        .agg(F.bool_or(F.col("missing_columns") == ""))
        .collect()
    )
    return {
        name: accepted_by_header[header]
        for name, header in LINE_HEADERS.items()
        if header in accepted_by_header
    }


def file_audit(splits_df: DataFrame) -> DataFrame:
    """Return one row per file with its encoding, shape, malformed record counts and missing required columns."""
    metadata_columns = ["file_id", "source_file", "encoding", "has_bom", "column_count"]
    return (
        _records(_parse_splits(splits_df))
        .groupBy(*metadata_columns, "missing_columns")
        .agg(
            F.count("record").alias("record_count"),
            F.count_if(_extra_field_count() < 0).alias("short_records"),
            F.count_if(_extra_field_count() > 0).alias("long_records"),
        )
        .select(F.expr("* except (missing_columns)"), "missing_columns")
        .withColumn("accepted", F.col("missing_columns") == "")
    )


def count_inferred_types(splits_df: DataFrame) -> DataFrame:
    """Count files by column name and inferred type (integer, floating point or string).

    All files and columns are included; only records with more fields than the header are skipped. A column name
    with more than one row has conflicting types across files.
    """
    cells_df = _records(_parse_splits(splits_df)).filter(_extra_field_count() <= 0)
    cells_df = cells_df.select(
        "source_file", F.inline(F.arrays_zip("header", "fields"))
    )
    widest_type = F.lit(list(INFERRED_TYPES))[F.max(infer_type_rank(F.col("fields")))]
    return (
        cells_df.groupBy("source_file", F.col("header").alias("column_name"))
        .agg(widest_type.alias("inferred_type"))
        .groupBy("column_name", "inferred_type")
        .agg(F.count("*").alias("file_count"))
    )


def decode_splits(splits_df: DataFrame) -> DataFrame:
    """Decode each split into ``source_file``, ``encoding``, ``has_bom``, the ``header`` names and the ``records``."""
    content = F.col("content")
    has_bom = F.substring(content, 1, len(BOM)) == F.lit(BOM)
    without_bom = F.when(
        has_bom, F.substring(content, len(BOM) + 1, F.length(content))
    ).otherwise(content)
    text = F.when(F.col("is_utf8"), without_bom.cast("string")).otherwise(
        F.decode(content, LATIN1)
    )
    decoded_df = splits_df.select(
        "source_file",
        F.when(F.col("is_utf8"), UTF8).otherwise(LATIN1).alias("encoding"),
        has_bom.alias("has_bom"),
        text.alias("text"),
    )
    # Extract the header separately so that header-only queries can skip splitting the records.
    parsed_df = decoded_df.withColumns(
        {
            "records": split_records(F.col("text")),
            "header": header_record(F.col("text")),
        }
    )
    parsed_columns = {
        "header": parse_header_names(F.col("header")),
        "records": F.slice("records", 2, F.size("records")),
    }
    return parsed_df.withColumns(parsed_columns).drop("text")


def _parse_splits(splits_df: DataFrame, own_names: bool = False) -> DataFrame:
    """Apply ``decode_splits`` and add each file's id, column count and missing required columns."""
    decoded_df = decode_splits(splits_df)
    if own_names:
        header_map = F.create_map(
            *(F.lit(part) for pair in LINE_HEADERS.items() for part in pair)
        )
        # Don't remap files with standard export headers, where a column like "sales" may mean something else.
        mapped_header = F.transform(
            "header", lambda name: F.coalesce(F.try_element_at(header_map, name), name)
        )
        has_standard_headers = F.arrays_overlap("header", F.map_values(header_map))
        decoded_df = decoded_df.withColumn(
            "header",
            F.when(has_standard_headers, F.col("header")).otherwise(mapped_header),
        )

    # A file with no delivery id in its name is identified by a hash of its path.
    delivery_id = F.regexp_extract("source_file", DELIVERY_ID_PATTERN, 1).try_cast(
        "bigint"
    )
    required_headers = F.lit([LINE_HEADERS[name] for name in ESSENTIAL_COLUMNS])
    return (
        decoded_df.withColumn(
            "file_id", F.coalesce(delivery_id, F.xxhash64("source_file"))
        )
        .withColumn("column_count", F.size("header"))
        .withColumn(
            "missing_columns",
            F.array_join(F.array_except(required_headers, "header"), ","),
        )
    )


def _unknown_column_positions() -> Column:
    """Map the normalized name of each column outside the order-line schema to its position in the header."""
    known_names_sql = ", ".join(
        f"'{name}'" for pair in LINE_HEADERS.items() for name in pair
    )
    names_sql = f"transform(header, name -> if(name in ({known_names_sql}), '', replace(lower(name), ' ', '_')))"
    entries_sql = f"transform(array_except({names_sql}, array('', {known_names_sql})), n -> (n, int(array_position({names_sql}, n)) - 1))"
    return F.expr(f"map_from_entries({entries_sql})")


def _records(parsed_df: DataFrame) -> DataFrame:
    """Explode to one row per ``record`` with its ``fields``. Both are null for a split with no records."""
    records_df = parsed_df.withColumn("record", F.explode_outer("records")).drop(
        "records"
    )
    return records_df.withColumn("fields", split_fields(F.col("record")))


def _extra_field_count() -> Column:
    """Return the record's field count minus the header's column count."""
    return F.array_size("fields") - F.col("column_count")
