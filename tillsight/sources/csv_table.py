"""Read and write CSV tables of any schema, in the dialect used by spreadsheets and pandas."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillsight.functions.columns import column
from tillsight.functions.csv_text import (
    INFERRED_TYPES,
    LATIN1,
    UTF8,
    snake_case_name,
    split_fields,
    infer_type_rank,
    cast_field,
)
from tillsight.operators.columns import missing_as_null
from tillsight.sources.export_files import SPLIT_BYTES, read_splits
from tillsight.sources.export_records import MAX_COLUMNS, decode_splits

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# Cap the output file size, because Spark reads each multiline CSV file in a single task.
_RECORDS_PER_FILE = 1_000_000


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    encoding: str = UTF8,
    **options,
) -> DataFrame:
    """Read CSV files like ``read_csv_fallback``, but with a known encoding (UTF-8 or ISO-8859-1)."""
    if encoding not in (UTF8, LATIN1):
        raise ValueError(f"The encoding must be {UTF8} or {LATIN1}")
    return _read_csv_table(spark, path, types, encoding, **options)[0]


def read_csv_fallback(
    spark: SparkSession, path: str, types: Mapping[str, str] | None = None, **options
) -> tuple[DataFrame, str]:
    """Read a CSV file, or the ``.csv`` files in a folder, and return the DataFrame and detected encoding.

    Large files are split across tasks. Each file is decoded as UTF-8 if fully valid, otherwise as ISO-8859-1; the
    returned encoding is ISO-8859-1 if any file fell back to it. Columns are matched by trimmed header name, or with
    ``snake_case`` by names like ``state_province``. Columns not listed in ``types`` have their type inferred from
    all values. Missing-value markers and absent fields become null, and fields beyond the header are ignored.
    """
    return _read_csv_table(spark, path, types, None, **options)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a folder of UTF-8 CSV files with headers, overwriting any existing output.

    Nulls, NaNs and empty strings are written as empty fields, and ``timestamp_ntz`` values with second precision.
    """
    options = {
        **_WRITE_OPTIONS,
        "emptyValue": "",
        "maxRecordsPerFile": _RECORDS_PER_FILE,
    }
    missing_as_null(df).write.mode("overwrite").options(**options).csv(path)


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output of ``write_csv``. Only empty fields become null, so strings such as ``NA`` are preserved."""
    return (
        spark.read.schema(schema)
        .options(**_WRITE_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(path)
    )


def _read_csv_table(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None,
    encoding: str | None,
    snake_case: bool = False,
    piece_bytes: int = SPLIT_BYTES,
    max_columns: int = MAX_COLUMNS,
) -> tuple[DataFrame, str]:
    splits_df = read_splits(spark, path, piece_bytes)
    decoded_df = decode_splits(
        splits_df.withColumn("is_utf8", F.lit(encoding == UTF8))
        if encoding
        else splits_df
    )
    normalized_header = (
        F.transform("header", snake_case_name) if snake_case else F.col("header")
    )
    filled_header = F.transform(
        normalized_header,
        lambda name, i: F.when(name == "", F.format_string("_c%d", i)).otherwise(name),
    )
    decoded_df = decoded_df.withColumn("header", filled_header)

    grouped_headers = decoded_df.select(
        "encoding", F.posexplode("header").alias("position", "name")
    ).groupBy("name")
    column_stats = grouped_headers.agg(
        F.min("position"), F.bool_or(F.col("encoding") == LATIN1)
    ).take(max_columns + 1)
    if not 0 < len(column_stats) <= max_columns:
        raise ValueError(f"{path} must have between 1 and {max_columns} columns")
    names = [
        name for name, *_ in sorted(column_stats, key=lambda row: (row[1], row[0]))
    ]

    positions = F.transform(
        F.lit(names), lambda name: (F.array_position("header", name) - 1).cast("int")
    )
    records_df = decoded_df.withColumn("positions", positions).select(
        "positions", F.explode("records").alias("record")
    )
    fields = (
        F.expr(f"get(fields, positions[{index}])").alias(name)
        for index, name in enumerate(names)
    )
    raw_df = records_df.withColumn("fields", split_fields(F.col("record"))).select(
        *fields
    )

    column_types = {name: (types or {}).get(name) for name in names}
    column_types |= _infer_types(
        raw_df, [name for name, data_type in column_types.items() if data_type is None]
    )
    typed_df = raw_df.select(
        *(
            cast_field(name, data_type).alias(name)
            for name, data_type in column_types.items()
        )
    )
    return typed_df, (
        LATIN1 if any(is_latin1 for *_, is_latin1 in column_stats) else UTF8
    )


def _infer_types(raw_df: DataFrame, names: list[str]) -> dict[str, str]:
    if not names:
        return {}
    ranks = raw_df.agg(
        *(F.max(infer_type_rank(column(name))) for name in names)
    ).first()
    return {
        name: "string" if rank is None else INFERRED_TYPES[rank]
        for name, rank in zip(names, ranks)
    }
