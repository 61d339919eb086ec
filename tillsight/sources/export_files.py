"""Read CSV files as splits that each fit in a single task.

A split is a row of ``source_file``, ``is_utf8`` and ``content``, where the content is a header followed
by complete records and ``is_utf8`` applies to the entire file. Most files are a single split. Files larger than
``piece_bytes`` are split at record boundaries, so they can be parsed in parallel and yield the same records.
"""

import uuid
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillsight.operators.columns import union_by_name
from tillsight.runtime import choose_partition_count, create_scratch_folder
from tillsight.sources import files
from tillsight.sources.large_files import build_splits, select_line_columns

SPLIT_BYTES = 16 * 2**20
CSV_LISTING_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "*.[cC][sS][vV]"}

# The file name of a landed delivery contains its id.
_DELIVERY_NAME = "delivery-%d.csv"
DELIVERY_ID_PATTERN = r"/delivery-(-?\d+)\.csv\z"

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
# Parsed records are many times larger than their files, so cap each task's small-file input at the split size.
_MIN_BYTES_PER_TASK = 256 * 2**10
_MAX_BYTES_PER_TASK = SPLIT_BYTES
# Opening a file takes about as long as parsing this many bytes.
_FILE_OPEN_COST_BYTES = 2 * 2**10
# Splits are sized by line count, and stay within the split size for lines up to this length.
_LONG_LINE_BYTES = 4 * 2**10


class ExportFiles(NamedTuple):
    """Batch or streaming DataFrames over the same path: one row per small file, and one per line of large files."""

    small: DataFrame
    lines: DataFrame
    piece_bytes: int

    @classmethod
    def open(
        cls, reader: DataFrameReader | DataStreamReader, path: str, piece_bytes: int
    ) -> "ExportFiles":
        small_files_df = _select_small_files(
            _load_file_listing(reader, path), piece_bytes
        )
        return cls(
            small_files_df,
            _read_large_file_lines(reader, path, piece_bytes),
            piece_bytes,
        )

    def pieces(self) -> DataFrame:
        small_splits_df = _small_file_splits(
            self.small, self.small.agg(F.sum("length")).first()[0]
        )
        return (
            small_splits_df
            if self.lines.isEmpty()
            else small_splits_df.unionByName(
                _large_file_splits(self.lines, self.piece_bytes)
            )
        )


def write_deliveries(deliveries_df: DataFrame, folder: str) -> None:
    """Write each row's ``content`` unchanged to a file in ``folder`` named after its ``file_id``.

    Files are written atomically, so a stream can safely watch the folder.
    """
    uri = files.as_uri(deliveries_df.sparkSession, folder)
    filesystem, path = files.resolve_arrow_path(uri)
    filesystem.create_dir(path)

    def write_partition(rows: Iterable[Row]) -> None:
        target_fs, directory = files.resolve_arrow_path(uri)
        for file_id, content in rows:
            temp_path = files.join(directory, f".{uuid.uuid4().hex}")
            with target_fs.open_output_stream(temp_path) as stream:
                stream.write(content)
            target_fs.move(temp_path, files.join(directory, _DELIVERY_NAME % file_id))

    deliveries_df.select("file_id", "content").foreachPartition(write_partition)


def read_splits(
    spark: SparkSession, path: str, piece_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read one file, or all ``.csv`` files under a folder recursively, as splits. Includes empty files."""
    listing_df = list_files(spark, path)
    is_small = F.col("length") <= piece_bytes
    stats_df = listing_df.agg(
        F.count("*"), F.sum(F.when(is_small, F.col("length"))), F.count_if(~is_small)
    )
    scanned_count, small_bytes, large_count = stats_df.first()
    split_dfs = [
        _small_file_splits(_select_small_files(listing_df, piece_bytes), small_bytes)
    ]
    if large_count:
        split_dfs.append(
            _large_file_splits(
                _read_large_file_lines(_create_reader(spark, path), path, piece_bytes),
                piece_bytes,
            )
        )
    if scanned_count < files.input_file_count(listing_df):
        split_dfs.append(empty_file_splits(listing_df))
    return union_by_name(split_dfs)


def deliveries_to_splits(
    deliveries_df: DataFrame, piece_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Convert rows of ``file_id`` and ``content`` to splits. Only oversized contents are staged as files."""
    is_small = F.length("content") <= piece_bytes
    source_file = F.format_string("/" + _DELIVERY_NAME, "file_id").alias("source_file")
    small_splits_df = _small_file_splits(
        deliveries_df.filter(is_small).select(source_file, "content")
    )
    large_deliveries_df = deliveries_df.filter(~is_small)
    if large_deliveries_df.isEmpty():
        return small_splits_df
    folder = create_scratch_folder(deliveries_df.sparkSession, "exports")
    write_deliveries(large_deliveries_df, folder)
    return small_splits_df.unionByName(
        read_splits(deliveries_df.sparkSession, folder, piece_bytes)
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Load one file, or all ``.csv`` files under a folder recursively, as ``binaryFile`` rows with ``source_file``."""
    if not files.exists(spark, path):
        raise ValueError(f"There is no CSV file or folder at {path}")
    return scan_with_balanced_partitions(
        spark, lambda session: _load_file_listing(_create_reader(session, path), path)
    )


def scan_with_balanced_partitions(
    spark: SparkSession, scan: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Return the batch or streaming DataFrame created by ``scan``, with partitions of roughly equal byte size.

    Spark sorts files by size and by default packs tiny ones by file count, which skews most bytes into the first
    tasks. A scan keeps the config of the session that created it, so a separate session leaves ``spark`` unchanged.
    """
    session = spark.newSession()
    view_name = f"tillsight_scan_{uuid.uuid4().hex}"
    settings = {
        "spark.sql.files.maxPartitionBytes": _MAX_BYTES_PER_TASK,
        "spark.sql.files.openCostInBytes": _FILE_OPEN_COST_BYTES,
        # Streaming lists the files of every micro-batch again, by default with one task per file.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism,
    }
    for name, value in (
        *spark.conf.getAll.items() - session.conf.getAll.items(),
        *settings.items(),
    ):
        session.conf.set(name, value)
    scan(session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def empty_file_splits(listing_df: DataFrame) -> DataFrame:
    """Return one split for each zero-byte file, which Spark lists but does not scan."""
    scanned_df = listing_df.select("source_file")
    empty_files_df = (
        files.input_file_names(listing_df)
        .toDF("source_file")
        .join(scanned_df, "source_file", "left_anti")
    )
    return empty_files_df.select(
        "source_file", F.lit(True).alias("is_utf8"), F.lit(b"").alias("content")
    )


def _create_reader(spark: SparkSession, path: str) -> DataFrameReader:
    return (
        spark.read.options(**CSV_LISTING_OPTIONS)
        if files.is_folder(spark, path)
        else spark.read
    )


def _load_file_listing(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    listing_df = (
        reader.format("binaryFile").schema(_FILE_SCHEMA).load(files.escape_glob(path))
    )
    return listing_df.withColumn("source_file", F.col("_metadata.file_path"))


def _select_small_files(listing_df: DataFrame, piece_bytes: int) -> DataFrame:
    return listing_df.filter(F.col("length") <= piece_bytes).select(
        "source_file", "length", "content"
    )


def _read_large_file_lines(
    reader: DataFrameReader | DataStreamReader, path: str, piece_bytes: int
) -> DataFrame:
    text_df = (
        reader.format("text")
        .schema("value string")
        .option("lineSep", "\n")
        .load(files.escape_glob(path))
    )
    return select_line_columns(
        text_df.filter(F.col("_metadata.file_size") > piece_bytes)
    )


def _small_file_splits(
    small_files_df: DataFrame, total_bytes: int | None = None
) -> DataFrame:
    splits_df = small_files_df.select(
        "source_file",
        F.is_valid_utf8(F.col("content").cast("string")).alias("is_utf8"),
        "content",
    )
    if total_bytes is None:
        return splits_df
    # Coalesce so that tasks with only a few tiny input files do not write tiny output files.
    return splits_df.coalesce(
        choose_partition_count(
            small_files_df.sparkSession,
            total_bytes,
            _MIN_BYTES_PER_TASK,
            _MAX_BYTES_PER_TASK,
        )
    )


def _large_file_splits(lines: DataFrame, piece_bytes: int) -> DataFrame:
    return build_splits(lines, max(1, piece_bytes // _LONG_LINE_BYTES))
