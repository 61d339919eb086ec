"""Streaming ingestion of CSV exports from a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillsight.operators.columns import union_by_name
from tillsight.plans.ingest import Ingested
from tillsight.sources import files
from tillsight.sources.export_files import (
    CSV_LISTING_OPTIONS,
    SPLIT_BYTES,
    ExportFiles,
    empty_file_splits,
    list_files,
    scan_with_balanced_partitions,
)
from tillsight.streaming.running import start_foreach_batch

_EMPTY_FILES_BATCH = -1
_BATCHES_PER_LISTING = 100


def start_csv_ingest(
    spark: SparkSession,
    csv_dir: str,
    output: str,
    files_per_batch: int = 10_000,
    interval: str | None = None,
    piece_bytes: int = SPLIT_BYTES,
) -> StreamingQuery:
    """Ingest each export that arrives in ``csv_dir`` exactly once. Use ``Ingested`` to read the result.

    Files must be added by an atomic rename. Each batch writes to its own subdirectory, so a batch replayed after
    a restart overwrites its previous output. Zero-byte files never appear in a batch, so they are found by listing
    the directory and quarantined at startup and after every 100 batches.
    """
    sink = Ingested(spark, output)

    def read_export_stream(session: SparkSession) -> DataFrame:
        if files.as_uri(spark, csv_dir).startswith("file:"):
            # On a mounted filesystem, listing on the driver is cheaper than collecting file statuses from tasks.
            session.conf.set(
                "spark.sql.sources.parallelPartitionDiscovery.threshold",
                files_per_batch,
            )
        reader = session.readStream.options(
            **CSV_LISTING_OPTIONS, maxFilesPerTrigger=files_per_batch
        )
        exports = ExportFiles.open(reader, csv_dir, piece_bytes)
        return union_by_name([exports.small, exports.lines])

    def quarantine_empty_files() -> None:
        sink.write(empty_file_splits(list_files(spark, csv_dir)), _EMPTY_FILES_BATCH)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_whole_file = F.col("content").isNotNull()
        sink.write(
            ExportFiles(
                batch_df.filter(is_whole_file),
                batch_df.filter(~is_whole_file),
                piece_bytes,
            ).pieces(),
            batch_id,
        )
        if (batch_id + 1) % _BATCHES_PER_LISTING == 0:
            quarantine_empty_files()

    quarantine_empty_files()
    return start_foreach_batch(
        scan_with_balanced_partitions(spark, read_export_stream),
        output,
        ingest_batch,
        interval,
    )
