"""Helpers for reading directories as streams and starting streaming queries.

Each job stores its checkpoint alongside its tables, so restarting with the same output directory resumes
where it left off. No job sets a watermark, because corrections can arrive arbitrarily late and must not be dropped.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillsight.runtime import cached
from tillsight.sources import files

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_start_lock = Lock()


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in ``path`` as a stream."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def replay_as_stream(df: DataFrame, staging_dir: str, num_batches: int) -> DataFrame:
    """Replay ``df`` in about ``num_batches`` micro-batches to backfill a job. ``staging_dir`` must not exist."""
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_batches)).parquet(
        staging_dir
    )
    spark = df.sparkSession
    file_count = files.input_file_count(
        spark.read.schema(df.schema).parquet(staging_dir)
    )
    return read_parquet_stream(
        spark, staging_dir, df.schema, max(1, file_count // num_batches)
    )


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``keys``, keeping the first row per key across all micro-batches.

    On a stream, ``dropDuplicates`` shuffles every row. Deduplicating within each Arrow batch first reduces
    a hot key to one row per batch of about 10,000, which prevents task skew.
    """

    def deduplicate_arrow_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "row", [np.arange(batch.num_rows)]
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].to_numpy())

    return stream_df.mapInArrow(
        deduplicate_arrow_batches, stream_df.schema
    ).dropDuplicates(list(keys))


def start_parquet_append(
    stream_df: DataFrame, output: str, table_name: str, interval: str | None
) -> StreamingQuery:
    """Append the stream's rows exactly once to the Parquet table ``<output>/<table_name>``."""
    writer = stream_df.writeStream.format("parquet").option(
        "path", files.join(output, table_name)
    )
    return _start(stream_df.sparkSession, writer, output, interval)


def start_foreach_batch(
    stream_df: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Pass each micro-batch of new or updated rows to ``process_batch``, which must be idempotent."""

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        process_cached_batch
    )
    return _start(stream_df.sparkSession, writer, output, interval)


def _start(
    spark: SparkSession, writer: DataStreamWriter, output: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval``. With no interval, process all available input and stop."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.option(
        "checkpointLocation", files.join(output, "_checkpoint")
    ).trigger(**trigger)
    # A query copies the session config when it starts, so the defaults can be unset immediately afterwards.
    with _start_lock:
        defaults = {
            key: value
            for key, value in _default_state_store_settings(spark).items()
            if not spark.conf.get(key, None)
        }
        try:
            for key, value in defaults.items():
                spark.conf.set(key, value)
            return writer.start()
        finally:
            for key in defaults:
                spark.conf.unset(key)


def _default_state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return the state store defaults, used for any settings the session has not configured.

    State is never evicted and would outgrow the heap, so it is stored in RocksDB, with one state store per core.
    """
    return {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }
