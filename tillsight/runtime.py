"""Helpers for scratch folders, materializing intermediate results and running concurrent actions.

Intermediate results are written to the shared folder set by ``spark.checkpoint.dir``, so they survive
executor loss.
"""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from threading import Lock
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillsight.sources import files

T = TypeVar("T")

_CHECKPOINT_SETTING = "spark.checkpoint.dir"
_MAX_CONCURRENT_ACTIONS = 12
_SMALL_ROWS, _SMALL_BYTES = 5_000, 4 * 2**20
_setup_lock = Lock()


def ensure_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared folder and set it as the checkpoint directory if none is set.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    context = spark.sparkContext
    with _setup_lock:
        folder = spark.conf.get(_CHECKPOINT_SETTING, None) or context.getCheckpointDir()
        if not folder:
            if not context.master.startswith("local"):
                raise RuntimeError(
                    f"Set {_CHECKPOINT_SETTING} to a folder that all executors can reach"
                )
            folder = Path(tempfile.mkdtemp(prefix="tillsight-")).as_uri()
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a subfolder of the shared folder that is deleted when the application exits."""
    name = f"tillsight-{purpose}-{uuid.uuid4().hex}"
    return files.make_temporary_folder(
        spark, files.join(ensure_shared_folder(spark), name)
    )


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a scratch folder as Parquet and read it back, truncating its lineage."""
    spark = df.sparkSession
    path = files.join(create_scratch_folder(spark, purpose), "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_small(df: DataFrame, purpose: str) -> DataFrame:
    """Collect a small result into a single-partition DataFrame, falling back to ``materialize`` if it is too large."""
    # For a few rows, a checkpoint is much cheaper to write than Parquet.
    checkpointed_df = checkpoint(df)
    head = checkpointed_df.limit(_SMALL_ROWS + 1).toArrow()
    if head.num_rows > _SMALL_ROWS or head.nbytes > _SMALL_BYTES:
        return materialize(checkpointed_df, purpose)
    return df.sparkSession.createDataFrame(head, df.schema).coalesce(1)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, preserving its partitions and their row order."""
    ensure_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a ``with`` block."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a single-partition DataFrame from a few Python rows, so sorts and aggregations need no shuffle."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = [
        pa.array(values) for values in list(zip(*rows)) or [()] * len(struct_type)
    ]
    return spark.createDataFrame(
        pa.table(columns, struct_type.names), struct_type
    ).coalesce(1)


def choose_partition_count(
    spark: SparkSession, row_count: int, min_rows: int, max_rows: int
) -> int:
    """Return a partition count that maximizes core usage with ``min_rows`` to ``max_rows`` rows per partition."""
    target_parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // min_rows
    )
    return max(1, target_parallelism, math.ceil(row_count / max_rows))


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    limit: int = _MAX_CONCURRENT_ACTIONS,
) -> list[T]:
    """Run up to ``limit`` independent Spark actions concurrently and return their results in order.

    Actions inherit the caller's job group and scheduler pool. If one fails, the others still finish
    before its error is raised.
    """
    with ThreadPoolExecutor(max(1, min(limit, _MAX_CONCURRENT_ACTIONS))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
