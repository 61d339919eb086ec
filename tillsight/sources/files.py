"""Path and small-file utilities for any file system that Spark supports."""

import re
from collections.abc import Iterator

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession


def join(folder: str, *names: str) -> str:
    """Append path segments to a path or URI."""
    return "/".join([folder.rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        filesystem.exists(hadoop_path)
        and filesystem.getFileStatus(hadoop_path).isDirectory()
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder recursively."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Use only on folders that the caller wrote."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.delete(hadoop_path, True)


def as_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so it resolves the same way on every node."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def list_matching_names(
    spark: SparkSession, folder: str, pattern: str
) -> Iterator[str]:
    """List the names in ``folder`` that match a glob pattern, in descending order."""
    filesystem, hadoop_path = _resolve_hadoop_path(
        spark, join(escape_glob(folder), pattern)
    )
    statuses = filesystem.globStatus(hadoop_path) or []
    return (
        statuses[index].getPath().getName() for index in reversed(range(len(statuses)))
    )


def make_temporary_folder(spark: SparkSession, path: str) -> str:
    """Create a folder that is deleted when the application exits. Fails if the path already exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if filesystem.exists(hadoop_path):
        raise FileExistsError(path)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return path


def read_text(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write to a temporary file, then rename it to ``path``. Fails if the path already exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = filesystem.create(temp_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if filesystem.exists(hadoop_path) or not filesystem.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def input_file_count(df: DataFrame) -> int:
    """Return the number of input files Spark listed for ``df``, including empty files."""
    return len(df._jdf.inputFiles())


def input_file_names(df: DataFrame) -> DataFrame:
    """Return the input file paths of ``df`` as a single-column DataFrame, without copying them out of the JVM."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    names = jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles()).toSeq()
    dataset = spark._jsparkSession.createDataset(
        names, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    # Match ``_metadata.file_path``, which uses a single slash for URIs without a host.
    return DataFrame(dataset.toDF(), spark).selectExpr(
        "regexp_replace(value, '^([^:/]+):///', '$1:/') as value"
    )


def resolve_arrow_path(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a URI to an Arrow file system and path, for use in Python tasks, which have no Spark session."""
    return arrow_fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
