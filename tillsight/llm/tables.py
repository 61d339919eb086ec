"""Read corpus tables from a data directory and locate tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from tillsight.sources import files


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents. A single small file is repartitioned across all cores, as it may have only one row group."""
    df = _read_table(spark, data_dir, "documents")
    return (
        df.repartition(spark.sparkContext.defaultParallelism)
        if _is_single_small_file(df)
        else df
    )


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the binary (0 or 1) ``quality`` and ``toxic`` labels for a subset of the documents."""
    return _read_table(spark, data_dir, "labels")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embedding vectors with their ``vec_id`` and ``label``."""
    return _read_table(spark, data_dir, "embeddings")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages with their URLs."""
    return _read_table(spark, data_dir, "pages")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def _is_single_small_file(df: DataFrame) -> bool:
    row_group_bytes = 128 * 2**20
    return (
        df._jdf.queryExecution().analyzed().stats().sizeInBytes() <= row_group_bytes
        and (len(df.inputFiles()) == 1)
    )
