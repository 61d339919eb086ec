"""Shared helpers for loading job input and writing output tables."""

from collections.abc import Callable, Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators.columns import require_columns
from tillsight.operators.profiling import null_counts, quality_summary
from tillsight.plans.ingest import Ingested, ingest_for_job
from tillsight.runtime import materialize, run_concurrently, create_scratch_folder
from tillsight.schema import LINE_TYPES, VERSION_COLUMNS
from tillsight.sources import files
from tillsight.sources.csv_table import read_csv_fallback, write_csv
from tillsight.sources.export_files import list_files
from tillsight.sources.stored_table import StoredTable

LineSource = DataFrame | str
TableBuilders = Mapping[str, Callable[[], DataFrame]]


def load_lines(
    spark: SparkSession,
    source: LineSource,
    output: str | None = None,
    required_cols: Collection[str] = (),
) -> DataFrame:
    """Load order lines from ``source``, which can be:

    - a DataFrame, or the name of a table in the session catalog;
    - a single CSV file, with all columns kept and renamed to snake case;
    - a folder of CSV exports, with all columns kept. Accepted and quarantined records are written to
      ``<output>/ingested``, or to a scratch folder if ``output`` is not set;
    - the output folder of a previous ingest, a ``StoredTable``, or a Parquet file or folder.

    Raises ``ValueError`` listing any ``required_cols`` that are missing.
    """
    return require_columns(
        _load_source(spark, source, output, required_cols), required_cols
    )


def _load_source(
    spark: SparkSession,
    source: LineSource,
    output: str | None,
    required_cols: Collection[str],
) -> DataFrame:
    if isinstance(source, DataFrame):
        return source
    if not files.exists(spark, source):
        if all(
            part.isidentifier() for part in source.split(".")
        ) and spark.catalog.tableExists(source):
            return spark.table(source)
        raise ValueError(f"There is no table, file or folder named {source}")
    if not files.is_folder(spark, source):
        return (
            _read_csv_file(spark, source)
            if source.lower().endswith(".csv")
            else spark.read.parquet(source)
        )
    if (stored_table := StoredTable(spark, source)).exists():
        return stored_table.read().drop(*VERSION_COLUMNS)
    if (ingested := Ingested(spark, source)).exists():
        return ingested.lines().drop("file_id")
    if list_files(spark, source).select("path").isEmpty():
        return spark.read.parquet(source)
    destination = (
        files.join(output, "ingested")
        if output
        else create_scratch_folder(spark, "ingested")
    )
    return ingest_for_job(spark, source, destination, required_cols)


def write_tables(spark: SparkSession, output: str, tables: TableBuilders) -> None:
    """Build the tables concurrently and write each as CSV to ``<output>/<name>``, overwriting existing output."""

    def write_table(name: str) -> None:
        write_csv(tables[name](), files.join(output, name))

    run_concurrently(spark, [partial(write_table, name) for name in tables])


def build_input_quality_tables(lines: DataFrame) -> TableBuilders:
    """Return builders for the tables that report nulls and duplicate rows in a model job's input."""
    return {
        "null_counts": partial(null_counts, lines),
        "quality_summary": partial(quality_summary, lines),
    }


def _read_csv_file(spark: SparkSession, path: str) -> DataFrame:
    df, _ = read_csv_fallback(spark, path, LINE_TYPES, snake_case=True)
    return materialize(df, "lines")
