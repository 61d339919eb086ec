"""Ingest a folder of CSV exports into a single typed table of order lines."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.csv_text import INFERRED_TYPES, infer_type_rank, cast_field
from tillsight.schema import ESSENTIAL_COLUMNS, LINE_COLUMNS, LINE_SCHEMA
from tillsight.sources import files
from tillsight.sources.csv_table import write_csv
from tillsight.sources.export_files import SPLIT_BYTES, read_splits
from tillsight.sources.export_records import (
    ACCEPTED,
    MAX_COLUMNS,
    QUARANTINED,
    validate_records,
    file_audit,
    count_inferred_types,
    detect_line_columns,
)

_RECORD_SCHEMA = f"""file_id bigint, source_file string, reason string, record string, {LINE_SCHEMA},
    extras map<string, string>, status string"""


@dataclass(frozen=True)
class Ingested:
    """The Parquet table at ``<output>/records``, partitioned into accepted and quarantined records.

    A single write produces both partitions, so each file is read and parsed only once.
    """

    spark: SparkSession
    output: str

    def exists(self) -> bool:
        return files.is_folder(self.spark, self._path())

    def lines(self) -> DataFrame:
        """Return the accepted lines with their ``file_id``. Duplicate records and resent files are retained."""
        return self._records(ACCEPTED).select("file_id", *LINE_COLUMNS)

    def lines_with_extras(
        self, columns: Collection[str], max_columns: int = MAX_COLUMNS
    ) -> DataFrame:
        """Return the given ``columns`` of the accepted lines, followed by all extra columns.

        An extra column is cast to double if all its non-missing values are decimal numbers, and is a string otherwise.
        """
        accepted_df = self._records(ACCEPTED)
        extras_df = accepted_df.select(F.explode("extras"))
        type_ranks = dict(
            sorted(
                extras_df.groupBy("key")
                .agg(F.max(infer_type_rank(F.col("value"))))
                .take(max_columns + 1)
            )
        )
        if len(type_ranks) > max_columns:
            raise ValueError(
                f"The files have over {max_columns} different extra columns"
            )
        flattened_df = accepted_df.select(
            *columns,
            *(
                F.try_element_at("extras", F.lit(name)).alias(name)
                for name in type_ranks
            ),
        )
        return flattened_df.withColumns(
            {
                name: cast_field(name, INFERRED_TYPES[max(rank, 1)])
                for name, rank in type_ranks.items()
            }
        )

    def quarantine(self) -> DataFrame:
        """Return the quarantined records with their reasons: all records from rejected files, and overlong records."""
        return self._records(QUARANTINED).select(
            "file_id", "source_file", "reason", "record"
        )

    def write(
        self,
        splits_df: DataFrame,
        batch_id: int | None = None,
        all_columns: bool = False,
    ) -> "Ingested":
        """Validate and write the records in ``splits_df``, overwriting the table or only the ``batch_id`` partition."""
        path = (
            self._path()
            if batch_id is None
            else files.join(self._path(), f"batch={batch_id}")
        )
        writer = validate_records(splits_df, all_columns).write.mode("overwrite")
        writer.option("partitionOverwriteMode", "static").partitionBy("status").parquet(
            path
        )
        return self

    def _records(self, status: str) -> DataFrame:
        return (
            self.spark.read.schema(_RECORD_SCHEMA)
            .parquet(self._path())
            .filter(F.col("status") == status)
        )

    def _path(self) -> str:
        return files.join(self.output, "records")


def ingest_csv(
    spark: SparkSession, path: str, output: str, piece_bytes: int = SPLIT_BYTES
) -> Ingested:
    """Ingest a CSV export of any size, or a folder of them, into ``output``, using each file's encoding and header."""
    return Ingested(spark, output).write(read_splits(spark, path, piece_bytes))


def ingest_for_job(
    spark: SparkSession,
    csv_folder: str,
    output: str,
    required_cols: Collection[str] = (),
) -> DataFrame:
    """Ingest a folder and return the accepted lines with only the columns found in the files, including unknown ones.

    Raises ``ValueError`` listing any essential or required columns that no file has, or if all files are rejected.
    """
    splits_df = read_splits(spark, csv_folder)
    detected_cols = detect_line_columns(splits_df)
    expected_cols = {*required_cols, *ESSENTIAL_COLUMNS}
    if missing_cols := [
        name
        for name in LINE_COLUMNS
        if name in expected_cols and name not in detected_cols
    ]:
        raise ValueError(f"Required columns are absent: {', '.join(missing_cols)}")
    if not any(detected_cols.values()):
        raise ValueError(
            f"No file in {csv_folder} has all of {', '.join(ESSENTIAL_COLUMNS)}"
        )
    ingested = Ingested(spark, output).write(splits_df, all_columns=True)
    return ingested.lines_with_extras(
        [name for name, is_accepted in detected_cols.items() if is_accepted]
    )


def audit_csv(spark: SparkSession, csv_folder: str, output: str) -> None:
    """Write the ``file_audit`` and ``column_types`` CSV reports for inspecting shop exports before ingestion."""
    splits_df = read_splits(spark, csv_folder)
    write_csv(file_audit(splits_df), files.join(output, "file_audit"))
    write_csv(count_inferred_types(splits_df), files.join(output, "column_types"))
