"""Clean and publish order lines: deduplicate rows, parse dates and recompute the calendar columns."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.columns import all_not_null, column
from tillsight.functions.dates import elapsed_days, parse_timestamp
from tillsight.operators.columns import missing_as_null
from tillsight.operators.dates import coerce_dates
from tillsight.operators.joins import LookupTable
from tillsight.plans.job_io import LineSource, load_lines
from tillsight.runtime import materialize, run_concurrently, create_small_table
from tillsight.schema import DATE_COLUMNS
from tillsight.sources import files
from tillsight.sources.csv_table import write_csv


@dataclass(frozen=True)
class CleaningResult:
    """The output tables and three row counts that sum to the input row count."""

    lines: DataFrame
    quarantine: DataFrame
    kept: int
    quarantined: int
    collapsed: int


def clean_order_lines(
    spark: SparkSession, source: LineSource, output: str
) -> CleaningResult:
    """Write ``lines`` (partitioned by year and month), ``quarantine`` and ``counts`` to ``output``.

    Exact duplicates are removed; rows that share only a ``row_id`` are all kept. Rows with an unparseable date
    are quarantined with their original values, and the invalid columns are listed in ``unreadable_columns``.
    """
    lines = load_lines(spark, source, output, DATE_COLUMNS)
    deduped_df = _deduplicate(missing_as_null(lines))

    calendar_exprs = {
        "year": F.year("order_date").cast("bigint"),
        "month": F.month("order_date").cast("bigint"),
        "shipping_days": elapsed_days(*DATE_COLUMNS),
    }
    valid_df = (
        coerce_dates(deduped_df, DATE_COLUMNS)
        .filter(all_not_null(DATE_COLUMNS))
        .withColumns(calendar_exprs)
    )
    invalid_cols = F.concat_ws(
        ",", *(F.when(parse_timestamp(name).isNull(), name) for name in DATE_COLUMNS)
    )
    invalid_df = deduped_df.withColumn("unreadable_columns", invalid_cols).filter(
        F.col("unreadable_columns") != ""
    )

    def publish(
        df: DataFrame, name: str, *partition_cols: str
    ) -> tuple[DataFrame, int]:
        path = files.join(output, name)
        writer = (
            df.hint("rebalance", *partition_cols)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
        )
        writer.partitionBy(*partition_cols).parquet(path)
        written_df = (
            spark.read.schema(df.schema).parquet(path).select(*map(column, df.columns))
        )
        return written_df, written_df.count()

    (cleaned_df, valid_count), (quarantine_df, invalid_count), input_count = (
        run_concurrently(
            spark,
            [
                lambda: publish(valid_df, "lines", "year", "month"),
                lambda: publish(invalid_df, "quarantine"),
                lines.count,
            ],
        )
    )
    counts = (valid_count, invalid_count, input_count - valid_count - invalid_count)
    counts_df = create_small_table(
        spark, [counts], "kept bigint, quarantined bigint, collapsed bigint"
    )
    write_csv(counts_df, files.join(output, "counts"))
    return CleaningResult(cleaned_df, quarantine_df, *counts)


def _deduplicate(lines: DataFrame) -> DataFrame:
    """Drop exact duplicates like ``distinct``, but only hold in memory and fully compare rows that share a hash."""
    hashed_df = lines.withColumn("_hash", F.xxhash64(*map(column, lines.columns)))
    hash_counts_df = hashed_df.groupBy("_hash").count()
    duplicate_hashes = LookupTable(
        materialize(
            hash_counts_df.filter(F.col("count") > 1).select("_hash"), "repeated"
        ),
        ["_hash"],
    )
    deduped_df = materialize(
        duplicate_hashes.matching(hashed_df).distinct(), "collapsed"
    )
    return duplicate_hashes.others(hashed_df).unionByName(deduped_df).drop("_hash")
