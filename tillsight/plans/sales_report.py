"""Sales report job: data quality, plus sales by time, geography, product, customer, discount and shipping."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import profiling
from tillsight.operators.columns import union_by_name
from tillsight.operators.dates import coerce_dates
from tillsight.operators.ranking import preview
from tillsight.plans.ingest import ingest_csv
from tillsight.plans.job_io import LineSource, load_lines, write_tables
from tillsight.reports import summaries
from tillsight.reports.digest import DIGEST_MEASURES, NAME_SECTIONS, SECTIONS, digest
from tillsight.reports.profile import profile_tables
from tillsight.reports.rankings import TOP_LISTS, headlines, listed_members, top_list
from tillsight.reports.totals import (
    Rollup,
    add_distinct_counts,
    customer_and_product_totals,
    sums_by_groupings,
)
from tillsight.runtime import materialize_small, materialize, run_concurrently
from tillsight.schema import DATE_COLUMNS, LINE_COLUMNS
from tillsight.sources import files

REQUIRED_COLUMNS = tuple(
    name for name in LINE_COLUMNS if name not in ("row_id", "postal_code")
)
PREVIEW_ROWS = 5

# Measures required by the summaries and the digest for each low-cardinality grouping set.
_GROUPINGS = {
    **dict.fromkeys(SECTIONS.values(), (*DIGEST_MEASURES, "quantity")),
    (): summaries.OVERVIEW_MEASURES,
    ("region",): (*DIGEST_MEASURES, "quantity", "customers"),
    ("segment",): (*DIGEST_MEASURES, "quantity", "customers"),
    ("ship_mode",): (*DIGEST_MEASURES, "shipping_days", "shipping_lines"),
    ("band_number",): (*DIGEST_MEASURES, "profit_lines"),
    ("discount",): ("sales", "profit", "profit_lines"),
}
_SUMMARY_BUILDERS = (
    summaries.overview_kpis,
    summaries.overview_text,
    summaries.yearly_summary,
    summaries.monthly_summary,
    summaries.region_summary,
    summaries.state_summary,
    summaries.category_summary,
    summaries.subcategory_summary,
    summaries.segment_summary,
    summaries.discount_level_summary,
    summaries.discount_band_summary,
    summaries.ship_mode_summary,
    headlines,
)


def run_sales_report(spark: SparkSession, source: LineSource, output: str) -> DataFrame:
    """Write all report tables to ``output`` as CSV, overwriting any previous run, and return the digest.

    Raises ``ValueError`` listing all missing required columns. See ``load_lines`` for ``source``.
    """
    lines = load_lines(spark, source, output, REQUIRED_COLUMNS)
    writers = (_write_totals, _write_profile, _write_quality)
    digest_df, *_ = run_concurrently(
        spark, [partial(writer, lines, output) for writer in writers]
    )
    return digest_df


def run_export_report(spark: SparkSession, csv_folder: str, output: str) -> DataFrame:
    """Run the sales report on the rows accepted by ``ingest_csv``. Missing columns become null instead of raising."""
    lines = (
        ingest_csv(spark, csv_folder, files.join(output, "ingested"))
        .lines()
        .drop("file_id")
    )
    return run_sales_report(spark, lines, output)


def _write_quality(lines: DataFrame, output: str) -> None:
    tables = {
        "quality_summary": partial(profiling.quality_by_stage, lines, DATE_COLUMNS),
        "preview": lambda: coerce_dates(
            preview(lines, PREVIEW_ROWS, lines.columns[:1]), DATE_COLUMNS
        ),
    }
    write_tables(lines.sparkSession, output, tables)


def _write_profile(lines: DataFrame, output: str) -> None:
    tables = profile_tables(lines)
    write_tables(
        lines.sparkSession, output, {name: partial(tables.get, name) for name in tables}
    )


def _write_totals(lines: DataFrame, output: str) -> DataFrame:
    rollup = _build_rollup(lines)
    digest_df = digest(rollup)
    tables = {
        "digest": lambda: digest_df,
        **{builder.__name__: partial(builder, rollup) for builder in _SUMMARY_BUILDERS},
        **{
            name: partial(top_list, rollup, ranking)
            for name, ranking in TOP_LISTS.items()
        },
    }
    write_tables(lines.sparkSession, output, tables)
    return digest_df


def _build_rollup(lines: DataFrame) -> Rollup:
    """Precompute all aggregates for the summary tables so that none of them rescans the order lines.

    Product and customer names are high-cardinality, so only those in a top-N list are retained.
    """
    name_totals = materialize(customer_and_product_totals(lines), "named")
    top_n_totals = run_concurrently(
        lines.sparkSession,
        [partial(listed_members, name_totals, name) for name in NAME_SECTIONS],
    )
    aggregates = [sums_by_groupings(lines, _GROUPINGS), *top_n_totals]
    groupings = _GROUPINGS | {(name,): DIGEST_MEASURES for name in NAME_SECTIONS}
    sources = {"customers": name_totals, "products": name_totals}
    return add_distinct_counts(
        materialize_small(union_by_name(aggregates), "sums"), lines, groupings, sources
    ).computed()
