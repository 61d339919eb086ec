"""The sales report job: output tables, input sources and error handling."""

import pytest

from tests.support import assert_same_rows, make_lines, read_output, rows, run_sql
from tillsight.plans.job_io import load_lines
from tillsight.plans.sales_report import run_sales_report
from tillsight.queries import quality_sql, sales_sql
from tillsight.reports import summaries
from tillsight.sources.csv_table import read_written_csv

EXPECTED_REPORT_SQL = {
    "column_profile": quality_sql.COLUMN_PROFILE,
    "quality_summary": quality_sql.QUALITY_SUMMARY,
    "describe_measures": quality_sql.MEASURE_STATISTICS,
    "correlation_matrix": quality_sql.CORRELATION_MATRIX,
    "shipping_days_histogram": quality_sql.SHIPPING_DAYS_HISTOGRAM,
    "discount_profit_density": quality_sql.DISCOUNT_PROFIT_DENSITY,
    "digest": sales_sql.REPORT_DIGEST,
    "overview_kpis": sales_sql.OVERVIEW_KPIS,
    "overview_text": sales_sql.FORMATTED_KPIS,
    "yearly_summary": sales_sql.YEARLY_SUMMARY,
    "monthly_summary": sales_sql.MONTHLY_SUMMARY,
    "region_summary": sales_sql.REGION_SUMMARY,
    "state_summary": sales_sql.STATE_SUMMARY,
    "category_summary": sales_sql.CATEGORY_SUMMARY,
    "subcategory_summary": sales_sql.SUBCATEGORY_SUMMARY,
    "segment_summary": sales_sql.SEGMENT_SUMMARY,
    "discount_level_summary": sales_sql.DISCOUNT_LEVEL_SUMMARY,
    "discount_band_summary": sales_sql.DISCOUNT_BAND_SUMMARY,
    "ship_mode_summary": sales_sql.SHIP_MODE_SUMMARY,
    "headlines": sales_sql.KEY_FINDINGS,
}
RANKING_SQL_BY_COLUMN = {
    "state_province": sales_sql.STATE_RANKINGS,
    "sub_category": sales_sql.SUBCATEGORY_RANKINGS,
    "product_name": sales_sql.PRODUCT_RANKINGS,
    "customer_name": sales_sql.CUSTOMER_RANKINGS,
}


@pytest.fixture(scope="module")
def report(spark, small_folder, tmp_path_factory) -> str:
    """Return the output directory of a report that overwrote a previous run."""
    output_dir = str(tmp_path_factory.mktemp("report"))
    run_sales_report(spark, make_lines(spark, {}), output_dir)
    run_sales_report(spark, f"{small_folder}/order_lines.parquet", output_dir)
    return output_dir


@pytest.mark.parametrize("name", EXPECTED_REPORT_SQL)
def test_output_table_matches_reference_sql(spark, small_folder, report, name):
    expected = run_sql(EXPECTED_REPORT_SQL[name], small_folder)
    actual_df = read_written_csv(
        spark, f"{report}/{name}", spark.createDataFrame(expected).schema
    )
    assert list(read_output(report, name).columns) == expected.column_names
    assert_same_rows(
        actual_df,
        [[None if value == "" else value for value in row] for row in rows(expected)],
    )


def test_preview_and_date_audit_use_parsed_dates(report, lines):
    audit = read_output(report, "date_audit")
    assert set(audit.valid_count + audit.invalid_count) == {lines.count()}
    assert (
        read_output(report, "preview")
        .order_date.str.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d")
        .sum()
        == 5
    )


def test_report_scans_input_at_most_ten_times(spark, lines, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    run_sales_report(spark, lines.mapInArrow(count_rows, lines.schema), str(tmp_path))
    assert rows_read.value <= 10 * lines.count()


def test_missing_columns_raise_before_writing_output(spark, lines, tmp_path):
    with pytest.raises(ValueError, match="region, profit"):
        run_sales_report(spark, lines.drop("profit", "region"), str(tmp_path))
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("summary", "key", "descending"),
    [
        (summaries.yearly_summary, "year", False),
        (summaries.monthly_summary, "year_month", False),
        (summaries.region_summary, "sales", True),
        (summaries.state_summary, "sales", True),
        (summaries.subcategory_summary, "sales", True),
        (summaries.segment_summary, "sales", True),
        (summaries.discount_level_summary, "discount", False),
        (summaries.ship_mode_summary, "avg_shipping_days", False),
    ],
)
def test_summaries_are_sorted(lines, summary, key, descending):
    values = [row[key] for row in summary(lines).collect()]
    assert values == sorted(values, reverse=descending)


def test_load_lines_preserves_extra_columns_of_single_csv(spark, tmp_path):
    (tmp_path / "lines.csv").write_bytes(
        b" Postal Code,Quantity,Country/Region,Weight\n007,3.0,Cura\xe7ao,1.5\n"
    )
    loaded_df = load_lines(spark, str(tmp_path / "lines.csv"))
    assert loaded_df.columns == ["postal_code", "quantity", "country_region", "weight"]
    assert rows(loaded_df) == [("007", 3, "Curaçao", 1.5)]


def test_load_lines_reads_from_catalog(spark):
    make_lines(spark, {}, {}).createOrReplaceTempView("todays_lines")
    assert load_lines(spark, "todays_lines").count() == 2
    with pytest.raises(ValueError, match="no_such_lines"):
        load_lines(spark, "no_such_lines")
