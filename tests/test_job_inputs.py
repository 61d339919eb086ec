"""Tests for jobs that read a folder of CSV files. All files are synthetic."""

from dataclasses import replace
from functools import partial

import pytest

from tests.awkward import HEADER
from tests.support import assert_same_rows, run_sql
from tillsight.models.ensembles import BOOSTING
from tillsight.plans.job_io import load_lines
from tillsight.plans.regression import run_regression
from tillsight.plans.sales_report import run_sales_report
from tillsight.plans.segmentation import run_segmentation
from tillsight.queries import sales_sql
from tillsight.sources.csv_table import write_csv
from tillsight.sources.tables import outlet_lines


@pytest.mark.parametrize(
    ("job", "absent"),
    [
        (
            run_sales_report,
            "order_date, ship_date, ship_mode, segment, .*, profit, year, month, shipping_days",
        ),
        (partial(run_regression, algorithm=BOOSTING), "segment, profit"),
        (run_segmentation, "segment, profit"),
    ],
    ids=["report", "model", "segments"],
)
def test_reports_required_columns_missing_from_all_files(spark, tmp_path, job, absent):
    (tmp_path / "shop.csv").write_text(
        HEADER.replace(",Segment", "").removesuffix(",Profit") + "\nO1\n"
    )
    with pytest.raises(ValueError, match=f"absent: {absent}$"):
        job(spark, str(tmp_path), str(tmp_path / "out"))


def test_raises_when_all_files_are_rejected(spark, tmp_path):
    for column in ("Sales", "Profit"):
        (tmp_path / f"{column}.csv").write_text(
            HEADER.replace(f",{column}", "") + "\nO1\n"
        )
    with pytest.raises(ValueError, match="No file"):
        load_lines(spark, str(tmp_path))


def test_extra_columns_are_kept_with_types_inferred_from_accepted_files(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text(f" Net Weight ,Till No.,{HEADER}\n2,7\nNA,8\n")
    (tmp_path / "b.csv").write_text(f"Till No.,{HEADER}\nmain\n")
    (tmp_path / "rejected.csv").write_text("Net Weight,Year,Colour\nheavy,2023,red\n")
    lines = load_lines(spark, str(tmp_path)).toArrow()
    assert lines.column_names[8:] == ["net_weight", "till_no."]
    assert_same_rows(lines.select([8, 9]), [(2.0, "7"), (None, "8"), (None, "main")])


def test_report_from_csv_export_matches_report_from_parquet(spark, lines, tmp_path):
    # CSV cannot distinguish empty strings from nulls.
    lines.replace("", None).write.parquet(str(tmp_path / "order_lines.parquet"))
    write_csv(lines, str(tmp_path / "export"))
    digest = run_sales_report(spark, str(tmp_path / "export"), str(tmp_path / "report"))
    assert_same_rows(digest, run_sql(sales_sql.REPORT_DIGEST, tmp_path))


def test_model_on_outlet_export_uses_outlet_specific_columns(
    spark, small_folder, tmp_path
):
    write_csv(outlet_lines(spark, small_folder), str(tmp_path / "export"))
    result = run_regression(
        spark,
        str(tmp_path / "export"),
        str(tmp_path / "model"),
        replace(BOOSTING, trees=1),
    )
    encoder = result.model.preparation.encoder
    assert "weight_kg" in encoder.fills.medians
    assert "city" in encoder.categories
