"""Tests for ingesting CSV exports with mixed encodings and schemas, using Python's CSV reader as the reference."""

import csv
import io
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import awkward, brute_force
from tests.support import assert_same_rows, rows
from tillsight.functions.csv_text import BOM
from tillsight.plans.ingest import ingest_csv
from tillsight.runtime import create_small_table
from tillsight.sources import export_files
from tillsight.sources.export_files import (
    deliveries_to_splits,
    write_deliveries,
    read_splits,
)
from tillsight.sources.export_records import validate_records, file_audit, decode_splits
from tillsight.sources.tables import order_files


@pytest.fixture(params=["medium", "awkward", "empty"])
def folder(request) -> str:
    return request.getfixturevalue(f"{request.param}_folder")


def read_file_contents(folder: str) -> list[tuple[int, bytes]]:
    return rows(
        pq.read_table(f"{folder}/order_files.parquet", columns=["file_id", "content"])
    )


def make_large_export(encoding: str, line_terminator: str) -> bytes:
    """Build a synthetic export in which quotes, line breaks and accented characters fall on many split boundaries."""
    buffer = io.StringIO()
    names = ("Ada", 'Bo\n"B",\nJr', "Zoë" * 30, '"')
    records = (
        [f"O{n}", "C1", names[n % 4], "Home", n / 8, n, 0.1, -n] for n in range(120)
    )
    csv.writer(buffer, lineterminator=line_terminator).writerows(
        [[], awkward.HEADER.split(","), *records]
    )
    return buffer.getvalue().rstrip().encode(encoding)


def test_write_deliveries_preserves_file_contents(spark, awkward_folder, tmp_path):
    write_deliveries(order_files(spark, awkward_folder), str(tmp_path))
    assert Counter(path.read_bytes() for path in tmp_path.iterdir()) == Counter(
        awkward.EDGE_CASE_EXPORTS
    )


def test_quarantine_lists_rejected_records_with_reasons(spark, tmp_path):
    input_dir = tmp_path / "shop exports [new]"
    (input_dir / "north").mkdir(parents=True)
    (input_dir / "empty.csv").touch()
    (input_dir / "notes.txt").write_text("not an export")
    (input_dir / "north" / "NO PROFIT.CSV").write_text(
        awkward.HEADER.removesuffix(",Profit") + "\nO1\n"
    )
    (input_dir / "long.csv").write_text(f"{awkward.HEADER}\nO2,,,,,,,,surplus\nO3\n")
    for _ in range(2):
        ingested = ingest_csv(spark, str(input_dir), str(tmp_path / "out"))
    quarantined = {
        row.source_file.split("/")[-1]: (row.reason, row.record)
        for row in ingested.quarantine().collect()
    }
    assert quarantined.pop("empty.csv")[0].startswith("file lacks Customer ID")
    assert quarantined == {
        "NO%20PROFIT.CSV": ("file lacks Profit", "O1"),
        "long.csv": ("9 fields under a header of 8", "O2,,,,,,,,surplus"),
    }
    assert rows(ingested.lines().select("order_id")) == [("O3",)]


@pytest.mark.parametrize(
    ("encoding", "line_end"), [("utf-8-sig", "\r\n"), ("latin-1", "\n")]
)
def test_large_file_is_split_across_tasks(spark, tmp_path, encoding, line_end):
    content = make_large_export(encoding, line_end)
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "all shops.csv").write_bytes(content)
    assert read_splits(spark, str(tmp_path / "in"), piece_bytes=61).count() > 100
    ingested = ingest_csv(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), piece_bytes=61
    )
    assert_same_rows(
        ingested.lines().drop("file_id"),
        brute_force.read_export(content).lines(),
        tolerance=0,
    )


def test_malformed_quotes_parse_identically_across_split_sizes(spark, tmp_path):
    # Synthetic files that are deliberately malformed.
    rng = random.Random(0)
    fragments = ('"', '"', '""', ",", ",", "\n", "\n", "\r\n", "\r", "é", '5" pipe')
    bodies = ["".join(rng.choices(fragments, k=60)) for _ in range(30)]
    bodies += [
        'O1,C1,5" pipe\n' + 'O2,C2,"two\nlines"\n' * 500,
        'O1,"never closed\n' + "O2,C2\n" * 50,
    ]
    for i, body in enumerate(bodies):
        header = ("", "\n\r\n", '"Broken\nnote",')[i % 3] + awkward.HEADER
        content = f"{header}\n{body}".encode("utf-8" if i % 5 else "latin-1")
        (tmp_path / f"{i}.csv").write_bytes(BOM * (i % 2) + content)

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    unsplit_df, *split_dfs = (
        read_splits(session, str(tmp_path), size) for size in (10**6, 9000, 1)
    )
    for split_df in split_dfs:
        assert split_df.count() > 10 * unsplit_df.count()
        assert_same_rows(
            validate_records(split_df), validate_records(unsplit_df).toArrow()
        )
    assert_same_rows(file_audit(split_dfs[-1]), file_audit(unsplit_df).toArrow())
    assert split_dfs[-1].selectExpr("max(length(content))").first()[0] < 300


def test_trailing_invalid_utf8_byte_determines_encoding_of_all_splits(spark):
    deliveries_df = create_small_table(
        spark,
        [(5, make_large_export("utf-8", "\n") + b"\n\xff")],
        "file_id bigint, content binary",
    )
    audit_df = file_audit(deliveries_to_splits(deliveries_df, piece_bytes=1000))
    assert rows(
        audit_df.select("file_id", "encoding", "record_count", "short_records")
    ) == [(5, "ISO-8859-1", 121, 1)]


def test_small_files_are_packed_up_to_split_size_per_task(spark):
    num_tasks = 4 * spark.sparkContext.defaultParallelism
    small_files_df = spark.range(0, 2 * num_tasks, 1, 2 * num_tasks).selectExpr(
        "string(id) as source_file", "binary('a') as content"
    )
    assert (
        export_files._small_file_splits(
            small_files_df, num_tasks * export_files.SPLIT_BYTES
        ).rdd.getNumPartitions()
        == num_tasks
    )


def test_small_files_with_skewed_sizes_are_balanced_across_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(export_files, "_MAX_BYTES_PER_TASK", 200_000)
    for i in range(330):
        (tmp_path / f"{i}.csv").write_bytes(b"a\n" * (50_000 if i < 30 else 5))
    original_conf = spark.conf.getAll
    splits_df = export_files.read_splits(spark, str(tmp_path))
    partition_bytes = [
        size
        for _, size in splits_df.groupBy(F.spark_partition_id())
        .agg(F.sum(F.length("content")))
        .collect()
    ]
    assert sum(partition_bytes) == 3_003_000
    assert max(partition_bytes) <= 400_000
    assert splits_df.sparkSession is spark and spark.conf.getAll == original_conf


def test_headers_are_read_without_parsing_records(spark, capsys):
    content_expr = "binary('\\na, b\\n' || id) as content"
    splits_df = spark.range(1).selectExpr(
        "'' as source_file", "id = 0 as is_utf8", content_expr
    )
    headers_df = decode_splits(splits_df).select("header")
    headers_df.explain()
    assert capsys.readouterr().out.count("regexp_extract_all") == 1
    assert headers_df.first().header == ["a", "b"]
