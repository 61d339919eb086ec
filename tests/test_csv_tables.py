"""Tests for reading and writing single CSV tables. All file contents are synthetic."""

import csv
import math
from pathlib import Path

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from tests.support import assert_same_rows, numbers, rows
from tillsight.runtime import create_scratch_folder, create_small_table
from tillsight.sources.csv_table import (
    read_csv,
    read_csv_fallback,
    read_written_csv,
    write_csv,
)


def write_csv_file(folder: Path, content: bytes) -> str:
    (folder / "table.csv").write_bytes(content)
    return str(folder / "table.csv")


def test_read_csv_handles_quotes_line_breaks_and_bom(spark, tmp_path):
    df = read_csv(
        spark,
        write_csv_file(
            tmp_path, b'\xef\xbb\xbfa,b\r\n"5"" x, y",1\r\n"two\nlines\\",2\r\n'
        ),
    )
    assert df.dtypes == [("a", "string"), ("b", "bigint")]
    assert rows(df) == [('5" x, y', 1), ("two\nlines\\", 2)]


def test_types_are_inferred_from_all_values_unless_specified(spark, tmp_path):
    path = write_csv_file(
        tmp_path, b"whole,gap,mixed, code\n1,NA,1,007\n-2,3,tbd,010\n"
    )
    assert rows(read_csv(spark, path, {"code": "string"})) == [
        (1, None, "1", "007"),
        (-2, 3.0, "tbd", "010"),
    ]


@pytest.mark.parametrize("encoding", ["UTF-8", "ISO-8859-1"])
def test_detects_encoding_from_file_contents(spark, tmp_path, encoding):
    df, detected_encoding = read_csv_fallback(
        spark, write_csv_file(tmp_path, "a,b\ntea,x\ncafé,NA\n".encode(encoding))
    )
    assert (detected_encoding, rows(df)) == (encoding, [("tea", "x"), ("café", None)])


def test_missing_file_error_includes_path(spark, tmp_path):
    with pytest.raises(ValueError, match="nowhere.csv"):
        read_csv_fallback(spark, str(tmp_path / "nowhere.csv"))


@given(
    st.lists(st.tuples(st.text(' ,"\\\n\t#aNé\U0001f6d2'), st.floats()), min_size=10)
)
@example(
    [
        ("NA", 0.1),
        ("", math.nan),
        (" 007 ", 5e-324),
        ('""', -0.0),
        ("#", math.inf),
        ('\\"', 1 / 3),
    ]
)
def test_csv_round_trip(spark, values):
    df = create_small_table(
        spark,
        ((*row, n) for n, row in enumerate(values)),
        "text string, x double, n int",
    )
    path = create_scratch_folder(spark, "csv")
    write_csv(df, path)
    expected = [
        (text or None, None if math.isnan(x) else x, n)
        for n, (text, x) in enumerate(values)
    ]
    assert_same_rows(read_written_csv(spark, path, df.schema), expected, tolerance=0)


def test_export_is_readable_by_standard_csv_reader(spark, tmp_path):
    write_csv(
        create_small_table(spark, [('5" x,\ny\\', None)], "a string, b double"),
        str(tmp_path / "out"),
    )
    (part_file,) = (tmp_path / "out").glob("*.csv")
    with part_file.open(newline="", encoding="utf-8") as file:
        assert list(csv.reader(file)) == [["a", "b"], ['5" x,\ny\\', ""]]


def test_write_csv_overwrites_existing_output(spark, tmp_path):
    for values in ([1, 2], [3]):
        write_csv(numbers(spark, values), str(tmp_path / "out"))
    assert rows(read_written_csv(spark, str(tmp_path / "out"), "x double")) == [(3.0,)]
