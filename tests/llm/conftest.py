"""Corpus test data folders: one with edge-case rows and one with empty tables."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest


def _write(folder: Path, schema_folder: str, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        schema = pq.read_schema(f"{schema_folder}/{name}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)
