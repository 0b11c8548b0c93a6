"""Helpers for building small test tables. Rows are dicts, and omitted columns default to null."""

from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from roadledger.schemas import CSV_LINES, RECORD_TABLES, Table

# Daylight saving time starts on this date in the test session's time zone (02:00 jumps to 03:00).
START = datetime(2022, 3, 13)


def timestamp_at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def vin(number: int) -> str:
    """Return a synthetic full-length VIN. VINs for different numbers differ in at least two positions."""
    return f"V{number:08d}{number:08d}"


def _to_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    rows = list(rows)
    assert {name for row in rows for name in row} <= set(table.columns)
    return pa.Table.from_pylist(rows, to_arrow_schema(table.schema))


def make_df(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(table, rows), table.schema)


def write_file(path: Path, table: Table, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), path)


def write_tables(data_dir: Path, **rows: Iterable[dict]) -> str:
    """Write all six tables to ``data_dir``. Omitted tables are written empty."""
    for table in (*RECORD_TABLES, CSV_LINES):
        write_file(data_dir / f"{table.name}.parquet", table, rows.pop(table.name, ()))
    assert not rows
    return str(data_dir)


def write_part(
    data_dir: Path, tables: dict[str, list[dict]], part: int, parts: int = 3
) -> str:
    """Write one part file to each table's directory. A delivery is never split across files."""
    for table in (*RECORD_TABLES, CSV_LINES):
        indexed_rows = enumerate(tables.get(table.name, ()))
        rows = [
            row
            for index, row in indexed_rows
            if row.get("delivery_id", index) % parts == part
        ]
        write_file(
            data_dir / f"{table.name}.parquet" / f"part-{part}.parquet", table, rows
        )
    return str(data_dir)


def make_delivery_rows(delivery_id: int, texts: dict[str, list[str]]) -> list[dict]:
    """Build the ``csv_lines`` rows for one delivery from a mapping of file names to lines."""
    return [
        {
            "delivery_id": delivery_id,
            "file_name": file_name,
            "line_no": line_no,
            "line_text": line,
        }
        for file_name, lines in texts.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def header_only_files() -> dict[str, list[str]]:
    """Return the five files of a valid delivery with headers but no records."""
    return {
        table.file_name: [",".join(table.required).upper()] for table in RECORD_TABLES
    }
