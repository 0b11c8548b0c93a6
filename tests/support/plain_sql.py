"""Helpers for comparing a job's result with its reference SQL run in DuckDB."""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        conn.read_parquet(
            str(path / "**" / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return conn


def run_sql(data_dir: str | Path, sql: str) -> list[tuple]:
    with connect(data_dir) as conn:
        return conn.sql(sql).fetchall()


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared to 12 significant digits."""

    def to_multiset(rows: Iterable[Sequence]) -> Counter:
        return Counter(
            tuple(
                (
                    f"{value:.12g}"
                    if isinstance(value, float) and math.isfinite(value)
                    else value
                )
                for value in row
            )
            for row in rows
        )

    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    unexpected = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert not unexpected and not missing, (
        f"{unexpected.total()} unexpected rows, such as {list(unexpected)[:3]}; "
        f"{missing.total()} missing rows, such as {list(missing)[:3]}"
    )


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that ``result_df`` has the columns, types and rows that ``sql`` returns on the same tables."""
    with connect(data_dir) as conn:
        relation = conn.sql(sql)
        types = [_SPARK_TYPES[str(duckdb_type)] for duckdb_type in relation.types]
        assert result_df.dtypes == list(
            zip(relation.columns, types)
        ), f"{result_df.dtypes} != {relation.columns}, {types}"
        assert_same_rows(result_df.collect(), relation.fetchall())
