"""DataFrame helpers shared by the operators, such as isolating a caller's columns from internal ones."""

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger.sources.scratch import StagedTable

ROW_COLUMN = "row"


def pack(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest all columns of ``df`` in a single ``row`` struct and add the working columns alongside it."""
    return df.select(
        F.struct("*").alias(ROW_COLUMN),
        *(column.alias(name) for name, column in working_cols.items()),
    )


def unpack(df: DataFrame, extra_cols: Mapping[str, Column] | None = None) -> DataFrame:
    """Expand the ``row`` struct into columns. ``extra_cols`` are appended, or replace columns with the same name."""
    row = F.col(ROW_COLUMN)
    for name, column in (extra_cols or {}).items():
        row = row.withField(name, column)
    return df.select(row.alias(ROW_COLUMN)).select(f"{ROW_COLUMN}.*")


def columns(*names: str, within: str | None = None) -> dict[str, Column]:
    """Map each name to its column, or to its field in the struct ``within``, for use with ``unpack``."""
    return {name: F.col(within)[name] if within else F.col(name) for name in names}


def document_key(id_col: str, text_col: str) -> Column:
    """Build a non-null join key that distinguishes different texts with the same id."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bounded_sample(staged: StagedTable, id_col: str, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by id hash. A map-side filter keeps the shuffle to roughly that many rows."""
    id_hash = F.shiftrightunsigned(F.xxhash64(id_col), 11)
    candidates = staged.table.where(
        id_hash < (1.1 * max_rows + 100) / max(staged.rows, 1) * 2**53
    )
    return candidates.orderBy(id_hash, *staged.table.columns).limit(max_rows)
