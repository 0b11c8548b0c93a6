"""Readers for the Parquet tables that most jobs use as input."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadledger.concurrency import run_concurrently
from roadledger.schemas import RECORD_TABLES, RecordTable, Table
from roadledger.sources import files


def table_path(data_dir: str, table: Table) -> str:
    return files.join(data_dir, f"{table.name}.parquet")


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a folder of files.

    The schema is inferred from the files, because columns that no job references still affect deduplication.
    """
    return spark.read.parquet(table_path(data_dir, table))


def with_stored_schema(spark: SparkSession, data_dir: str, table: Table) -> Table:
    """Return ``table`` extended with any extra columns in its files, for streams that compare entire rows."""
    extra_fields = [
        field
        for field in read_table(spark, data_dir, table).schema
        if field.name.lower() not in table.columns
    ]
    return Table(table.name, StructType([*table.schema, *extra_fields]))


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return run_concurrently(
        spark, (partial(read_table, spark, data_dir, table) for table in tables)
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so that tasks reading it need no Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@dataclass(frozen=True)
class CrashRecords:
    """The five record tables of one dataset, in the order of ``RECORD_TABLES``."""

    persons: DataFrame
    units: DataFrame
    damages: DataFrame
    restrictions: DataFrame
    charges: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "CrashRecords":
        """Read the stored tables without deduplication."""
        return cls(*read_tables(spark, data_dir, *RECORD_TABLES))

    def items(self) -> Iterator[tuple[RecordTable, DataFrame]]:
        return ((table, getattr(self, table.name)) for table in RECORD_TABLES)

    def without_unit_copies(self) -> "CrashRecords":
        """Return a copy with exact duplicates dropped from units. The other tables keep their duplicates."""
        return replace(self, units=self.units.distinct())
