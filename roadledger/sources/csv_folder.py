"""Read and write a dataset as a folder of five CSV tables with fixed names, each a file or a folder of files."""

import re
from collections.abc import Callable
from functools import partial, reduce
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.concurrency import run_concurrently
from roadledger.functions.csv_text import is_blank
from roadledger.functions.text import empty_to_null, replace_line_breaks
from roadledger.schemas import RECORD_TABLES, RecordTable
from roadledger.sources import files
from roadledger.sources.sinks import write_table
from roadledger.sources.tables import CrashRecords, table_path

_T = TypeVar("_T")


class InvalidInputError(ValueError):
    """Raised when an input folder is missing a file or column that the reports need."""


def load_csv_folder(
    spark: SparkSession, folder: str, **csv_options: str | bool
) -> CrashRecords:
    """Load the five tables in ``folder`` for reporting, dropping exact duplicates from units."""
    return read_csv_folder(spark, folder, **csv_options).without_unit_copies()


def read_csv_folder(
    spark: SparkSession, folder: str, **csv_options: str | bool
) -> CrashRecords:
    """Read the five tables in ``folder`` without filtering or deduplication.

    All columns are strings. Names come from each file's header, lowercased and with dots replaced by underscores.
    ``NA`` is not treated as null. ``csv_options`` are passed to Spark's CSV reader. Raises ``InvalidInputError``
    listing every missing file or column. Multi-file tables need an extra scan for headers, which
    ``read_with_header_fallback`` usually avoids.
    """
    return _read_and_validate(
        spark, folder, partial(_read_by_header, spark, csv_options=csv_options)
    )


def read_with_header_fallback(
    spark: SparkSession,
    folder: str,
    consume: Callable[[CrashRecords], _T],
    **csv_options: str | bool,
) -> _T:
    """Apply ``consume`` to the tables in ``folder``, skipping the header scan if each table's files share a header.

    Spark validates each file's header on read. On a mismatch, ``consume`` is retried with ``read_csv_folder``, which
    groups files by header. It must therefore read all five tables before returning, and write only scratch tables.
    """

    def read_with_shared_header(path: str) -> list[DataFrame]:
        return [
            _read_files(
                spark,
                [path],
                {**csv_options, "enforceSchema": False, "ignoreCorruptFiles": False},
            )
        ]

    try:
        return consume(_read_and_validate(spark, folder, read_with_shared_header))
    except (InvalidInputError, Py4JJavaError, PySparkException) as error:
        if not isinstance(error, InvalidInputError) and "FAILED_READ_FILE" not in str(
            error
        ):
            raise
    return consume(read_csv_folder(spark, folder, **csv_options))


def _read_and_validate(
    spark: SparkSession, folder: str, read: Callable[[str], list[DataFrame]]
) -> CrashRecords:
    paths = [files.join(folder, table.file_name) for table in RECORD_TABLES]
    missing_files = [
        table.file_name
        for table, path in zip(RECORD_TABLES, paths)
        if not files.exists(spark, path)
    ]
    if missing_files:
        raise InvalidInputError(f"{folder} lacks {', '.join(missing_files)}")

    dfs_per_table = run_concurrently(spark, (partial(read, path) for path in paths))
    errors = []
    for table, dfs in zip(RECORD_TABLES, dfs_per_table):
        missing_columns = [
            name
            for name in table.required
            if not dfs or any(name not in df.columns for df in dfs)
        ]
        if missing_columns:
            errors.append(
                f"{table.file_name} lacks {', '.join(missing_columns).upper()}"
            )
    if errors:
        raise InvalidInputError(f"In {folder}, {'; '.join(errors)}")
    return CrashRecords(
        *(
            reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
            for dfs in dfs_per_table
        )
    )


def import_csv_folder(
    spark: SparkSession, folder: str, data_dir: str, **csv_options: str | bool
) -> None:
    """Convert the five tables in ``folder`` to the Parquet tables that the jobs read, keeping every row.

    Timestamps are parsed, with invalid values set to null. Missing optional columns are filled with null, and extra
    columns are preserved.
    """

    def import_table(table: RecordTable, df: DataFrame) -> None:
        typed_columns = {
            field.name: (
                df[field.name] if field.name in df.columns else F.lit(None)
            ).try_cast(field.dataType)
            for field in table.schema
        }
        write_table(df.withColumns(typed_columns), table_path(data_dir, table))

    records = read_csv_folder(spark, folder, **csv_options)
    run_concurrently(
        spark, (partial(import_table, table, df) for table, df in records.items())
    )


def write_csv_folder(records: CrashRecords, folder: str) -> None:
    """Write the five tables to ``folder`` with uppercase headers, overwriting existing files.

    Line breaks are replaced with spaces to keep each record on one line and the files splittable. Empty strings are
    written as null. Everything else is preserved, including leading and trailing whitespace.
    """

    def write(df: DataFrame, path: str) -> None:
        columns = (
            empty_to_null(replace_line_breaks(df[name].cast("string"))).alias(
                name.upper()
            )
            for name in df.columns
        )
        writer = df.select(*columns).write.mode("overwrite")
        writer.csv(
            path,
            header=True,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )

    writes = (
        partial(write, df, files.join(folder, table.file_name))
        for table, df in records.items()
    )
    run_concurrently(records.units.sparkSession, writes)


def _read_by_header(
    spark: SparkSession, path: str, csv_options: dict
) -> list[DataFrame]:
    """Return one DataFrame per distinct header among the files at ``path``.

    When reading multiple files, Spark takes column names from one file's header and maps the others by position.
    """
    lines = spark.read.text(path)
    groups = [[path]] if len(lines.inputFiles()) == 1 else _files_by_header(lines)
    return [_read_files(spark, group, csv_options) for group in groups]


def _read_files(spark: SparkSession, paths: list[str], csv_options: dict) -> DataFrame:
    df = spark.read.options(**csv_options).csv(paths, header=True)
    return df.toDF(*(re.sub("[.`]", "_", name.lower()) for name in df.columns))


def _files_by_header(lines: DataFrame) -> list[list[str]]:
    """Group the non-empty source files of ``lines`` by their first non-blank line."""
    # A valid header must contain crash_id, so discard the text of all other lines early.
    line = F.col("value")
    header = F.when(line.contains("_") & line.rlike("(?i)crash_id"), line)
    groups = (
        lines.where((F.col("_metadata.file_block_start") == 0) & ~is_blank(line))
        .select(
            "_metadata.file_path",
            header.alias("header"),
            F.monotonically_increasing_id().alias("place"),
        )
        .groupBy("file_path", "header")
        .agg(F.min("place").alias("place"))
        .groupBy("file_path")
        .agg(F.min_by("header", "place").alias("header"))
        .groupBy("header")
        .agg(F.collect_list("file_path").alias("uris"))
    )
    return sorted(
        sorted(files.escape_glob_path(uri) for uri in group["uris"])
        for group in groups.collect()
    )
