"""Writers for tables, CSV folders and text reports. All of them overwrite existing output."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadledger.functions.text import empty_to_null, strip_edges

# RFC 4180: a quote inside a value is doubled, and a backslash is an ordinary character.
_STANDARD_CSV = {"header": True, "escape": '"', "lineSep": "\n"}


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path``, including all partitions, and read it back."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_lines(lines: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with a single-column DataFrame as UTF-8 text, one line per row, and read it back."""
    lines.write.mode("overwrite").text(path)
    return lines.sparkSession.read.text(path, lineSep="\n").toDF(*lines.columns)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with CSV files, each with a header and all values quoted to handle free text safely.

    Strings are trimmed, and empty strings are written as null. ``single_file`` sends every row through one task, so use
    it only for tables small enough for one machine to write.
    """
    cleaned_columns = {
        name: empty_to_null(strip_edges(df[name]))
        for name, dtype in df.dtypes
        if dtype == "string"
    }
    output_df = df.withColumns(cleaned_columns)
    if single_file:
        output_df = output_df.repartition(1)
    output_df.write.mode("overwrite").csv(path, quoteAll=True, **_STANDARD_CSV)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read files written by ``write_csv``. Without a schema, all columns are strings named from the header."""
    return spark.read.csv(
        path, schema=schema, multiLine=True, enforceSchema=False, **_STANDARD_CSV
    )


def write_report_csv(
    df: DataFrame, path: str, headers: dict[str, str], order_by: Sequence[Column | str]
) -> None:
    """Overwrite the folder at ``path`` with a single human-readable CSV file. Intended for small, ranked reports.

    ``headers`` maps output columns to display names. Rows are sorted first, so ``order_by`` may use other columns.
    """
    report_df = (
        df.repartition(1)
        .sortWithinPartitions(*order_by)
        .select(*headers)
        .toDF(*headers.values())
    )
    report_df.write.mode("overwrite").csv(path, header=True, emptyValue="")
