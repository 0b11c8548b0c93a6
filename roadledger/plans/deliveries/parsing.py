"""Distributed parsing of many CSV files, each according to its own header.

Files are never collected into a single task. Each header is found by aggregation and joined back to the file's lines,
which are then parsed in parallel across partitions.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadledger.catalog import job
from roadledger.functions.csv_text import header_names, is_blank, split_fields
from roadledger.functions.text import empty_to_null
from roadledger.operators.joins import Lookup
from roadledger.schemas import CSV_LINES, RECORD_TABLES, UNITS, RecordTable
from roadledger.sources.tables import read_table

FILE_KEY = ("delivery_id", "file_name")
QUARANTINE_COLUMNS = (*FILE_KEY, "line_no", "line_text")

OK = "ok"
SHORT = "short"
LONG = "long"
BAD_QUOTES = "bad_quotes"


def is_table_file(*tables: RecordTable) -> Column:
    return F.col("file_name").isin([table.file_name for table in tables])


def required_column_names() -> Column:
    """Return the sorted, upper-case required column names for the row's file, or null for an unexpected file."""
    names = F.lit(None)
    for table in RECORD_TABLES:
        names = F.when(
            is_table_file(table),
            ",".join(sorted(name.upper() for name in table.required)),
        ).otherwise(names)
    return F.split(names, ",")


@dataclass(frozen=True)
class DeliveredFiles:
    """Raw CSV lines and a lookup table with one header row per file.

    The header is the first non-blank line. ``header_no`` is its line number and ``names`` holds its column names.
    Both are null for a blank file, and ``names`` is also null if the header has malformed quoting. ``accepted`` is
    true if the file's delivery contains all five files, each with its required columns.
    """

    lines: DataFrame
    headers: Lookup

    @classmethod
    def of(cls, lines: DataFrame, skip: DataFrame | None = None) -> "DeliveredFiles":
        """Extract the file headers from ``lines``, excluding deliveries whose ids are in ``skip``."""
        header_line = F.min(
            F.when(~is_blank(F.col("line_text")), F.struct("line_no", "line_text"))
        )
        has_required_columns = (
            F.array_size(F.array_except(required_column_names(), "names")) == 0
        )
        valid_file_count = F.count_if(has_required_columns).over(
            Window.partitionBy("delivery_id")
        )
        headers = (
            lines.groupBy(*FILE_KEY)
            .agg(header_line.alias("first"))
            .withColumns(
                {
                    "header_no": F.col("first.line_no"),
                    "names": header_names(F.col("first.line_text")),
                }
            )
            .select(
                *FILE_KEY,
                "header_no",
                "names",
                (valid_file_count == len(RECORD_TABLES)).alias("accepted")
            )
        )
        return cls(
            lines,
            Lookup.of(
                headers
                if skip is None
                else headers.join(skip, "delivery_id", "left_anti")
            ),
        )

    def accepted(self) -> "DeliveredFiles":
        return replace(self, headers=self.headers.where(F.col("accepted")))

    def data_lines(
        self, *tables: RecordTable, columns: Sequence[str] = ()
    ) -> DataFrame:
        """Parse the non-blank data lines in the files for ``tables``, adding ``fields``, ``names`` and ``status``.

        Each of ``columns`` is read from the first header column with that name (case-insensitive). The value is null
        if the field is empty or missing, or if the line has malformed quoting.
        """
        # Resolve column indices once per file rather than once per line.
        column_indices = F.array(
            *(
                F.array_position("names", name.upper()).cast("int") - 1
                for name in columns
            )
        )
        headers = self.headers.where(is_table_file(*tables)).select(
            "*", column_indices.alias("_places")
        )
        lines = self.lines.where(is_table_file(*tables) & ~is_blank(F.col("line_text")))
        fields = F.when(F.col("names").isNotNull(), split_fields(F.col("line_text")))
        status = (
            F.when(F.col("fields").isNull(), BAD_QUOTES)
            .when(F.size("fields") < F.size("names"), SHORT)
            .when(F.size("fields") > F.size("names"), LONG)
            .otherwise(OK)
        )
        values = {
            name: empty_to_null(F.get("fields", F.col("_places")[i]))
            for i, name in enumerate(columns)
        }
        return (
            headers.join_to(lines, FILE_KEY)
            .where(F.col("line_no") > F.col("header_no"))
            # Explode a single-element array to block predicate pushdown, which would repeat the split in later filters.
            .withColumn("fields", F.explode_outer(F.array(fields)))
            .withColumns({"status": status, **values})
            .drop("header_no", "accepted", "_places")
        )


def other_columns(known: Sequence[str]) -> Column:
    """Return a data line's non-empty fields as sorted (name, value) structs, excluding the ``known`` columns."""
    extra_names = F.array_except(
        "names", F.array(*(F.lit(name.upper()) for name in known)).cast("array<string>")
    )

    def build_entry(name: Column) -> Column:
        value = F.get("fields", F.array_position("names", name).cast("int") - 1)
        return F.struct(name.alias("name"), value.alias("value"))

    return F.sort_array(
        F.filter(
            F.transform(extra_names, build_entry), lambda entry: entry["value"] != ""
        )
    )


def scan_files(
    lines: DataFrame, table: RecordTable, columns: Sequence[str]
) -> DataFrame:
    """Return one row per data line in the files for ``table``, with its parse status and ``columns`` as strings."""
    parsed = DeliveredFiles.of(lines.where(is_table_file(table))).data_lines(
        table, columns=columns
    )
    return parsed.select("delivery_id", "line_no", "status", *columns)


@job
def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each office's raw units file using its header, keeping values as strings and flagging malformed lines."""
    columns = [
        name for name in UNITS.columns if name == "vin" or name in UNITS.required
    ]
    return scan_files(read_table(spark, data_dir, CSV_LINES), UNITS, columns)
