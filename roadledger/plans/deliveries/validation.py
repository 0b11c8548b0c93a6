"""Validation that each delivery contains all five files and the columns required by the reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.catalog import job
from roadledger.functions.conditions import null_to_false
from roadledger.plans.deliveries.parsing import (
    FILE_KEY,
    OK,
    DeliveredFiles,
    required_column_names,
)
from roadledger.schemas import CSV_LINES, RECORD_TABLES
from roadledger.sources.tables import read_table


def check_headers(deliveries: DeliveredFiles) -> DataFrame:
    """Report presence, missing columns and delivery acceptance for each of a delivery's five expected files."""
    headers = deliveries.headers.table
    expected_files = F.explode(F.lit([table.file_name for table in RECORD_TABLES]))
    missing = F.array_join(
        F.coalesce(
            F.array_except(required_column_names(), "names"), required_column_names()
        ),
        ",",
    )
    return (
        headers.select("delivery_id", "accepted")
        .distinct()
        .withColumn("file_name", expected_files)
        .join(
            headers.select(*FILE_KEY, "names", F.lit(True).alias("found")),
            list(FILE_KEY),
            "left",
        )
        .select(
            *FILE_KEY,
            null_to_false(F.col("found")).alias("file_present"),
            missing.alias("missing_columns"),
            "accepted"
        )
    )


def validate_deliveries(deliveries: DeliveredFiles) -> DataFrame:
    """Extend ``check_headers`` with per-file counts of data lines and malformed (short, long or badly quoted) lines."""
    line_counts = (
        deliveries.data_lines(*RECORD_TABLES)
        .groupBy(*FILE_KEY)
        .agg(
            F.count("*").alias("data_lines"),
            F.count_if(F.col("status") != OK).alias("malformed_lines"),
        )
    )
    return (
        check_headers(deliveries)
        .join(line_counts, list(FILE_KEY), "left")
        .fillna(0, ["data_lines", "malformed_lines"])
        .select(
            *FILE_KEY,
            "file_present",
            "missing_columns",
            "data_lines",
            "malformed_lines",
            "accepted"
        )
    )


@job
def delivery_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivery's files and columns before reports run. A rejected delivery does not block the others."""
    return validate_deliveries(
        DeliveredFiles.of(read_table(spark, data_dir, CSV_LINES))
    )
