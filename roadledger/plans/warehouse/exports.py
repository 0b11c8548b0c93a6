"""CSV and text exports of large tables for consumers that do not use Spark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.catalog import job
from roadledger.functions.conditions import is_killed, is_male
from roadledger.functions.text import sentence, replace_line_breaks
from roadledger.schemas import CHARGES, PERSONS, UNIT_KEY
from roadledger.sources import files
from roadledger.sources.scratch import resolve_output_folder
from roadledger.sources.sinks import read_csv, write_csv, write_lines
from roadledger.sources.tables import read_table


@job
def charges_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Export all charges to a folder of CSV files with headers, and return the rows read back from it."""
    charges = read_table(spark, data_dir, CHARGES).select(*UNIT_KEY, "charge")
    path = files.join(resolve_output_folder(spark, output_dir), "charges_csv")
    write_csv(charges, path, single_file)
    return read_csv(spark, path, charges.schema)


def format_fatality_notices(persons: DataFrame) -> DataFrame:
    """Format one line of text per fatal crash. Duplicate rows are included in the counts."""
    deaths = (
        persons.where(is_killed())
        .groupBy("crash_id")
        .agg(F.count("*").alias("killed"), F.count_if(is_male()).alias("male"))
    )
    notice = sentence(
        "Crash %s: %s killed, %s male.",
        replace_line_breaks(F.col("crash_id")),
        "killed",
        "male",
    )
    return deaths.select(notice.alias("line_text"))


@job
def fatality_notices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export one notice per fatal crash as a text report, and return its lines."""
    notices = format_fatality_notices(read_table(spark, data_dir, PERSONS))
    return write_lines(
        notices,
        files.join(resolve_output_folder(spark, output_dir), "fatality_notices"),
    )
