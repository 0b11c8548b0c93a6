"""Control totals and the full aggregates behind the top-N reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.catalog import job
from roadledger.functions.aggregates import count_distinct_keys
from roadledger.functions.text import sentence
from roadledger.operators.groups import union_by_name
from roadledger.plans.reports.questions import sum_casualties_by_make
from roadledger.plans.reports.top_lists import count_units_by
from roadledger.schemas import CRASH_KEY, PERSONS, UNIT_KEY, UNITS
from roadledger.sources.tables import CrashRecords, read_table


@job
def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the five tables, including duplicates. Empty tables report 0."""
    return union_by_name(
        df.agg(F.lit(table.name).alias("table_name"), F.count("*").alias("row_count"))
        for table, df in CrashRecords.read(spark, data_dir).items()
    )


@job
def crash_and_unit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts of crashes and units. As in the reports, null counts as a key value."""
    units = read_table(spark, data_dir, UNITS)
    return units.agg(
        count_distinct_keys(*CRASH_KEY).alias("crash_count"),
        count_distinct_keys(*UNIT_KEY).alias("unit_count"),
    )


@job
def persons_per_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count person records per ZIP code, including null."""
    return (
        read_table(spark, data_dir, PERSONS)
        .groupBy("drvr_zip")
        .agg(F.count("*").alias("person_rows"))
    )


@job
def ethnicity_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count person records by gender and injury severity, in total and with the non-null ethnicity report 5 needs."""
    grouped = read_table(spark, data_dir, PERSONS).groupBy(
        "prsn_gndr_id", "prsn_injry_sev_id"
    )
    return grouped.agg(
        F.count("*").alias("person_rows"),
        F.count("prsn_ethnicity_id").alias("with_ethnicity"),
    )


@job
def casualties_per_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum injuries and deaths per known make, giving the totals that report 4 ranks."""
    return sum_casualties_by_make(read_table(spark, data_dir, UNITS))


@job
def units_per_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct units per make, including ``NA`` and null makes. Unit keys containing nulls are also counted."""
    return count_units_by(read_table(spark, data_dir, UNITS), "veh_make_id")


@job
def crashes_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct crashes per plate state, with columns named for publication."""
    counts = (
        read_table(spark, data_dir, UNITS)
        .groupBy("veh_lic_state_id")
        .agg(count_distinct_keys(*CRASH_KEY).alias("crashes"))
    )
    return counts.withColumnRenamed("veh_lic_state_id", "plate_state")


@job
def state_crash_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each plate state's crash count as a sentence."""
    sentence_expr = sentence(
        "Vehicles from %s were in %s crashes.", "plate_state", "crashes"
    )
    return crashes_per_state(spark, data_dir).select(
        "plate_state", sentence_expr.alias("sentence")
    )
