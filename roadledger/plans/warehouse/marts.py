"""Denormalised data marts for analysts, at crash, vehicle filing and vehicle occupant grain."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.catalog import job
from roadledger.functions.aggregates import any_true
from roadledger.functions.conditions import (
    UNLICENSED,
    null_to_false,
    all_not_null,
    is_alcohol_positive,
    is_car,
    is_female,
    is_insured,
    is_killed,
    is_licensed,
    is_severely_damaged,
    is_speeding,
)
from roadledger.functions.numbers import casualties
from roadledger.operators.groups import deduplicate_rows, union_by_name
from roadledger.operators.joins import pair_rows, salted_join
from roadledger.operators.sizing import limit_partition_size
from roadledger.operators.skew import find_hot_keys
from roadledger.plans.reports.top_lists import TopLists
from roadledger.plans.steps import crash_ids, flag_unit_keys
from roadledger.schemas import CRASH_KEY, PERSONS, UNIT_KEY, UNITS
from roadledger.sources import files
from roadledger.sources.scratch import resolve_output_folder
from roadledger.sources.sinks import write_table
from roadledger.sources.tables import CrashRecords, read_tables

_PERSON_DETAILS = (
    "prsn_nbr",
    "prsn_injry_sev_id",
    "prsn_gndr_id",
    "prsn_ethnicity_id",
    "prsn_alc_rslt_id",
    "drvr_zip",
)


def summarise_crashes(records: CrashRecords) -> DataFrame:
    """Aggregate vehicles, people, charges and property damage to one row per crash id found in any table."""

    def select_flags(df: DataFrame, **flags: Column) -> DataFrame:
        return df.select(
            "crash_id", *(flag.alias(name) for name, flag in flags.items())
        )

    units = records.units.withColumn("casualties", casualties())
    # Only filings with casualties need deduplication. The others just distinguish a sum of 0 from null.
    per_unit = units.groupBy(*UNIT_KEY).agg(
        F.min("crash_ts").alias("crash_ts"),
        F.max(F.when(F.col("casualties") == 0, 0)).alias("casualties"),
    )
    casualty_filings = deduplicate_rows(
        units.where(F.col("casualties") != 0), "crash_id", "casualties", spread=False
    )
    persons = select_flags(
        records.persons,
        person=F.lit(True),
        killed=is_killed(),
        female=is_female(),
        alcohol=is_alcohol_positive(),
    )
    charges = select_flags(records.charges, charge=F.lit(True), speeding=is_speeding())
    damages = select_flags(records.damages, damage=F.lit(True))
    licences = select_flags(
        records.restrictions, unlicensed=F.col("drvr_lic_restric_id") == UNLICENSED
    )
    return (
        union_by_name([per_unit, casualty_filings, persons, charges, damages, licences])
        .where(all_not_null("crash_id"))
        .groupBy("crash_id")
        .agg(
            F.min("crash_ts").alias("crash_ts"),
            F.count("unit_nbr").alias("unit_count"),
            F.sum("casualties").alias("casualties"),
            *(
                F.count_if(name).alias(f"{name}_rows")
                for name in ("person", "killed", "charge", "damage")
            ),
            *(
                any_true(name).alias(name)
                for name in ("female", "alcohol", "speeding", "unlicensed")
            ),
        )
    )


@job
def crash_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a summary table with one row per crash, since the source has no crash-level table."""
    records = CrashRecords.read(spark, data_dir)
    with limit_partition_size(*(df for _, df in records.items())):
        return write_table(
            summarise_crashes(records),
            files.join(resolve_output_folder(spark, output_dir), "crash_summary"),
        )


def flag_units(records: CrashRecords) -> DataFrame:
    """Return the deduplicated unit rows with a non-null flag for each condition that the reports use."""
    row_flags = {
        "is_car": is_car(),
        "insured": is_insured(),
        "severe": is_severely_damaged(),
    }
    unit_flags = flag_unit_keys(
        licensed=records.restrictions.where(is_licensed()),
        speeding=records.charges.where(is_speeding()),
        alcohol=records.persons.where(is_alcohol_positive()),
    )
    crash_flags = crash_ids(records.damages).withColumn("property_damage", F.lit(True))

    base_columns = (*UNIT_KEY, "report_ts", "veh_make_id")
    hot_keys = find_hot_keys(records.units, UNIT_KEY)
    flagged_units = (
        TopLists.of(records.units)
        .mark(records.units)
        .withColumns({name: null_to_false(row_flags[name]) for name in row_flags})
    )
    deduplicated_units = deduplicate_rows(
        hot_keys.cluster(flagged_units),
        *base_columns,
        *row_flags,
        "top_state",
        "top_colour",
        spread=False,
    )
    with_unit_flags = hot_keys.join(deduplicated_units, unit_flags, "left")
    with_all_flags = salted_join(
        with_unit_flags, crash_flags, CRASH_KEY, "left", skewed_like=records.units
    )
    return with_all_flags.fillna(False)


@job
def unit_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a vehicle fact table with a flag for every report condition, for ad hoc analysis."""
    flagged_units = flag_units(CrashRecords.read(spark, data_dir))
    return write_table(
        flagged_units,
        files.join(resolve_output_folder(spark, output_dir), "unit_facts"),
    )


def list_occupants(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Left join deduplicated units to persons. A vehicle with no occupants gets one row with null person details."""
    vehicles = deduplicate_rows(units, *UNIT_KEY, "veh_body_styl_id", "veh_make_id")
    occupants = persons.select(
        *UNIT_KEY, F.lit(True).alias("has_person"), *_PERSON_DETAILS
    )
    return pair_rows(vehicles, occupants, UNIT_KEY, "left", skewed_like=units).fillna(
        False, ["has_person"]
    )


@job
def unit_person_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every vehicle joined to its occupants: the detail rows behind reports 5 and 6."""
    return list_occupants(*read_tables(spark, data_dir, UNITS, PERSONS))
