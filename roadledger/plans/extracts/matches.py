"""Extracts of the joins used by the reports. Null join keys never match, and ``01`` does not match ``1``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.catalog import job
from roadledger.functions.conditions import (
    all_not_null,
    is_alcohol_positive,
    is_car,
    is_female,
)
from roadledger.operators.groups import deduplicate_rows
from roadledger.operators.joins import Lookup, pair_rows, salted_join
from roadledger.plans.reports.questions import find_licensed_offenders
from roadledger.plans.reports.top_lists import TOP_COLOURS, TOP_STATES, rank_top_values
from roadledger.plans.steps import crash_ids
from roadledger.schemas import (
    CHARGES,
    CRASH_KEY,
    DAMAGES,
    PERSONS,
    RESTRICTIONS,
    UNIT_KEY,
    UNITS,
)
from roadledger.sources.tables import read_table, read_tables

_VEHICLE_COLUMNS = (*UNIT_KEY, "veh_body_styl_id", "veh_make_id")


@job
def units_in_female_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unit records from crashes involving a female, with each crash's female record count (report 3)."""
    units, persons = read_tables(spark, data_dir, UNITS, PERSONS)
    female_counts = (
        persons.where(is_female())
        .groupBy("crash_id")
        .agg(F.count("*").alias("female_rows"))
    )
    return salted_join(
        units.select(*UNIT_KEY, "veh_lic_state_id"), female_counts, CRASH_KEY
    )


@job
def alcohol_positive_car_occupants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join alcohol-positive people to their cars' deduplicated unit records, giving the pairs counted in report 6."""
    units, persons = read_tables(spark, data_dir, UNITS, PERSONS)
    cars = units.where(is_car())
    people = persons.where(is_alcohol_positive() & all_not_null("drvr_zip")).select(
        *UNIT_KEY, "prsn_nbr", "drvr_zip"
    )
    return pair_rows(
        deduplicate_rows(cars, *_VEHICLE_COLUMNS), people, UNIT_KEY, skewed_like=cars
    )


@job
def units_with_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join deduplicated unit records to their charges. ``charged`` is null for unmatched records."""
    units, charges = read_tables(spark, data_dir, UNITS, CHARGES)
    unit_charges = charges.select(*UNIT_KEY, F.lit(True).alias("charged"), "charge")
    return pair_rows(
        deduplicate_rows(units, *_VEHICLE_COLUMNS),
        unit_charges,
        UNIT_KEY,
        "left",
        skewed_like=units,
    )


@job
def units_without_property_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unit records whose crash has no damage record, including those with a null crash id, as in report 7."""
    units, damages = read_tables(spark, data_dir, UNITS, DAMAGES)
    return salted_join(
        units.select(*_VEHICLE_COLUMNS), crash_ids(damages), CRASH_KEY, "left_anti"
    )


@job
def licensed_speeding_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unit records that match both a licence record and a speeding charge, as in report 8."""
    units, restrictions, charges = read_tables(
        spark, data_dir, UNITS, RESTRICTIONS, CHARGES
    )
    return salted_join(
        units.select(*_VEHICLE_COLUMNS),
        find_licensed_offenders(restrictions, charges),
        UNIT_KEY,
        "left_semi",
    )


@job
def units_in_top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unit records from the 25 most frequent plate states, each with its state's rank."""
    units = read_table(spark, data_dir, UNITS)
    top_states = Lookup.of(
        rank_top_values(units, "veh_lic_state_id", TOP_STATES, "state_rank")
    )
    return top_states.join_to(units, ["veh_lic_state_id"]).select(
        *UNIT_KEY, "veh_lic_state_id", "state_rank"
    )


@job
def cars_in_top_colours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return car records whose colour is among the 10 most frequent across all vehicles, as in report 8."""
    units = read_table(spark, data_dir, UNITS)
    top_colours = Lookup.of(rank_top_values(units, "veh_color_id", TOP_COLOURS))
    return top_colours.join_to(
        units.where(is_car()), ["veh_color_id"], "left_semi"
    ).select(*_VEHICLE_COLUMNS, "veh_color_id")
