"""Single-table extracts of the filters, projections and numeric parsing used by the reports."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.catalog import job
from roadledger.functions.conditions import (
    DAMAGE_RATING_COLUMNS,
    SEVERE_DAMAGE_PATTERN,
    all_not_null,
    is_insured_severe_car,
    is_killed,
    is_licensed,
    is_speeding,
)
from roadledger.functions.numbers import (
    as_integer,
    parse_double,
    casualties,
    damage_level,
    injuries_plus_deaths,
)
from roadledger.operators.groups import distinct_rows
from roadledger.schemas import CHARGES, PERSONS, RESTRICTIONS, UNIT_KEY, UNITS
from roadledger.sources.tables import read_table

_COUNT_COLUMNS = ("tot_injry_cnt", "death_cnt")


@job
def vehicle_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each unit record's vehicle identification columns, omitting insurance, damage and casualties."""
    units = read_table(spark, data_dir, UNITS)
    return units.select(
        *UNIT_KEY,
        "vin",
        "veh_body_styl_id",
        "veh_make_id",
        "veh_color_id",
        "veh_lic_state_id",
    )


@job
def distinct_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate unit records on all columns, as every report does."""
    return distinct_rows(read_table(spark, data_dir, UNITS))


@job
def crash_plate_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (crash, plate state) pairs, the grain at which report 3 counts."""
    return (
        read_table(spark, data_dir, UNITS)
        .select("crash_id", "veh_lic_state_id")
        .distinct()
    )


@job
def killed_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return people whose injury severity is exactly ``KILLED``. Report 1 further filters these to males."""
    return read_table(spark, data_dir, PERSONS).where(is_killed())


@job
def persons_with_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return people with a non-null ZIP code, including ``NA``, as in report 6."""
    persons = read_table(spark, data_dir, PERSONS)
    return persons.where(all_not_null("drvr_zip")).select(
        *UNIT_KEY, "prsn_alc_rslt_id", "drvr_zip"
    )


@job
def licence_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restriction records that indicate a licence in report 8, excluding ``UNLICENSED`` and null."""
    return read_table(spark, data_dir, RESTRICTIONS).where(is_licensed())


@job
def speeding_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return charges containing ``SPEED`` (case-sensitive), which report 8 treats as speeding."""
    return read_table(spark, data_dir, CHARGES).where(is_speeding())


@job
def insured_severe_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return insured car records where either damage rating is severe, even if the other is null, as in report 7."""
    cars = read_table(spark, data_dir, UNITS).where(is_insured_severe_car())
    return cars.select(
        *UNIT_KEY, "veh_body_styl_id", "fin_resp_type_id", *DAMAGE_RATING_COLUMNS
    )


@job
def severe_rating_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the digits that mark each damage rating as severe in report 7, or an empty string if none match."""
    digit_columns = (
        F.regexp_extract(rating, f"{SEVERE_DAMAGE_PATTERN}+", 0).alias(
            f"severe_digits_{i}"
        )
        for i, rating in enumerate(DAMAGE_RATING_COLUMNS, start=1)
    )
    return read_table(spark, data_dir, UNITS).select(
        *UNIT_KEY, *DAMAGE_RATING_COLUMNS, *digit_columns
    )


@job
def units_in_damage_range(
    spark: SparkSession, data_dir: str, lowest: int = 5, highest: int = 9
) -> DataFrame:
    """Return unit records with a damage level in [``lowest``, ``highest``], compared numerically, not by digit."""
    rated = read_table(spark, data_dir, UNITS).select(
        *UNIT_KEY, *DAMAGE_RATING_COLUMNS, damage_level().alias("damage_level")
    )
    return rated.where(F.col("damage_level").between(lowest, highest))


@job
def unit_count_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit record's injury and death counts and their untruncated sum (null unless both are finite)."""
    sums = read_table(spark, data_dir, UNITS).select(
        *UNIT_KEY, *_COUNT_COLUMNS, injuries_plus_deaths().alias("count_sum")
    )
    return sums.withColumn(
        "count_sum", F.when(F.abs("count_sum") < math.inf, F.col("count_sum"))
    )


@job
def unit_whole_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each unit record's injury and death counts to 32-bit integers (null if unparseable or out of range)."""
    injuries, deaths = (as_integer(parse_double(column)) for column in _COUNT_COLUMNS)
    units = read_table(spark, data_dir, UNITS)
    return units.select(
        *UNIT_KEY, *_COUNT_COLUMNS, injuries.alias("injuries"), deaths.alias("deaths")
    )


@job
def unit_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit record with the casualty count it contributes to report 4."""
    units = read_table(spark, data_dir, UNITS)
    return units.select(*UNIT_KEY, "veh_make_id", *_COUNT_COLUMNS).withColumn(
        "casualties", casualties()
    )
