"""Vehicle analysis: frequent attribute sets, body style co-occurrence and per-vehicle crash history."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.catalog import job
from roadledger.functions.conditions import (
    null_to_false,
    all_not_null,
    has_full_vin,
    is_killed,
    is_known,
    is_severely_damaged,
)
from roadledger.functions.times import day_of
from roadledger.operators.groups import deduplicate_rows
from roadledger.operators.itemsets import find_frequent_patterns
from roadledger.operators.sequences import count_preceding, with_position_and_neighbour
from roadledger.operators.skew import find_hot_keys
from roadledger.plans.steps import crash_ids
from roadledger.schemas import PERSONS, UNIT_KEY, UNITS
from roadledger.sources.tables import read_table, read_tables

_ATTRIBUTE_COLUMNS = (
    "veh_body_styl_id",
    "veh_make_id",
    "veh_mod_id",
    "veh_color_id",
    "veh_lic_state_id",
    "fin_resp_type_id",
)


def count_body_style_pairs(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Count total and fatal crashes for each pair of known body styles that occur on different units.

    To avoid a self-join on units, each crash is aggregated to an array with one entry per style. Crashes with
    identical arrays are counted together before the arrays are exploded into pairs.
    """
    # A pair is excluded only if both styles occur solely on the same unit, so track the unit only in that case.
    single_unit_nbr = F.when(F.min("unit_nbr") == F.max("unit_nbr"), F.min("unit_nbr"))
    fatal_crashes = crash_ids(persons.where(is_killed())).withColumn(
        "fatal", F.lit(True)
    )
    style_set_counts = (
        units.where(all_not_null(*UNIT_KEY) & is_known("veh_body_styl_id"))
        .groupBy("crash_id", F.col("veh_body_styl_id").alias("style"))
        .agg(single_unit_nbr.alias("only_unit"))
        .groupBy("crash_id")
        .agg(F.sort_array(F.collect_list(F.struct("style", "only_unit"))).alias("mix"))
        .join(fatal_crashes, "crash_id", "left")
        .groupBy("mix")
        .agg(F.count("*").alias("crashes"), F.count("fatal").alias("fatal_crashes"))
    )
    return (
        style_set_counts.select("*", F.posexplode("mix").alias("place", "a"))
        .withColumn("b", F.explode(F.slice("mix", F.col("place") + 1, F.size("mix"))))
        .where(~null_to_false(F.col("a.only_unit") == F.col("b.only_unit")))
        .groupBy(F.col("a.style").alias("style_a"), F.col("b.style").alias("style_b"))
        .agg(
            F.sum("crashes").alias("crashes"),
            F.sum("fatal_crashes").alias("fatal_crashes"),
        )
    )


@job
def body_style_collision_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and fatal crashes for each pair of body styles."""
    return count_body_style_pairs(*read_tables(spark, data_dir, UNITS, PERSONS))


def find_frequent_attribute_sets(
    units: DataFrame, min_support: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Find combinations of known attribute values that occur in at least ``min_support`` of distinct unit records."""
    flagged_units = units.withColumn(
        "severe_rows", null_to_false(is_severely_damaged()).cast("int")
    )
    known_values = {
        attr: F.when(is_known(attr), F.col(attr)) for attr in _ATTRIBUTE_COLUMNS
    }
    deduplicated = deduplicate_rows(
        flagged_units, *_ATTRIBUTE_COLUMNS, "severe_rows"
    ).withColumns(known_values)
    patterns = find_frequent_patterns(
        deduplicated, _ATTRIBUTE_COLUMNS, min_support, "unit_rows", sums=["severe_rows"]
    )
    attribute_count = sum(
        F.col(attr).isNotNull().cast("int") for attr in _ATTRIBUTE_COLUMNS
    )
    return patterns.select(
        *_ATTRIBUTE_COLUMNS,
        attribute_count.alias("trait_count"),
        "unit_rows",
        "severe_rows"
    )


@job
def frequent_unit_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent vehicle attribute combinations, with the number of severe-damage records for each."""
    return find_frequent_attribute_sets(read_table(spark, data_dir, UNITS))


def build_vehicle_crash_history(units: DataFrame) -> DataFrame:
    """Number each vehicle's crashes by time, adding calendar days since the previous one and a prior-year count."""
    valid_units = units.where(
        has_full_vin() & all_not_null("crash_id", "crash_ts")
    ).select("vin", "crash_id", "crash_ts")
    hot_keys = find_hot_keys(valid_units, ["vin"])
    crashes = (
        hot_keys.cluster(valid_units)
        .groupBy("vin", "crash_id")
        .agg(F.min("crash_ts").alias("crash_ts"))
        .withColumn("day", F.unix_date(day_of("crash_ts")))
    )
    with_prior_counts = count_preceding(
        crashes, hot_keys, "day", reach=365, name="crashes_prior_year"
    )
    return with_position_and_neighbour(
        with_prior_counts, hot_keys, ["crash_ts", "crash_id"], carry="day"
    ).select(
        "vin",
        "crash_id",
        "crash_ts",
        F.col("position").alias("crash_no"),
        (F.col("day") - F.col("neighbour")).alias("days_since_previous"),
        "crashes_prior_year",
    )


@job
def vehicle_crash_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each vehicle's crash history, with days since the previous crash and the count in the preceding year."""
    return build_vehicle_crash_history(read_table(spark, data_dir, UNITS))
