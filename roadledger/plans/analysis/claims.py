"""Vehicle and property damage analysis for insurance claims."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.catalog import job
from roadledger.functions.conditions import (
    DAMAGE_RATING_COLUMNS,
    all_not_null,
    is_insured_severe_car,
)
from roadledger.functions.text import words
from roadledger.operators.groups import deduplicate_rows
from roadledger.operators.joins import salted_join
from roadledger.plans.steps import crash_ids
from roadledger.schemas import CHARGES, CRASH_KEY, DAMAGES, UNIT_KEY, UNITS
from roadledger.sources.tables import read_table, read_tables


def list_cars_without_property_damage(
    units: DataFrame, damages: DataFrame, charges: DataFrame
) -> DataFrame:
    """Return distinct rows for insured, severely damaged cars whose crash has no damages row, with charge counts."""
    cars = units.where(is_insured_severe_car())
    deduplicated = deduplicate_rows(
        cars,
        *UNIT_KEY,
        "report_ts",
        "vin",
        "veh_make_id",
        "fin_resp_type_id",
        *DAMAGE_RATING_COLUMNS
    )
    without_property_damage = salted_join(
        deduplicated, crash_ids(damages), CRASH_KEY, "left_anti", skewed_like=cars
    )
    charge_counts = charges.groupBy(*UNIT_KEY).agg(F.count("*").alias("charge_rows"))
    return salted_join(
        without_property_damage, charge_counts, UNIT_KEY, "left", skewed_like=cars
    ).fillna(0, ["charge_rows"])


@job
def severe_no_damage_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the insured, severely damaged cars underlying report 7, with the number of charges against each."""
    return list_cars_without_property_damage(
        *read_tables(spark, data_dir, UNITS, DAMAGES, CHARGES)
    )


def count_property_terms(damages: DataFrame) -> DataFrame:
    """Count occurrences and crashes per lowercased word in the property descriptions. Duplicate rows count once."""
    descriptions = deduplicate_rows(
        damages.where(all_not_null("damaged_property")), "crash_id", "damaged_property"
    )
    return (
        descriptions.select(
            "crash_id", F.explode(words(F.col("damaged_property"))).alias("word")
        )
        .groupBy(F.lower("word").alias("term"))
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("crash_id").alias("crashes"),
        )
    )


@job
def damaged_property_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term frequencies for the free-text descriptions of damaged property."""
    return count_property_terms(read_table(spark, data_dir, DAMAGES))
