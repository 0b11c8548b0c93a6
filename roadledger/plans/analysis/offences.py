"""Charges by vehicle attribute, and charge co-occurrence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.catalog import job
from roadledger.functions.conditions import (
    NOT_AVAILABLE,
    all_not_null,
    has_full_vin,
    is_car,
    is_known,
    is_licensed,
    is_motorcycle,
    is_speeding,
)
from roadledger.functions.text import standard_spelling
from roadledger.operators.groups import cluster_by, deduplicate_rows
from roadledger.operators.itemsets import find_frequent_pairs
from roadledger.operators.joins import salted_join
from roadledger.operators.ranking import top_with_ties
from roadledger.plans.reports.top_lists import TOP_STATES, TopLists
from roadledger.plans.steps import flag_unit_keys, unit_keys, values_per_unit
from roadledger.schemas import CHARGES, RESTRICTIONS, UNIT_KEY, UNITS
from roadledger.sources.tables import read_table, read_tables


def build_speeding_funnel(
    units: DataFrame, restrictions: DataFrame, charges: DataFrame
) -> DataFrame:
    """Count the cars per make that meet each condition of report 8 and all preceding conditions."""
    cars = TopLists.of(units).mark(units.where(is_car() & all_not_null(*UNIT_KEY)))
    per_car = (
        cluster_by(cars, UNIT_KEY)
        .groupBy(*UNIT_KEY, "veh_make_id")
        .agg(
            F.max("top_colour").alias("colour"),
            F.max(F.col("top_colour") & F.col("top_state")).alias("listed"),
        )
    )
    unit_flags = flag_unit_keys(
        licensed=restrictions.where(is_licensed()),
        speeding=charges.where(is_speeding()),
    )
    return (
        per_car.join(unit_flags, list(UNIT_KEY), "left")
        .groupBy("veh_make_id")
        .agg(
            F.count("*").alias("cars"),
            F.count_if("colour").alias("in_top_colours"),
            F.count_if("listed").alias("in_top_states"),
            F.count_if(F.col("listed") & F.col("licensed")).alias("licensed"),
            F.count_if(F.col("listed") & F.col("licensed") & F.col("speeding")).alias(
                "speeding"
            ),
        )
    )


@job
def speeding_funnel_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cars per make that pass each successive condition of report 8."""
    return build_speeding_funnel(
        *read_tables(spark, data_dir, UNITS, RESTRICTIONS, CHARGES)
    )


def count_charged_motorcycles(units: DataFrame, charges: DataFrame) -> DataFrame:
    """Count motorcycles, charged motorcycles and distinct charged VINs per make."""
    motorcycles = units.where(is_motorcycle() & all_not_null(*UNIT_KEY)).select(
        *UNIT_KEY, "veh_make_id", "vin"
    )
    charged_units = unit_keys(charges).withColumn("booked", F.lit(True))
    return (
        salted_join(motorcycles, charged_units, UNIT_KEY, "left")
        .groupBy("veh_make_id")
        .agg(
            F.count_distinct(*UNIT_KEY).alias("motorcycles"),
            F.count_distinct(*UNIT_KEY, "booked").alias("charged"),
            F.count_distinct(
                F.when(F.col("booked") & has_full_vin(), F.col("vin"))
            ).alias("charged_vins"),
        )
        .withColumn("charged_share", F.col("charged") / F.col("motorcycles"))
    )


@job
def two_wheelers_charged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the motorcycles per make that have a recorded charge, which report 2 does not check."""
    return count_charged_motorcycles(*read_tables(spark, data_dir, UNITS, CHARGES))


def rank_states_by_offences(
    units: DataFrame, charges: DataFrame, top_n: int = TOP_STATES
) -> DataFrame:
    """Return the top known plate states by distinct charge rows. A unit recorded under two states counts for both."""
    clustered_charges = cluster_by(
        charges.where(all_not_null(*UNIT_KEY, "charge")), UNIT_KEY
    )
    per_unit = (
        deduplicate_rows(clustered_charges, *UNIT_KEY, "charge", spread=False)
        .groupBy(*UNIT_KEY)
        .agg(
            F.count("*").alias("offences"),
            F.count_if(is_speeding()).alias("speeding_offences"),
        )
    )
    totals = (
        values_per_unit(units.where(is_known("veh_lic_state_id")), "veh_lic_state_id")
        .join(per_unit, list(UNIT_KEY))
        .groupBy("veh_lic_state_id")
        .agg(
            *(
                F.sum(measure).alias(measure)
                for measure in ("offences", "speeding_offences")
            )
        )
    )
    return top_with_ties(totals, "offences", top_n, "offence_rank")


@job
def offence_states_by_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top 25 plate states by charged offences, whereas the list used by report 8 only counts vehicles."""
    return rank_states_by_offences(*read_tables(spark, data_dir, UNITS, CHARGES))


def find_charge_pairs(charges: DataFrame) -> DataFrame:
    """Return the pairs of charge wordings that co-occur on at least two units, with their lift."""
    normalised = charges.where(all_not_null(*UNIT_KEY)).select(
        *UNIT_KEY, standard_spelling(F.col("charge")).alias("wording")
    )
    pairs = find_frequent_pairs(
        normalised.where(~F.col("wording").isin("", NOT_AVAILABLE)), UNIT_KEY, "wording"
    )
    lift_numerator = F.col("both").cast("double") * F.col("baskets")
    return pairs.select(
        F.col("first").alias("charge_a"),
        F.col("second").alias("charge_b"),
        F.col("both").alias("pair_units"),
        F.col("with_first").alias("units_a"),
        F.col("with_second").alias("units_b"),
        (
            lift_numerator / (F.col("with_first").cast("double") * F.col("with_second"))
        ).alias("lift"),
    )


@job
def charge_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charges that co-occur on the same vehicle, with the lift of each pair."""
    return find_charge_pairs(read_table(spark, data_dir, CHARGES))
