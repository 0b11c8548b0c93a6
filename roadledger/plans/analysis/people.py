"""Crashes by the gender, ethnicity and home ZIP code of the people involved."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadledger.catalog import job
from roadledger.functions.conditions import (
    null_to_false,
    all_not_null,
    is_alcohol_positive,
    is_car,
    is_female,
    is_known,
    is_male,
)
from roadledger.operators.joins import salted_join
from roadledger.operators.ranking import rank_by_histogram, top_with_ties, with_rank
from roadledger.operators.skew import find_hot_keys
from roadledger.plans.reports.questions import count_people_by_style
from roadledger.plans.steps import unit_keys, values_per_unit
from roadledger.schemas import PERSONS, UNIT_KEY, UNITS
from roadledger.sources.scratch import stage
from roadledger.sources.tables import read_table, read_tables


def crosstab_injury_by_gender(persons: DataFrame) -> DataFrame:
    """Count crashes by a person's injury severity and gender (male, female or other). Null crash ids count as one crash."""
    gender_conditions = {
        "male_crashes": is_male(),
        "female_crashes": is_female(),
        "other_crashes": ~null_to_false(is_male() | is_female()),
    }
    return (
        persons.groupBy("prsn_injry_sev_id", "crash_id")
        .agg(
            F.count("*").alias("person_rows"),
            *(
                F.max(condition).alias(name)
                for name, condition in gender_conditions.items()
            ),
        )
        .groupBy("prsn_injry_sev_id")
        .agg(
            F.sum("person_rows").alias("person_rows"),
            *(F.count_if(name).alias(name) for name in gender_conditions),
            F.count("*").alias("all_crashes"),
        )
    )


@job
def injury_gender_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend report 1 to a crosstab of crashes by injury severity and gender."""
    return crosstab_injury_by_gender(read_table(spark, data_dir, PERSONS))


def rank_states_per_gender(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Rank plate states per gender by the number of crashes involving both, not necessarily in the same vehicle."""
    genders = persons.select("crash_id", "prsn_gndr_id").distinct()
    states = units.select("crash_id", "veh_lic_state_id").distinct()
    counts = (
        genders.join(states, "crash_id")
        .groupBy("prsn_gndr_id", "veh_lic_state_id")
        .agg(F.count("*").alias("crash_count"))
    )
    return with_rank(counts, "crash_count", "state_rank", within=["prsn_gndr_id"])


@job
def state_gender_crash_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend report 3 to a full ranking of plate states by crash count, for each gender involved."""
    return rank_states_per_gender(*read_tables(spark, data_dir, UNITS, PERSONS))


def compute_ethnicity_shares(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Compute each ethnic group's person count, share and rank within each body style."""
    style_total = F.sum("person_count").over(Window.partitionBy("veh_body_styl_id"))
    shares = count_people_by_style(units, persons).withColumn(
        "style_share", F.col("person_count") / style_total
    )
    return with_rank(
        shares, "person_count", "body_ethnic_rank", within=["veh_body_styl_id"]
    )


@job
def ethnicity_shares_by_body_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend report 5 to the share and rank of every ethnic group within each body style."""
    return compute_ethnicity_shares(*read_tables(spark, data_dir, UNITS, PERSONS))


def rank_zips_by_alcohol(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Count total and alcohol-positive crashes by car occupants' ZIP code, and rank by the alcohol-positive count."""
    persons_with_zip = persons.where(all_not_null(*UNIT_KEY, "drvr_zip")).select(
        *UNIT_KEY, "drvr_zip", "prsn_alc_rslt_id"
    )
    rates = (
        salted_join(
            persons_with_zip, unit_keys(units.where(is_car())), UNIT_KEY, "left_semi"
        )
        .groupBy("drvr_zip", "crash_id")
        .agg(F.max(is_alcohol_positive()).alias("alcohol"))
        .groupBy("drvr_zip")
        .agg(
            F.count("*").alias("all_crashes"),
            F.count_if("alcohol").alias("alcohol_crashes"),
        )
        .withColumn("alcohol_share", F.col("alcohol_crashes") / F.col("all_crashes"))
    )
    return rank_by_histogram(stage(rates), "alcohol_crashes", "zip_rank")


@job
def alcohol_crash_rates_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of alcohol-related car crashes per ZIP code, whereas report 6 counts people."""
    return rank_zips_by_alcohol(*read_tables(spark, data_dir, PERSONS, UNITS))


def find_top_makes_per_zip(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Return the known makes with the most units in each ZIP code, with their share of that ZIP code's units."""
    zips = persons.where(all_not_null(*UNIT_KEY, "drvr_zip")).select(
        *UNIT_KEY, "drvr_zip"
    )
    hot_keys = find_hot_keys(zips, UNIT_KEY)
    makes = values_per_unit(units.where(is_known("veh_make_id")), "veh_make_id")
    shares = (
        hot_keys.join(hot_keys.cluster(zips).distinct(), makes)
        .groupBy("drvr_zip", "veh_make_id")
        .agg(F.count("*").alias("unit_count"))
        .withColumn(
            "make_share",
            F.col("unit_count")
            / F.sum("unit_count").over(Window.partitionBy("drvr_zip")),
        )
    )
    return top_with_ties(shares, "unit_count", 1, within=["drvr_zip"]).drop("rank")


@job
def top_make_per_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the make most often involved in crashes for each ZIP code, including ties."""
    return find_top_makes_per_zip(*read_tables(spark, data_dir, PERSONS, UNITS))
