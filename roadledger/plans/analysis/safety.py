"""Crash frequency by weekday and hour, and the effect of restraint use on fatalities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.catalog import job
from roadledger.functions.aggregates import any_true
from roadledger.functions.conditions import (
    all_not_null,
    is_alcohol_positive,
    is_killed,
    is_restrained,
    is_speeding,
    is_unrestrained,
)
from roadledger.functions.numbers import damage_level
from roadledger.operators.groups import cluster_by, deduplicate_rows, union_by_name
from roadledger.schemas import CHARGES, PERSONS, UNIT_KEY, UNITS
from roadledger.sources.tables import read_tables


def count_crashes_by_weekday_and_hour(
    units: DataFrame, persons: DataFrame, charges: DataFrame
) -> DataFrame:
    """Count total, fatal, alcohol-related and speeding crashes by weekday (1 is Monday) and hour.

    Each crash is grouped by its earliest timestamp.
    """
    subsets = {
        "fatal": persons.where(is_killed()),
        "alcohol": persons.where(is_alcohol_positive()),
        "speeding": charges.where(is_speeding()),
    }
    flag_dfs = (
        df.select("crash_id", F.lit(True).alias(flag)) for flag, df in subsets.items()
    )
    return (
        union_by_name([units.select("crash_id", "crash_ts"), *flag_dfs])
        .groupBy("crash_id")
        .agg(
            F.min("crash_ts").alias("crash_ts"),
            *(any_true(flag).alias(flag) for flag in subsets),
        )
        .where(all_not_null("crash_id", "crash_ts"))
        .groupBy(
            (F.weekday("crash_ts") + 1).alias("weekday"),
            F.hour("crash_ts").alias("crash_hour"),
        )
        .agg(
            F.count("*").alias("crashes"),
            *(F.count_if(flag).alias(f"{flag}_crashes") for flag in subsets),
        )
    )


@job
def crash_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fatal, alcohol-related and speeding crashes by hour of the week, for patrol planning."""
    return count_crashes_by_weekday_and_hour(
        *read_tables(spark, data_dir, UNITS, PERSONS, CHARGES)
    )


def compare_restraint_use(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Count distinct people and deaths by restraint use, and compute the fatality odds ratio per damage level.

    Stratifying by damage level controls for crash severity. Each unit uses its maximum reported damage level. The
    odds ratio is null when a zero count makes it undefined.
    """
    conditions = {
        "restrained": is_restrained(),
        "restrained_killed": is_restrained() & is_killed(),
        "unrestrained": is_unrestrained(),
        "unrestrained_killed": is_unrestrained() & is_killed(),
    }
    eligible = cluster_by(
        persons.where(all_not_null(*UNIT_KEY) & (is_restrained() | is_unrestrained())),
        UNIT_KEY,
    )
    counts = (
        deduplicate_rows(
            eligible, *UNIT_KEY, "prsn_rest_id", "prsn_injry_sev_id", spread=False
        )
        .groupBy(*UNIT_KEY)
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    levels = units.groupBy(*UNIT_KEY).agg(F.max(damage_level()).alias("damage_level"))
    totals = (
        counts.join(levels, list(UNIT_KEY))
        .groupBy("damage_level")
        .agg(*(F.sum(c).alias(c) for c in conditions))
    )
    unrestrained_odds, restrained_odds = (
        F.try_divide(f"{group}_killed", F.col(group) - F.col(f"{group}_killed"))
        for group in ("unrestrained", "restrained")
    )
    return totals.withColumn(
        "odds_ratio", F.try_divide(unrestrained_odds, restrained_odds)
    )


@job
def restraint_fatality_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fatality odds ratio of people without versus with a belt or helmet, per damage level."""
    return compare_restraint_use(*read_tables(spark, data_dir, UNITS, PERSONS))
