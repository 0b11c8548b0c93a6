"""Fuzzy matching to detect likely typos and duplicate records."""

import math
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.catalog import job
from roadledger.functions.aggregates import sum_or_zero
from roadledger.functions.conditions import (
    VIN_LENGTH,
    all_not_null,
    has_full_vin,
    is_known,
    is_speeding,
)
from roadledger.functions.text import standard_spelling
from roadledger.functions.times import whole_seconds
from roadledger.operators.groups import filter_duplicate_key_rows
from roadledger.operators.intervals import find_co_occurrences
from roadledger.operators.joins import salted_join
from roadledger.operators.similarity import (
    match_by_edit_distance,
    find_one_substitution_pairs,
)
from roadledger.operators.skew import find_hot_keys
from roadledger.schemas import CHARGES, UNITS
from roadledger.sources.scratch import stage, stage_with_metrics
from roadledger.sources.tables import read_table


def fuzzy_match_charges(
    charges: DataFrame,
    min_common_share: Fraction = Fraction(1, 500),
    max_edits: int = 2,
) -> DataFrame:
    """Match each rare charge wording to the nearest common wording by edit distance.

    A wording is common if it accounts for at least ``min_common_share`` of the non-null charges.
    """
    wording_counts = (
        charges.where(all_not_null("charge"))
        .groupBy("charge")
        .count()
        .groupBy(standard_spelling(F.col("charge")).alias("wording"))
        .agg(F.sum("count").alias("wording_rows"))
    )
    wordings = stage_with_metrics(wording_counts, charges=sum_or_zero("wording_rows"))
    is_common = F.col("wording_rows") >= math.ceil(
        min_common_share * wordings.totals["charges"]
    )
    rare_df = wordings.table.where(~is_common)
    common_df = wordings.table.where(is_common)
    return (
        match_by_edit_distance(rare_df, common_df, "wording", "wording_rows", max_edits)
        .withColumnRenamed("nearest", "corrected")
        .withColumn(
            "missed_speeding", is_speeding("corrected") & ~is_speeding("wording")
        )
    )


@job
def charge_wording_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for mistyped charges, flagging speeding charges that the reports miss due to a typo."""
    return fuzzy_match_charges(read_table(spark, data_dir, CHARGES))


def match_near_vins(units: DataFrame) -> DataFrame:
    """Return all pairs of full VINs at Hamming distance 1, with their crash counts and whether they share a make."""
    vehicles = units.where(has_full_vin()).select("vin", "crash_id", "veh_make_id")
    pairs = stage(
        find_one_substitution_pairs(vehicles, "vin", VIN_LENGTH).toDF("vin_a", "vin_b")
    )
    matched_vins = pairs.select(F.explode(F.array("vin_a", "vin_b")).alias("vin"))
    vin_stats = (
        salted_join(vehicles, matched_vins, ["vin"], "left_semi")
        .groupBy("vin")
        .agg(
            F.count_distinct("crash_id"),
            F.collect_set(F.when(is_known("veh_make_id"), F.col("veh_make_id"))),
        )
    )
    return (
        pairs.join(vin_stats.toDF("vin_a", "crashes_a", "makes_a"), "vin_a")
        .join(vin_stats.toDF("vin_b", "crashes_b", "makes_b"), "vin_b")
        .select(
            "vin_a",
            "vin_b",
            "crashes_a",
            "crashes_b",
            F.arrays_overlap("makes_a", "makes_b").alias("same_make"),
        )
    )


@job
def vin_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find VINs that differ by a single character and are probably the same vehicle entered with a typo."""
    return match_near_vins(read_table(spark, data_dir, UNITS))


def find_duplicate_crashes(
    units: DataFrame, max_gap: timedelta = timedelta(minutes=60)
) -> DataFrame:
    """Return pairs of crash ids that share a vehicle and have timestamps at most ``max_gap`` apart."""
    events = units.where(has_full_vin() & all_not_null("crash_id", "crash_ts")).select(
        "vin", "crash_id", "crash_ts"
    )
    hot_keys = find_hot_keys(events, ["vin"])
    repeat_vin_events = stage(
        filter_duplicate_key_rows(hot_keys.cluster(events).distinct(), hot_keys)
    )
    return (
        find_co_occurrences(
            repeat_vin_events,
            key="vin",
            label="crash_id",
            time="crash_ts",
            within=max_gap,
        )
        .groupBy(F.col("first").alias("crash_a"), F.col("second").alias("crash_b"))
        .agg(
            F.count("*").alias("shared_vehicles"),
            whole_seconds(F.min("gap")).alias("gap_seconds"),
        )
    )


@job
def duplicate_crash_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate crashes filed under different ids: the same vehicle at nearly the same time."""
    return find_duplicate_crashes(read_table(spark, data_dir, UNITS))
