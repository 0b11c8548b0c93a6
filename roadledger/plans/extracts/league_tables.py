"""Ranking extracts that follow the reports' ``RANK`` semantics: ties share a rank and leave a gap."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.catalog import job
from roadledger.functions.conditions import all_not_null, is_known
from roadledger.operators.ranking import (
    filter_rank_range,
    rank_by_histogram,
    top_one,
    top_with_ties,
    with_rank,
)
from roadledger.plans.extracts.tallies import persons_per_zip
from roadledger.plans.reports.top_lists import count_units_by
from roadledger.schemas import CHARGES, PERSONS, RESTRICTIONS, UNITS
from roadledger.sources.scratch import stage
from roadledger.sources.tables import read_table


@job
def zips_ranked_by_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all ZIP codes by person record count, for comparison with their ranks in report 6."""
    return rank_by_histogram(
        stage(persons_per_zip(spark, data_dir)), "person_rows", "zip_rank"
    )


@job
def makes_ranked_per_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank makes by distinct unit count within each body style."""
    counts = count_units_by(
        read_table(spark, data_dir, UNITS), "veh_body_styl_id", "veh_make_id"
    )
    return with_rank(counts, "unit_count", "make_rank", within=["veh_body_styl_id"])


@job
def crashes_by_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all crashes by person record count descending, then by crash id."""
    counts = (
        read_table(spark, data_dir, PERSONS)
        .groupBy("crash_id")
        .agg(F.count("*").alias("person_rows"))
    )
    return counts.orderBy(F.desc("person_rows"), F.asc_nulls_last("crash_id"))


@job
def commonest_restriction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent licence restriction, breaking ties by ascending value with nulls last."""
    restrictions = read_table(spark, data_dir, RESTRICTIONS)
    counts = restrictions.groupBy("drvr_lic_restric_id").agg(
        F.count("*").alias("restriction_rows")
    )
    return top_one(counts, "restriction_rows", tie_breaker="drvr_lic_restric_id")


@job
def commonest_charges(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the most frequent charge texts with exact counts. Ties can produce more than ``top`` rows."""
    charges = read_table(spark, data_dir, CHARGES).where(all_not_null("charge"))
    counts = charges.groupBy("charge").agg(F.count("*").alias("charge_rows"))
    return rank_by_histogram(stage(counts), "charge_rows", "charge_rank", last=top)


@job
def makes_by_unit_rank(
    spark: SparkSession, data_dir: str, first: int = 5, last: int = 15
) -> DataFrame:
    """Return known makes ranked ``first`` to ``last`` by unit count, to gauge the effect of fleet size on report 4."""
    counts = count_units_by(
        read_table(spark, data_dir, UNITS).where(is_known("veh_make_id")), "veh_make_id"
    )
    return filter_rank_range(counts, "unit_count", first, last, "make_rank")


@job
def commonest_colours_per_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each make's top known colour by unit count, including ties."""
    units_with_colour = read_table(spark, data_dir, UNITS).where(
        is_known("veh_color_id")
    )
    counts = count_units_by(units_with_colour, "veh_make_id", "veh_color_id")
    return top_with_ties(counts, "unit_count", 1, within=["veh_make_id"]).drop("rank")
