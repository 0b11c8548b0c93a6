"""Casualties (injuries plus deaths) by crash, vehicle attribute and damage. Exact duplicate unit rows count once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.catalog import job
from roadledger.functions.conditions import (
    null_to_false,
    all_not_null,
    is_insured,
    is_known,
)
from roadledger.functions.numbers import casualties, damage_level
from roadledger.operators.groups import deduplicate_rows
from roadledger.operators.ranking import rank_by_histogram
from roadledger.operators.sequences import with_position
from roadledger.operators.sizing import limit_partition_size, repartition_by_keys
from roadledger.plans.steps import casualty_rows
from roadledger.schemas import UNITS
from roadledger.sources import files
from roadledger.sources.scratch import resolve_output_folder, stage
from roadledger.sources.sinks import write_table
from roadledger.sources.tables import read_table

_CUBE_DIMENSIONS = ("veh_make_id", "veh_body_styl_id", "veh_lic_state_id")


def _sum_casualties(units: DataFrame, *group_cols: str) -> DataFrame:
    return (
        casualty_rows(units, *group_cols)
        .groupBy(*group_cols)
        .agg(F.sum("casualties").alias("casualty_count"))
    )


def rank_crashes(units: DataFrame) -> DataFrame:
    """Rank all crashes by casualties and add a list position that breaks ties by crash id."""
    crashes = _sum_casualties(units.where(all_not_null("crash_id")), "crash_id")
    numbered = with_position(
        crashes, [F.desc_nulls_last("casualty_count"), "crash_id"], "list_position"
    )
    ranked = rank_by_histogram(numbered, "casualty_count", "crash_rank")
    return ranked.select("crash_id", "casualty_count", "crash_rank", "list_position")


@job
def crash_casualty_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank all crashes by injuries plus deaths and write the full sorted ranking."""
    ranking = rank_crashes(read_table(spark, data_dir, UNITS)).orderBy("list_position")
    return write_table(
        ranking, files.join(resolve_output_folder(spark, output_dir), "crash_ranking")
    )


def find_worst_crashes(units: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top crashes per known plate state by casualties in that state's vehicles, including ties."""
    units_with_casualties = units.where(
        all_not_null("crash_id") & is_known("veh_lic_state_id") & (casualties() != 0)
    )
    totals = _sum_casualties(
        units_with_casualties, "veh_lic_state_id", "crash_id"
    ).where(F.col("casualty_count") > 0)
    return rank_by_histogram(
        stage(totals),
        "casualty_count",
        "crash_rank",
        within=["veh_lic_state_id"],
        last=top_n,
    )


@job
def worst_crashes_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten crashes per plate state by casualties in that state's vehicles."""
    return find_worst_crashes(read_table(spark, data_dir, UNITS))


def build_casualty_cube(units: DataFrame) -> DataFrame:
    """Build a cube over make, body style and plate state. ``rolled_up`` is a bitmask of the omitted dimensions."""
    deduplicated = deduplicate_rows(
        units.withColumn("casualties", casualties()),
        *_CUBE_DIMENSIONS,
        "crash_id",
        "casualties"
    )
    sums = (
        F.sum("unit_rows").alias("unit_rows"),
        F.sum("casualty_count").alias("casualty_count"),
    )
    with_measures = deduplicated.withColumns(
        {"unit_rows": F.lit(1), "casualty_count": F.col("casualties")}
    )
    # Reduce each crash to one row per dimension combination, in a single partition, before expanding the grouping sets.
    per_crash = repartition_by_keys(
        with_measures.groupBy("crash_id", *_CUBE_DIMENSIONS).agg(*sums), ["crash_id"]
    )
    dimension_bits = {dim: 1 << i for i, dim in enumerate(reversed(_CUBE_DIMENSIONS))}
    masked_dimensions = {
        dim: F.when(F.col("rolled_up").bitwiseAND(bit) == 0, F.col(dim))
        for dim, bit in dimension_bits.items()
    }
    cube = (
        per_crash.withColumn(
            "rolled_up",
            F.explode(F.sequence(F.lit(0), F.lit(sum(dimension_bits.values())))),
        )
        .withColumns(masked_dimensions)
        .groupBy("crash_id", "rolled_up", *_CUBE_DIMENSIONS)
        .agg(*sums)
        .groupBy("rolled_up", *_CUBE_DIMENSIONS)
        .agg(sums[0], F.count("crash_id").alias("crashes"), sums[1])
    )
    with limit_partition_size(units):
        return stage(cube)


@job
def casualty_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicles, crashes and casualties by make, body style and plate state, with all subtotals."""
    return build_casualty_cube(read_table(spark, data_dir, UNITS))


def summarise_casualties_by_damage(units: DataFrame) -> DataFrame:
    """Compute the unit row count and the total and mean casualties by damage level and insurance status."""
    derived_cols = {
        "damage_level": damage_level(),
        "insured": null_to_false(is_insured()),
        "casualties": casualties(),
    }
    return (
        deduplicate_rows(units.withColumns(derived_cols), *derived_cols)
        .groupBy("damage_level", "insured")
        .agg(
            F.count("*").alias("unit_rows"),
            F.sum("casualties").alias("casualty_count"),
            F.avg("casualties").alias("mean_casualties"),
        )
    )


@job
def casualties_by_damage_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise casualties by damage rating for insured and uninsured vehicles."""
    return summarise_casualties_by_damage(read_table(spark, data_dir, UNITS))
